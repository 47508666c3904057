"""Lenient text-to-type conversions for raw incident fields.

Raw records arrive as text. Each function here turns a string column into a
typed column using only native Spark expressions, so the work stays inside
whole-stage codegen. Anything that cannot be read gives NULL; nothing raises,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional white space and sign around digits. A plain decimal
# such as "1.9", "-1.9", ".5" or "5." is truncated toward zero by dropping its
# fraction first. Anything else (exponents, letters, a lone ".") is not a
# number. Shapes are checked before casting, so junk never reaches the cast.
_PLAIN_INTEGER = r"^\s*[+-]?\d+\s*\z"
_DECIMAL_SHAPE = r"^\s*[+-]?(\d+\.\d*|\.\d+)\s*\z"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_DECIMAL = r"^(\s*[+-]?)(\d*)\.\d*(\s*)\z"

# A calendar date at the very start, alone or followed by 'T' or a space.
_DATE_PREFIX = r"(?s)^\d{4}-\d{2}-\d{2}(?:[T ].*)?\z"

# An explicit zone after a time of day: Z, a numeric offset, or a named zone.
_ZONE_SUFFIX = (
    r"(?i)\d{1,2}:\d{2}(?::\d{2}(?:\.\d*)?)?\s*"
    r"(?:z|[+-]\d{1,2}(?::?\d{2}){0,2}|(?:utc|gmt|ut)(?:[+-].*)?|[a-z]+/[a-z0-9_/+-]+)\z"
)

# Text that can start a date-time: a year, month and day.
_DATE_TIME_START = r"^\s*[+-]?\d{4,}-\d{1,2}-\d{1,2}"

UTC_NAMES = frozenset({"UTC", "Etc/UTC", "Z", "GMT", "Etc/GMT", "+00:00", "UTC+00:00", "Zulu"})


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_integer(c: Column | str, wide: bool = False) -> Column:
    """Text to int (or bigint when ``wide``); a decimal fraction is truncated.

    Out-of-range values give NULL.
    """
    s = _col(c)
    target = "bigint" if wide else "int"
    return (
        F.when(s.rlike(_PLAIN_INTEGER), s.try_cast(target))
        .when(s.rlike(_DECIMAL_SHAPE), F.regexp_replace(s, _DECIMAL, "$10$2$3").try_cast(target))
    )


def to_float(c: Column | str) -> Column:
    """Decimal text to the nearest 32-bit float; other text, such as ``NaN`` or ``1.5f``, gives NULL."""
    s = _col(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("float"))


def to_date(c: Column | str) -> Column:
    """Text starting with a valid yyyy-mm-dd to a date; the rest is ignored."""
    s = _col(c)
    return F.when(s.rlike(_DATE_PREFIX), F.substring(s, 1, 10).try_cast("date"))


def to_timestamp(c: Column | str, session_time_zone: str = "UTC") -> Column:
    """ISO text to a timestamp; local times are read as UTC.

    An explicit offset is honoured. When the session already runs in UTC a
    single cast does everything; otherwise local date-times are parsed
    without a zone and rebuilt as UTC instants, so the result never depends
    on the session's zone.
    """
    s = _col(c)
    if session_time_zone in UTC_NAMES:
        return F.when(s.rlike(_DATE_TIME_START), s.try_cast("timestamp"))
    local = s.try_cast("timestamp_ntz")
    as_utc = F.make_timestamp(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.date_format(local, "ss.SSSSSS").cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    zoned = F.when(F.trim(s).rlike(_ZONE_SUFFIX), s.try_cast("timestamp")).otherwise(as_utc)
    return F.when(s.rlike(_DATE_TIME_START), zoned)


def to_yes_no(c: Column | str) -> Column:
    """'y' is true and 'n' is false, ignoring case; anything else is NULL."""
    low = F.lower(_col(c))
    return F.when(low == "y", F.lit(True)).when(low == "n", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def convert(c: Column | str, data_type: str, session_time_zone: str = "UTC") -> Column:
    """Convert a text column to one of the bronze data types by name."""
    kind = data_type.strip().lower()
    if kind in ("string", "varchar"):
        return _col(c)
    if kind in ("int", "integer"):
        return to_integer(c)
    if kind in ("bigint", "long"):
        return to_integer(c, wide=True)
    if kind == "float":
        return to_float(c)
    if kind == "date":
        return to_date(c)
    if kind == "timestamp":
        return to_timestamp(c, session_time_zone)
    if kind == "boolean":
        return to_yes_no(c)
    raise ValueError(f"no conversion for data type {data_type!r}")


def with_comment(c: Column, name: str, comment: str | None) -> Column:
    """Name a column and attach a description that DESCRIBE and the catalog show."""
    if comment is None:
        return c.alias(name)
    return c.alias(name, metadata={"comment": comment})


def apply_comments(df, comments: dict[str, str]):
    """Attach descriptions to existing columns by name; other columns are unchanged."""
    for name, text in comments.items():
        df = df.withMetadata(name, {**df.schema[name].metadata, "comment": text})
    return df


def utc_day(c: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
