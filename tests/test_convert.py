import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.convert import to_date, to_float, to_integer, to_timestamp, to_yes_no

# Integer text cases: the lenient reading truncates plain decimals and rejects
# everything that is not a plain number.
INTEGER_CASES = [
    ("0042", 42), (" 12 ", 12), ("+5", 5), ("1.5", 1), ("-1.9", -1), (".5", 0), ("5.", 5),
    (".", None), ("1e3", None), ("1_000", None), ("0x1F", None), ("B", None), ("", None),
    ("1.x", None), ("2147483648", None), ("-2147483648", -2147483648), ("412.0", 412), ("UK", None),
    ("\t7\n", 7), ("12\nx", None), (None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s")).alias("v")).collect()]


def test_integers(session):
    values = [v for v, _ in INTEGER_CASES]
    assert _one_column(session, values, to_integer) == [e for _, e in INTEGER_CASES]


def test_wide_integers(session):
    got = _one_column(session, ["20240000000123", " 20230000001509", "9223372036854775808", "1.9"],
                      lambda c: to_integer(c, wide=True))
    assert got == [20240000000123, 20230000001509, None, 1]


def test_integers_match_lenient_spark_cast(spark):
    """Plain digit and decimal text converts exactly as Spark's non-ANSI cast does."""
    values = ["0042", " 12 ", "+5", "1.5", "-1.9", ".5", "5.", "1e3", "B", "", "2147483648", "-0.7"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = _one_column(spark, values, lambda c: c.cast("int"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert _one_column(spark, values, to_integer) == lenient


def test_floats(session):
    got = _one_column(session, ["-97.74306123", "18.13", "n/a", None], to_float)
    assert got[0] == pytest.approx(-97.7430648803711, abs=1e-12)
    assert got[1] == pytest.approx(18.1299991607666, abs=1e-12)
    assert got[2:] == [None, None]


def test_dates(session):
    values = ["2024-03-10T02:30:00.000", "2024-03-10T23:30:00-06:00", "2024-03-10", "2024-03-10 12:00",
              "2024-02-30T00:00:00.000", "03/10/2024", "", "2024", "2024-3-10", " 2024-03-10", "2024-03-10\n", None]
    assert _one_column(session, values, to_date) == [dt.date(2024, 3, 10)] * 4 + [None] * 8


def test_timestamps_utc(session):
    values = ["2024-03-10", "2024-03-10T23:30:00-06:00", "2024-03-10T02:30:00.000", "2024-03-10T14:22:00.000Z",
              "2024-02-30T00:00:00.000", "03/10/2024", "", "unknown", None]
    got = session.createDataFrame([(v,) for v in values], "s string").select(
        F.date_format(to_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss").alias("t")
    ).collect()
    assert [r[0] for r in got] == [
        "2024-03-10 00:00:00", "2024-03-11 05:30:00", "2024-03-10 02:30:00", "2024-03-10 14:22:00",
        None, None, None, None, None,
    ]


def test_timestamps_independent_of_session_zone(spark):
    """Local date-times mean UTC even when the session runs elsewhere, DST gap included."""
    values = ["2024-03-10T02:30:00.000", "2024-03-10T23:30:00-06:00", "2024-11-03T01:30:00"]
    expected = [1710037800, 1710135000, 1730597400]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = _one_column(spark, values, lambda c: F.unix_timestamp(to_timestamp(c, "America/Chicago")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == expected


def test_yes_no(session):
    values = ["Y", "y", "N", "n", "yes", " Y", "1", "", "TRUE", None]
    assert _one_column(session, values, to_yes_no) == [True, True, False, False] + [None] * 6
