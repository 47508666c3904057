"""Typed projection: raw text records to typed, commented bronze columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.convert import convert, with_comment
from blotter.schema import BRONZE_INCIDENT_COLUMNS, ColumnSpec, default_spec


def spec_from_docs(column_docs: DataFrame | None, table_name: str = "bronze_incidents",
                   fallback: tuple[tuple[str, str], ...] = BRONZE_INCIDENT_COLUMNS) -> list[ColumnSpec]:
    """Column order, types and comments of one typed table from a description table.

    Rows repeated in the description table are copies and count once. Without
    a description table the built-in column list is used, without comments.
    """
    if column_docs is None:
        return default_spec(fallback)
    rows = (
        column_docs.where(F.col("table_name") == table_name)
        .select("column_name", "position", "data_type", "comment")
        .dropDuplicates(["column_name"])
        .collect()
    )
    if not rows:
        raise ValueError(f"no column descriptions for table {table_name}")
    rows.sort(key=lambda r: (r["position"], r["column_name"]))
    return [ColumnSpec(r["column_name"], r["data_type"], r["comment"]) for r in rows]


def typed_columns(spec: Sequence[ColumnSpec], session_time_zone: str = "UTC",
                  source: str | None = None, comments: bool = True) -> list[Column]:
    """One converted, named and commented column per spec entry.

    ``source`` names a struct column holding the raw fields; by default raw
    fields are top-level columns of the same name.
    """
    out = []
    for c in spec:
        raw = F.col(f"{source}.{c.name}") if source else F.col(c.name)
        out.append(with_comment(convert(raw, c.data_type, session_time_zone), c.name, c.comment if comments else None))
    return out


def type_records(raw: DataFrame, spec: Sequence[ColumnSpec] | None = None, session_time_zone: str = "UTC",
                 keep: Iterable[str] = ()) -> DataFrame:
    """Convert raw records to typed columns in spec order, keeping every row.

    Conversions come first and comments second, in one projection, so that no
    cast drops a description. ``keep`` appends untouched columns, such as the
    landing run, after the typed ones.
    """
    spec = list(spec) if spec is not None else default_spec()
    return raw.select(*typed_columns(spec, session_time_zone), *[F.col(k) for k in keep])
