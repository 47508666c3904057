"""Current incidents: one row per report, its most recently landed version.

A report lands again when it is revised, when offset paging returns it on two
pages, and when a page lands twice. The current version is the row with the
latest ``fetched_at``, then the greatest ``run_id``, then the greatest
``page_offset``.

The choice is a hash aggregation of ``max(struct(order keys, payload))``, not
a window: it combines map-side, so a report with many copies (or a hot key
holding a large share of rows) collapses before the shuffle instead of
landing whole in one task. Only the raw fields a caller asks for travel in
the struct, and they are converted to types after the aggregation, on one
row per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.convert import convert, to_integer
from blotter.schema import BRONZE_INCIDENT_COLUMNS, ColumnSpec, default_spec

_ORDER = ("fetched_at", "run_id", "page_offset")
KEY = "incident_report_number"


def _spec_for(columns: Sequence[str] | None, spec: Sequence[ColumnSpec] | None) -> list[ColumnSpec]:
    spec = list(spec) if spec is not None else default_spec(BRONZE_INCIDENT_COLUMNS)
    if columns is None:
        return spec
    wanted = set(columns) | {KEY}
    return [c for c in spec if c.name in wanted]


def latest_versions(raw: DataFrame, columns: Sequence[str] | None = None, spec: Sequence[ColumnSpec] | None = None,
                    session_time_zone: str = "UTC", with_versions: bool = True,
                    with_landing: bool = True) -> DataFrame:
    """Current incidents from landed raw records.

    Returns the typed ``columns`` (all bronze columns by default) of each
    report's current row, plus ``run_id``, ``fetched_at`` and ``page_offset``
    of that row, ``landed_runs`` (the sorted distinct runs the report landed
    in) and ``versions``, their number. Rows whose report number does not
    convert are left out.
    """
    spec = _spec_for(columns, spec)
    payload = [c.name for c in spec if c.name != KEY]
    keyed = raw.select(
        to_integer(F.col(KEY), wide=True).alias(KEY), *[F.col(c) for c in _ORDER], *[F.col(p) for p in payload]
    ).where(F.col(KEY).isNotNull())
    aggs = [F.max(F.struct(*_ORDER, *payload)).alias("v")]
    if with_versions:
        # The set of runs is bounded by the number of fetch runs, whatever the
        # number of copies, and combines map-side like the max.
        aggs.append(F.array_sort(F.collect_set("run_id")).alias("landed_runs"))
    latest = keyed.groupBy(KEY).agg(*aggs)
    out = []
    for c in spec:
        if c.name == KEY:
            out.append(F.col(KEY))
        else:
            out.append(convert(F.col(f"v.{c.name}"), c.data_type, session_time_zone).alias(c.name))
    if with_landing:
        out += [F.col("v.run_id").alias("run_id"), F.col("v.fetched_at").alias("fetched_at"),
                F.col("v.page_offset").alias("page_offset")]
    if with_versions:
        out += [F.col("landed_runs"), F.size("landed_runs").alias("versions")]
    return latest.select(*out)


def versions_per_run(raw: DataFrame, columns: Sequence[str] | None = None, spec: Sequence[ColumnSpec] | None = None,
                     session_time_zone: str = "UTC") -> DataFrame:
    """A report's version in each run it landed in, typed.

    The version of a run is its row with the latest ``fetched_at``, then the
    greatest ``page_offset``. Rows without a usable report number are left out.
    """
    spec = _spec_for(columns, spec)
    payload = [c.name for c in spec if c.name != KEY]
    keyed = raw.select(
        to_integer(F.col(KEY), wide=True).alias(KEY), "run_id", "fetched_at", "page_offset", *payload
    ).where(F.col(KEY).isNotNull())
    latest = keyed.groupBy(KEY, "run_id").agg(F.max(F.struct("fetched_at", "page_offset", *payload)).alias("v"))
    out = [F.col(KEY), F.col("run_id")]
    for c in spec:
        if c.name != KEY:
            out.append(convert(F.col(f"v.{c.name}"), c.data_type, session_time_zone).alias(c.name))
    return latest.select(*out)
