"""Merging report versions into the current-incident table.

Parquet tables cannot update rows in place. Merged versions are therefore first
kept beside the table, in a small table of changes, so that a small batch writes
little more than itself. ``current_table`` reads both as one. Once the changes
amount to a set share of the table, they are folded into it.

The table is partitioned by ranges of report numbers (``report_range``). Folding
reads and rewrites only the ranges with changes: the merged rows of those ranges
are first written to a staging folder, then replace exactly those partitions.

Merging is idempotent: each report keeps the version with the greatest
(fetched_at, run_id, page_offset) and the union of the runs it landed in, so
merging the same runs again changes nothing. That makes a stream batch safe to
replay after a restart, and folding that was interrupted is repaired by the next
merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.enrich import broadcast_if_small
from blotter.schema import BRONZE_INCIDENT_COLUMNS
from blotter.sources.catalog import create_table, drop_table, overwrite_partitions, qualified, scan_table, table_exists
from blotter.sources.inputs import ensure_checkpoint_dir

KEY = "incident_report_number"
CURRENT_TABLE = "current_incidents"
RANGE_COLUMN = "report_range"
MERGE_SUFFIX = "__merged_ranges"
CHANGES_SUFFIX = "__changes"
DEFAULT_RANGE_WIDTH = 1_000_000
# Changes are folded into the table when they exceed this share of its rows.
FOLD_SHARE = 0.1
_ORDER = ("fetched_at", "run_id", "page_offset")
PAYLOAD = tuple(name for name, _ in BRONZE_INCIDENT_COLUMNS if name != KEY)
STORED_COLUMNS = (KEY, *PAYLOAD, *_ORDER, "landed_runs")
RESULT_COLUMNS = (KEY, *PAYLOAD, "run_id", "fetched_at", "versions")


def merge_versions(rows: DataFrame) -> DataFrame:
    """Collapse rows (stored and incoming versions) to one current row per report."""
    merged = rows.groupBy(KEY).agg(
        F.max(F.struct(*_ORDER, *PAYLOAD)).alias("v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("landed_runs")))).alias("landed_runs"),
    )
    return merged.select(KEY, *[F.col(f"v.{c}").alias(c) for c in (*PAYLOAD, *_ORDER)], "landed_runs")


def _with_range(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(RANGE_COLUMN, F.floor(F.col(KEY) / F.lit(width)).cast("bigint"))


def merge_into_current(updates: DataFrame, table: str = CURRENT_TABLE, database: str | None = None,
                       range_width: int = DEFAULT_RANGE_WIDTH, fold_share: float = FOLD_SHARE) -> DataFrame:
    """Upsert report versions into ``table``: changed reports updated, new ones inserted, none deleted.

    ``updates`` carries the stored columns (typed payload, landing order keys
    and ``landed_runs``). Returns the table as reports: the typed columns,
    ``run_id``, ``fetched_at`` and ``versions``.
    """
    spark = updates.sparkSession
    incoming, changes = merge_versions(updates.select(*STORED_COLUMNS)), f"{table}{CHANGES_SUFFIX}"
    if not table_exists(spark, table, database):
        drop_table(spark, changes, database)
        create_table(_with_range(incoming, range_width), table, database, [RANGE_COLUMN])
        return current_table(spark, table, database)
    finish_merge(spark, table, database)
    if table_exists(spark, changes, database):
        incoming.write.insertInto(qualified(changes, database))
    else:
        create_table(incoming, changes, database)
    if scan_table(spark, changes, database).count() > fold_share * scan_table(spark, table, database).count():
        fold_changes(spark, table, database, range_width)
    return current_table(spark, table, database)


def fold_changes(spark: SparkSession, table: str = CURRENT_TABLE, database: str | None = None, range_width: int = DEFAULT_RANGE_WIDTH) -> None:
    """Merge the changes kept beside ``table`` into it."""
    changes = f"{table}{CHANGES_SUFFIX}"
    incoming = scan_table(spark, changes, database)
    # The distinct ranges of the changes: bounded by the key span over the width.
    touched = [r[0] for r in _with_range(incoming, range_width).select(RANGE_COLUMN).distinct().collect()]
    stored = scan_table(spark, table, database).where(F.col(RANGE_COLUMN).isin(touched)).select(*STORED_COLUMNS)
    merged = _with_range(merge_versions(stored.unionByName(incoming)), range_width)
    create_table(merged.select(*STORED_COLUMNS, RANGE_COLUMN), f"{table}{MERGE_SUFFIX}", database)
    finish_merge(spark, table, database)
    # Had this been stopped before, the changes would only be merged once more.
    drop_table(spark, changes, database)


def finish_merge(spark: SparkSession, table: str, database: str | None, partition_by: str = RANGE_COLUMN) -> None:
    """Move merged partitions into the table.

    They stay in a table of their own until that is done, so a merge that
    stopped half way loses nothing: the next one starts by finishing it.
    """
    merged = f"{table}{MERGE_SUFFIX}"
    if table_exists(spark, merged, database):
        overwrite_partitions(scan_table(spark, merged, database), table, partition_by, database)
        drop_table(spark, merged, database)


def as_reports(stored: DataFrame) -> DataFrame:
    """Stored versions as reports: the typed columns, ``run_id``, ``fetched_at`` and ``versions``."""
    return stored.select(*[c for c in RESULT_COLUMNS if c != "versions"], F.size("landed_runs").alias("versions"))


def merge_and_return(updates: DataFrame, table: str = CURRENT_TABLE, database: str | None = None) -> DataFrame:
    """Merge report versions into ``table``; returns the reports of ``updates`` as they were merged.

    The table may hold reports of other inputs as well, or later versions of the same ones.
    """
    spark = updates.sparkSession
    if not table_exists(spark, table, database) and not table_exists(spark, f"{table}{MERGE_SUFFIX}", database):
        return merge_into_current(updates, table, database)
    ensure_checkpoint_dir(spark)
    fixed = updates.checkpoint()
    merge_into_current(fixed, table, database)
    return as_reports(fixed)


def current_table(spark: SparkSession, table: str = CURRENT_TABLE, database: str | None = None) -> DataFrame:
    """The table with the changes kept beside it, as reports."""
    stored, changes = scan_table(spark, table, database).select(*STORED_COLUMNS), f"{table}{CHANGES_SUFFIX}"
    if not table_exists(spark, changes, database):
        return as_reports(stored)
    waiting = scan_table(spark, changes, database)
    changed = broadcast_if_small(waiting.select(KEY).distinct())
    merged = merge_versions(stored.join(changed, KEY, "left_semi").unionByName(waiting))
    return as_reports(stored.join(changed, KEY, "left_anti").unionByName(merged))
