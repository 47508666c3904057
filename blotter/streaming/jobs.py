"""Streaming bronze appends, current-state upserts and daily report counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.convert import to_date, to_integer
from blotter.operators.conform import type_records
from blotter.operators.current import latest_versions
from blotter.operators.upsert import CURRENT_TABLE, current_table, merge_into_current
from blotter.schema import LANDED_RECORD_SCHEMA, ColumnSpec
from blotter.sources.catalog import (
    StagedWrite,
    overwrite_partitions,
    scan_table,
    table_exists,
)
from blotter.sources.inputs import session_time_zone

STREAM_BRONZE_TABLE = "bronze_incidents_stream"
DAILY_ROWS_TABLE = "daily_report_rows"
DAILY_REPORTS_TABLE = "daily_report_keys"
BATCH_COLUMN = "load_batch"


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The landing folder as a stream of landed records, oldest files first."""
    return (
        spark.readStream.schema(LANDED_RECORD_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def _run(query_builder, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_bronze_append(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                         table: str = STREAM_BRONZE_TABLE, spec: Sequence[ColumnSpec] | None = None,
                         database: str | None = None, max_files_per_trigger: int = 64,
                         available_now: bool = True) -> DataFrame:
    """Convert newly landed records to typed bronze rows and append them, batch by batch.

    Each batch lands in its own partition of ``table`` (``load_batch``), written
    with dynamic partition overwrite: a replayed batch replaces its own rows
    instead of adding them again. Nothing is dropped for arriving late.
    Returns the table's typed columns plus ``run_id``.
    """
    tz = session_time_zone(spark)
    typed = type_records(landed_stream(spark, landing_dir, max_files_per_trigger), spec, tz, keep=["run_id"])

    def append(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), table, BATCH_COLUMN, database)

    _run(typed.writeStream.foreachBatch(append), checkpoint_dir, available_now)
    if not table_exists(spark, table, database):
        return typed.sparkSession.createDataFrame([], typed.schema)
    return scan_table(spark, table, database).drop(BATCH_COLUMN)


def stream_latest_state(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table: str = CURRENT_TABLE,
                        database: str | None = None, max_files_per_trigger: int = 64,
                        available_now: bool = True) -> DataFrame:
    """Keep the current version of every report up to date as records land.

    Each batch is reduced to one version per report and merged into the
    current-incident table; the merge keeps the later-fetched version and the
    union of landed runs, so replays and out-of-order arrivals are harmless.
    """
    tz = session_time_zone(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(latest_versions(batch, session_time_zone=tz), table, database)

    _run(landed_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(merge),
         checkpoint_dir, available_now)
    return current_table(spark, table, database)


def _replace_days(updated: DataFrame, table: str, value: str, database: str | None) -> None:
    """Write updated day totals (absolute values) over the stored ones."""
    spark = updated.sparkSession
    # Kept, as the state behind the totals would otherwise be worked through for each use.
    rows = new = updated.select("rep_date", F.col(value).cast("bigint").alias(value)).persist()
    if table_exists(spark, table, database):
        stored = scan_table(spark, table, database)
        kept = stored.join(new, stored["rep_date"].eqNullSafe(new["rep_date"]), "left_anti")
        rows = kept.select("rep_date", value).unionByName(new)
    try:
        with StagedWrite(spark, database) as staged:
            # A shuffle gathers the few totals; coalescing would put all state into one task.
            staged.stage(table, rows.repartition(1))
    finally:
        new.unpersist()


def stream_daily_report_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                               database: str | None = None, max_files_per_trigger: int = 64,
                               available_now: bool = True) -> DataFrame:
    """Rows and distinct reports per report day, maintained as records land.

    Two stateful streams share the landing folder: one counts rows per day,
    the other first drops repeated (day, report) pairs and then counts per
    day. Spark's state store keeps the totals and the pairs seen, so late
    records still count and a report landing in several runs counts once per
    day. After each batch the updated day totals replace the stored ones.
    """
    base = landed_stream(spark, landing_dir, max_files_per_trigger).select(
        to_date(F.col("rep_date")).alias("rep_date"),
        to_integer(F.col("incident_report_number"), wide=True).alias("report"),
    )
    rows = base.groupBy("rep_date").agg(F.count("*").alias("rows"))
    reports = (
        base.where(F.col("report").isNotNull())
        .dropDuplicates(["rep_date", "report"])
        .groupBy("rep_date")
        .agg(F.count("*").alias("reports"))
    )
    _run(rows.writeStream.outputMode("update").foreachBatch(
        lambda b, _id: _replace_days(b, DAILY_ROWS_TABLE, "rows", database)), f"{checkpoint_dir}/rows", available_now)
    _run(reports.writeStream.outputMode("update").foreachBatch(
        lambda b, _id: _replace_days(b, DAILY_REPORTS_TABLE, "reports", database)), f"{checkpoint_dir}/reports",
         available_now)
    return daily_report_counts(spark, database)


def daily_report_counts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The maintained day totals: rows and distinct reports per report day."""
    day_rows = scan_table(spark, DAILY_ROWS_TABLE, database)
    if not table_exists(spark, DAILY_REPORTS_TABLE, database):
        return day_rows.select("rep_date", "rows", F.lit(0).cast("bigint").alias("reports"))
    day_reports = scan_table(spark, DAILY_REPORTS_TABLE, database)
    joined = day_rows.join(day_reports, day_rows["rep_date"].eqNullSafe(day_reports["rep_date"]), "left")
    return joined.select(day_rows["rep_date"], "rows", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"))
