"""Incremental and partitioned outputs: run-by-run loads, monthly exports, record quarantine."""

from __future__ import annotations

import zlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.conform import spec_from_docs, type_records
from blotter.operators.current import latest_versions, versions_per_run
from blotter.operators.layout import sized, write_clustered
from blotter.operators.quality import split_bad_records
from blotter.operators.skipping import record_file_ranges
from blotter.operators.upsert import CURRENT_TABLE, merge_and_return
from blotter.operators.validity import HISTORY_TABLE, extend_history
from blotter.plans.loads import INCIDENT_CLUSTER_KEYS, INCIDENT_TABLE
from blotter.sources.catalog import (
    StagedWrite,
    create_table,
    note_source,
    overwrite_partitions,
    qualified,
    scan_table,
    table_exists,
    table_of_source,
)
from blotter.sources.fs import filesystem
from blotter.sources.inputs import fresh_dir, read_input, session_time_zone, work_root
from blotter.sources.json_pages import keep_bad_pages, page_records

RUN_TABLE = "bronze_incidents_by_run"
QUARANTINE_TABLE = "incident_quarantine"
DEFAULT_LAST_RUN = 2024063006


def stored_checkpoint(spark: SparkSession, state_table: str, source: str, database: str | None = None) -> tuple[str, int, int] | None:
    """The target table of ``source`` and its loaded runs: those after the first number, up to the second."""
    if not table_exists(spark, state_table, database):
        return None
    row = scan_table(spark, state_table, database).where(F.col("source") == source).agg(
        F.max("target").alias("target"), F.min("after_run_id").alias("low"), F.max("last_run_id").alias("high")
    ).collect()[0]
    return None if row["target"] is None else (row["target"], row["low"], row["high"])


def _store_checkpoint(spark: SparkSession, state_table: str, source: str, target: str, low: int, high: int, database: str | None) -> None:
    row = spark.createDataFrame(
        [(source, target, int(low), int(high), datetime.now(timezone.utc))],
        "source string, target string, after_run_id bigint, last_run_id bigint, stored_at timestamp",
    )
    if table_exists(spark, state_table, database):
        row.write.insertInto(qualified(state_table, database))
    else:
        create_table(row.coalesce(1), state_table, database)


def incremental_load_since_run(spark: SparkSession, source_dir: str, last_run_id: int = DEFAULT_LAST_RUN,
                               table: str = RUN_TABLE, database: str | None = None) -> DataFrame:
    """Append typed records of runs after ``last_run_id`` that are not loaded yet; safe to restart at any point.

    The target is partitioned by run, and each load overwrites exactly the run
    partitions it holds, so a load repeated after a stop cannot duplicate
    rows. The greatest loaded run is stored only after the append commits;
    the next load resumes from it, and also fetches earlier runs if asked for
    them. The first source fills ``table``, each further one a table of its own.
    Returns this source's rows of runs after ``last_run_id``.
    """
    state_table = f"{table}_load_state"
    source = source_dir.rstrip("/")
    state = stored_checkpoint(spark, state_table, source, database)
    if state is None:
        first = not table_exists(spark, state_table, database)
        state = table if first else f"{table}_{zlib.crc32(source.encode()):08x}", int(last_run_id), int(last_run_id)
        # Claims the table for this source before any row is written.
        _store_checkpoint(spark, state_table, source, *state, database)
    target, low, high = state
    run = F.col("run_id")
    spec = spec_from_docs(read_input(spark, source_dir, "column_docs"), INCIDENT_TABLE)
    reports = read_input(spark, source_dir, "incident_reports")
    raw = reports.where((run > F.lit(int(last_run_id))) & ((run > F.lit(high)) | (run <= F.lit(low))))
    newest = raw.agg(F.max("run_id").alias("m")).collect()[0]["m"]
    if newest is not None:
        typed = type_records(raw, spec, session_time_zone(spark), keep=["run_id"])
        # Rebalanced on the partition column: a run's rows go to few writers
        # (few files per run), and adaptive execution splits an oversized run.
        overwrite_partitions(typed.hint("rebalance", "run_id"), target, "run_id", database)
        # Runs between an earlier load and a later start are not loaded: the stored range must not cover them.
        if last_run_id <= high:
            _store_checkpoint(spark, state_table, source, target, min(low, int(last_run_id)), max(high, newest), database)
    if not table_exists(spark, target, database):
        return type_records(reports.limit(0), spec, session_time_zone(spark), keep=["run_id"])
    return scan_table(spark, target, database).where(run > F.lit(int(last_run_id)))


def _data_files(folder: str) -> set[str]:
    """Data files below ``folder``, as paths relative to it (none when it does not exist yet)."""
    from pyarrow import fs as pafs

    fs, base = filesystem(folder)
    base = base.rstrip("/")
    try:
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
    except FileNotFoundError:
        return set()
    return {
        i.path[len(base) + 1:]
        for i in infos
        if i.type == pafs.FileType.File and not i.base_name.startswith(("_", "."))
    }


def export_by_month(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write current incidents as one folder per report month; returns a summary per month written.

    Rows are range-partitioned on (month, report time, report number) before the write, so a
    writer holds one contiguous slice and writes at most one file per month,
    and a busy month is spread over several writers. Only the months written
    are replaced (dynamic partition overwrite). The summary reads back exactly
    the month folders this run replaced, found by comparing the folder's files
    before and after the write.
    """
    target = (output_dir or f"{work_root(spark)}/exports/current_incidents_by_month").rstrip("/")
    current = latest_versions(read_input(spark, source_dir, "incident_reports"),
                              session_time_zone=session_time_zone(spark), with_versions=True, with_landing=True)
    current = current.drop("landed_runs", "page_offset")
    with_month = current.withColumn("month", F.trunc("rep_date", "month"))
    # Without a fixed number of partitions, adaptive execution sizes them.
    laid_out = with_month.repartitionByRange(F.col("month").asc_nulls_first(), F.col("rep_date_time"), F.col("incident_report_number"))
    before = _data_files(target)
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(target))
    written = sorted({path.rsplit("/", 1)[0] for path in _data_files(target) - before if "/" in path})
    schema = "month date, rows bigint, min_rep_date_time timestamp, max_rep_date_time timestamp"
    if not written:
        return spark.createDataFrame([], schema)
    exported = spark.read.option("basePath", target).parquet(*[f"{target}/{folder}" for folder in written])
    return exported.groupBy(F.col("month").cast("date").alias("month")).agg(
        F.count("*").alias("rows"),
        F.min("rep_date_time").alias("min_rep_date_time"),
        F.max("rep_date_time").alias("max_rep_date_time"),
    )


def quarantine_bad_records(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Quarantine records without a usable report number or time; load the rest to bronze.

    Bad rows keep every raw column in the quarantine table. Both tables are
    replaced together, only when both writes succeed.
    """
    raw = read_input(spark, source_dir, "incident_reports")
    good, bad = split_bad_records(raw, session_time_zone(spark))
    spec = spec_from_docs(read_input(spark, source_dir, "column_docs"), INCIDENT_TABLE)
    typed = type_records(good, spec, session_time_zone(spark))
    with StagedWrite(spark, database) as staged:
        staged.stage(QUARANTINE_TABLE, sized(bad))
        write_clustered(typed, INCIDENT_TABLE, INCIDENT_CLUSTER_KEYS, staged)
    record_file_ranges(spark, INCIDENT_TABLE, INCIDENT_CLUSTER_KEYS, database)
    return scan_table(spark, QUARANTINE_TABLE, database).select(
        "incident_report_number", "run_id", "page_offset", "fetched_at", "rep_date_time", "reason"
    )


def incident_history(spark: SparkSession, source_dir: str, table: str = HISTORY_TABLE, database: str | None = None) -> DataFrame:
    """Carry all landed runs into the history table of this source; returns the table.

    Runs that it holds already change nothing, so only later ones add rows.
    """
    target = table_of_source(spark, table, source_dir, database)
    versions = versions_per_run(read_input(spark, source_dir, "incident_reports"), session_time_zone=session_time_zone(spark))
    extend_history(versions, target, database)
    note_source(spark, target, source_dir, database)
    return scan_table(spark, target, database)


def backfill_incidents(spark: SparkSession, source_dir: str, table: str = CURRENT_TABLE, database: str | None = None,
                       quarantine_root: str | None = None) -> DataFrame:
    """Merge fetched pages and landed records into the current incidents; returns the reports merged.

    Bad page bodies are kept unchanged in a quarantine folder and add nothing.
    Each report keeps its latest version whichever source it came from, so
    sources can be merged in any order, and again.
    """
    landed = read_input(spark, source_dir, "incident_reports")
    _, good = keep_bad_pages(read_input(spark, source_dir, "raw_pages"), fresh_dir(spark, "quarantine", quarantine_root))
    both = page_records(good).unionByName(landed, allowMissingColumns=True)
    return merge_and_return(latest_versions(both, session_time_zone=session_time_zone(spark)), table, database)
