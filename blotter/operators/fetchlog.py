"""Fetch-log reports: runs, failures, restarts and reconciliation with landed rows.

A page is identified by ``(run_id, page_offset)``. Its latest request is the
one with the greatest ``requested_at``, then the greatest ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = ("run_id", "page_offset")


def failed(status: Column | None = None) -> Column:
    s = F.col("status_code") if status is None else status
    return s.isNull() | (s != 200)


def fetch_run_summary(fetch_log: DataFrame, landed: DataFrame) -> DataFrame:
    """Per run: pages, requests, failures, reported and landed records, timing."""
    per_run = fetch_log.groupBy("run_id").agg(
        F.size(F.collect_set("page_offset")).cast("int").alias("pages"),
        F.count("*").cast("int").alias("requests"),
        F.sum(F.when(failed(), 1).otherwise(0)).cast("int").alias("failed_requests"),
        F.coalesce(F.sum(F.when(F.col("status_code") == 200, F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
        F.min("requested_at").alias("first_request_at"),
        F.max("requested_at").alias("last_request_at"),
        F.sum("elapsed_ms").cast("bigint").alias("elapsed_ms"),
    )
    landed_rows = landed.groupBy("run_id").agg(F.count("*").alias("landed_rows"))
    return per_run.join(landed_rows, "run_id", "left").select(
        "run_id", "pages", "requests", "failed_requests", "records",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        "first_request_at", "last_request_at", "elapsed_ms",
    )


def fetch_failures(fetch_log: DataFrame) -> DataFrame:
    """Failed requests by status; recovered when a later success exists for the same page."""
    last_success = (
        fetch_log.where(F.col("status_code") == 200).groupBy(*PAGE).agg(F.max("requested_at").alias("last_ok_at"))
    )
    failures = fetch_log.where(failed()).join(last_success, list(PAGE), "left")
    recovered = F.coalesce(F.col("last_ok_at") > F.col("requested_at"), F.lit(False))
    return failures.groupBy("status_code").agg(
        F.count("*").alias("failures"),
        F.sum(F.when(recovered, 1).otherwise(0)).cast("bigint").alias("recovered"),
        F.count_distinct("run_id").cast("int").alias("runs"),
        F.avg(F.col("elapsed_ms").cast("double")).alias("mean_elapsed_ms"),
    )


def restart_after_stop(fetch_log: DataFrame) -> DataFrame:
    """Pages whose latest request did not succeed: where a stopped run must resume."""
    per_page = fetch_log.groupBy(*PAGE).agg(
        F.count("*").cast("int").alias("attempts"),
        F.max(F.struct("requested_at", "request_id", "status_code")).alias("last"),
    )
    return per_page.where(failed(F.col("last.status_code"))).select(
        *PAGE, "attempts", F.col("last.requested_at").alias("last_requested_at"),
        F.col("last.status_code").alias("last_status"),
    )


def resume_offsets(fetch_log: DataFrame) -> DataFrame:
    """Per stopped run, the first offset to fetch again; later offsets follow it."""
    return restart_after_stop(fetch_log).groupBy("run_id").agg(F.min("page_offset").alias("resume_offset"))


def landing_reconciliation(fetch_log: DataFrame, landed: DataFrame) -> DataFrame:
    """Pages whose landed row count differs from the count the API reported."""
    reported = (
        fetch_log.where(F.col("status_code") == 200)
        .groupBy(*PAGE)
        .agg(F.max(F.struct("requested_at", "request_id", "record_count")).getField("record_count").alias("reported"))
    )
    landed_rows = landed.groupBy(*PAGE).agg(F.count("*").alias("landed"))
    pages = reported.join(landed_rows, list(PAGE), "full")
    landed_col = F.coalesce("landed", F.lit(0)).cast("bigint")
    differs = F.col("reported").isNull() | (F.col("reported").cast("bigint") != landed_col)
    return pages.where(differs).select(*PAGE, "reported", landed_col.alias("landed"))
