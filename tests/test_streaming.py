"""Streaming jobs over a landing folder, including a stop and restart half way."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from blotter.operators.conform import type_records
from blotter.operators.current import latest_versions
from blotter.schema import LANDED_RECORD_SCHEMA
from blotter.streaming import jobs
from tests.frames import rows_of_spark


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/incident_reports.parquet").select(
        *[f.name for f in LANDED_RECORD_SCHEMA.fields])


def land(df, folder, runs):
    df.where(F.col("run_id").isin(runs)).coalesce(1).write.mode("append").parquet(folder)


def split_runs(df):
    runs = sorted(r[0] for r in df.select("run_id").distinct().collect())
    half = len(runs) // 2
    return runs[:half], runs[half:]


def multiset(df):
    return rows_of_spark(df)


def test_bronze_append_survives_restart(spark, scratch, landed):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    first, second = split_runs(landed)
    land(landed, f"{base}/landing", first)
    table = f"stream_bronze_{uuid.uuid4().hex[:6]}"
    jobs.stream_bronze_append(spark, f"{base}/landing", f"{base}/ck", table=table)
    land(landed, f"{base}/landing", second)
    out = jobs.stream_bronze_append(spark, f"{base}/landing", f"{base}/ck", table=table)
    again = jobs.stream_bronze_append(spark, f"{base}/landing", f"{base}/ck", table=table)
    want = type_records(landed, keep=["run_id"])
    assert multiset(out) == multiset(want) == multiset(again)


def test_latest_state_equals_batch_upsert(spark, scratch, landed):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    first, second = split_runs(landed)
    table = f"stream_current_{uuid.uuid4().hex[:6]}"
    # Later runs land first, so older versions arrive after newer ones.
    land(landed, f"{base}/landing", second)
    jobs.stream_latest_state(spark, f"{base}/landing", f"{base}/ck", table=table)
    land(landed, f"{base}/landing", first)
    out = jobs.stream_latest_state(spark, f"{base}/landing", f"{base}/ck", table=table)
    want = latest_versions(landed).drop("landed_runs", "page_offset")
    assert multiset(out) == multiset(want.select(*out.columns))


def test_daily_counts(spark, scratch, landed):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    first, second = split_runs(landed)
    land(landed, f"{base}/landing", first)
    for t in (jobs.DAILY_ROWS_TABLE, jobs.DAILY_REPORTS_TABLE):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    jobs.stream_daily_report_counts(spark, f"{base}/landing", f"{base}/ck")
    land(landed, f"{base}/landing", second)
    out = jobs.stream_daily_report_counts(spark, f"{base}/landing", f"{base}/ck")
    typed = type_records(landed).select("rep_date", "incident_report_number")
    want = typed.groupBy("rep_date").agg(F.count("*").alias("rows"),
                                         F.count_distinct("incident_report_number").alias("reports"))
    assert multiset(out) == multiset(want)


def test_day_totals_are_worked_out_in_tasks_of_their_own(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "long").asNondeterministic()
    days = spark.range(0, 4, 1, 4).select(F.date_from_unix_date(F.col("id").cast("int")).alias("rep_date"), task("id").alias("rows"))
    table = f"days_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        jobs._replace_days(days, table, "rows", None)
        assert sorted(r["rows"] for r in spark.table(table).collect()) == [0, 1, 2, 3]
