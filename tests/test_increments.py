import uuid

from pyspark.sql import functions as F

from blotter.operators.current import latest_versions
from blotter.plans import increments, loads


def test_incremental_load_restarts_without_repeats(spark, data_root):
    src = f"{data_root}/sf0.001"
    table = f"by_run_{uuid.uuid4().hex[:6]}"
    raw = spark.read.parquet(f"{src}/incident_reports.parquet")
    runs = sorted(r[0] for r in raw.select("run_id").distinct().collect())
    start = runs[len(runs) // 3]
    first = increments.incremental_load_since_run(spark, src, start, table=table)
    # A stop after the append but before the checkpoint is stored: load the same runs again.
    spark.sql(f"DROP TABLE {table}_load_state")
    again = increments.incremental_load_since_run(spark, src, start, table=table)
    want = loads.typed_incidents(spark, src, False).count()
    expected = raw.where(F.col("run_id") > start).count()
    assert first.count() == again.count() == expected
    assert want >= expected
    third = increments.incremental_load_since_run(spark, src, start, table=table)
    assert third.count() == expected


def test_incremental_load_of_earlier_runs_and_of_two_sources(spark, data_root):
    table = f"by_run_{uuid.uuid4().hex[:6]}"
    small, large = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    for src, start in [(small, 2024063006), (small, 2024010106), (large, 2024063006), (small, 2024063006), (small, 0), (large, 2024090106), (large, 0)]:
        expected = spark.read.parquet(f"{src}/incident_reports.parquet").where(F.col("run_id") > start).count()
        assert increments.incremental_load_since_run(spark, src, start, table=table).count() == expected


def test_export_by_month_partitions(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    out_dir = f"{scratch}/export-{uuid.uuid4().hex[:6]}"
    summary = {r["month"]: r["rows"] for r in increments.export_by_month(spark, src, out_dir).collect()}
    current = latest_versions(spark.read.parquet(f"{src}/incident_reports.parquet"))
    want = {r[0]: r[1] for r in current.groupBy(F.trunc("rep_date", "month")).count().collect()}
    assert summary == want
    month = next(m for m in want if m is not None)
    one = spark.read.parquet(out_dir).where(F.col("month") == F.lit(month))
    assert one.count() == want[month]


def test_quarantine_bad_records(spark, data_root):
    src = f"{data_root}/odd"
    out = increments.quarantine_bad_records(spark, src)
    raw = spark.read.parquet(f"{src}/incident_reports.parquet")
    good = spark.table("bronze_incidents")
    assert out.count() + good.count() == raw.count()
    reasons = {r[0] for r in out.select("reason").distinct().collect()}
    assert reasons <= {"report_number", "report_time"}
    assert good.where("incident_report_number IS NULL OR rep_date_time IS NULL").count() == 0


def test_export_rerun_replaces_only_rewritten_months(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    out_dir = f"{scratch}/export-{uuid.uuid4().hex[:6]}"
    increments.export_by_month(spark, src, out_dir)
    months = sorted(m for m in (r[0] for r in spark.read.parquet(out_dir).select("month").distinct().collect()) if m)
    first, last = months[0], months[-1]
    recent = f"{scratch}/recent-{uuid.uuid4().hex[:6]}"
    raw = spark.read.parquet(f"{src}/incident_reports.parquet")
    for name in ("incident_reports",):
        raw.where(F.substring("rep_date", 1, 7) == last.strftime("%Y-%m")).write.parquet(f"{recent}/{name}.parquet")
    increments.export_by_month(spark, recent, out_dir)
    after = {r[0]: r[1] for r in spark.read.parquet(out_dir).groupBy("month").count().collect()}
    assert first in after and last in after
    before = {r[0]: r[1] for r in increments.export_by_month(spark, src, f"{scratch}/again-{uuid.uuid4().hex[:6]}").select("month", "rows").collect()}
    assert after[first] == before[first]
