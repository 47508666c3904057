"""Physical-plan properties: native evaluation, broadcast lookups, pruning, order and reruns."""

from pyspark.sql import functions as F

from blotter.plans import loads, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_enrichment_and_reports_run_without_python(spark, data_root):
    src = f"{data_root}/sf0.001"
    for df in (loads.typed_incidents(spark, src), loads.enrich_incidents(spark, src),
               reports.offense_counts(spark, src), reports.incident_changes(spark, src),
               reports.repeat_location_incidents(spark, src)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_code_lookup_is_broadcast(spark, data_root):
    plan = plan_of(loads.enrich_incidents(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_read_only_the_columns_they_need(spark, data_root):
    df = reports.district_monthly_counts(spark, f"{data_root}/sf0.001")
    explained = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read = [line for line in explained.splitlines() if line.startswith("ReadSchema")]
    assert read and all("address" not in line and "latitude" not in line for line in read)


def test_enriched_rows_are_newest_first(spark, data_root):
    rows = loads.enrich_incidents(spark, f"{data_root}/sf0.001").select("rep_date_time").collect()
    times = [r[0] for r in rows]
    present = [t for t in times if t is not None]
    assert present == sorted(present, reverse=True)
    assert all(t is None for t in times[len(present):])


def test_refresh_twice_gives_equal_tables(spark, data_root):
    src = f"{data_root}/sf0.001"
    loads.refresh_all(spark, src)
    first = spark.table("bronze_incidents").select("*")
    snapshot = first.collect()
    loads.refresh_all(spark, src)
    again = spark.createDataFrame(snapshot, first.schema)
    now = spark.table("bronze_incidents")
    assert now.exceptAll(again).count() == 0 and again.exceptAll(now).count() == 0
    assert now.where(F.col("incident_report_number").isNull()).count() == again.where(
        F.col("incident_report_number").isNull()).count()


def test_hour_and_weekday_are_utc_in_any_session_zone(spark):
    import datetime as dt

    from blotter.operators.reports import hour_weekday_counts

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # 2024-03-10 was a Sunday; 03:30 UTC is still Saturday evening in Chicago.
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 3, 30, tzinfo=dt.timezone.utc),)], "occ_date_time timestamp")
        row = hour_weekday_counts(df, "America/Chicago").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["weekday"], row["hour"], row["incidents"]) == (1, 3, 1)


def test_results_do_not_depend_on_session_zone_or_ansi(spark, data_root):
    from tests.frames import rows_of_spark

    src = f"{data_root}/sf0.001"
    jobs = [loads.bronze_incidents, reports.hour_weekday_counts, reports.late_arrivals, reports.reporting_delay_stats]
    baseline = [rows_of_spark(job(spark, src)) for job in jobs]
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = [rows_of_spark(job(spark, src)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert other == baseline


def test_incremental_run_filter_reaches_the_scan(spark, data_root):
    from blotter.sources.inputs import read_input

    raw = read_input(spark, f"{data_root}/sf0.001", "incident_reports").where(F.col("run_id") > F.lit(2024063006))
    plan = plan_of(raw)
    assert "PushedFilters" in plan and "GreaterThan(run_id,2024063006)" in plan
