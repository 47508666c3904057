import datetime as dt

from pyspark.sql import functions as F

from blotter.operators.current import latest_versions
from blotter.operators.enrich import join_on_id, likely_among, lookup_left_join, newest_first, top_newest
from blotter.operators.upsert import merge_into_current
from blotter.plans import loads
from blotter.schema import LANDED_RECORD_SCHEMA


def test_join_keeps_unmatched_and_every_duplicate(spark):
    incidents = spark.createDataFrame([(1, 100), (2, 200), (3, None), (4, 999)], "incident_report_number long, ucr_code int")
    codes = spark.createDataFrame([
        ("PERSONS", "1A", "d", 100, "0", "o"), ("PROPERTY", "1B", "d", 100, "1", "o"), ("SOCIETY", "1C", "d", 100, "F3", "o"),
        ("PERSONS", "2A", "d", 200, "0", "o"), ("PERSONS", "2B", "d", 200, "1", "o"),
    ], "crime_type string, nibrs_ucr string, description string, apd_code int, ext string, offense string")
    out = lookup_left_join(incidents, codes)
    assert out.columns == ["incident_report_number", "ucr_code", "code_crime_type", "nibrs_ucr", "description",
                           "apd_code", "ext", "offense"]
    per = {k: v for k, v in out.groupBy("incident_report_number").count().collect()}
    assert per == {1: 3, 2: 2, 3: 1, 4: 1}
    assert out.where("incident_report_number = 4").first()["apd_code"] is None
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_newest_first_puts_nulls_last(spark):
    t = dt.datetime
    df = spark.createDataFrame([(1, t(2024, 1, 1)), (2, None), (3, t(2024, 3, 1)), (4, t(2024, 3, 1))],
                               "incident_report_number long, rep_date_time timestamp")
    assert [r[0] for r in newest_first(df).collect()] == [3, 4, 1, 2]
    assert [r[0] for r in top_newest(df, 2).collect()] == [3, 4]


def test_enrich_row_counts(spark, data_root):
    src = f"{data_root}/sf0.001"
    incidents = loads.typed_incidents(spark, src, False)
    codes = loads.offense_codes(spark, src, False)
    matches = codes.groupBy("apd_code").count()
    expected = incidents.join(matches, incidents.ucr_code == matches.apd_code, "left").select(
        F.sum(F.coalesce("count", F.lit(1)))).first()[0]
    assert loads.enrich_incidents(spark, src).count() == expected
    assert loads.preview_enriched(spark, src).count() == min(1000, expected)


def _landed(spark, rows):
    names = [f.name for f in LANDED_RECORD_SCHEMA.fields]
    full = [{**{n: None for n in names}, **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], LANDED_RECORD_SCHEMA)


def test_latest_version_and_idempotent_merge(spark):
    t = dt.datetime
    rows = [
        {"incident_report_number": "5", "run_id": 1, "page_offset": 0, "fetched_at": t(2024, 1, 1), "clearance_status": None},
        {"incident_report_number": " 5", "run_id": 2, "page_offset": 0, "fetched_at": t(2024, 1, 8), "clearance_status": "C"},
        {"incident_report_number": "5", "run_id": 2, "page_offset": 500, "fetched_at": t(2024, 1, 8), "clearance_status": "O"},
        {"incident_report_number": "6", "run_id": 1, "page_offset": 0, "fetched_at": t(2024, 1, 1), "clearance_status": "N"},
        {"incident_report_number": "x", "run_id": 1, "page_offset": 0, "fetched_at": t(2024, 1, 1), "clearance_status": "N"},
    ]
    first = merge_into_current(latest_versions(_landed(spark, rows[:1] + rows[3:])), "test_current")
    assert {r["incident_report_number"]: r["versions"] for r in first.collect()} == {5: 1, 6: 1}
    for _ in range(2):
        out = merge_into_current(latest_versions(_landed(spark, rows[1:3])), "test_current")
    got = {r["incident_report_number"]: (r["clearance_status"], r["run_id"], r["versions"]) for r in out.collect()}
    assert got == {5: ("O", 2, 2), 6: ("N", 1, 1)}
    stale = merge_into_current(latest_versions(_landed(spark, rows[:1])), "test_current")
    assert {r["incident_report_number"]: r["clearance_status"] for r in stale.collect()}[5] == "O"


def test_merge_rewrites_only_touched_ranges(spark):
    t = dt.datetime
    base = [{"incident_report_number": str(n), "run_id": 1, "page_offset": 0, "fetched_at": t(2024, 1, 1),
             "clearance_status": None} for n in (5, 6, 2_000_005, 2_000_006)]
    merge_into_current(latest_versions(_landed(spark, base)), "ranged_current", range_width=1_000_000)

    def files(rng):
        rows = spark.table("ranged_current").where(F.col("report_range") == rng).select(F.input_file_name()).distinct()
        return sorted(r[0] for r in rows.collect())

    untouched = files(2)
    revision = [{"incident_report_number": "5", "run_id": 2, "page_offset": 0, "fetched_at": t(2024, 1, 8),
                 "clearance_status": "C"}]
    out = merge_into_current(latest_versions(_landed(spark, revision)), "ranged_current", range_width=1_000_000)
    assert files(2) == untouched
    got = {r["incident_report_number"]: (r["clearance_status"], r["versions"]) for r in out.collect()}
    assert got == {5: ("C", 2), 6: (None, 1), 2_000_005: (None, 1), 2_000_006: (None, 1)}


def test_refresh_keeps_both_tables_when_a_load_fails(spark, data_root, scratch):
    import uuid

    src = f"{data_root}/sf0.001"
    loads.refresh_all(spark, src)
    before_incidents = spark.table("bronze_incidents").count()
    before_codes = spark.table("bronze_offense_codes").count()
    broken = f"{scratch}/broken-{uuid.uuid4().hex[:6]}/code_file_lines.parquet"
    lines = spark.read.parquet(f"{src}/code_file_lines.parquet")
    lines.withColumn("line", F.when(F.col("line_no") == 5, F.lit("A,B,C")).otherwise(F.col("line"))).write.parquet(broken)
    try:
        loads.refresh_all(spark, src, code_lines_path=broken)
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert spark.table("bronze_incidents").count() == before_incidents
    assert spark.table("bronze_offense_codes").count() == before_codes


def test_rows_without_a_match_are_left_out_before_a_join_on_many_ids(spark):
    rows = spark.range(-20_000, 20_000).select("id", F.col("id").cast("string").alias("text")).unionByName(spark.createDataFrame([(None, "none")], "id long, text string"))
    ids = spark.range(-20_000, 20_000, 10).select("id", (F.col("id") * 2).alias("double")).unionByName(spark.createDataFrame([(0, 5), (None, 6)], "id long, double long"))
    near = likely_among(rows, ids)
    assert near.columns == ["id", "text"]
    assert near.where("id % 10 = 0").count() == 4_000 and near.count() < 8_000
    for most in (0, 100_000):
        got = join_on_id(rows, ids, most)
        want = rows.join(ids, "id")
        assert got.columns == want.columns and got.count() == 4_001 and got.exceptAll(want).count() == 0
