import datetime as dt
import json
import random
import uuid
from collections import Counter

import pytest
from blotter.operators.backlog import clearance_backlog
from blotter.operators.current import latest_versions, versions_per_run
from blotter.operators.quality import page_schema_drift
from blotter.operators.series import crime_series
from blotter.operators.upsert import CHANGES_SUFFIX, current_table, merge_into_current
from blotter.operators.validity import as_of, extend_history
from blotter.operators.windows import repeat_offense_codes
from blotter.schema import LANDED_RECORD_SCHEMA
from blotter.sources.catalog import scan_table, table_exists, table_files
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def name() -> str:
    return f"t_{uuid.uuid4().hex[:10]}"


def landed(spark, rows):
    """Landed records from (report, run, changed fields); what is not given is null or follows from the run."""
    records = [{"incident_report_number": str(report), "run_id": run, "page_offset": 0, "fetched_at": T0 + dt.timedelta(days=run), **fields} for report, run, fields in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in LANDED_RECORD_SCHEMA) for r in records], LANDED_RECORD_SCHEMA)


def plain_series(rows, feet, days):
    """Every pair compared."""
    group = {r[0]: r[0] for r in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    full = [r for r in rows if None not in r]
    for i, a in enumerate(full):
        for b in full[:i]:
            if a[1] == b[1] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= feet**2 and abs(a[4] - b[4]) <= dt.timedelta(days=days):
                x, y = sorted((top(a[0]), top(b[0])))
                group[y] = x
    series = {r[0]: top(r[0]) for r in full}
    size = Counter(series.values())
    return {i: (s, size[s]) for i, s in series.items() if size[s] > 1}


@pytest.mark.parametrize("feet, days, area", [(1000, 14, 30_000), (100, 3, 2_000), (1, 0, 12), (0, 1, 5), (2500, 30, 40_000)])
def test_series_equal_comparing_all_pairs(spark, feet, days, area):
    rng = random.Random(feet)
    rows = [(i, rng.choice([600, 700, None] + [600] * 5), rng.randrange(-area, area), rng.randrange(area) if i % 50 else None,
             dt.datetime(1970, 1, 20, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randrange(-60 * 24, 60 * 24))) for i in range(700)]
    # Pairs exactly at both limits, and just beyond one of them.
    at = T0 + dt.timedelta(days=days)
    rows += [(900, 1, 0, 0, T0), (901, 1, feet, 0, at), (902, 2, 0, 0, T0), (903, 2, feet + 1, 0, T0), (904, 3, 0, 0, T0), (905, 3, 0, 0, at + dt.timedelta(microseconds=1))]
    frame = spark.createDataFrame(rows, "incident_report_number long, ucr_code int, x_coordinate int, y_coordinate int, occ_date_time timestamp")
    got = {r[0]: (r["series_id"], r["series_incidents"]) for r in crime_series(frame.repartition(4), feet, days).collect()}
    assert got == plain_series(rows, feet, days) and 901 in got and 903 not in got and 905 not in got


def test_no_incidents_make_no_series(spark):
    frame = spark.createDataFrame([], "incident_report_number long, ucr_code int, x_coordinate int, y_coordinate int, occ_date_time timestamp")
    assert crime_series(frame).count() == 0


def test_peak_counts_both_ends_of_a_span(spark):
    day = dt.timedelta(days=1)
    times = [("a", 1, T0 + n * day) for n in (0, 30, 30, 60, 91)] + [("b", 1, T0), ("b", 1, T0 + 30 * day + dt.timedelta(seconds=1)), ("b", 2, T0), (None, 1, T0), (None, 1, T0)]
    rows = repeat_offense_codes(spark.createDataFrame(times, "address string, ucr_code int, occ_date_time timestamp")).collect()
    assert [(r["address"], r["incidents"], r["peak_30d"]) for r in rows] == [("a", 5, 3)]


def test_backlog_follows_each_report(spark):
    day = lambda n: (T0 + dt.timedelta(days=n)).strftime("%Y-%m-%dT00:00:00.000")
    rows = [(1, 10, {"district": "1", "rep_date": day(0)}), (1, 40, {"district": "1", "rep_date": day(0), "clearance_status": "C"}),
            (2, 20, {"district": "UK", "clearance_status": "N"}), (3, 40, {"district": "1", "rep_date": day(0), "clearance_status": "O"}),
            # Fetched late, so it counts for its own run and stays the latest state after it.
            (4, 20, {"district": "1", "rep_date": day(0), "fetched_at": T0 + dt.timedelta(days=99)}), (4, 40, {"district": "1", "rep_date": day(0), "clearance_status": "C"})]
    got = {(r["run_id"], r["district"], r["age_bucket"]): r["open_reports"] for r in clearance_backlog(landed(spark, rows + rows)).collect()}
    assert got == {(10, 1, "0-30"): 1, (20, 1, "0-30"): 2, (20, None, None): 1, (40, 1, "31-90"): 1, (40, None, None): 1}


def test_history_grows_run_by_run(spark):
    # Made-up reports that change, return to an earlier state, stay the same, or land twice in a run.
    rows = [(r, run, {"clearance_status": status}) for r, run, status in [
        (1, 1, "N"), (1, 2, "C"), (1, 3, "N"), (1, 5, "N"), (2, 1, None), (2, 4, None), (3, 2, "O"), (3, 2, "O"), (3, 5, "C"), (4, 5, "N")]]
    versions = versions_per_run(landed(spark, rows))
    whole, steps = name(), name()
    extend_history(versions, whole)
    seen = set()
    for runs in ([1, 2], [3], [3], [4], [2, 5], [1, 2, 3, 4, 5]):
        table = {(r[0], r["valid_from_run"]): (r["clearance_status"], r["valid_to_run"]) for r in extend_history(versions.where(F.col("run_id").isin(runs)), steps).collect()}
        assert seen <= set(table.items())
        seen = {(k, v) for k, v in table.items() if v[1] is not None}
    assert table == {(1, 1): ("N", 2), (1, 2): ("C", 3), (1, 3): ("N", None), (2, 1): (None, None), (3, 2): ("O", 5), (3, 5): ("C", None), (4, 5): ("N", None)}
    assert {tuple(r) for r in scan_table(spark, whole).collect()} == {tuple(r) for r in scan_table(spark, steps).collect()}
    for run in range(1, 6):
        known = sorted(r[0] for r in as_of(spark, run, steps).collect())
        assert known == sorted({r for r, at, _ in rows if at <= run})


def test_drift_counts_every_field_of_every_record(spark):
    # Made-up page bodies, with a repeated name, odd kinds and a record without fields.
    bodies = [(1, '[{"a": 1, "A": "x", "b": {"c": 1}}, {"a": null, "new": [1]}, {}]'), (1, '[{"a": "1", "a": 2.5, "new": true}]'), (2, "[]"), (3, '[{"b": "é"}]'), (1, '[{"a": 12e4}]')]
    rows = page_schema_drift(spark.createDataFrame(bodies, "run_id long, body string"), ["a", "b"]).collect()
    got = {(r["run_id"], r["field_name"]): tuple(r)[2:] for r in rows}
    assert got == {(1, "a"): (True, 4, 1, 0, 3, 0, 1, 0), (1, "b"): (True, 1, 4, 0, 0, 1, 0, 0), (1, "A"): (False, 1, 4, 1, 0, 0, 0, 0), (1, "new"): (False, 2, 3, 0, 0, 0, 0, 2),
                   (3, "a"): (True, 0, 1, 0, 0, 0, 0, 0), (3, "b"): (True, 1, 0, 1, 0, 0, 0, 0)} and len(rows) == len(got)


def test_a_small_merge_writes_little_more_than_itself(spark):
    table = name()
    at = lambda reports, run: latest_versions(landed(spark, [(r, run, {"address": f"run {run}"}) for r in reports]))
    merge_into_current(at(range(500), 1), table)
    files = {r["file_path"] for r in table_files(spark, table).collect()}
    for run in (2, 3):
        merge_into_current(at([5, 6, 1000 + run], run), table)
        merge_into_current(at([5, 6, 1000 + run], run), table)
    assert {r["file_path"] for r in table_files(spark, table).collect()} == files and scan_table(spark, f"{table}{CHANGES_SUFFIX}").count() == 12
    known = {r[0]: (r["address"], r["versions"]) for r in current_table(spark, table).collect()}
    assert len(known) == 502 and known[5] == ("run 3", 3) and known[7] == ("run 1", 1) and known[1002] == ("run 2", 1)
    # An older version changes nothing but the count of runs; past the set share, changes move into the table.
    merge_into_current(at(range(60), 0), table)
    assert not table_exists(spark, f"{table}{CHANGES_SUFFIX}")
    folded = {r[0]: (r["address"], r["versions"]) for r in current_table(spark, table).collect()}
    assert folded == {r: (address, runs + (r < 60)) for r, (address, runs) in known.items()}


def test_repeated_landings_differ_in_any_value_and_shuffle_no_whole_rows(spark):
    from blotter.operators.history import repeated_landings

    rows = [("1", 1, 0, 5, "a", None, ("x", "y")), ("1", 1, 0, 5, None, "a", ("x", "y")), ("1", 1, 0, 5, "a", "", ("x", "y")), ("1", 1, 0, 5, "a", None, None),
            ("1", 1, 0, 5, "a", None, (None, None)), ("1", 1, 0, 5, "a", None, ("xy", "")), (None, 1, 0, 5, None, None, None), (None, 1, 0, 5, None, None, None)]
    raw = spark.createDataFrame([*rows, rows[0], rows[0]], "incident_report_number string, run_id long, page_offset long, fetched_at long, a string, b string, location struct<p: string, q: string>")
    found = repeated_landings(raw)
    assert sorted(map(tuple, found.collect()), key=str) == [("1", 1, 0, 5, 3), (None, 1, 0, 5, 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_crime_series_reads_each_incident_once(spark):
    read = spark.sparkContext.accumulator(0)

    def code(i):
        read.add(1)
        return i % 2

    found = spark.range(40).select(F.col("id").alias("incident_report_number"), F.udf(code, "int").asNondeterministic()("id").alias("ucr_code"), F.lit(5).alias("x_coordinate"),
                                   F.lit(5).alias("y_coordinate"), F.lit(T0).alias("occ_date_time"))
    assert {tuple(r)[1:] for r in crime_series(found).collect()} == {(0, 0, 20), (1, 1, 20)}
    assert read.value == 40
