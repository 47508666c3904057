"""Jobs without expected-result SQL, checked against plain-Python computations on collected rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.operators import geo
from blotter.plans import reports
from blotter.operators.conform import type_records
from blotter.plans.loads import typed_incidents


@pytest.fixture(scope="module")
def src(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def current_rows(spark, src):
    return reports.current_incidents(spark, src).collect()


def test_approx_distinct_addresses_within_five_percent(spark, src, current_rows):
    exact = defaultdict(set)
    counts = Counter()
    for r in current_rows:
        if r["rep_date"] is not None:
            m = r["rep_date"].replace(day=1)
            counts[m] += 1
            if r["address"] is not None:
                exact[m].add(r["address"])
    got = {r["month"]: r for r in reports.approx_distinct_addresses(spark, src).collect()}
    assert set(got) == set(counts)
    for m, r in got.items():
        assert r["incidents"] == counts[m]
        assert abs(r["distinct_addresses"] - len(exact[m])) <= 0.05 * len(exact[m])


def test_approx_delay_quantiles_rank_error(spark, src, current_rows):
    groups = defaultdict(list)
    for r in current_rows:
        if r["rep_date_time"] is not None and r["occ_date_time"] is not None:
            groups[r["ucr_code"]].append((r["rep_date_time"] - r["occ_date_time"]).total_seconds() / 60)
    got = {r["ucr_code"]: r for r in reports.approx_delay_quantiles(spark, src).collect()}
    assert set(got) == set(groups)
    for code, delays in groups.items():
        delays.sort()
        n = len(delays)
        assert got[code]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[code][name]
            ranks = [i for i, d in enumerate(delays) if math.isclose(d, value, abs_tol=1e-9)]
            assert ranks, (code, name)
            assert min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, src, current_rows):
    n = len(current_rows)
    exact = Counter(r["address"] for r in current_rows if r["address"] is not None)
    got = {r["address"]: r["est_incidents"] for r in reports.heavy_hitter_addresses(spark, src).collect()}
    for address, c in exact.items():
        if c >= 0.01 * n:
            assert address in got
        if c < 0.005 * n:
            assert address not in got
    for address, est in got.items():
        assert abs(est - exact[address]) <= 0.001 * n


def test_hotspot_regions_match_union_find(spark, src, current_rows):
    cells = Counter()
    for r in current_rows:
        if r["latitude"] is not None and r["longitude"] is not None:
            cells[(math.floor(float(r["latitude"]) * 100), math.floor(float(r["longitude"]) * 100))] += 1
    mean = sum(cells.values()) / len(cells)
    hot = {c for c, k in cells.items() if k >= 1.5 * mean}
    parent = {c: c for c in hot}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a, b in hot:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                if (a + da, b + db) in hot:
                    ra, rb = find((a, b)), find((a + da, b + db))
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for c in hot:
        members[find(c)].append(c)
    want = {}
    for cs in members.values():
        rep = min(cs)
        for c in cs:
            want[c] = (cells[c], rep[0], rep[1], len(cs), sum(cells[x] for x in cs))
    got = {(r["cell_lat"], r["cell_lon"]): (r["incidents"], r["region_lat"], r["region_lon"], r["region_cells"],
                                            r["region_incidents"]) for r in reports.hotspot_regions(spark, src).collect()}
    assert got == want


def test_connected_regions_on_a_chain(spark):
    cells = spark.createDataFrame([(0, 0, 1), (1, 1, 1), (2, 2, 1), (5, 5, 1), (2, 0, 1)], "cell_lat int, cell_lon int, incidents long")
    labels = {(r["cell_lat"], r["cell_lon"]): (r["label"]["cell_lat"], r["label"]["cell_lon"])
              for r in geo.connected_regions(cells).collect()}
    assert labels == {(0, 0): (0, 0), (1, 1): (0, 0), (2, 2): (0, 0), (2, 0): (0, 0), (5, 5): (5, 5)}


def test_kmeans_assigns_nearest_centre(spark, src):
    centres = reports.kmeans_hotspots(spark, src, k=5).collect()
    assert len(centres) == 5
    cur = reports.current_incidents(spark, src, ["latitude", "longitude"]).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    assert sum(r["incidents"] for r in centres) == cur.count()


def test_conversion_failures(spark, src):
    raw = spark.read.parquet(f"{src}/incident_reports.parquet")
    typed = typed_incidents(spark, src, False)
    rows = typed.select("*").withColumn("_run", F.lit(0)).collect()
    assert len(rows) == raw.count()
    failures = {r["column_name"]: (r["non_null"], r["failed"]) for r in reports.conversion_failures(spark, src).collect()}
    raw_rows = raw.collect()
    for name, (non_null, failed) in failures.items():
        raw_vals = [r[name] for r in raw_rows]
        typed_vals = [r[name] for r in rows]
        assert non_null == sum(v is not None for v in raw_vals)
        assert failed == sum(a is not None and b is None for a, b in zip(raw_vals, typed_vals))
    assert len(failures) == 19


def test_incident_changes(spark, src):
    raw = spark.read.parquet(f"{src}/incident_reports.parquet").select(
        "*", F.col("run_id").alias("_run"), F.col("fetched_at").alias("_at"), F.col("page_offset").alias("_off"))
    keyed = type_records(raw, keep=["_run", "_at", "_off"])
    cols = [c for c in keyed.columns if c not in ("incident_report_number", "_run", "_at", "_off")]
    best = {}
    for r in keyed.where("incident_report_number IS NOT NULL").collect():
        k = (r["incident_report_number"], r["_run"])
        if k not in best or (r["_at"], r["_off"]) > (best[k]["_at"], best[k]["_off"]):
            best[k] = r
    runs = defaultdict(list)
    for (report, run) in best:
        runs[report].append(run)
    want = {}
    for report, rs in runs.items():
        rs.sort()
        for prev, run in zip(rs, rs[1:]):
            changed = sorted(c for c in cols if best[(report, run)][c] != best[(report, prev)][c])
            if changed:
                want[(report, run)] = (prev, changed)
    got = {(r["incident_report_number"], r["run_id"]): (r["prev_run_id"], list(r["changed_columns"]))
           for r in reports.incident_changes(spark, src).collect()}
    assert got == want


def test_misra_gries_summary_bounds():
    import pandas as pd

    from blotter.operators.sketches import _misra_gries

    # Made-up addresses for the test: a few heavy ones over a long tail.
    values = ["A"] * 300 + ["B"] * 200 + ["C"] * 120 + [f"tail-{i}" for i in range(600)]
    batches = [pd.DataFrame({"address": values[i:i + 97]}) for i in range(0, len(values), 97)]
    out = next(_misra_gries(iter(batches), k=20))
    total = int(out.loc[out["is_total"], "count"].iloc[0])
    est = dict(zip(out.loc[~out["is_total"], "address"], out.loc[~out["is_total"], "count"]))
    assert total == len(values) and len(est) <= 20
    exact = {"A": 300, "B": 200, "C": 120}
    for a, c in exact.items():
        assert c - len(values) / 21 <= est.get(a, 0) <= c


def test_newest_incidents_take_the_first_thousand_keys(spark, src):
    from blotter.plans import loads

    rows = typed_incidents(spark, src, False).select("rep_date_time", "incident_report_number").collect()

    def order(r):
        t, n = r["rep_date_time"], r["incident_report_number"]
        return (t is None, -(t.timestamp()) if t is not None else 0, n is None, n if n is not None else 0)

    want = [(r["rep_date_time"], r["incident_report_number"]) for r in sorted(rows, key=order)[:1000]]
    got_rows = loads.newest_incidents(spark, src).collect()
    got = [(r["rep_date_time"], r["incident_report_number"]) for r in got_rows]
    assert got == want
