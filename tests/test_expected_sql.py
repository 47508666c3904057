"""Report jobs against their DuckDB SQL of the expected results, as multisets of rows."""

import pytest

from blotter.plans import increments, loads, reports
from blotter.plans.expected_sql import expected_queries
from tests.frames import diff, duck, rows_of_duck, rows_of_spark

MODULES = (reports, increments, loads)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in expected_queries()}

# These depend on which of several rows tied on their landing keys is kept;
# the odd tables hold such ties on purpose, and the choice among them is open.
TIE_DEPENDENT = {
    "clearance_rate_by_offense", "clearance_time_stats", "district_monthly_counts", "family_violence_share",
    "hour_weekday_counts", "location_type_mix", "monthly_offense_class_counts", "offense_counts",
    "offense_rank_by_district", "repeat_location_incidents", "reporting_delay_stats", "rolling_28day_district_counts",
    "sector_district_crosstab", "status_transitions", "top_addresses", "upsert_latest_incidents", "weekly_spikes",
    "year_over_year_change", "zip_code_counts", "geo_grid_counts", "export_by_month", "incident_changes",
    "clearance_backlog", "repeat_offense_codes_per_address", "incident_history",
    "anonymous_release", "clearance_survival", "repair_coordinates",
}


@pytest.fixture(scope="module")
def refs():
    return expected_queries()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sf0001(spark, data_root, refs, name):
    src = f"{data_root}/sf0.001"
    got = rows_of_spark(JOBS[name](spark, src))
    want = rows_of_duck(duck(src), refs[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(set(JOBS) - TIE_DEPENDENT))
def test_matches_expected_on_odd_rows(spark, data_root, refs, name):
    src = f"{data_root}/odd"
    got = rows_of_spark(JOBS[name](spark, src))
    want = rows_of_duck(duck(src), refs[name])
    assert got == want, diff(got, want)
