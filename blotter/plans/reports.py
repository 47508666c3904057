"""Report jobs over current incidents, landing history and data quality.

Each job takes the Spark session and the folder of landed input tables and
returns a DataFrame. Current incidents (one row per report, its latest landed
version) are derived per job with only the columns that job needs, so the
aggregation that picks versions carries no unused fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.convert import utc_day
from blotter.operators import backlog, fetchlog, geo, history, models, quality, reports, series, sketches, windows
from blotter.operators.conform import spec_from_docs
from blotter.operators.current import latest_versions, versions_per_run
from blotter.operators.enrich import broadcast_if_small
from blotter.operators.upsert import CURRENT_TABLE, merge_and_return
from blotter.schema import BRONZE_INCIDENT_COLUMNS, RECORD_FIELDS
from blotter.sources.inputs import read_input, session_time_zone
from blotter.sources.json_pages import page_validity

KEY = "incident_report_number"


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "incident_reports")


def current_incidents(spark: SparkSession, source_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per report: its most recently landed version (selected columns only)."""
    return latest_versions(_raw(spark, source_dir), columns, session_time_zone=session_time_zone(spark),
                           with_versions=columns is None, with_landing=columns is None)


def code_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (integer code, broad class) pairs of the code list, broadcast after a size check."""
    codes = read_input(spark, source_dir, "offense_codes")
    pairs = codes.select(
        F.col("apd_code").try_cast("int").alias("apd_code"), F.col("crime_type").alias("code_crime_type")
    ).where(F.col("apd_code").isNotNull()).distinct()
    return broadcast_if_small(pairs)


def upsert_latest_incidents(spark: SparkSession, source_dir: str, database: str | None = None,
                            table: str = CURRENT_TABLE) -> DataFrame:
    """Merge every landed record into the current-incident table; returns the reports merged."""
    updates = latest_versions(_raw(spark, source_dir), session_time_zone=session_time_zone(spark))
    return merge_and_return(updates, table, database)


def monthly_offense_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["rep_date", "ucr_code"])
    return reports.monthly_offense_class_counts(cur, code_classes(spark, source_dir))


def offense_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.offense_counts(current_incidents(spark, source_dir, ["crime_type"]))


def district_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.district_monthly_counts(current_incidents(spark, source_dir, ["district", "occ_date"]))


def clearance_rate_by_offense(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.clearance_rate_by_offense(current_incidents(spark, source_dir, ["ucr_code", "clearance_status"]))


def clearance_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["ucr_code", "clearance_date", "occ_date"])
    return reports.clearance_time_stats(cur)


def reporting_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["council_district", "rep_date_time", "occ_date_time"])
    return reports.reporting_delay_stats(cur)


def hour_weekday_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["occ_date_time"])
    return reports.hour_weekday_counts(cur, session_time_zone(spark))


def family_violence_share(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["council_district", "family_violence"])
    return reports.family_violence_share(cur)


def top_addresses(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return reports.top_addresses(current_incidents(spark, source_dir, ["address"]), n)


def zip_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["zip_code", "rep_date", "clearance_status"])
    return reports.zip_code_counts(cur)


def location_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["location_type", "clearance_status"])
    return reports.location_type_mix(cur)


def sector_district_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sector_district_crosstab(current_incidents(spark, source_dir, ["sector", "district"]))


def year_over_year_change(spark: SparkSession, source_dir: str, base_year: int = 2023, year: int = 2024) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["ucr_code", "rep_date"])
    return reports.year_over_year_change(cur, base_year, year)


def geo_grid_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["latitude", "longitude", "clearance_status"])
    return reports.geo_grid_counts(cur)


def rolling_28day_district_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return windows.rolling_28day_district_counts(current_incidents(spark, source_dir, ["district", "rep_date"]))


def offense_rank_by_district(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    return windows.offense_rank_by_district(current_incidents(spark, source_dir, ["district", "crime_type"]), top)


def weekly_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return windows.weekly_spikes(current_incidents(spark, source_dir, ["ucr_code", "rep_date"]))


def repeat_location_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["address", "occ_date_time"])
    return windows.repeat_location_incidents(cur)


def repeat_offense_codes_per_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offense codes seen at least twice within 30 days at one address."""
    return windows.repeat_offense_codes(current_incidents(spark, source_dir, ["address", "ucr_code", "occ_date_time"]))


def crime_series(spark: SparkSession, source_dir: str, max_feet: int = 1000, max_days: int = 14) -> DataFrame:
    """Incidents of one code that may belong together, by nearness in space and time."""
    cur = current_incidents(spark, source_dir, ["ucr_code", "occ_date_time", "x_coordinate", "y_coordinate"])
    return series.crime_series(cur, max_feet, max_days)


def anonymous_release(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Incident counts for the public that single nobody out."""
    cur = current_incidents(spark, source_dir, ["rep_date", "ucr_code", *reports.PLACE_LEVELS])
    return reports.anonymous_release(cur, k)


def clearance_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long reports of each code stay open, counting those still open at the latest fetch."""
    cur = current_incidents(spark, source_dir, ["ucr_code", "rep_date", "clearance_date", "clearance_status"])
    return reports.clearance_survival(cur, _raw(spark, source_dir).agg(utc_day(F.max("fetched_at"))).first()[0])


def repair_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current incident with the best position known for it."""
    columns = [KEY, "run_id", "fetched_at", "page_offset", "address", "latitude", "longitude", "location"]
    return geo.repair_coordinates(_raw(spark, source_dir).select(*columns))


def hotspot_regions(spark: SparkSession, source_dir: str, factor: float = 1.5) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["latitude", "longitude", "clearance_status"])
    return geo.hotspot_regions(cur, factor)


def kmeans_hotspots(spark: SparkSession, source_dir: str, k: int = 12) -> DataFrame:
    return geo.kmeans_hotspots(current_incidents(spark, source_dir, ["latitude", "longitude"]), k)


def approx_distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_addresses(current_incidents(spark, source_dir, ["rep_date", "address"]))


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["ucr_code", "rep_date_time", "occ_date_time"])
    return sketches.approx_delay_quantiles(cur)


def heavy_hitter_addresses(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_addresses(current_incidents(spark, source_dir, ["address"]), share)


def clearance_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["ucr_code", "district", "council_district", "location_type", "sector", "family_violence",
            "clearance_status", "occ_date_time", "rep_date_time"]
    return models.clearance_classifier(current_incidents(spark, source_dir, cols))


def incident_volume_forecast(spark: SparkSession, source_dir: str, horizon: int = 8) -> DataFrame:
    cur = current_incidents(spark, source_dir, ["rep_date", "ucr_code"])
    return models.incident_volume_forecast(cur, code_classes(spark, source_dir), horizon)


# Landing history


def page_boundary_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.page_boundary_repeats(_raw(spark, source_dir).select(KEY, "run_id", "page_offset"))


def repeated_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.repeated_landings(_raw(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir).select(KEY, "fetched_at", "rep_date_time")
    return history.late_arrivals(raw, session_time_zone(spark))


def report_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.report_lineage(_raw(spark, source_dir).select(KEY, "run_id", "clearance_status"))


def _non_key_columns() -> list[str]:
    return [name for name, _ in BRONZE_INCIDENT_COLUMNS if name != KEY]


def incident_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = versions_per_run(_raw(spark, source_dir), session_time_zone=session_time_zone(spark))
    return history.incident_changes(versions, _non_key_columns())


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = versions_per_run(_raw(spark, source_dir), ["clearance_status"], session_time_zone=session_time_zone(spark))
    return history.status_transitions(versions)


def clearance_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open reports at each run, by district and age."""
    columns = [KEY, "run_id", "fetched_at", "page_offset", "clearance_status", "district", "rep_date"]
    return backlog.clearance_backlog(_raw(spark, source_dir).select(*columns))


# Fetch log


def _fetch_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "fetch_log")


def fetch_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetchlog.fetch_run_summary(_fetch_log(spark, source_dir), _raw(spark, source_dir).select("run_id"))


def fetch_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetchlog.fetch_failures(_fetch_log(spark, source_dir))


def restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetchlog.restart_after_stop(_fetch_log(spark, source_dir))


def landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = _raw(spark, source_dir).select("run_id", "page_offset")
    return fetchlog.landing_reconciliation(_fetch_log(spark, source_dir), landed)


# Data quality


def conversion_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    spec = spec_from_docs(read_input(spark, source_dir, "column_docs"), "bronze_incidents")
    return quality.conversion_failures(_raw(spark, source_dir), spec, session_time_zone(spark))


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_column_profile(_raw(spark, source_dir))


def crime_type_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.crime_type_variants(_raw(spark, source_dir).select("crime_type"))


def unmatched_offense_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir).select(KEY, "ucr_code")
    return quality.unmatched_offense_codes(raw, read_input(spark, source_dir, "offense_codes"))


def ambiguous_offense_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir).select("ucr_code")
    return quality.ambiguous_offense_codes(raw, read_input(spark, source_dir, "offense_codes"))


def join_fanout_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir).select("ucr_code")
    return quality.join_fanout_summary(raw, read_input(spark, source_dir, "offense_codes"))


def coordinate_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir).select("run_id", "latitude", "longitude", "location")
    return quality.coordinate_consistency(raw)


def page_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of fetched records against the expected ones, run by run."""
    pages = read_input(spark, source_dir, "raw_pages")
    good = pages.join(page_validity(pages).where("well_formed"), "page_id", "left_semi")
    return quality.page_schema_drift(good, [*RECORD_FIELDS, "location"])
