"""Load jobs: raw inputs to bronze tables, enrichment and table layout.

Each job takes the Spark session and the folder holding the landed input
tables (``<source_dir>/<table>.parquet``) and returns a DataFrame. Jobs that
replace tables stage their writes and swap them in only when every write of
the job has succeeded, so a failed run leaves the previous tables in place.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.conform import spec_from_docs, type_records
from blotter.operators.enrich import lookup_left_join, newest_first, preview, top_newest
from blotter.operators.layout import DEFAULT_ROWS_PER_FILE, compact_table, write_clustered
from blotter.operators.skipping import read_matching, record_file_ranges
from blotter.schema import OFFENSE_CODE_COLUMNS
from blotter.sources.catalog import StagedWrite, scan_table
from blotter.sources.code_csv import file_checks, read_code_file, read_csv_file
from blotter.sources.inputs import fresh_dir, read_input, session_time_zone
from blotter.sources.json_pages import land_raw_pages as land_pages
from blotter.sources.json_pages import quarantine_bad_pages as split_bad_pages
from blotter.sources.json_pages import scan_json_pages as scan_pages

INCIDENT_TABLE = "bronze_incidents"
CODE_TABLE = "bronze_offense_codes"
INCIDENT_CLUSTER_KEYS = ("rep_date", "ucr_code", "crime_type")
CODE_CLUSTER_KEYS = ("apd_code",)
CODE_FILE = "offense_codes.csv"
PAGE_RECORD_TABLE = "page_records"


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "column_docs")


def typed_incidents(spark: SparkSession, source_dir: str, with_comments: bool = True) -> DataFrame:
    """Landed incident records converted to the typed bronze columns, every row kept."""
    spec = spec_from_docs(_docs(spark, source_dir) if with_comments else None, INCIDENT_TABLE)
    return type_records(read_input(spark, source_dir, "incident_reports"), spec, session_time_zone(spark))


def offense_codes(spark: SparkSession, source_dir: str, with_comments: bool = True) -> DataFrame:
    """Rows of the code-list CSV file, read strictly."""
    spec = spec_from_docs(_docs(spark, source_dir), CODE_TABLE, OFFENSE_CODE_COLUMNS) if with_comments else None
    return read_code_file(read_input(spark, source_dir, "code_file_lines"), CODE_FILE, spec)


def _stage_incidents(staged: StagedWrite, typed: DataFrame, rows_per_file: int, num_files: int | None) -> None:
    write_clustered(typed, INCIDENT_TABLE, INCIDENT_CLUSTER_KEYS, staged, rows_per_file, num_files)


def _record_incident_ranges(spark: SparkSession, database: str | None) -> None:
    record_file_ranges(spark, INCIDENT_TABLE, INCIDENT_CLUSTER_KEYS, database)


def _stage_codes(staged: StagedWrite, codes: DataFrame) -> None:
    write_clustered(codes, CODE_TABLE, CODE_CLUSTER_KEYS, staged, num_files=1)


def bronze_incidents(spark: SparkSession, source_dir: str, database: str | None = None,
                     rows_per_file: int = DEFAULT_ROWS_PER_FILE, num_files: int | None = None) -> DataFrame:
    """Replace the bronze incident table with typed, commented, clustered records."""
    typed = typed_incidents(spark, source_dir)
    with StagedWrite(spark, database) as staged:
        _stage_incidents(staged, typed, rows_per_file, num_files)
    _record_incident_ranges(spark, database)
    return scan_table(spark, INCIDENT_TABLE, database)


def bronze_offense_codes(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Replace the bronze offense-code table from the strictly read code-list CSV."""
    codes = offense_codes(spark, source_dir)
    with StagedWrite(spark, database) as staged:
        _stage_codes(staged, codes)
    return scan_table(spark, CODE_TABLE, database)


def validate_code_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which code-list files would load strictly, and their data row counts."""
    return file_checks(read_input(spark, source_dir, "code_file_lines"))


def enrich(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents with their offense classification, newest first."""
    return newest_first(lookup_left_join(incidents, codes))


def enrich_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incident with each matching code row (or none), newest first."""
    return enrich(typed_incidents(spark, source_dir, with_comments=False), offense_codes(spark, source_dir, False))


def preview_enriched(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` enriched rows, for a quick look; no ordering, no full sort."""
    joined = lookup_left_join(typed_incidents(spark, source_dir, False), offense_codes(spark, source_dir, False))
    return preview(joined, n)


def newest_incidents(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` most recently reported bronze incidents, newest first."""
    return top_newest(typed_incidents(spark, source_dir, False), n)


def refresh_all(spark: SparkSession, source_dir: str | None = None, database: str | None = None,
                rows_per_file: int = DEFAULT_ROWS_PER_FILE, incidents_path: str | None = None,
                code_lines_path: str | None = None, column_docs_path: str | None = None) -> DataFrame:
    """Rebuild both bronze tables, then return enriched incidents newest first.

    Inputs are the landed incident records, the code-list lines and the column
    descriptions: ``<source_dir>/<table>.parquet`` unless a path is given for
    one of them. Both loads are staged; the tables are swapped in together only
    after both writes succeed, and enrichment reads the tables this run wrote.
    """
    def load(path: str | None, name: str) -> DataFrame:
        if path is not None:
            return spark.read.parquet(path)
        if source_dir is None:
            raise ValueError(f"no location for {name}")
        return read_input(spark, source_dir, name)

    docs = load(column_docs_path, "column_docs")
    typed = type_records(load(incidents_path, "incident_reports"), spec_from_docs(docs, INCIDENT_TABLE),
                         session_time_zone(spark))
    codes = read_code_file(load(code_lines_path, "code_file_lines"), CODE_FILE,
                           spec_from_docs(docs, CODE_TABLE, OFFENSE_CODE_COLUMNS))
    return _refresh(spark, typed, codes, database, rows_per_file)


def refresh_from_files(spark: SparkSession, pages_dir: str, codes_path: str, column_docs: DataFrame | None = None,
                       database: str | None = None, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """``refresh_all`` from downloads: a folder of JSON page files and the code list as CSV.

    Both are read strictly; a malformed file leaves both tables as they were.
    """
    typed = type_records(scan_pages(spark, pages_dir), spec_from_docs(column_docs, INCIDENT_TABLE), session_time_zone(spark))
    codes = read_csv_file(spark, codes_path, spec_from_docs(column_docs, CODE_TABLE, OFFENSE_CODE_COLUMNS))
    return _refresh(spark, typed, codes, database, rows_per_file)


def _refresh(spark: SparkSession, typed: DataFrame, codes: DataFrame, database: str | None, rows_per_file: int) -> DataFrame:
    with StagedWrite(spark, database) as staged:
        _stage_codes(staged, codes)
        _stage_incidents(staged, typed, rows_per_file, None)
    _record_incident_ranges(spark, database)
    return enrich(scan_table(spark, INCIDENT_TABLE, database), scan_table(spark, CODE_TABLE, database))


def land_raw_pages(spark: SparkSession, source_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land non-empty fetched pages as named raw files in a fresh folder; returns the manifest."""
    run_dir = fresh_dir(spark, "landing", landing_root)
    return land_pages(read_input(spark, source_dir, "raw_pages"), run_dir)


def scan_json_pages(spark: SparkSession, source_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the fetched pages, then read every record of them strictly."""
    run_dir = fresh_dir(spark, "landing", landing_root)
    land_pages(read_input(spark, source_dir, "raw_pages"), run_dir)
    return scan_pages(spark, run_dir)


def bronze_from_pages(spark: SparkSession, source_dir: str, database: str | None = None,
                      landing_root: str | None = None, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """The bronze load from raw page files: land, strict scan, type, comment, clustered write.

    A malformed page fails the write job, so the previous table stays.
    """
    run_dir = fresh_dir(spark, "landing", landing_root)
    land_pages(read_input(spark, source_dir, "raw_pages"), run_dir)
    records = scan_pages(spark, run_dir)
    spec = spec_from_docs(_docs(spark, source_dir), INCIDENT_TABLE)
    typed = type_records(records, spec, session_time_zone(spark))
    with StagedWrite(spark, database) as staged:
        _stage_incidents(staged, typed, rows_per_file, None)
    _record_incident_ranges(spark, database)
    return scan_table(spark, INCIDENT_TABLE, database)


def quarantine_bad_pages(spark: SparkSession, source_dir: str, landing_root: str | None = None,
                         database: str | None = None) -> DataFrame:
    """List malformed page bodies, keeping them in a quarantine folder; records of good pages go to ``page_records``."""
    quarantine = fresh_dir(spark, "quarantine", landing_root)
    landing = fresh_dir(spark, "landing", landing_root)
    listing, records = split_bad_pages(read_input(spark, source_dir, "raw_pages"), quarantine, landing)
    with StagedWrite(spark, database) as staged:
        staged.stage(PAGE_RECORD_TABLE, records)
    return listing


def compact_bronze(spark: SparkSession, source_dir: str, database: str | None = None,
                   small_files: int = 40, target_file_bytes: int | None = None) -> DataFrame:
    """Write bronze incidents as many small files, then compact the table in place."""
    typed = typed_incidents(spark, source_dir)
    with StagedWrite(spark, database) as staged:
        staged.stage(INCIDENT_TABLE, typed.repartition(small_files))
    kwargs = {"target_file_bytes": target_file_bytes} if target_file_bytes else {}
    compact_table(spark, INCIDENT_TABLE, database, **kwargs)
    _record_incident_ranges(spark, database)
    return scan_table(spark, INCIDENT_TABLE, database)


def zorder_bronze(spark: SparkSession, source_dir: str, database: str | None = None,
                  rows_per_file: int = DEFAULT_ROWS_PER_FILE, num_files: int | None = None) -> DataFrame:
    """Load both bronze tables, then rewrite them clustered for data skipping.

    Incident files are Z-ordered on report day, offense code and offense name
    jointly; code files are range-ordered on the code.
    """
    typed = typed_incidents(spark, source_dir)
    codes = offense_codes(spark, source_dir)
    with StagedWrite(spark, database) as staged:
        staged.stage(INCIDENT_TABLE, typed)
        staged.stage(CODE_TABLE, codes)
    current_incidents = scan_table(spark, INCIDENT_TABLE, database)
    current_codes = scan_table(spark, CODE_TABLE, database)
    with StagedWrite(spark, database) as staged:
        _stage_incidents(staged, current_incidents, rows_per_file, num_files)
        _stage_codes(staged, current_codes)
    _record_incident_ranges(spark, database)
    return scan_table(spark, INCIDENT_TABLE, database)


def lookup_in_table(spark: SparkSession, day: str = "2024-03-10", code: int = 600,
                    database: str | None = None) -> DataFrame:
    """All bronze incidents of one report day and offense code.

    Only files whose recorded key ranges can hold both values are read; the
    equalities also reach the Parquet scan, which skips row groups by their
    statistics.
    """
    keys = {"rep_date": datetime.date.fromisoformat(day), "ucr_code": int(code)}
    return read_matching(spark, INCIDENT_TABLE, keys, database)


def lookup_day_and_code(spark: SparkSession, source_dir: str, day: str = "2024-03-10", code: int = 600,
                        database: str | None = None) -> DataFrame:
    """Load the clustered bronze table from the landed records, then look up one day and code."""
    bronze_incidents(spark, source_dir, database)
    return lookup_in_table(spark, day, code, database)
