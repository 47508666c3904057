"""Declared schemas of the raw and typed incident data.

One column spec drives the raw read schema, the typed projection and the
column comments, so the column list is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Bronze incident columns in table order with their target types.
BRONZE_INCIDENT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("incident_report_number", "bigint"),
    ("rep_date", "date"),
    ("rep_date_time", "timestamp"),
    ("rep_time", "int"),
    ("crime_type", "string"),
    ("ucr_category", "string"),
    ("ucr_code", "int"),
    ("category_description", "string"),
    ("family_violence", "boolean"),
    ("address", "string"),
    ("location_type", "string"),
    ("council_district", "int"),
    ("district", "int"),
    ("sector", "string"),
    ("pra", "int"),
    ("zip_code", "int"),
    ("census_tract", "float"),
    ("clearance_date", "date"),
    ("clearance_status", "string"),
    ("occ_date", "date"),
    ("occ_date_time", "timestamp"),
    ("occ_time", "int"),
    ("x_coordinate", "int"),
    ("y_coordinate", "int"),
    ("latitude", "float"),
    ("longitude", "float"),
)

# Bronze offense-code columns in table order; also the required CSV header.
OFFENSE_CODE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("crime_type", "string"),
    ("nibrs_ucr", "string"),
    ("description", "string"),
    ("apd_code", "int"),
    ("ext", "string"),
    ("offense", "string"),
)

RECORD_FIELDS: tuple[str, ...] = tuple(sorted(name for name, _ in BRONZE_INCIDENT_COLUMNS))

LOCATION_TYPE = T.StructType(
    [
        T.StructField("human_address", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

# A raw record as the paged API sends it: every field text, plus the nested
# location copy. Fields bind by name.
RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RECORD_FIELDS] + [T.StructField("location", LOCATION_TYPE)]
)

# Landing columns that travel with each record in the landed incident table.
LANDING_COLUMNS: tuple[str, ...] = ("run_id", "page_offset", "fetched_at")

ENRICHED_CODE_COLUMNS: tuple[str, ...] = ("code_crime_type", "nibrs_ucr", "description", "apd_code", "ext", "offense")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    comment: str | None = None


def default_spec(columns: tuple[tuple[str, str], ...] = BRONZE_INCIDENT_COLUMNS) -> list[ColumnSpec]:
    return [ColumnSpec(name, data_type) for name, data_type in columns]

# A landed incident row: the raw record plus the fetch run, page and time it
# landed with.
LANDED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("incident_report_number", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in RECORD_FIELDS if name != "incident_report_number"]
    + [T.StructField("location", LOCATION_TYPE)]
)
