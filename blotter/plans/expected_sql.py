"""DuckDB SQL stating what report jobs return, used to test them.

Each ``sql/<job>.sql`` file is the body of one query over the landed tables
(registered as views under their own names). Queries may use two common
table expressions defined here: ``typed``, every landed row converted by the
bronze rules, and ``current``, one row per report (its latest landed
version). The conversion rules are restated with DuckDB functions, with
regular-expression guards where DuckDB's casts accept more than the rules do
(exponents, underscores, hexadecimal, rounding of fractions).
"""

from __future__ import annotations

from importlib import resources

from blotter.schema import BRONZE_INCIDENT_COLUMNS

_INT_FORM = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _integer(col: str, kind: str) -> str:
    sign = rf"regexp_extract({col}, '^\s*([+-]?)', 1)"
    digits = rf"regexp_extract({col}, '^\s*[+-]?(\d*)', 1)"
    return (
        f"CASE WHEN regexp_matches({col}, '{_INT_FORM}') "
        f"THEN TRY_CAST({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS {kind}) END"
    )


def _typed(col: str, data_type: str) -> str:
    if data_type == "int":
        return _integer(col, "INTEGER")
    if data_type == "bigint":
        return _integer(col, "BIGINT")
    if data_type == "float":
        return f"TRY_CAST({col} AS FLOAT)"
    if data_type == "date":
        return rf"CASE WHEN regexp_matches({col}, '^\d{{4}}-\d{{2}}-\d{{2}}([T ].*)?$', 's') THEN TRY_CAST(substr({col}, 1, 10) AS DATE) END"
    if data_type == "timestamp":
        return f"TRY_CAST({col} AS TIMESTAMP)"
    if data_type == "boolean":
        return f"CASE lower({col}) WHEN 'y' THEN true WHEN 'n' THEN false END"
    return col


def typed_incidents_sql() -> str:
    cols = ",\n  ".join(f"{_typed(name, t)} AS {name}" for name, t in BRONZE_INCIDENT_COLUMNS)
    return f"SELECT\n  {cols},\n  run_id, page_offset, fetched_at\nFROM incident_reports"


CURRENT_INCIDENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY incident_report_number ORDER BY fetched_at DESC, run_id DESC, page_offset DESC) AS rn
  FROM typed WHERE incident_report_number IS NOT NULL
) WHERE rn = 1
"""


def with_common(body: str) -> str:
    common = f"WITH typed AS (\n{typed_incidents_sql()}\n),\ncurrent AS ({CURRENT_INCIDENTS_SQL})"
    text = body.strip()
    if text[:5].upper() == "WITH ":
        return f"{common},\n{text[5:]}"
    return f"{common}\n{text}"


def expected_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job with expected-result SQL."""
    out = {}
    for entry in resources.files("blotter.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = with_common(entry.read_text())
    return out
