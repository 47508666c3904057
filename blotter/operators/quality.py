"""Data-quality reports over raw records and the code list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.convert import convert, to_integer, to_timestamp
from blotter.operators.enrich import broadcast_if_small
from blotter.schema import ColumnSpec, RECORD_FIELDS
from blotter.sources.catalog import session_conf
from blotter.sources.inputs import ensure_checkpoint_dir

KEY = "incident_report_number"


def conversion_failures(raw: DataFrame, spec: Sequence[ColumnSpec], session_time_zone: str = "UTC") -> DataFrame:
    """Per converted column: non-NULL raw values and how many of them fail to convert.

    One pass computes two counters per column; the result is unpivoted into
    one row per column.
    """
    converted = [c for c in spec if c.data_type.lower() != "string"]
    aggs = []
    for i, c in enumerate(converted):
        raw_col = F.col(c.name)
        aggs.append(F.count(raw_col).alias(f"n{i}"))
        bad = raw_col.isNotNull() & convert(raw_col, c.data_type, session_time_zone).isNull()
        aggs.append(F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias(f"f{i}"))
    totals = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c.name).alias("column_name"),
            F.lit(c.data_type).alias("target_type"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
            F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failed"),
        )
        for i, c in enumerate(converted)
    ])
    return totals.select(F.inline(rows))


def bad_record_reason(session_time_zone: str = "UTC"):
    number_ok = to_integer(F.col(KEY), wide=True).isNotNull()
    time_ok = to_timestamp(F.col("rep_date_time"), session_time_zone).isNotNull()
    return F.when(~number_ok, F.lit("report_number")).when(~time_ok, F.lit("report_time"))


def split_bad_records(raw: DataFrame, session_time_zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(good raw rows, bad raw rows with a ``reason`` column) by report number and time."""
    flagged = raw.withColumn("reason", bad_record_reason(session_time_zone))
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def raw_column_profile(raw: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Per raw field: rows, NULLs, distinct non-NULL values and longest value.

    Fields are unpivoted to ``(column_name, value)`` and counted per distinct
    pair first, which combines map-side however often a value repeats.
    """
    long = raw.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).cast("string").alias("value")) for f in fields
    ])))
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )


def crime_type_variants(raw: DataFrame) -> DataFrame:
    """Offense names stored in several spellings differing only in case or surrounding spaces."""
    per_value = raw.where(F.col("crime_type").isNotNull()).groupBy("crime_type").agg(F.count("*").alias("n"))
    normal = F.upper(F.trim(F.col("crime_type")))
    grouped = per_value.groupBy(normal.alias("normal_form")).agg(
        F.array_sort(F.collect_list("crime_type")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def code_numbers(codes: DataFrame) -> DataFrame:
    """Code-list rows with ``apd_code`` read as an integer."""
    return codes.withColumn("apd_code", F.col("apd_code").try_cast("int"))


def unmatched_offense_codes(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Incident codes missing from the code list, with row and distinct report counts."""
    typed = raw.select(to_integer(F.col("ucr_code")).alias("ucr_code"), to_integer(F.col(KEY), wide=True).alias(KEY))
    per_code = typed.groupBy("ucr_code").agg(F.count("*").alias("rows"), F.count_distinct(KEY).alias("reports"))
    known = broadcast_if_small(code_numbers(codes).select("apd_code").where(F.col("apd_code").isNotNull()).distinct())
    return per_code.join(known, per_code["ucr_code"] == known["apd_code"], "left_anti").select(
        "ucr_code", "rows", F.col("reports").cast("bigint").alias("reports")
    )


def ambiguous_offense_codes(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes with several code-list rows, their classes, base row and incident rows."""
    per_code = code_numbers(codes).groupBy("apd_code").agg(
        F.count("*").cast("int").alias("code_rows"),
        F.array_sort(F.collect_set("crime_type")).alias("classes"),
        F.max(F.coalesce(F.col("ext") == "0", F.lit(False))).alias("has_base_row"),
    ).where(F.col("code_rows") > 1)
    incidents = raw.select(to_integer(F.col("ucr_code")).alias("apd_code")).groupBy("apd_code").agg(
        F.count("*").alias("incident_rows")
    )
    return per_code.join(incidents, "apd_code", "left").select(
        "apd_code", "code_rows", "classes", "has_base_row",
        F.coalesce("incident_rows", F.lit(0)).cast("bigint").alias("incident_rows"),
    )


def join_fanout_summary(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Incident rows by number of matching code rows, and the joined rows they produce."""
    matches = broadcast_if_small(
        code_numbers(codes).where(F.col("apd_code").isNotNull()).groupBy("apd_code").agg(F.count("*").alias("m"))
    )
    typed = raw.select(to_integer(F.col("ucr_code")).alias("ucr_code"))
    joined = typed.join(matches, typed["ucr_code"] == matches["apd_code"], "left")
    per = joined.groupBy(F.coalesce("m", F.lit(0)).cast("int").alias("matches")).agg(
        F.count("*").alias("incident_rows")
    )
    return per.withColumn("output_rows", F.col("incident_rows") * F.greatest(F.col("matches"), F.lit(1)))


def coordinate_consistency(raw: DataFrame) -> DataFrame:
    """Per run: how the nested location copy compares with the top-level coordinates."""
    tl, tlo = F.trim(F.col("latitude")), F.trim(F.col("longitude"))
    nl, nlo = F.trim(F.col("location.latitude")), F.trim(F.col("location.longitude"))
    top_missing = tl.isNull() & tlo.isNull()
    nested_missing = nl.isNull() & nlo.isNull()
    unequal = ~tl.eqNullSafe(nl) | ~tlo.eqNullSafe(nlo)
    category = (
        F.when(top_missing & nested_missing, "both_missing")
        .when(top_missing, "nested_only")
        .when(nested_missing, "top_only")
        .when(unequal, "mismatch")
        .otherwise("match")
    )
    labelled = raw.select("run_id", category.alias("category"))
    names = ["match", "mismatch", "nested_only", "top_only", "both_missing"]
    return labelled.groupBy("run_id").agg(
        F.count("*").alias("rows"),
        *[F.sum(F.when(F.col("category") == n, 1).otherwise(0)).cast("bigint").alias(n) for n in names],
    )


KINDS = {"STRING": "strings", "BIGINT": "numbers", "DECIMAL": "numbers", "DOUBLE": "numbers", "OBJECT": "objects", "VOID": "nulls"}


def page_schema_drift(good_pages: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per run and field name: how many records have the field, and what kind of value it holds.

    Each record is read as a variant, so any field is seen, expected or not.
    Expected fields are listed for every run that has records. Where a record
    repeats a name, its last value counts. The result is one row for each run and
    field, and is computed at once.
    """
    spark = good_pages.sparkSession
    ensure_checkpoint_dir(spark)
    records = good_pages.select("run_id", F.explode(F.from_json("body", "array<string>")).alias("record"))
    fields = F.map_entries(F.parse_json("record").cast("map<string,variant>"))
    kind = F.regexp_extract(F.schema_of_variant("f.value"), "^[A-Z]+", 0)
    named = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair]), kind), F.lit("others"))
    columns = sorted({*KINDS.values(), "others"})
    with session_conf(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        # The row without a name counts the run's records.
        seen = records.select("run_id", F.explode(F.array_append(fields, F.lit(None))).alias("f")).select(
            "run_id", F.col("f.key").alias("field_name"), F.when(F.col("f").isNotNull(), named).alias("kind"))
        counts = seen.groupBy("run_id", "field_name").agg(
            F.count("*").alias("present"), *[F.count_if(F.col("kind") == c).alias(c) for c in columns]).checkpoint()
    runs = counts.where("field_name is null").select("run_id", F.col("present").alias("records"))
    listed = runs.select("run_id", F.explode(F.array(*[F.lit(n) for n in expected])).alias("field_name"), F.lit(True).alias("expected"))
    found = listed.join(counts.where("field_name is not null"), ["run_id", "field_name"], "full").join(runs, "run_id")
    zero = {c: 0 for c in ("present", *columns)}
    return found.fillna({"expected": False, **zero}).select(
        "run_id", "field_name", "expected", "present", (F.col("records") - F.col("present")).alias("missing"), "strings", "numbers", "objects", "nulls", "others")
