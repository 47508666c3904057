"""Landing history: how reports land, repeat and change across fetch runs.

Per-report windows (versions of one report across runs) are bounded by the
number of fetch runs, whatever the table size, so they partition safely by
report number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.convert import to_integer, to_timestamp

KEY = "incident_report_number"
LATE_SECONDS = 14 * 24 * 3600


def typed_key(raw: DataFrame) -> DataFrame:
    """Raw rows with the report number converted; rows without a usable number dropped."""
    return raw.withColumn(KEY, to_integer(F.col(KEY), wide=True)).where(F.col(KEY).isNotNull())


def page_boundary_repeats(raw: DataFrame) -> DataFrame:
    """Reports returned on two or more pages of one run."""
    per = typed_key(raw).groupBy("run_id", KEY).agg(
        F.size(F.collect_set("page_offset")).cast("int").alias("pages"), F.count("*").cast("int").alias("rows")
    )
    return per.where(F.col("pages") >= 2)


def repeated_landings(raw: DataFrame) -> DataFrame:
    """Rows landed more than once, equal in every column (NULL equal to NULL).

    Rows are compared by the SHA-256 of all their values, so that only the
    digest and the returned columns are shuffled, however wide the rows are.
    """
    shown = (KEY, "run_id", "page_offset", "fetched_at")
    digest = F.unhex(F.sha2(F.concat(*_spelled_out(raw.schema)), 256))
    counts = raw.groupBy(*shown, digest.alias("_digest")).agg(F.count("*").cast("int").alias("copies"))
    return counts.where(F.col("copies") > 1).select(*shown, "copies")


def _spelled_out(schema: T.StructType, parent: str = "") -> Iterator[Column]:
    """Each value as text after its length, or a dash for NULL: joined, they differ wherever two rows do."""
    for field in schema.fields:
        name = f"{parent}`{field.name}`"
        if isinstance(field.dataType, T.StructType):
            yield F.when(F.col(name).isNull(), "-").otherwise("+")
            yield from _spelled_out(field.dataType, f"{name}.")
        else:
            text = F.col(name).cast("string")
            yield F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def late_arrivals(raw: DataFrame, session_time_zone: str = "UTC", late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Reports first landed more than ``late_seconds`` after their latest report time."""
    per = (
        typed_key(raw)
        .select(KEY, "fetched_at", to_timestamp(F.col("rep_date_time"), session_time_zone).alias("rep_date_time"))
        .groupBy(KEY)
        .agg(F.max("rep_date_time").alias("rep_date_time"), F.min("fetched_at").alias("first_fetched_at"))
    )
    gap = F.unix_micros("first_fetched_at") - F.unix_micros("rep_date_time")
    return per.where(F.col("rep_date_time").isNotNull() & (gap > late_seconds * 1_000_000)).select(
        KEY,
        "rep_date_time",
        "first_fetched_at",
        F.floor(gap / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def report_lineage(raw: DataFrame) -> DataFrame:
    """Per report: first and last run, distinct runs, rows, and whether its status ever changed."""
    status = F.col("clearance_status")
    per = typed_key(raw).groupBy(KEY).agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.size(F.collect_set("run_id")).cast("int").alias("runs"),
        F.count("*").cast("int").alias("rows"),
        F.size(F.collect_set(status)).alias("_values"),
        F.max(status.isNull().cast("int")).alias("_has_null"),
    )
    return per.select(
        KEY, "first_run_id", "last_run_id", "runs", "rows",
        ((F.col("_values") + F.col("_has_null")) >= 2).alias("status_changed"),
    )


def with_previous_version(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each report's version per run next to the version of its previous run; first runs dropped."""
    w = Window.partitionBy(KEY).orderBy("run_id")
    prev = F.lag(F.struct(F.col("run_id").alias("run_id"), *[F.col(c) for c in columns])).over(w)
    return versions.withColumn("_prev", prev).where(F.col("_prev").isNotNull())


def incident_changes(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each report landed again, the typed columns that differ from the previous run's version."""
    paired = with_previous_version(versions, columns)
    changed = F.array_sort(
        F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in columns]))
    )
    return (
        paired.select(KEY, "run_id", F.col("_prev.run_id").alias("prev_run_id"), changed.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of clearance-status moves between consecutive landed versions of reports."""
    paired = with_previous_version(versions, ["clearance_status"])
    pairs = paired.select(
        KEY, F.col("_prev.clearance_status").alias("from_status"), F.col("clearance_status").alias("to_status")
    )
    return pairs.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"), F.count_distinct(KEY).alias("reports")
    )
