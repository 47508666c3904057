"""Aggregate reports over current incidents.

Every report is a grouped aggregation with map-side combining: hot groups
(a code holding a tenth of all rows, one busy address) shrink to one partial
row per task before the shuffle. Shares against a grand total take the total
as a single number computed from the checkpointed aggregate, so no window or
join ever gathers all groups into one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.convert import UTC_NAMES
from blotter.sources.inputs import ensure_checkpoint_dir

CLEARED_STATUSES = ("C", "O")


def is_cleared(status: Column | None = None) -> Column:
    s = F.col("clearance_status") if status is None else status
    return F.coalesce(s.isin(*CLEARED_STATUSES), F.lit(False))


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of ``df``, brought to the Spark driver as a single number."""
    return df.agg(expr.alias("v")).collect()[0]["v"]


def attach_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Append the grand total of ``value`` to every row of an aggregated result.

    The aggregated rows are checkpointed (to the cluster's checkpoint folder)
    so that the total and the rows come from one computation; the total then
    travels as a literal, with no join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    total = scalar(fixed, F.sum(value))
    return fixed.withColumn(total_name, F.lit(total if total is not None else 0).cast("bigint"))


def utc_wall_clock(ts: Column, session_time_zone: str) -> Column:
    """A timestamp whose session-zone fields (hour, day) read as its UTC wall clock."""
    if session_time_zone in UTC_NAMES:
        return ts
    return F.to_utc_timestamp(ts, session_time_zone)


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def monthly_offense_class_counts(current: DataFrame, code_classes: DataFrame) -> DataFrame:
    """Incidents per report month and offense class; an incident counts once per class.

    ``code_classes`` holds distinct ``(apd_code, code_crime_type)`` pairs.
    """
    joined = current.join(code_classes, current["ucr_code"] == code_classes["apd_code"], "left")
    return joined.groupBy(month_start(F.col("rep_date")).alias("month"), F.col("code_crime_type")).agg(
        F.count("*").alias("incidents")
    )


def offense_counts(current: DataFrame) -> DataFrame:
    counts = current.groupBy("crime_type").agg(F.count("*").alias("incidents"))
    return attach_total(counts, "incidents", "_all").select(
        "crime_type", "incidents", (F.col("incidents") / F.col("_all")).alias("share")
    )


def district_monthly_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("district", month_start(F.col("occ_date")).alias("month")).agg(
        F.count("*").alias("incidents")
    )


def clearance_rate_by_offense(current: DataFrame) -> DataFrame:
    agg = current.groupBy("ucr_code").agg(F.count("*").alias("incidents"), count_if(is_cleared()).alias("cleared"))
    return agg.withColumn("cleared_rate", F.col("cleared") / F.col("incidents"))


def clearance_time_stats(current: DataFrame) -> DataFrame:
    """Days from occurrence to clearance per code; median interpolates between middle values."""
    days = current.where(F.col("clearance_date").isNotNull() & F.col("occ_date").isNotNull()).select(
        "ucr_code", F.datediff("clearance_date", "occ_date").alias("days")
    )
    return days.groupBy("ucr_code").agg(
        F.count("*").alias("n"),
        F.avg("days").alias("mean_days"),
        F.percentile(F.col("days"), 0.5).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def delay_minutes(current: DataFrame) -> Column:
    return (F.unix_micros("rep_date_time") - F.unix_micros("occ_date_time")) / F.lit(60_000_000.0)


def reporting_delay_stats(current: DataFrame) -> DataFrame:
    """Report delay per council district: exact interpolated quantiles at q*(n-1)."""
    d = current.where(F.col("rep_date_time").isNotNull() & F.col("occ_date_time").isNotNull()).select(
        "council_district", delay_minutes(current).alias("delay")
    )
    return d.groupBy("council_district").agg(
        F.count("*").alias("n"),
        F.avg("delay").alias("mean_min"),
        F.percentile(F.col("delay"), 0.5).alias("p50_min"),
        F.percentile(F.col("delay"), 0.9).alias("p90_min"),
        F.avg(F.when(F.col("delay") > 1440, 1.0).otherwise(0.0)).alias("over_day_share"),
    )


def hour_weekday_counts(current: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    t = utc_wall_clock(F.col("occ_date_time"), session_time_zone)
    return (
        current.where(F.col("occ_date_time").isNotNull())
        .groupBy(F.dayofweek(t).alias("weekday"), F.hour(t).alias("hour"))
        .agg(F.count("*").alias("incidents"))
    )


def family_violence_share(current: DataFrame) -> DataFrame:
    fv = F.col("family_violence")
    agg = current.groupBy("council_district").agg(
        F.count("*").alias("incidents"),
        count_if(fv == F.lit(True)).alias("fv_true"),
        count_if(fv == F.lit(False)).alias("fv_false"),
        count_if(fv.isNull()).alias("fv_null"),
    )
    known = F.col("fv_true") + F.col("fv_false")
    return agg.withColumn("true_share", F.when(known > 0, F.col("fv_true") / known))


def top_addresses(current: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest addresses; a per-partition top-k, then numbering of at most n rows."""
    top = (
        current.where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count("*").alias("incidents"))
        .orderBy(F.desc("incidents"), F.asc("address"))
        .limit(n)
    )
    order = Window.orderBy(F.desc("incidents"), F.asc("address"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "address", "incidents")


def zip_code_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("zip_code", F.year("rep_date").alias("year")).agg(
        F.count("*").alias("incidents"), count_if(is_cleared()).alias("cleared")
    )


def location_type_mix(current: DataFrame) -> DataFrame:
    agg = current.groupBy("location_type").agg(F.count("*").alias("incidents"), count_if(is_cleared()).alias("cleared"))
    return attach_total(agg, "incidents", "_all").select(
        "location_type",
        "incidents",
        (F.col("incidents") / F.col("_all")).alias("share"),
        "cleared",
        (F.col("cleared") / F.col("incidents")).alias("cleared_rate"),
    )


def sector_district_crosstab(current: DataFrame, districts: range = range(1, 10)) -> DataFrame:
    d = F.col("district")
    named = [count_if(d == i).alias(f"d{i}") for i in districts]
    other = count_if(d.isNull() | ~d.isin(*districts)).alias("d_other")
    return current.groupBy("sector").agg(*named, other)


def year_over_year_change(current: DataFrame, base_year: int = 2023, year: int = 2024) -> DataFrame:
    y = F.year("rep_date")
    agg = (
        current.where(y.isin(base_year, year))
        .groupBy("ucr_code", F.month("rep_date").alias("month"))
        .agg(count_if(y == base_year).alias(f"n_{base_year}"), count_if(y == year).alias(f"n_{year}"))
    )
    base = F.col(f"n_{base_year}")
    return agg.withColumn("change", F.when(base != 0, (F.col(f"n_{year}") - base) / base))


def geo_grid_counts(current: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Incidents per latitude-longitude cell; a cell is floor(degrees * cells_per_degree)."""
    scale = float(cells_per_degree)
    lat = F.col("latitude").cast("double")
    lon = F.col("longitude").cast("double")
    return (
        current.where(lat.isNotNull() & lon.isNotNull())
        .groupBy(F.floor(lat * scale).cast("int").alias("cell_lat"), F.floor(lon * scale).cast("int").alias("cell_lon"))
        .agg(F.count("*").alias("incidents"), count_if(is_cleared()).alias("cleared"))
    )


PLACE_LEVELS = ("address", "zip_code", "council_district")


def anonymous_release(current: DataFrame, k: int = 5) -> DataFrame:
    """Counts by month, code and place that never stand for fewer than ``k`` incidents.

    Each incident is published at the finest place that at least ``k`` not yet
    published ones share with it, and withheld if even the whole city has too few.
    """
    counts = current.select(F.trunc("rep_date", "month").alias("month"), "ucr_code", *[F.col(c).cast("string").alias(c) for c in PLACE_LEVELS])
    rows = counts.groupBy(*counts.columns).agg(F.count("*").alias("n")).withColumn("place_level", F.lit(None).cast("string"))
    for level in PLACE_LEVELS:
        left = F.when(F.col("place_level").isNull() & F.col(level).isNotNull(), F.col("n"))
        group = Window.partitionBy("month", "ucr_code", level)
        rows = rows.withColumn("place_level", F.when(left.isNotNull() & (F.sum(left).over(group) >= k), level).otherwise(F.col("place_level")))
    place = F.coalesce(*[F.when(F.col("place_level") == level, F.col(level)) for level in PLACE_LEVELS])
    # What is left is one group for the whole city.
    return rows.groupBy("month", "ucr_code", F.coalesce("place_level", F.lit("city")).alias("place_level"), place.alias("place")).agg(
        F.sum("n").alias("incidents")).where(F.col("incidents") >= k)


def clearance_survival(current: DataFrame, last_day: datetime.date | None) -> DataFrame:
    """Per code, the estimated share of reports still open after so many days (Kaplan-Meier).

    Reports open on ``last_day`` count as open for at least the days until then,
    so they are neither left out nor taken for cleared.
    """
    cleared = is_cleared()
    days = F.datediff(F.when(cleared, F.col("clearance_date")).otherwise(F.lit(last_day).cast("date")), "rep_date")
    by_day = current.select("ucr_code", days.alias("days"), cleared.alias("was_cleared")).where("days >= 0").groupBy("ucr_code", "days").agg(
        F.count("*").alias("n"), F.count_if("was_cleared").alias("cleared"))
    at_risk = F.sum("n").over(Window.partitionBy("ucr_code").orderBy(F.desc("days")))
    events = by_day.withColumn("at_risk", at_risk).where("cleared > 0")
    share = F.product(1 - F.col("cleared") / F.col("at_risk")).over(Window.partitionBy("ucr_code").orderBy("days"))
    return events.select("ucr_code", "days", "at_risk", "cleared", share.alias("open_share"))
