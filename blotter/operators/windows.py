"""Window reports: rolling counts, ranks, spikes and repeat incidents.

Each window runs over data first reduced by a grouped aggregation (per
district and day, per code and week), so a window partition holds one row per
day or week, not one row per incident. The repeat-incident window partitions
by address and hour, so a busy address is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_SECONDS = 7 * 24 * 3600


def rolling_28day_district_counts(current: DataFrame, days: int = 28) -> DataFrame:
    """Per district and report day: that day's incidents and those of the trailing window."""
    daily = (
        current.where(F.col("rep_date").isNotNull())
        .groupBy("district", "rep_date")
        .agg(F.count("*").alias("day_count"))
    )
    w = Window.partitionBy("district").orderBy(F.unix_date("rep_date")).rangeBetween(-(days - 1), 0)
    return daily.select("district", "rep_date", "day_count", F.sum("day_count").over(w).alias("rolling_28d"))


def offense_rank_by_district(current: DataFrame, top: int = 5) -> DataFrame:
    """Per district, offense names by count with dense ranks up to ``top``."""
    counts = current.groupBy("district", "crime_type").agg(F.count("*").alias("incidents"))
    w = Window.partitionBy("district").orderBy(F.desc("incidents"))
    ranked = counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("district", "crime_type", "incidents", "rank")


def weekly_spikes(current: DataFrame, history_weeks: int = 8, sd_factor: float = 3.0, min_count: int = 5) -> DataFrame:
    """Weeks in which a code's count exceeds its trailing mean by ``sd_factor`` deviations.

    Weekly counts run from each code's first to last week, missing weeks 0.
    """
    weekly = (
        current.where(F.col("rep_date").isNotNull() & F.col("ucr_code").isNotNull())
        .groupBy("ucr_code", F.date_trunc("week", F.col("rep_date")).cast("date").alias("week"))
        .agg(F.count("*").alias("count"))
    )
    spans = weekly.groupBy("ucr_code").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    calendar = spans.select(
        "ucr_code", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    filled = calendar.join(weekly, ["ucr_code", "week"], "left").select(
        "ucr_code", "week", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    w = Window.partitionBy("ucr_code").orderBy("week").rowsBetween(-history_weeks, -1)
    stats = filled.select(
        "ucr_code",
        "week",
        "count",
        F.count("count").over(w).alias("_n"),
        F.avg("count").over(w).alias("baseline"),
        F.stddev_pop("count").over(w).alias("sd"),
    )
    spike = (F.col("_n") == history_weeks) & (F.col("count") > F.col("baseline") + sd_factor * F.col("sd")) & (
        F.col("count") >= min_count
    )
    return stats.where(spike).select("ucr_code", "week", "count", "baseline", "sd")


def repeat_location_incidents(current: DataFrame, window_seconds: int = WEEK_SECONDS,
                              bucket_seconds: int = 3600) -> DataFrame:
    """Per address: incidents, and repeats (another incident there at most a week before).

    Incidents are ordered by (time, report number); an incident is a repeat
    when its predecessor at the address is at most ``window_seconds`` older.
    Incidents are cut into time buckets (an hour by default): the predecessor
    is found by a window within (address, bucket), or, for a bucket's first
    incident, it is the latest incident of the address's previous occupied
    bucket, taken from a window over per-bucket maxima. No window partition
    holds more than one bucket of raw rows or one row per bucket, so a busy
    address is spread over many tasks.
    """
    micros = bucket_seconds * 1_000_000
    inc = current.where(F.col("address").isNotNull() & F.col("occ_date_time").isNotNull()).select(
        "address",
        F.col("incident_report_number").alias("report"),
        F.unix_micros("occ_date_time").alias("t"),
    )
    inc = inc.withColumn("bucket", F.floor(F.col("t") / F.lit(micros)))
    within = Window.partitionBy("address", "bucket").orderBy("t", "report")
    inc = inc.withColumn("prev_t", F.lag("t").over(within))
    buckets = inc.groupBy("address", "bucket").agg(F.max("t").alias("last_t"))
    earlier = Window.partitionBy("address").orderBy("bucket")
    prior = buckets.select("address", "bucket", F.lag("last_t").over(earlier).alias("prior_t"))
    linked = inc.join(prior, ["address", "bucket"]).select(
        "address", "t", F.coalesce("prev_t", "prior_t").alias("before")
    )
    repeat = F.col("before").isNotNull() & (F.col("t") - F.col("before") <= window_seconds * 1_000_000)
    per_address = linked.groupBy("address").agg(
        F.count("*").alias("incidents"), F.sum(F.when(repeat, 1).otherwise(0)).cast("bigint").alias("repeats")
    )
    return per_address.where(F.col("repeats") > 0)


def repeat_offense_codes(current: DataFrame, span_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Addresses and codes with at least two incidents within one span of time.

    ``peak_30d`` is the largest number of them in any such span, both ends
    included. Time is cut into stretches as long as the span. Each incident also
    appears in the next stretch, where later ones look back at it, so every
    stretch of a busy address is counted on its own.
    """
    span = span_seconds * 1_000_000
    t = F.unix_micros("occ_date_time")
    times = current.select("address", "ucr_code", t.alias("t")).dropna().groupBy("address", "ucr_code", "t").agg(F.count("*").alias("n"))
    stretch = ((F.col("t") - F.pmod("t", F.lit(span))) / span).cast("long")
    twice = F.explode(F.array(*[F.struct((stretch + later).alias("stretch"), F.lit(later == 0).alias("own")) for later in (0, 1)]))
    back = Window.partitionBy("address", "ucr_code", "stretch").orderBy("t").rangeBetween(-span, Window.currentRow)
    counted = times.select("*", twice.alias("s")).select("address", "ucr_code", "t", "n", "s.*").withColumn("held", F.sum("n").over(back)).where("own")
    return counted.groupBy("address", "ucr_code").agg(
        F.sum("n").alias("incidents"), F.max("held").alias("peak_30d"), F.timestamp_micros(F.max("t")).alias("last_occ_date_time")).where("peak_30d > 1")
