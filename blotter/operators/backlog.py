"""Open reports at each fetch run, by district and age.

A report stays open from run to run, so joining every report with every run would
repeat the whole table for each run. Only the changes are counted: where a report
opens, and where it is cleared or changes. Summed up over the runs they give the
open reports of each district and report day, a table whose size depends on the
calendar alone. Ages are taken from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.convert import to_date, to_integer, utc_day
from blotter.operators.history import KEY, typed_key
from blotter.operators.reports import is_cleared

# The highest age in days of each bucket but the last.
AGE_BUCKETS = ((30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365"))
OLDEST = "366+"


def open_changes(raw: DataFrame) -> DataFrame:
    """By run, district and report day: how many more reports are open than after the run before."""
    landed = ("fetched_at", "run_id", "page_offset")
    per_run = typed_key(raw).groupBy(KEY, "run_id").agg(F.max(F.struct(*landed, "clearance_status", "district", "rep_date")).alias("v"))
    in_order = Window.partitionBy(KEY).orderBy("run_id")
    # A row of an earlier run that was fetched later still counts as the latest.
    states = per_run.select("run_id", F.max("v").over(in_order).alias("v"), F.lead("run_id").over(in_order).alias("next_run"))
    change = lambda run, by: F.struct(run.alias("run_id"), F.lit(by).alias("change"))
    both = F.explode(F.array(change(F.col("run_id"), 1), change(F.col("next_run"), -1)))
    changes = states.where(~is_cleared(F.col("v.clearance_status"))).select(to_integer(F.col("v.district")).alias("district"), to_date(F.col("v.rep_date")).alias("rep_date"), both.alias("c"))
    return (changes.where("c.run_id is not null").groupBy("c.run_id", "district", "rep_date")
            .agg(F.sum("c.change").alias("change")).where("change <> 0"))


def clearance_backlog(raw: DataFrame) -> DataFrame:
    """Open reports per run, district and age bucket, where there are any.

    A report without a day has no age; one without a district counts in a group
    of its own. Every run of ``raw`` counts, also one without usable reports.
    """
    runs = raw.groupBy("run_id").agg(utc_day(F.min("fetched_at")).alias("run_date")).select("run_id", "run_date", F.row_number().over(Window.orderBy("run_id")).alias("number"))
    last = runs.agg(F.max("number").alias("last"))
    changes = open_changes(raw).join(F.broadcast(runs.select("run_id", "number")), "run_id")
    by_day = Window.partitionBy("district", "rep_date").orderBy("number")
    held = changes.select("district", "rep_date", "number", F.sum("change").over(by_day).alias("n"), F.lead("number").over(by_day).alias("until")).where("n > 0")
    until = F.coalesce(F.col("until") - 1, F.lit(last.first()["last"]))
    at_runs = held.select("district", "rep_date", "n", F.explode(F.sequence("number", until)).alias("number")).join(F.broadcast(runs), "number")
    age = F.datediff("run_date", "rep_date")
    bucket = F.when(age.isNull(), None)
    for days, name in AGE_BUCKETS:
        bucket = bucket.when(age <= days, name)
    return at_runs.groupBy("run_id", "run_date", "district", bucket.otherwise(OLDEST).alias("age_bucket")).agg(F.sum("n").alias("open_reports"))
