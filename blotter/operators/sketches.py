"""Approximate reports with bounded memory per task.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both built into Spark and merged across tasks. Heavy hitters use mergeable
Misra-Gries summaries: each task keeps at most ``k`` counters, and summing the
summaries per address gives every count to within N / (k + 1). The summaries
(at most ``k`` rows per task) are checkpointed, so the row total and the
estimates come from one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.reports import delay_minutes, scalar
from blotter.sources.inputs import ensure_checkpoint_dir


def approx_distinct_addresses(current: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per report month: exact incidents and an estimate of distinct addresses."""
    return (
        current.where(F.col("rep_date").isNotNull())
        .groupBy(F.trunc("rep_date", "month").alias("month"))
        .agg(
            F.count("*").alias("incidents"),
            F.approx_count_distinct("address", rsd=relative_sd).cast("double").alias("distinct_addresses"),
        )
    )


def approx_delay_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per offense code: exact n and approximate 50th, 90th and 99th percentile report delays.

    Each returned value is a delay of the group whose rank is within n / accuracy
    of the requested one.
    """
    d = current.where(F.col("rep_date_time").isNotNull() & F.col("occ_date_time").isNotNull()).select(
        "ucr_code", delay_minutes(current).alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("ucr_code").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("ucr_code", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One task's Misra-Gries summary of ``address`` plus its row count.

    Each Arrow batch is counted exactly and added to the counters; whenever
    more than ``k`` counters remain, the (k+1)-th largest count is subtracted
    from all and non-positive counters are dropped. All steps are vectorised.
    """
    counters = pd.Series(dtype="int64")
    rows = 0
    for batch in batches:
        rows += len(batch)
        counters = counters.add(batch["address"].dropna().value_counts(), fill_value=0).astype("int64")
        if len(counters) > k:
            cut = int(counters.nlargest(k + 1).iloc[-1])
            counters = counters[counters > cut] - cut
    summary = pd.DataFrame({"address": counters.index.astype(object), "count": counters.to_numpy(dtype="int64"),
                            "is_total": False})
    total = pd.DataFrame({"address": [None], "count": [rows], "is_total": [True]})
    yield pd.concat([summary, total], ignore_index=True).astype({"count": "int64", "is_total": bool})


def heavy_hitter_addresses(current: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Addresses holding at least ``share`` of all incidents, in one bounded-memory pass.

    With ``k`` counters per task the estimates undercount by at most N/(k+1);
    an address is reported when its estimate reaches 0.75 * share * N, so every
    address at ``share`` or more is reported and none below half of it is.
    """
    ensure_checkpoint_dir(current.sparkSession)
    summaries = current.select("address").mapInPandas(
        lambda it: _misra_gries(it, k), "address string, count long, is_total boolean"
    ).checkpoint(eager=True)
    n_all = scalar(summaries.where(F.col("is_total")), F.sum("count")) or 0
    estimates = summaries.where(~F.col("is_total")).groupBy("address").agg(F.sum("count").alias("est_incidents"))
    return estimates.where(F.col("est_incidents") >= F.lit(0.75 * share * n_all)).select(
        "address", F.col("est_incidents").cast("bigint").alias("est_incidents")
    )
