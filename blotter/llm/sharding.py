"""Shards that each hold the corpus's own mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's
fractional rank is how far down its source's order it stands, from 0 to 1.
Sorted by it, all sources run out evenly, so that every stretch of the sorted
corpus, and hence every shard cut from it, holds each source in proportion.

No task ranks a whole source. Counts over ranges of the hash say where each
range begins in its source's order. From them and the keys alone follows the
part of the sorted corpus that every row belongs to. Whole rows then move once,
to the task that puts their part in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.columns import unused
from blotter.operators.enrich import broadcast_if_small
from blotter.sources.inputs import ensure_checkpoint_dir, read_input

SHARDS = 8
# Rows, about, that are ranked together.
ROWS_PER_PART = 2048


def interleave(docs: DataFrame, shards: int = SHARDS, source: str = "source", ids: Sequence[str] = ("doc_id",), seed: int = 0) -> tuple[DataFrame, str, str]:
    """``docs`` with each row's shard and its place there; also names these two columns.

    Shards differ by one row at most, and places run from 0 without gaps. Rows
    of a part lie together and in order, so writing them with
    ``partitionBy(shard)`` moves nothing again. Rows without a source form a
    source of their own. ``ids`` tell rows apart for the shuffling: rows that
    share them stand side by side within their source. Texts are not looked at;
    an empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.count()
    parts = max(1, rows // ROWS_PER_PART)
    bits = min(40, math.ceil(math.log2(parts)))
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ids])
    # An arithmetic shift keeps the order of the hashes.
    span = F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    fraction = lambda rank: (rank + 0.5) / F.col("_size")

    keys = docs.select(group.alias("_group"), h.alias("_h")).withColumn("_span", span)
    along = Window.partitionBy("_group").orderBy("_span")
    spans = (keys.groupBy("_group", "_span").agg(F.count("*").alias("_n"))
             .select("_group", "_span", (F.sum("_n").over(along) - F.col("_n")).alias("_before"), F.sum("_n").over(Window.partitionBy("_group")).alias("_size"))
             .checkpoint())
    # Rows with equal hashes share a rank here, and so a part.
    rank = F.col("_before") + F.rank().over(Window.partitionBy("_group", "_span").orderBy("_h")) - 1
    steps = (keys.join(broadcast_if_small(spans), ["_group", "_span"]).withColumn("_rank", rank)
             .withColumn("_part", F.floor(fraction(F.col("_rank")) * parts))
             .groupBy("_group", "_size", "_span", "_part").agg(F.min("_h").alias("_from"), F.min("_rank").alias("_rank"), F.count("*").alias("_n"))
             .checkpoint())
    starts = steps.groupBy("_part").agg(F.sum("_n").alias("_n")).select(
        F.col("_part"), (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    step = F.struct("_from", "_part", F.min("_rank").over(Window.partitionBy("_group", "_part")).alias("_rank"), "_start")
    lookup = (steps.join(broadcast_if_small(starts), "_part").select("_group", "_size", "_span", step.alias("_step"))
              .groupBy("_group", "_size", "_span").agg(F.array_sort(F.collect_list("_step")).alias("_steps")))

    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    found = (docs.select(own, group.alias("_group"), h.alias("_h"), F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]).alias("_tie"))
             .withColumn("_span", span).join(broadcast_if_small(lookup), ["_group", "_span"])
             .withColumn("_step", F.element_at(F.filter("_steps", lambda s: s["_from"] <= F.col("_h")), -1))
             .select("_row", "_group", "_h", "_tie", "_size", "_step.*").repartition("_part"))
    in_source = F.col("_rank") + F.row_number().over(Window.partitionBy("_part", "_group").orderBy("_h", "_tie")) - 1
    order = Window.partitionBy("_part").orderBy("_fraction", F.xxhash64("_group"), "_group")
    place = F.col("_start") + F.row_number().over(order) - 1
    shard, slot = unused(docs, "shard"), unused(docs, "slot")
    cut = F.expr(f"(_place * {shards}L) div {max(rows, 1)}L")
    first = F.expr(f"(_shard * {rows}L + {shards - 1}L) div {shards}L")
    placed = found.withColumn("_fraction", fraction(in_source)).withColumn("_place", place).withColumn("_shard", cut)
    return placed.select("_row.*", F.col("_shard").cast("int").alias(shard), (F.col("_place") - first).alias(slot)), shard, slot


def interleaved_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, place, size and checksum."""
    placed, shard, slot = interleave(read_input(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                         F.col(shard).alias("shard"), F.col(slot).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
