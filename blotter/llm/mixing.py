"""Mixing documents to target weights set along a tree of groups.

The tree's levels are columns, for example domain, language and source. A token
budget flows from the root down: siblings share their parent's budget by
weight, and what a group cannot supply goes to its siblings first; only when a
whole family falls short does the rest reach the family's own siblings. Each
leaf then takes whole passes over its documents and, in a seeded order of its
own, the start of one more pass.

Only per-group totals and one short run of documents per leaf are shuffled;
the documents themselves are filtered and repeated where they are read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.columns import unused
from blotter.operators.enrich import broadcast_if_small
from blotter.sources.inputs import ensure_checkpoint_dir, read_input

# A document is used at most this often: repeating text more than about four
# times adds little to training.
MAX_EPOCHS = 4
# The seeded order of a leaf is cut into this many ranges. Running totals are
# taken over ranges, and over single documents only in the range that holds the cut.
ORDER_RANGES = 4096

CORPUS_WEIGHTS = {("notes",): 1.0, ("articles",): 3.0, ("books",): 2.0, **{(d, "en"): 2.0 for d in ("notes", "articles", "books")}}


def count_tokens(text: Column) -> Column:
    """Words of a text as its size in the budget; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _step(value: Column) -> Column:
    """A level's value in a path; null is a group of its own."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _share(children: DataFrame) -> DataFrame:
    """Split each parent's ``given`` among children by ``weight``, none above its ``capacity``.

    Children are filled in order of capacity per weight. One is full if giving
    all later ones the same amount per weight still fits into the budget.
    """
    order = Window.partitionBy("parent").orderBy("fills_at", "path").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    family = Window.partitionBy("parent")
    filled = (children.withColumn("fills_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(0.0))
              .withColumn("later", F.sum("weight").over(family) - F.sum("weight").over(order))
              .withColumn("full", F.sum("capacity").over(order) + F.col("fills_at") * F.col("later") <= F.col("given") * (1 + 1e-12)))
    spare = F.col("given") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return filled.select("path", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.col("weight") * spare / F.nullif(open_weight, F.lit(0.0))).alias("given"))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple, float], total: float | None, max_epochs: int) -> DataFrame:
    """``leaves`` (path, available) with the tokens ``given`` to each leaf."""
    table = F.create_map(*[F.lit(x) for path, w in weights.items() for x in (
        "\x1f".join("" if v is None else f"={v}" for v in path), float(w))]) if weights else None

    def weight(d: int) -> Column:
        key = F.array_join(F.slice("path", 1, d), "\x1f")
        return F.coalesce(F.try_element_at(table, key), F.lit(1.0)) if weights else F.lit(1.0)

    allowed = F.lit(True)
    for d in range(1, depth + 1):
        allowed = allowed & (weight(d) > 0)
    sized = leaves.withColumn("capacity", F.when(allowed, F.col("available") * float(max_epochs)).otherwise(0.0))
    root = sized.agg(F.least(F.lit(float(total)) if total is not None else F.sum("available").cast("double"), F.sum("capacity")).alias("given"))
    given = root.select(F.array().cast("array<string>").alias("path"), "given")
    for d in range(1, depth + 1):
        nodes = sized.groupBy(F.slice("path", 1, d).alias("path")).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.select("path", "capacity", weight(d).alias("weight"), F.slice("path", 1, d - 1).alias("parent"))
        given = _share(nodes.join(given.withColumnRenamed("path", "parent"), "parent"))
    return sized.select(*leaves.columns, allowed.alias("allowed")).join(given, "path")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float] | None = None, total_tokens: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 0) -> tuple[DataFrame, str]:
    """Documents repeated or left out so that groups meet their weights; also names the pass-number column.

    ``levels`` maps level names to columns, outermost first. ``weights`` maps
    paths such as ``("news", "de")`` to a weight among siblings, 1 if absent; 0
    leaves a group out. ``total_tokens`` is what all groups share, by default
    as many tokens as there are. A leaf takes documents until its budget is
    reached, so it may exceed it by part of one document. Null level values form
    groups of their own; rows with equal ``doc_id`` in a group are taken
    together; documents without words cost nothing and follow their leaf.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = F.array(*[_step(c) for c in levels.values()])
    place = lambda epoch: F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))
    in_range = lambda h: F.shiftrightunsigned(h, 52)
    light = docs.select("doc_id", path.alias("path"), count_tokens(F.col("text")).alias("tokens")).checkpoint()
    leaves = light.groupBy("path").agg(F.sum("tokens").alias("available"))
    budget = leaf_budgets(leaves, len(levels), weights or {}, total_tokens, max_epochs)
    epochs = F.when(F.col("available") > 0, F.floor(F.round(F.col("given") / F.col("available"), 9))).otherwise(F.col("allowed").cast("int")).cast("int")
    plan = budget.select("path", epochs.alias("epochs"), F.greatest(F.col("given") - epochs * F.col("available"), F.lit(0.0)).alias("rest")).checkpoint()

    # Where in its order the last, partial pass of each leaf ends.
    placed = (light.join(broadcast_if_small(plan.where("rest >= 0.5")), "path")
              .select("path", "rest", "tokens", "doc_id", place(F.col("epochs")).alias("h")).withColumn("range", in_range(F.col("h"))))
    ranges = placed.groupBy("path", "rest", "range").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("path").orderBy("range")) - F.col("tokens")
    last_range = (ranges.withColumn("before", before).where("before < rest").groupBy("path").agg(F.max_by(F.struct("range", "before"), "range").alias("last"))
                  .select("path", "last.range", "last.before"))
    near = placed.join(broadcast_if_small(last_range), ["path", "range"]).groupBy("path", "rest", "before", "h", "doc_id").agg(F.sum("tokens").alias("tokens"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("path").orderBy("h", "doc_id")) - F.col("tokens")
    cuts = (near.withColumn("start", running).where("start < rest").groupBy("path").agg(F.max(F.struct("h", "doc_id")).alias("cut")))
    full = plan.join(cuts, "path", "left").select(F.col("path").alias("_path"), F.col("epochs").alias("_epochs"), F.col("cut").alias("_cut")).checkpoint()

    epoch, own = unused(docs, "epoch"), [F.col(f"d.`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), path.alias("_at"), F.col("doc_id").alias("_id"))
    found = keyed.join(broadcast_if_small(full), F.col("_at") == F.col("_path"))
    h = F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("_id"))
    # The high bits of the hash, unsigned, order the ranges; the hash itself orders within one.
    cut = F.col("_cut")
    inside = (in_range(h) < in_range(cut["h"])) | ((in_range(h) == in_range(cut["h"])) & (
        (h < cut["h"]) | ((h == cut["h"]) & (F.col("_id") <= cut["doc_id"]))))
    times = F.col("_epochs") + F.when(inside, 1).otherwise(0)
    return found.where(times > 0).select(*own, F.explode(F.sequence(F.lit(1), times)).alias(epoch)), epoch


def corpus_levels() -> dict[str, Column]:
    """The tree used for the whole corpus: kind of text by length, language, source."""
    domain = F.when(F.length("text") < 1_000, "notes").when(F.length("text") < 10_000, "articles").otherwise("books")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed to the corpus weights, with the number of the pass each row belongs to."""
    return mix(read_input(spark, tables_dir, "documents"), corpus_levels(), CORPUS_WEIGHTS)[0]
