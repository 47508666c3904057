"""How the filters of a corpus interact: what each removes in every order, and its fair share.

Every document gets a bit mask of the filters it fails. Documents are then
counted by mask, so whatever is asked about a set of filters follows from a
few counts for each part of the corpus.

The value of a set of filters is the number of documents that it removes. Its
potential is the mean, over the filters in it, of the potential without that
filter, plus the value shared out evenly. A filter's Shapley value is the
potential of all filters minus the potential of all others.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.columns import bound, words_of
from blotter.sources.inputs import read_input

STEPS = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
           good_lost long, toxic_lost long, shapley long"""


def corpus_filters() -> dict[str, Column]:
    """The filters of the corpus, by the condition under which a text fails: short, repetitive, shouting, and holding signs."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    few = lambda words: F.struct((F.size(words) < 50).alias("A"), (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("B"))
    by_words = bound(words_of(text), few)
    return {"A": by_words["A"], "B": by_words["B"], "C": 100 * capitals.cast("long") > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def count_failures(docs: DataFrame, filters: Mapping[str, Column], labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by part and by the filters they fail: ``part``, ``mask``, ``n``, ``good``, ``toxic``.

    Bit ``i`` of the mask stands for filter ``i``; the bit after the last one
    for a text that a document with a smaller id holds as well. Documents
    without an id count as the last ones; rows that share an id do not repeat
    each other. Null texts are empty, and a null part is the empty one.
    Documents without a label are neither good nor toxic.
    """
    last = (1 << 63) - 1
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    seen = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), mask.alias("mask"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = seen.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    kinds = ["digest", "part", "mask", "good", "toxic"]
    # Copies are counted before they meet: at most one row for each part and label is left of a text.
    same_id = rows.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    copies = same_id.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    texts = copies.groupBy("digest").agg(F.min("first.id").alias("first_id"), F.collect_list(F.struct(*kinds[1:], "n", "first")).alias("copies"))
    one = texts.select("first_id", F.explode("copies").alias("c")).select("c.*", F.when(F.col("c.first.id") == F.col("first_id"), F.col("c.first.n")).otherwise(0).alias("kept"))
    split = F.explode(F.array(F.struct(F.lit(0).alias("again"), F.col("kept").alias("n")), F.struct(F.lit(1 << len(filters)).alias("again"), (F.col("n") - F.col("kept")).alias("n"))))
    return (one.select("part", "mask", "good", "toxic", split.alias("s")).groupBy("part", (F.col("mask") + F.col("s.again")).alias("mask"))
            .agg(F.sum("s.n").alias("n"), F.sum(F.col("s.n") * F.col("good")).alias("good"), F.sum(F.col("s.n") * F.col("toxic")).alias("toxic")))


def potentials(removed: list[int], filters: int) -> list[int]:
    """The potential of every set of filters, times the number of orders, which makes it whole."""
    orders, found = factorial(filters), [0]
    for members in range(1, 1 << filters):
        inside = [1 << i for i in range(filters) if members >> i & 1]
        found.append((orders * removed[members] + sum(found[members - one] for one in inside)) // len(inside))
    return found


def audit_part(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """Every step of every order of the filters, from one part's counts by mask."""
    filters, everything = len(names), (1 << len(names)) - 1
    masks = counts[["mask", "n", "good", "toxic"]].itertuples(index=False, name=None)
    by_mask = {int(mask): tuple(map(int, rest)) for mask, *rest in masks}
    # What each set of filters removes: documents, good ones, toxic ones.
    lost = [[sum(c[k] for mask, c in by_mask.items() if mask & members) for members in range(everything + 1)] for k in range(3)]
    removed, good, toxic = lost
    total, potential = sum(c[0] for c in by_mask.values()), potentials(removed, filters)
    rows = []
    for order in permutations(range(filters)):
        before = 0
        for step, i in enumerate(order, 1):
            one, after = 1 << i, before | 1 << i
            here = removed[after] - removed[before]
            rows.append((counts["part"].iloc[0], "".join(names[j] for j in order), step, total - removed[after], here, removed[one] - here,
                         by_mask.get(one, (0,))[0], good[after] - good[before], toxic[after] - toxic[before], potential[everything] - potential[everything - one]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(",")])


def audit_filters(docs: DataFrame, filters: Mapping[str, Column], labels: DataFrame, repeats: str = "E", part: str = "source") -> DataFrame:
    """What each filter removes at each step of every order, for each part of the corpus.

    ``filters`` maps one-letter names to failure conditions; ``repeats`` names
    one more, which repeated texts fail. ``shapley`` is a filter's removals
    summed over all orders. Rows grow with the factorial of the number of
    filters. An empty table has no parts and gives no rows.
    """
    names = "".join(filters) + repeats
    return count_failures(docs, filters, labels, part).groupBy("part").applyInPandas(lambda counts: audit_part(counts, names), STEPS)


def filter_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the corpus filters over all documents, source by source."""
    docs, labels = read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels")
    return audit_filters(docs, corpus_filters(), labels)
