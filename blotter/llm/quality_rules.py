"""Quality filter: a decision list of threshold rules learned from labelled documents.

Each document is described by counts taken from its whole text. Sequential
covering then learns rules for junk: a rule grows by the threshold that best
separates the junk left over from good documents, is pruned on rows held back
from growing, and takes the documents it covers out of the next rule's rows.
The result is an ordered conditional expression that Spark evaluates in the
scan, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.columns import WHITE_SPACE, bound, unused, words_of
from blotter.sources.inputs import read_input

# Rules are learned from at most this many labelled documents, the first in
# hash order of their ids.
MAX_LABELLED = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
# A rule must be right for this share of the held-back rows it covers.
MIN_PRECISION = 0.95
# ... and cover at least this many of the rows it was grown on.
MIN_COVERED = 5
THRESHOLDS_PER_FEATURE = 24

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

FEATURES = {
    "symbol_share": "s.n_symbols / greatest(s.word_chars, 1)",
    "upper_share": "s.n_upper / greatest(s.word_chars, 1)",
    "mark_share": "s.n_marks / greatest(s.n_words, 1)",
    "word_length": "s.word_chars / greatest(s.n_words, 1)",
    "repeat_share": "s.n_repeat_words / greatest(s.n_words, 1)",
    "dup_lines": "double(s.n_dup_lines)",
    "words": "double(s.n_words)",
}


@dataclass(frozen=True)
class Condition:
    """A feature at or above a threshold, or below it."""

    feature: str
    threshold: float
    above: bool

    def over(self, features: Column) -> Column:
        value = features[self.feature]
        return value >= self.threshold if self.above else value < self.threshold


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs puts
    equal windows side by side, so the cost stays near-linear in the length.
    """
    hashes = bound(words, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    positions = bound(F.sort_array(hashes), lambda s: F.transform(
        F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))
    # Each repeated window adds the words up to the next one, three at most.
    added = bound(F.sort_array(positions), lambda p: F.transform(
        p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
    return F.aggregate(added, F.lit(0), lambda total, x: total + x)


def with_statistics(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add a struct column ``name`` with counts over each whole text.

    Null and empty texts have no words and no lines. ``n_dup_lines`` counts
    lines that hold a word and equal an earlier line of the same text.
    """
    words = unused(docs, "words")
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    w = F.col(words)
    return docs.withColumn(words, words_of(F.col(text))).withColumn(name, F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.regexp_count(whole, F.lit("[A-Z]")).cast("long").alias("n_upper"),
        F.regexp_count(whole, F.lit("[!?]")).cast("long").alias("n_marks"),
    )).drop(words)


def fails_base(stats: Column) -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def features_of(stats: str) -> Column:
    return F.struct(*[F.expr(e.replace("s.", f"`{stats}`.")).alias(f) for f, e in FEATURES.items()])


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[list[Condition]]:
    """Rules for junk (``quality`` 0), most useful first; none if no label is usable.

    Only labelled documents are read into statistics, at most ``max_labelled``
    of them. Null labels are ignored; a document labelled twice counts twice.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # The filter follows the cache: below it, Spark would compute the counts twice.
    rows = with_statistics(known, "s").select(
        F.when(F.col("quality") == 0, 1).otherwise(0).alias("junk"), (~fails_base(F.col("s"))).alias("usable"),
        (F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0).alias("held"), features_of("s").alias("f")).persist()
    try:
        return _cover(rows.where("usable"))
    finally:
        rows.unpersist()


def _cover(rows: DataFrame) -> list[list[Condition]]:
    steps = F.array(*[F.lit(i / THRESHOLDS_PER_FEATURE) for i in range(1, THRESHOLDS_PER_FEATURE)])
    cuts = rows.agg(*[F.percentile_approx(F.col("f")[f], steps, 10_000).alias(f) for f in FEATURES]).first()
    # Thresholds lie half way between typical values, clear of either side.
    values = {f: sorted(set(cuts[f] or [])) for f in FEATURES}
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < MAX_RULES:
        rule = _prune(left.where("held"), _grow(left.where("not held"), thresholds))
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_all_of(rule, F.col("f")))
    return rules


def _all_of(rule: list[Condition], features: Column) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & condition.over(features)
    return holds


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the best information gain until no good document is covered."""
    rule: list[Condition] = []
    while len(rule) < MAX_CONDITIONS:
        covered = rows.where(_all_of(rule, F.col("f")))
        options = [Condition(f, t, above) for f, ts in thresholds.items() for t in ts for above in (True, False)]
        if not options:
            break
        # One pass counts junk and good rows for every possible condition: rows
        # are first counted by feature and interval between thresholds.
        bins = F.array(*[F.struct(F.lit(f).alias("feature"), sum(
            (F.when(F.col("f")[f] >= t, 1).otherwise(0) for t in ts), F.lit(0)).alias("bin")) for f, ts in thresholds.items()])
        counts = (covered.select("junk", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin")
                  .agg(F.sum("junk").alias("junk"), F.sum(1 - F.col("junk")).alias("good")).collect())
        junk, good = (sum(r[kind] for r in counts) // len(thresholds) for kind in ("junk", "good"))
        if junk < MIN_COVERED or not good:
            break

        def gain(c: Condition) -> float:
            k = thresholds[c.feature].index(c.threshold) + 1
            inside = [r for r in counts if r["feature"] == c.feature and (r["bin"] >= k) == c.above]
            p, n = sum(r["junk"] for r in inside), sum(r["good"] for r in inside)
            return p * (math.log2(p / (p + n)) - math.log2(junk / (junk + good))) if p >= MIN_COVERED else 0.0

        best = max(options, key=gain)
        if gain(best) <= 0:
            break
        rule.append(best)
    return rule


def _prune(held: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The prefix of the rule that does best on held-back rows; empty if none is precise enough."""
    if not rule:
        return []
    covered = [(_all_of(rule[:k], F.col("f")), k) for k in range(1, len(rule) + 1)]
    got = held.agg(*[F.coalesce(F.sum(F.when(c, F.col("junk") if junk else 1 - F.col("junk"))), F.lit(0)).alias(f"{name}{k}")
                     for c, k in covered for name, junk in (("p", True), ("n", False))]).first()

    def precision(k: int) -> float:
        return (got[f"p{k}"] + 1) / (got[f"p{k}"] + got[f"n{k}"] + 2)

    best = max(range(1, len(rule) + 1), key=lambda k: (precision(k), -k))
    right, wrong = got[f"p{best}"], got[f"n{best}"]
    return rule[:best] if right and right >= MIN_PRECISION * (right + wrong) else []


def passes_rules(features: Column, rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects."""
    if not rules:
        return F.lit(True)
    verdict = F.when(_all_of(rules[0], features), False)
    for rule in rules[1:]:
        verdict = verdict.when(_all_of(rule, features), False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, rules: list[list[Condition]]) -> tuple[DataFrame, str, str]:
    """``docs`` with a statistics column and a boolean verdict column; returns both names."""
    stats, kept = unused(docs, "statistics"), unused(docs, "kept")
    judged = with_statistics(docs, stats)
    passed = ~fails_base(F.col(stats)) & passes_rules(features_of(stats), rules)
    return judged.withColumn(kept, passed), stats, kept


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged, stats, kept = judge(docs, learn_rules(docs, labels))
    return judged.where(F.col(kept)).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    judged, stats, kept = judge(docs, learn_rules(docs, read_input(spark, tables_dir, "labels")))
    s = F.col(stats)
    return judged.select("doc_id", *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         fails_base(s).alias("base_failed"), F.col(kept).alias("kept"))
