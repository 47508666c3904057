from collections import Counter, defaultdict
from itertools import permutations

import pytest
from blotter.llm import filter_audit, sharding
from pyspark.sql import functions as F
from tests.llm.corpus import WORDS, frame, odd_texts


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 16)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_every_shard_holds_the_mixture(spark, small_parts, shards):
    docs = frame(spark, [f"text {i}" for i in range(1000)]).withColumn("source", F.when(F.col("doc_id") % 10 < 6, "large").when(F.col("doc_id") % 10 < 9, F.lit(None)).otherwise("small"))
    placed, shard, slot = sharding.interleave(docs, shards)
    assert placed.columns == [*docs.columns, shard, slot]
    rows = placed.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1000)) and all(r["text"] == f"text {r['doc_id']}" for r in rows)
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        slots[r[shard]].append(r[slot])
        mixture[r[shard], r["source"]] += 1
    sizes = [len(x) for x in slots.values()]
    assert len(slots) == shards and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    for source, total in {"large": 600, None: 300, "small": 100}.items():
        assert all(abs(mixture[s, source] - total / shards) <= 1.5 for s in range(shards))
    # Also within a shard: its first half holds half of the largest source.
    half = sum(r["source"] == "large" for r in rows if r[shard] == 0 and r[slot] < sizes[0] // 2)
    assert abs(half - 300 / shards) <= 1.5


def test_order_is_seeded_and_repeated_rows_stay(spark, small_parts):
    docs = frame(spark, ["same"] * 300 + [None] * 3, [7] * 200 + [None] * 100 + [1, 2, 3]).withColumn("shard", F.lit("own"))
    order = lambda seed: [r["doc_id"] for r in sharding.interleave(docs, 4, seed=seed)[0].orderBy("shard_", "slot").collect()]
    assert order(1) == order(1) != order(2) and len(order(1)) == 303
    assert sharding.interleave(docs.limit(0))[0].count() == 0
    assert sharding.interleave(docs.limit(2))[0].count() == 2


def failures(text: str, again: bool) -> set[str]:
    words = WORDS.findall(text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
             "D": any(c in "#$%&*|" for c in text), "E": again}
    return {name for name, fails in tests.items() if fails}


def test_audit_equals_removal_in_every_order(spark):
    texts = [*odd_texts(), *odd_texts()[:7], "same same " * 40, "A|B " * 60, "word# " * 10, None]
    docs = frame(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.col("source")))
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 24)] + [(None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    seen, fails = set(), {}
    for i, text in enumerate(texts):
        fails[i] = failures(text or "", (text or "") in seen)
        seen.add(text or "")
    want = {}
    for part, ids in {"": [i for i in fails if i % 3 == 0], "s1": [i for i in fails if i % 3 == 1], "s2": [i for i in fails if i % 3 == 2]}.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                shapley[name] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(name in fails[i] for i in ids) - len(gone), sum(fails[i] == {name} for i in ids),
                                                    sum(i < 24 and i % 2 == 1 for i in gone), sum(i < 24 and i % 5 == 0 for i in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    got = filter_audit.audit_filters(docs, filter_audit.corpus_filters(), labels).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in got} == want and len(got) == len(want)
    assert filter_audit.audit_filters(docs.limit(0), filter_audit.corpus_filters(), labels).count() == 0


def test_copies_count_by_id(spark):
    docs = frame(spark, ["copy"] * 6 + ["other"], [5, 5, 9, None, None, 9, None])
    counts = filter_audit.count_failures(docs, {"A": F.lit(False)}, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    by_mask = {r["mask"]: r["n"] for r in counts.groupBy("mask").agg(F.sum("n").alias("n")).collect()}
    # Both rows with the smallest id stay, and so does the text that no other row holds.
    assert by_mask == {0: 3, 2: 4}


def test_potential_gives_the_mean_over_all_orders():
    removed = [0, 4, 6, 7]
    potential = filter_audit.potentials(removed, 2)
    assert [potential[3] - potential[2], potential[3] - potential[1]] == [4 + 1, 6 + 3]
