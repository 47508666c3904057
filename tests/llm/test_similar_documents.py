import itertools
import random

import numpy as np
from blotter.llm import similar_documents
from blotter.llm.set_trie import SetTrie
from blotter.llm.similar_documents import _clusters, one_of_each, similar_groups
from blotter.operators import enrich
from blotter.operators.graph import connected_components
from tests.llm.corpus import LOWER, WORDS, frame, odd_texts


def components(n, links):
    group = list(range(n))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def test_groups_match_brute_force(spark):
    texts = odd_texts()
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, components(len(sets), links)))}
    docs = frame(spark, texts)
    assert {tuple(r) for r in similar_groups(docs).collect()} == expected
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {g for _, _, g in expected}
    assert similar_groups(docs.limit(0)).count() == 0


def test_only_candidate_texts_are_shuffled(spark, monkeypatch):
    filtered = []
    likely = enrich.likely_among
    monkeypatch.setattr(similar_documents, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(enrich, "likely_among", lambda df, ids, key: filtered.append(likely(df, ids, key)) or filtered[-1])
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(300)]
    docs = frame(spark, [*texts, *[f"{t} more" for t in texts[:10]]])
    got = {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()}
    assert got == {**{i: i for i in range(300)}, **{300 + i: i for i in range(10)}}
    assert 20 <= filtered[0].count() < 60


def test_tree_links_connect_what_similarity_connects():
    rng = random.Random(5)
    for _ in range(30):
        sets = []
        for _ in range(4):
            base = set(rng.sample(range(300), 40))
            for _ in range(8):
                base = base - set(rng.sample(sorted(base), 3)) | set(rng.sample(range(300), 3))
                sets.append(frozenset(base))
        sets = list(dict.fromkeys(sets))
        links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
        found = SetTrie([np.array(sorted(s), np.uint64) for s in sets]).spanning_links(80)
        assert components(len(sets), found) == components(len(sets), links)


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_unrelated_sets_that_share_an_element_are_not_one_cluster(spark):
    rng = np.random.default_rng(2)
    sets = [rng.integers(1000, 2**64, rng.integers(30, 900), np.uint64) for _ in range(40)]
    sets += [np.concatenate([s[:-(len(s) // 15)], rng.integers(1000, 2**64, len(s) // 15, np.uint64)]) for s in sets]
    for i in range(39):
        sets[i][-1] = sets[i + 1][-2] = i  # a chain through all sets but the copies
    rows = spark.createDataFrame([(i, len(s), bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)], "id long, n long, codes binary").repartition(3)
    assert {r["id"]: r["component"] for r in _clusters(rows, 80).collect()} == {i: i % 40 for i in range(80)}
