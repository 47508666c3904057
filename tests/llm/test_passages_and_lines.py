import numpy as np

from blotter.llm import passage_dedup
from blotter.llm.line_dedup import drop_repeated_lines
from blotter.llm.passage_dedup import Plan, deep_nodes, drop_repeated_passages
from tests.llm.corpus import LOWER, WORDS, frame, odd_texts


def test_repeated_passages_match_brute_force(spark):
    texts = odd_texts()
    first, expected = {}, {}
    split = [WORDS.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for s in range(len(words) - 19):
            first.setdefault(tuple(words[s:s + 20]), (i, s))
    for i, words in enumerate(split):
        gone = {j for s in range(len(words) - 19) if first[tuple(words[s:s + 20])] < (i, s) for j in range(s, s + 20)}
        kept = None if texts[i] is None else " ".join(w for j, w in enumerate(words) if j not in gone)
        expected[i] = kept, len(words), len(gone)
    out, n_words, n_removed = drop_repeated_passages(frame(spark, texts))
    assert n_words != "n_words"
    assert {r["doc_id"]: (r["text"], r[n_words], r[n_removed]) for r in out.collect()} == expected
    assert out.columns[:6] == ["doc_id", "text", "lang", "source", "n_words", "DROP"]


def test_repeated_lines_match_brute_force(spark):
    texts = odd_texts()
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i] = None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)
    out, n_lines, n_dropped = drop_repeated_lines(frame(spark, texts))
    assert {r["doc_id"]: (r["text"], r[n_lines], r[n_dropped]) for r in out.collect()} == expected


def test_rows_of_one_document_do_not_repeat_each_other(spark):
    text = odd_texts()[5]
    longer = f"{text} {text} and more"
    out, _, n_removed = drop_repeated_passages(frame(spark, [text, text, longer, text, text], [4, 4, 4, None, 5]))
    assert sorted((r["doc_id"] or 0, r[n_removed]) for r in out.collect()) == [(0, 0), (4, 0), (4, 0), (4, 120), (5, 120)]


def test_empty_tables(spark):
    assert drop_repeated_passages(frame(spark, ["x"]).limit(0))[0].count() == 0
    assert drop_repeated_lines(frame(spark, ["x"]).limit(0))[0].count() == 0


def test_deep_nodes_hold_the_leaves_that_share_a_window():
    passage = np.arange(100, 120)
    words = np.concatenate([[1], passage, [2], passage[:19], [3], passage, np.arange(200, 220)]).astype(np.uint64)
    leaves, node = deep_nodes(words, np.array([0, 1, 22, 42, 43]))
    assert leaves.tolist() == [1, 3] and node[0] == node[1]


def test_splitting_groups_changes_no_result(spark, monkeypatch):
    texts = odd_texts() + [f"{odd_texts()[5]} {i}" for i in range(30)]
    rows = lambda: sorted((r["doc_id"], r["text"] or "") for r in drop_repeated_passages(frame(spark, texts))[0].collect())
    expected = rows()
    monkeypatch.setattr(passage_dedup, "GROUP_SIZE", 40)
    monkeypatch.setattr(passage_dedup, "BLOCK", 100)
    assert rows() == expected


def test_common_prefixes_are_split_over_several_groups():
    counts = np.zeros((4, 8), np.int64)
    counts[:, 1], counts[:, 2] = 5_000_000, 10
    plan = Plan(counts)
    first, parts = plan.place(np.array([[1, 2]] * 4))
    assert parts.tolist() == [3, 1] and first[0] + 3 == plan.total and first[1] == 0
