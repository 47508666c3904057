import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from blotter.llm import token_alignment
from tests.llm.corpus import frame, odd_texts


@pytest.mark.parametrize("seed", range(5))
def test_links_equal_a_plain_merge(seed):
    rng = np.random.default_rng(seed)
    ends = lambda last: np.array(sorted({*rng.integers(1, last, rng.integers(0, last)).tolist(), last}))
    documents = [(ends(n), ends(n)) for n in (40, 1, 7, 300, 2)]
    base, a, b, a_start, b_start, links, common = 0, [], [], [], [], [], []
    for x, y in documents:
        at = sum(map(len, a)), sum(map(len, b))
        before = lambda z: np.concatenate([[0], z[:-1]])
        links += [(at[0] + i, at[1] + j) for i in range(len(x)) for j in range(len(y)) if before(x)[i] < y[j] and before(y)[j] < x[i]]
        common += [(at[0] + i, at[1] + j) for i in range(len(x)) for j in range(len(y)) if x[i] == y[j]]
        a, b = [*a, x + base], [*b, y + base]
        a_start, b_start = [*a_start, *[at[1]] * len(x)], [*b_start, *[at[0]] * len(y)]
        base += int(x[-1])
    got = token_alignment.overlaps(np.concatenate(a), np.concatenate(b), np.array(a_start), np.array(b_start))
    assert sorted(zip(got[0].tolist(), got[1].tolist())) == links
    assert list(zip(got[2].tolist(), got[3].tolist())) == common


def plain_alignment(texts):
    """Token by token, with the same vocabularies."""
    whole, parts, *pieces = token_alignment.token_bytes(os.environ["TOKENIZER_DIR"])
    found, counts = {}, Counter()
    for i, text in enumerate(texts):
        want = f" {text}".encode() if text else b""
        x, y = whole.encode(want.decode(), add_special_tokens=False).ids, parts.encode(text or "")
        found[i] = None
        if not text or any(b"".join(v[k] for k in ids) != want for v, ids in zip(pieces, (x, y))):
            continue
        ends = [np.cumsum([len(v[k]) for k in ids]).tolist() for v, ids in zip(pieces, (x, y))]
        links, groups, p, q, start = [], [], 0, 0, (0, 0)
        while p < len(x):
            links.append((x[p], y[q]))
            step = ends[0][p] - ends[1][q]
            p, q = p + (step <= 0), q + (step >= 0)
            if step == 0:
                groups.append("|".join(",".join(map(str, ids)) for ids in (x[start[0]:p], y[start[1]:q])))
                start = p, q
        counts.update(links)
        found[i] = x, y, groups, links
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {i: (0, 0, 0, 0, 0, 0, "") if f is None else (
        len(f[0]), len(f[1]), len(f[2]), len(f[3]), sum(counts[k] == most[k[1]] for k in f[3]), sum(counts[k] for k in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest())
        for i, f in found.items()}


@pytest.mark.parametrize("block", [500, 8_000_000])
def test_alignment_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block)
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", block // 2)
    # Blanks of all kinds, signs of other scripts, names of special tokens, and a mark that one tokenizer reads as a space.
    texts = [*odd_texts(), " ", "  two  spaces\n\n", "日本語のテキスト 🙂🙂", "<|endoftext|> </s> <0x0A>", "a▁b", "end ", " start", "tab\t x \n y", "\x00 \x07", "é ﬁ ½", "x" * 3000]
    rows = token_alignment.align_tokens(frame(spark, texts)).collect()
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in rows}
    assert len(rows) == len(texts) and got == plain_alignment(texts)


def test_alignment_keeps_rows_without_tokens_or_ids(spark):
    docs = frame(spark, ["one two", "one two", None, ""], [None, 4, None, 4])
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in token_alignment.align_tokens(docs).collect()) == [(0, 0), (0, 2), (4, 0), (4, 2)]
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0
    assert token_alignment.align_tokens(docs.where("text is null")).count() == 1
