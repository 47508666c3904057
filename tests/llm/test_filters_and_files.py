import gzip
import os
import random
import zlib

import numpy as np
import pytest
from blotter.llm import decontamination, mixing, quality_rules, token_files, toxicity, warc
from blotter.sources.fs import filesystem
from blotter.sources.inputs import fresh_dir
from pyspark.sql import functions as F
from tests.llm.corpus import frame, odd_texts


def test_benchmark_passages_are_found_whole(spark):
    texts = odd_texts()
    passage = texts[13].split()[:40]
    items = spark.createDataFrame([(1, " ".join(passage[3:20])), (2, "ONE, two!"), (3, None), (4, ""), (1, " ".join(passage[3:20]))], "item_id long, text string")
    found = {int(r["id"]): (r["n_hit"], r["items"]) for r in decontamination.find_leaks(frame(spark, texts), items).collect()}
    assert found[9] == found[10] == (17, ["1"]) and found[13] == (34, ["1"])
    assert found[3] == found[4] == (2, ["2"])
    assert len(found) == len(texts) and sum(n > 0 for n, _ in found.values()) == 5
    docs = frame(spark, texts)
    assert decontamination.without_leaks(docs, items).columns == docs.columns
    assert decontamination.without_leaks(docs, items).count() == len(texts) - 5
    assert decontamination.without_leaks(docs, items.limit(0)).count() == len(texts)


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["=a", "=x"], 10), (["=a", "=y"], 1000), (["=b", "=x"], 1000), (["=c", ""], 500)], "path array<string>, available long")
    got = {tuple(r["path"]): r["given"] for r in mixing.leaf_budgets(leaves, 2, {("c",): 0}, 400, 1).collect()}
    assert got == {("=a", "=x"): 10, ("=a", "=y"): 190, ("=b", "=x"): 200, ("=c", ""): 0}


def test_mixing_repeats_small_groups_and_keeps_columns(spark):
    texts = ["w " * 10] * 40 + [None]
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 4, "de").otherwise("en"))
    mixed, epoch = mixing.mix(docs, {"lang": F.col("lang")}, total_tokens=200, max_epochs=2)
    count = {r["lang"]: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert count["de"] == 8 and 12 <= count["en"] <= 13
    assert mixed.columns == [*docs.columns, epoch]
    assert mixing.mix(docs.limit(0), {"lang": F.col("lang")})[0].count() == 0


def test_rules_learn_junk_and_keep_clean_documents(spark):
    rng = random.Random(2)
    clean = lambda: " ".join(rng.choice(["river", "stone", "apple"]) + str(rng.randrange(9999)) for _ in range(80))
    texts = [clean() if i % 4 else clean().replace(" ", "### ") for i in range(400)] + [None, "", "short"]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200)] + [(900, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 4}
    # Without labels only the fixed limits apply.
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == 400


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    # Made-up insults of two made-up languages.
    texts = [" ".join([f"{rng.choice('abcdefgh')}{rng.randrange(500)}" for _ in range(40)] + ([rng.choice(["zonkhead", "glirpo", "vexuma", "vexulo"])] if i % 5 == 0 else [])) for i in range(600)]
    docs = frame(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, *toxicity.fit(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.97 and 0 <= scores[600] < 0.5
    assert {r["score"] < 1e-6 for r in toxicity.score(docs, *toxicity.fit(docs, labels.limit(0))).collect()} == {True}


def test_new_words_are_encoded_as_running_text():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, add_special_tokens):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    whole = encoder.tokenizer
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdeéßĠ", k=9)) for _ in range(50)) for _ in range(40)]
    texts += ["", " ", "Привет мир 中文 字 कि नमस्ते e\u0301 \u0301a", "it's  two\n lines, 12 x3", *[f"say {s} twice" for s in encoder.special]]
    encoder.tokenizer = Counting(whole)
    ids, many = encoder.encode(texts)
    want = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert many.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
    assert encoder.tokenizer.texts < 200  # of over 2,000 different pieces


def test_token_files_hold_every_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    texts = [*odd_texts(), "  two  spaces \n ", "a 　b", "tab\t end ", "It's 'll.', 3rd…\n\nÉté_2!' <|endoftext|>"]
    folder = fresh_dir(spark, "tokens-test")
    parts = token_files.write_tokens(frame(spark, texts), folder, path, length=64).orderBy("start").collect()
    files, root = filesystem(folder)
    got, start = [], 0
    for part in parts:
        assert part["start"] == start
        start += part["n_tokens"]
        file = token_files.TokenFile(files, f"{root}/{part['path']}")
        assert len(file.sequence(part["n_sequences"] - 1)) == 64
        marked = [file.mask(i).true_count for i in range(part["n_sequences"])]
        assert sum(marked) == part["n_tokens"] == file.count() and set(marked[:-1]) <= {64}
        got += file.tokens(0, part["n_tokens"]).tolist()
    assert got == [i for t in texts for i in [*whole.encode(t or "", add_special_tokens=False).ids, 2]]
    assert token_files.token_documents(frame(spark, texts).limit(0)).count() == 0


def test_places_and_checksums_equal_plain_encoding(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    texts, want, start = odd_texts(), {}, 0
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.token_documents(frame(spark, texts)).collect()} == want
    # Shuffled, copies of a document no longer follow each other, and all of them are there.
    copies = token_files.token_documents(frame(spark, [f"text {i % 8}" for i in range(80)], [i % 8 for i in range(80)]), seed=1).orderBy("start").collect()
    ids = [r["doc_id"] for r in copies]
    assert sorted(ids) == sorted(i % 8 for i in range(80)) and sum(a == b for a, b in zip(ids, ids[1:])) < 30


def test_each_row_is_judged_by_its_own_text(spark):
    # Rows without an id, and rows that share one.
    passage = " ".join(f"leak{i}" for i in range(15))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = frame(spark, [passage, "clean " * 15, passage, "other " * 15, "clean " * 15], [None, None, 4, 4, 5])
    found = sorted((r["id"] or "", r["n_hit"]) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [("", 0), ("", 15), ("4", 0), ("4", 15), ("5", 0)]
    assert sorted((r["doc_id"] or 0, r["text"][:5]) for r in decontamination.without_leaks(docs, items).collect()) == [(0, "clean"), (4, "other"), (5, "clean")]


def test_groups_of_weight_zero_stay_out(spark):
    docs = frame(spark, ["", None, "a b", "c d"]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "de").otherwise("en"))
    blank = docs.where("doc_id < 2")
    for rows in (docs, blank):
        mixed, _ = mixing.mix(rows, {"lang": F.col("lang")}, {("de",): 0})
        assert {r["lang"] for r in mixed.collect()} == {"en"}


def test_archives_round_trip_and_lookup(spark):
    rows = [(1, "http://www.Example.com/A?b=1#c", "<p>x</p>"), (2, "http://example.com/b", "<p>x</p>"), (3, None, None), (4, "http://[broken", ""), (5, "http://other.org", "ü" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive-test")
    directory = warc.write_index(warc.write_archives(pages, folder), folder)
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archives(directory, folder).collect()}
    assert got == {1: (8, "response", None), 2: (8, "revisit", 1), 3: (0, "response", None), 4: (0, "revisit", 3), 5: (10000, "response", None)}
    [(head, payload)] = warc.CaptureIndex(directory, folder).find("HTTP://www.example.com/a?B=1")
    assert payload == b"<p>x</p>" and head["warc-record-id"] == "<urn:page:1>"
    assert warc.CaptureIndex(directory, folder).find("http://example.com/none") == []
    assert gzip.decompress(gzip.compress(warc.record(None, None, b"", None, "2024-01-01T00:00:00Z"))).startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("url, key", [("http://a.b.c:81/X?Y", "c,b,a:81)/x?y"), ("not a url", "not a url"), (None, "")])
def test_url_keys(url, key):
    assert warc.url_key(url) == key
