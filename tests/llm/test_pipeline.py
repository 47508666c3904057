import random

import corpus_pipeline


def test_all_stages_on_a_small_corpus(spark, tmp_path):
    rng = random.Random(5)
    clean = lambda: " ".join(rng.choice(["river", "stone", "apple"]) + str(rng.randrange(9999)) for _ in range(80))
    # Made-up texts: clean ones, junk, a near copy, a leaked benchmark passage, and blanks.
    texts = [clean() if i % 4 else clean().replace(" ", "### ") for i in range(400)]
    texts[9] = texts[5].rsplit(" ", 1)[0]
    passage = texts[11].split()[20:50]
    texts += [None, "", clean()]
    docs = [(i if i < 402 else None, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, " ".join(passage)), (2, None)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == before.columns, name
    left = {r["doc_id"] for r in kept.collect()}
    assert left - {None} == {i for i in range(400) if i % 4} - {9, 11} and None in left
    tokens = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r["doc_id"] for r in tokens} <= left
    ends = [r["start"] + r["n_tokens"] for r in tokens]
    assert [r["start"] for r in tokens] == [0, *ends[:-1]]
