"""Benchmark passages found in training documents by winnowing.

Of every few neighbouring word k-grams only the one with the smallest hash is
kept as a fingerprint. A run of words as long as a benchmark window always holds
a fingerprint that is kept on both sides, so joining fingerprints finds every
shared window. Each fingerprint carries the words around it, which extend a hit
to the full windows without reading the document again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import PLAIN, mixed, window_codes, word_codes
from blotter.operators.enrich import broadcast_if_small
from blotter.sources.inputs import ensure_checkpoint_dir, read_input

WINDOW = 10
GRAM = 5
# Bits of the filter that tells whether a fingerprint may occur in a benchmark.
# With a very large benchmark it lets more through; the join decides.
FILTER_BITS = 1 << 24

HIT = "id string, n_words long, code long, size int, at long, around array<long>"


def _kept(codes: np.ndarray, span: int) -> np.ndarray:
    """Places of the smallest code in each run of ``span``, the rightmost of equal ones."""
    if len(codes) < span:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(codes[::-1], span)[::-1]
    places = np.arange(len(windows)) + span - 1 - windows.argmin(axis=1)
    # They never go back from one run to the next.
    return places[np.concatenate([[True], places[1:] != places[:-1]])]


def _fingerprints(words: np.ndarray, sizes: list[int], edge: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each window size: the size, codes, places, and the word codes around every place of the text.

    Full windows are winnowed. Shorter ones, of benchmark items with few words,
    are compared whole.
    """
    for size in sizes:
        if size == WINDOW:
            codes = window_codes(words, GRAM)
            at = _kept(codes, WINDOW - GRAM + 1)
            if len(at):
                border = np.full(WINDOW - GRAM, edge, np.uint64)
                padded = np.concatenate([border, words, border])
                yield size, codes[at], at, np.lib.stride_tricks.sliding_window_view(padded, WINDOW + len(border))
        elif len(words) >= size:
            codes = window_codes(words, size)
            yield size, mixed(codes + np.uint64(size)), np.arange(len(codes)), np.lib.stride_tricks.sliding_window_view(words, size)


def _scan(rows: Iterator[pa.RecordBatch], sizes: list[int] | None, edge: int, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """A row per fingerprint that ``known`` lets through; texts without one get a row without code.

    Without ``sizes``, each text is a benchmark item and has windows of its own size.
    """
    for batch in rows:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids, counts, codes, lengths, places, around = [], [], [], [], [], []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = word_codes(text, PLAIN)
                found = False
                for size, code, at, near in _fingerprints(words, sizes or [min(WINDOW, len(words)) or WINDOW], edge):
                    if known is not None:
                        slot = code & np.uint64(FILTER_BITS - 1)
                        hit = (known[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                        code, at = code[hit], at[hit]
                    n = len(code)
                    if n:
                        found = True
                        ids += [key] * n
                        counts += [len(words)] * n
                        lengths += [size] * n
                        codes += code.view(np.int64).tolist()
                        places += at.tolist()
                        around += near[at].view(np.int64).tolist()
                if not found:
                    for column, value in ((ids, key), (counts, len(words)), (codes, None), (lengths, None), (places, None), (around, None)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(counts, pa.int64()), pa.array(codes, pa.int64()), pa.array(lengths, pa.int32()),
                                              pa.array(places, pa.int64()), pa.array(around, pa.list_(pa.int64()))], ["id", "n_words", "code", "size", "at", "around"])


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for each benchmark code's low bits; as large for any benchmark."""
    slot = F.col("code").bitwiseAND(FILTER_BITS - 1)
    words = (items.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, int((code & {FILTER_BITS - 1}) & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    known = np.zeros(FILTER_BITS // 64, np.int64)
    known[words["word"].to_numpy()] = words["bits"].to_numpy()
    return known.view(np.uint64)


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart by text and id, as neither need be unique; ids may be missing."""
    return F.concat(F.lpad(F.hex(F.xxhash64(F.coalesce(docs["text"], F.lit("")))), 16, "0"), F.coalesce(F.concat(F.lit("="), docs["doc_id"].cast("string")), F.lit("")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document (``row``, ``id``, its ``doc_id`` as text): n_words, n_hit and the benchmark ``items`` found in it.

    Words are runs of letters, digits and non-ASCII characters in lower case. A
    word is hit if it lies in an occurrence of any ten consecutive words of an
    item, or of all words of a shorter one. Null and empty texts have no words.
    Rows with equal ids and texts are reported once. Null ids stay null.
    """
    fingerprints = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).mapInArrow(lambda rows: _scan(rows, None, 1, None), HIT)
    # Items that share a passage share its fingerprints: equal ones are joined once, with a list of their items.
    items = fingerprints.where("code is not null and id is not null").groupBy("code", "size", "around").agg(F.collect_set("id").alias("items")).persist()
    try:
        known = _filter(items)
        sizes = [r[0] for r in items.select("size").distinct().collect()]
    finally:
        items.unpersist()
    scanned = docs.select(_row_key(docs), docs["text"].cast("binary")).mapInArrow(lambda rows: _scan(rows, sizes, 0, known), HIT)
    # Documents without hits pass through the same join under codes of their own, so that no task gets them all.
    keyed = scanned.withColumn("code", F.coalesce("code", F.xxhash64("id", "n_words")))
    other = items.select("code", F.col("size").alias("item_size"), F.col("around").alias("item_around"), "items")
    both = keyed.join(other, (keyed["code"] == other["code"]) & (keyed["size"] == other["item_size"]), "left").drop(other["code"])
    # A fingerprint's windows begin up to WINDOW - GRAM words before it.
    reach = WINDOW - GRAM
    shared = F.array_compact(F.array(*[
        F.when(F.slice("around", i + 1, WINDOW) == F.slice("item_around", i + 1, WINDOW), F.col("at") - reach + i) for i in range(reach + 1)]))
    starts = F.when(F.col("item_around").isNull(), F.array().cast("array<long>")).when(F.col("size") == WINDOW, shared).when(
        F.col("around") == F.col("item_around"), F.array("at")).otherwise(F.array().cast("array<long>"))
    hits = both.withColumn("starts", starts).select("id", "n_words", F.col("size"), F.explode_outer("starts").alias("start"), "items")
    # Equal windows of many items cover the same words: they are united before words are counted.
    windows = hits.groupBy("id", "n_words", "start").agg(F.max("size").alias("size"), F.array_distinct(F.flatten(F.collect_set(F.when(F.col("start").isNotNull(), F.col("items"))))).alias("items"))
    reached = F.max(F.col("start") + F.col("size")).over(Window.partitionBy("id", "n_words").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("size")
    new = F.greatest(end - F.greatest("start", F.coalesce(reached, F.lit(0))), F.lit(0))
    found = windows.withColumn("new", F.coalesce(new, F.lit(0))).groupBy("id", "n_words").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    own_id = F.when(F.length("id") > 16, F.substring("id", 18, 1 << 20))
    return found.select(F.col("id").alias("row"), own_id.alias("id"), "n_words", "n_hit", "items")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns.

    Each row is judged by its own text, whatever its id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaks = broadcast_if_small(find_leaks(docs, benchmark).where("n_hit > 0").select(F.col("row").alias("_leak")).checkpoint())
    return docs.join(leaks, _row_key(docs) == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it shares."""
    docs = read_input(spark, tables_dir, "documents")
    found = find_leaks(docs, read_input(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
