"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the
same byte, both cut; the tokens between two such places form a group. The shorter
list of ends drives a galloping search through the longer one: from the start of
the document it doubles its step until it has passed the end it looks for, then
halves its way back. The ranks found give the common ends, and the difference of
two neighbouring ranks is the range of tokens that a token overlaps.

How often two ids overlap in the whole corpus says which token of one vocabulary
stands for one of the other. These counts are too many to send to every task.
Documents are therefore encoded in blocks, which ask once for each pair they hold.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm.token_files import CUT, UNEVEN_SPACES
from blotter.llm.words import ranges
from blotter.sources.inputs import fresh_dir, read_input

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Characters that are encoded at once, and that a block holds, about.
BATCH_CHARS, BLOCK_CHARS = 1_000_000, 3_000_000
# Words that a worker process remembers.
WORDS = 400_000
# Every so many values, a search is done ahead of the others.
STRIDE = 8

# A block's first row also holds the pairs of the block and how often each occurs.
ENCODED = """block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
             held binary, times binary, pairs array<long>, counts array<long>"""
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible characters as themselves and other bytes as characters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(folder: str) -> tuple[Tokenizer, SentencePieceProcessor, list[bytes], list[bytes]]:
    """Both tokenizers, and the bytes that each of their ids stands for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    # The names of special tokens are plain text here.
    whole.encode_special_tokens = True
    parts = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
    at = byte_of_character()
    tokens = [whole.id_to_token(i) for i in range(whole.get_vocab_size())]
    plain = [bytes(at[c] for c in t) if all(c in at for c in t) else t.encode() for t in tokens]
    one_byte = re.compile("<0x([0-9A-F]{2})>")
    pieces = [bytes.fromhex(m[1]) if (m := one_byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in map(parts.id_to_piece, range(parts.vocab_size()))]
    return whole, parts, plain, pieces


class Encoder:
    """Encodes texts with both tokenizers, each word once.

    No token of either goes on after a single space between other characters, so
    texts are cut there. Every word has the space before it; the piece tokenizer
    puts it there by itself.
    """

    def __init__(self, folder: str):
        self.whole, self.parts, *self.bytes = token_bytes(folder)
        self.lengths = [np.array([len(p) for p in pieces]) for pieces in self.bytes]
        # Ids as text with what follows them: within a group, at the end of its first half, and at its end.
        self.inner = np.array([f"{i}," for i in range(max(map(len, self.bytes)))], object)
        self.half, self.end = (np.array([f"{i}{mark}" for i in range(len(self.inner))], object) for mark in "|;")
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32)] * 2
        self.sizes = [np.zeros(0, np.int64)] * 2
        self.exact = np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        spaced = [f" {w}" for w in words]
        found = [e.ids for e in self.whole.encode_batch_fast(spaced, add_special_tokens=False)], self.parts.encode(words, num_threads=1)
        same = [[b"".join(map(pieces.__getitem__, ids)) == w.encode() for ids, w in zip(got, spaced)] for got, pieces in zip(found, self.bytes)]
        self.exact = np.concatenate([self.exact, np.logical_and(*same)])
        self.number.update(zip(words, range(len(self.number), len(self.exact))))
        for k, got in enumerate(found):
            self.ids[k] = np.concatenate([self.ids[k], np.fromiter(chain.from_iterable(got), np.int32)])
            self.sizes[k] = np.concatenate([self.sizes[k], np.fromiter(map(len, got), np.int64, len(got))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts both tokenizers give back byte for byte; for those, ids and numbers of ids, by tokenizer."""
        split = [CUT.split(t) if UNEVEN_SPACES.search(t) or t != t.strip(" ") else t.split(" ") for t in texts]
        words = set().union(*split)
        if len(self.number) > WORDS:
            self._forget()
        if new := list(words.difference(self.number)):
            self._learn(new)
        n_words = np.array([len(s) for s in split])
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, n_words.sum())
        text = np.repeat(np.arange(len(texts)), n_words)
        exact = np.bincount(text[~self.exact[number]], minlength=len(texts)) == 0
        number, text = number[exact[text]], text[exact[text]]
        ids, many = [], []
        for all_ids, sizes in zip(self.ids, self.sizes):
            ids.append(all_ids[ranges((np.cumsum(sizes) - sizes)[number], sizes[number])])
            many.append(np.bincount(text, sizes[number], len(texts)).astype(np.int64)[exact])
        return exact, ids, many


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """The encoder of a worker process, which keeps its words from task to task."""
    return Encoder(folder)


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many values of ``long`` lie below each value of ``short``.

    Both are sorted, and the last value of ``long`` is at least as large as any
    of ``short``. ``start`` is a place in ``long`` with only smaller values
    before it. All searches take each step together, and begin where that of an
    earlier value ended.
    """
    if len(short) > STRIDE:
        start = np.maximum(start, np.repeat(gallop(short[::STRIDE], long, start[::STRIDE]), STRIDE)[:len(short)])
    low, high, step = start.copy(), start.copy(), 1
    searching = np.flatnonzero(long[high] < short)
    while len(searching):
        low[searching] = high[searching] + 1
        high[searching] = np.minimum(high[searching] + step, len(long) - 1)
        searching = searching[long[high[searching]] < short[searching]]
        step *= 2
    searching = np.flatnonzero(low < high)
    while len(searching):
        middle = (low[searching] + high[searching]) // 2
        below = long[middle] < short[searching]
        low[searching[below]] = middle[below] + 1
        high[searching[~below]] = middle[~below]
        searching = searching[low[searching] < high[searching]]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between overlapping tokens, as indices into both lists, and the indices of common ends in both.

    The lists of ends may hold several documents one after the other.
    ``a_start`` and ``b_start`` are each token's first neighbour in the other
    list: the first token there of the same document.
    """
    if len(a_ends) > len(b_ends):
        b, a, b_common, a_common = overlaps(b_ends, a_ends, b_start, a_start)
        return a, b, a_common, b_common
    rank = gallop(a_ends, b_ends, a_start)
    common = b_ends[rank] == a_ends
    # A token overlaps what ends after the token before it, up to what covers its own end.
    first = np.concatenate([[0], (rank + common)[:-1]])
    many = rank - first + 1
    return np.repeat(np.arange(len(a_ends)), many), ranges(first, many), np.flatnonzero(common), rank[common]


def _align(doc_ids: list, n_a: np.ndarray, n_b: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, known: Encoder) -> dict[str, list]:
    """One block's documents with tokens: counts, digests, and which pairs each holds."""
    a_ends, b_ends = np.cumsum(known.lengths[0][a_ids]), np.cumsum(known.lengths[1][b_ids])
    a_from, b_from = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    a_link, b_link, a_common, b_common = overlaps(a_ends, b_ends, np.repeat(b_from, n_a), np.repeat(a_from, n_b))

    # In each group the ids of one tokenizer come first, then those of the other.
    a_text, b_text = known.inner[a_ids], known.inner[b_ids]
    a_text[a_common], b_text[b_common] = known.half[a_ids[a_common]], known.end[b_ids[b_common]]
    a_size, b_size = (np.diff(common, prepend=-1) for common in (a_common, b_common))
    text = np.empty(len(a_ids) + len(b_ids), object)
    text[np.arange(len(a_ids)) + np.repeat(b_common + 1 - b_size, a_size)] = a_text
    text[np.arange(len(b_ids)) + np.repeat(a_common + 1, b_size)] = b_text
    cuts = np.concatenate([a_from + b_from, [len(text)]]).tolist()
    digests = [hashlib.sha256("".join(text[i:j].tolist())[:-1].encode()).hexdigest() for i, j in zip(cuts, cuts[1:])]

    document = np.repeat(np.arange(len(doc_ids)), n_a)[a_link]
    pairs, held = np.unique(a_ids[a_link].astype(np.int64) * len(known.bytes[1]) + b_ids[b_link], return_inverse=True)
    # Each document's pairs, once each.
    own, times = np.unique(document * len(pairs) + held, return_counts=True)
    of = np.searchsorted(own, np.arange(len(doc_ids) + 1) * len(pairs))
    own, times = (own % len(pairs)).astype(np.uint32), times.astype(np.uint32)
    return {"doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(np.searchsorted(a_common, np.append(a_from, len(a_ids)))),
            "n_links": np.bincount(document, minlength=len(doc_ids)), "groups_sha256": digests,
            "held": [own[i:j].tobytes() for i, j in zip(of, of[1:])], "times": [times[i:j].tobytes() for i, j in zip(of, of[1:])],
            "pairs": [pairs] + [None] * (len(doc_ids) - 1), "counts": [np.bincount(held)] + [None] * (len(doc_ids) - 1)}


def encode_blocks(rows: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Encode and align one partition's documents, block by block."""
    known = encoder(folder)
    schema = pa.schema({"block": pa.string(), "doc_id": pa.int64(), **{c: pa.int64() for c in ("n_a", "n_b", "n_groups", "n_links")}, "groups_sha256": pa.string(),
                        "held": pa.binary(), "times": pa.binary(), "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())})
    waiting, waiting_chars, encoded, chars = [], 0, [], 0

    def encode() -> Iterator[pa.RecordBatch]:
        """Encode the waiting texts; those without tokens are done."""
        exact, ids, many = known.encode([text for _, text in waiting])
        some = exact & np.array([text != "" for _, text in waiting], bool)
        doc_ids = [doc_id for doc_id, _ in waiting]
        if some.any():
            # An empty text is encoded as a lone space, which is left out again.
            inside = [np.repeat(some[exact], n) for n in many]
            encoded.append(([i for i, has in zip(doc_ids, some) if has], *[n[some[exact]] for n in many], *[x[has] for x, has in zip(ids, inside)]))
        if blank := [i for i, has in zip(doc_ids, some) if not has]:
            yield pa.RecordBatch.from_pylist([{"doc_id": i, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""} for i in blank], schema)

    def block() -> pa.RecordBatch:
        doc_ids, *arrays = zip(*encoded)
        doc_ids = list(chain.from_iterable(doc_ids))
        return pa.RecordBatch.from_pydict({"block": [uuid.uuid4().hex] * len(doc_ids)} | _align(doc_ids, *map(np.concatenate, arrays), known), schema)

    for batch in rows:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting.append((doc_id, text.as_py() or ""))
            waiting_chars += len(waiting[-1][1])
            if waiting_chars >= BATCH_CHARS or len(waiting) >= 10_000:
                yield from encode()
                waiting, waiting_chars, chars = [], 0, chars + waiting_chars
            if chars >= BLOCK_CHARS and encoded:
                yield block()
                encoded, chars = [], 0
    if waiting:
        yield from encode()
    if encoded:
        yield block()


def _add_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of the pairs that each document of a block holds."""
    total, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    at = pairs["place"].to_numpy()
    total[at], best[at] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    n_best, count_sum = [], []
    for held, times in zip(docs["held"].to_pylist(), docs["times"].to_pylist()):
        held, times = np.frombuffer(held, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
        n_best.append(int(times @ best[held]))
        count_sum.append(int(times @ total[held]))
    found = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
    names = [c.split()[0] for c in ALIGNED.split(",")]
    return pa.table({c: found[c] if c in found else docs[c] for c in names})


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Each document's tokens under both tokenizers, their groups and links, and how common its links are.

    ``folder`` holds the tokenizers. ``n_best`` counts links whose pair is the
    most common one of its piece id in the corpus, ties included, and
    ``count_sum`` adds up all links' counts. Null and empty texts, and texts
    that a tokenizer does not give back byte for byte, have no tokens. Rows with
    equal or no ids stay rows of their own.
    """
    spark = docs.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    path = fresh_dir(spark, "token-alignment")
    size = vocabulary_size(folder)
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda rows: encode_blocks(rows, folder), ENCODED).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    asked = encoded.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p")).select("block", "place", "p.*")
    totals = asked.groupBy("pairs").agg(F.sum("counts").alias("total"))
    # A piece id has at most as many partners as the other vocabulary has ids.
    most = F.max("total").over(Window.partitionBy(F.col("pairs") % size))
    known = asked.select("block", "place", "pairs").join(totals.withColumn("best", (F.col("total") == most).cast("long")), "pairs").select("block", "place", "total", "best")
    # Read anew, as a join of a table with itself would confuse the columns.
    with_tokens = spark.read.parquet(path).where("block is not null").drop("pairs", "counts")
    counted = with_tokens.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_add_counts, ALIGNED)
    zero = F.lit(0).cast("long")
    return counted.unionByName(encoded.where("block is null").withColumns({"n_best": zero, "count_sum": zero}).select(*counted.columns))


def vocabulary_size(folder: str) -> int:
    """Ids of the piece tokenizer, by which pairs of ids are numbered."""
    return SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER)).vocab_size()


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of both tokenizers over all documents."""
    return align_tokens(read_input(spark, tables_dir, "documents"))
