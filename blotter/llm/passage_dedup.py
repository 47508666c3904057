"""Removal of passages that repeat within or across documents, by suffix trees over words.

Every word position starts a suffix. Suffixes are split by their first words
into groups that fit into memory: a short prefix where few suffixes share it, a
longer one where many do. Each group is a subtree of the corpus's suffix tree,
built from the root down: leaves below a node part by their next words, and a
leaf left alone is done. Nodes that still hold several leaves at the depth of a
window are the repeats. Below each, the earliest suffix stays and the windows at
the others go; neighbouring windows of a document join to its longest repeats.

Neighbouring suffixes share most of their words. To send these once, suffixes
travel in runs, grouped by the prefix of one place that equal windows agree on.
Tasks build the same trees over their own documents first, so that a passage
found everywhere leaves each task once. Suffixes whose window cannot repeat, as
a filter over the whole corpus tells, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.columns import unused
from blotter.llm.sketches import Bits, power_of_two, repeated_keys
from blotter.llm.words import AS_WRITTEN, ranges, window_codes, word_codes
from blotter.sources.inputs import read_input

WINDOW = 20
# Words of the part of each window that the filter looks at.
GRAM = 10
# Words by which a tree grows at a time.
EDGE = 5
# Filter bits per word, and the bounds of its size. Past the upper bound more
# suffixes without a repeat reach the trees, which sort them out.
BITS_PER_WORD = 1
MIN_BITS, MAX_BITS = 1 << 16, 1 << 28
# Lengths of prefixes that may define a group, and the suffixes a group may hold.
PREFIXES = (1, 2, 4, 8)
PREFIX_SLOTS = 1 << 14
GROUP_SIZE = 2_000_000
# Suffixes that a task gathers before it hands them to their groups.
BLOCK = 1_000_000


def _over_runs(values: np.ndarray, span: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of each run of ``span`` values, by halving steps."""
    reach = 1
    while reach * 2 <= span:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = span - reach
    return best(values[:-rest], values[rest:]) if rest else values


def _smallest(codes: np.ndarray) -> np.ndarray:
    """For each window, the smallest of its k-grams' codes; equal windows agree on it."""
    span = WINDOW - GRAM + 1
    return _over_runs(codes, span, np.minimum) if len(codes) >= span else codes[:0]


def _selected(words: np.ndarray) -> np.ndarray:
    """The k-gram codes that stand for windows, once for each place.

    Neighbouring windows that share their smallest k-gram give it once, so that
    a code counted twice means a second place in the corpus.
    """
    codes = window_codes(words, GRAM)
    low, edge = _smallest(codes), np.zeros(WINDOW - GRAM, np.uint64)
    if not len(low):
        return low
    # A k-gram is selected if it is the smallest of a window around it.
    return codes[_over_runs(np.concatenate([edge, low, edge]), WINDOW - GRAM + 1, np.maximum) == codes]


class Plan:
    """The group of every suffix, from how many suffixes share each prefix."""

    def __init__(self, counts: np.ndarray):
        self.groups, self.parts, total = np.full(counts.shape, -1, np.int64), np.ones(counts.shape[1], np.int64), 0
        for level, shared in enumerate(counts):
            fits = (shared <= GROUP_SIZE) & (shared > 0)
            ends = np.cumsum(np.where(fits, shared, 0))
            self.groups[level, fits] = total + ends[fits] // GROUP_SIZE
            total += int(ends[-1]) // GROUP_SIZE + 1
        # Even the longest prefix is too common: only equal windows must stay together.
        for slot in np.flatnonzero(shared > GROUP_SIZE):
            self.groups[level, slot], self.parts[slot] = total, -(-shared[slot] // GROUP_SIZE)
            total += int(self.parts[slot])
        self.total = total

    def place(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First group, and number of groups, for prefixes given by their slots at each level."""
        found, parts = np.full(slots.shape[1], -1, np.int64), np.ones(slots.shape[1], np.int64)
        for level, own in enumerate(slots):
            unsettled = found < 0
            found[unsettled] = self.groups[level, own[unsettled]]
        parts[unsettled] = self.parts[own[unsettled]]
        return found, parts


class Runs(NamedTuple):
    """Neighbouring suffixes: ``many`` from each of ``starts`` on, in the text told by ``ids`` and ``digests``."""

    ids: np.ndarray
    digests: np.ndarray
    starts: np.ndarray
    many: np.ndarray

    def take(self, order: np.ndarray) -> Runs:
        return Runs(*(x[order] for x in self))


RUN_KINDS = (np.int64, np.int64, np.int32, np.int32)
PACKET = "group long, ids binary, digests binary, starts binary, many binary, words binary"
FOUND = "doc_id long, digest long, starts array<int>, ends array<int>"


def _suffixes(words: np.ndarray, repeats: Bits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes whose windows may repeat: their starts, lengths, and the slots of their prefixes."""
    codes = window_codes(words, GRAM)
    low = _smallest(codes)
    if not len(low):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((len(PREFIXES), 0), np.int64)
    # All windows of a run have the same smallest k-gram, which is looked up once.
    edges = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    hit = repeats.has(low[edges])
    first, many = edges[hit], np.diff(np.append(edges, len(low)))[hit]
    # The prefix is read from the place of that k-gram.
    near = codes[first[:, None] + np.arange(WINDOW - GRAM + 1)]
    anchor = first + (near == low[first][:, None]).argmax(axis=1)
    longest = PREFIXES[-1]
    heads = words[anchor[:, None] + np.arange(longest)].ravel()
    return first, many, np.stack([window_codes(heads, n)[::longest] & np.uint64(PREFIX_SLOTS - 1) for n in PREFIXES]).astype(np.int64)


def deep_nodes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves that share a whole window with another leaf, node by node, and the node of each.

    ``at`` holds the places in ``words`` where the suffixes start. Leaves of a
    node keep the order of ``at``.
    """
    edges = window_codes(words, EDGE)
    leaves, node = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, WINDOW, EDGE):
        edge = edges[at[leaves] + depth]
        order = np.lexsort((edge, node))
        leaves, node, edge = leaves[order], node[order], edge[order]
        node = np.cumsum(np.concatenate([[False], (edge[1:] != edge[:-1]) | (node[1:] != node[:-1])])[:len(node)])
        inner = np.bincount(node)[node] > 1
        leaves, node = leaves[inner], node[inner]
    return leaves, node


def later_suffixes(runs: Runs, words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each suffix of ``runs``, whether its window also starts earlier; runs are sorted, and begin ``at`` these words."""
    leaves, node = deep_nodes(words, ranges(at, runs.many))
    later = np.zeros(runs.many.sum(), bool)
    if len(leaves):
        run = np.repeat(np.arange(len(at)), runs.many)[leaves]
        ids, digests, starts = runs.ids[run], runs.digests[run], ranges(runs.starts, runs.many)[leaves]
        fresh = np.concatenate([[True], node[1:] != node[:-1]])
        text = np.flatnonzero(fresh | np.concatenate([[True], (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])]))
        own_first = np.repeat(np.minimum.reduceat(starts, text), np.diff(np.append(text, len(starts))))
        later[leaves] = (ids != ids[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]) | (starts != own_first)
    return later


def _cut(runs: Runs, chosen: np.ndarray, alone: np.ndarray) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The chosen suffixes as runs again, one by one where ``alone`` says so; the old run of each, and its place there."""
    run = np.repeat(np.arange(len(runs.many)), runs.many)
    at = np.flatnonzero(chosen)
    own = run[at]
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(own) > 0) | alone[own[1:]]])[:len(at)])
    old = own[edges]
    inside = at[edges] - (np.cumsum(runs.many) - runs.many)[old]
    return Runs(runs.ids[old], runs.digests[old], runs.starts[old] + inside, np.diff(np.append(edges, len(at)))), old, inside


def _packets(groups: np.ndarray, runs: Runs, words: np.ndarray | None = None, at: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each group, with its runs and their words."""
    order = np.argsort(groups, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1) if len(order) else []:
        own = runs.take(part)
        text = b"" if words is None else words[ranges(at[part], own.many + WINDOW - 1)].tobytes()
        columns = [x.astype(kind).tobytes() for x, kind in zip(own, RUN_KINDS)]
        yield pa.RecordBatch.from_arrays([pa.array([groups[part[0]]], pa.int64()), *(pa.array([x], pa.binary()) for x in (*columns, text))],
                                         ["group", "ids", "digests", "starts", "many", "words"])


def _unpacked(rows: pa.Table) -> tuple[Runs, np.ndarray]:
    arrays = [np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[c]]) for c, kind in zip(("ids", "digests", "starts", "many", "words"), (*RUN_KINDS, np.uint64))]
    return Runs(*arrays[:2], *(x.astype(np.int64) for x in arrays[2:4])), arrays[4]


def _sorted(runs: Runs) -> np.ndarray:
    return np.lexsort((runs.starts, runs.digests, runs.ids))


def _words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text in batch.column(0):
        yield word_codes(text.as_py(), AS_WRITTEN)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages made of windows that also start earlier, for each text with any.

    Returns ``doc_id``, ``digest`` (``xxhash64`` of the text in bytes), and the
    ``starts`` and ``ends`` of its passages, counted in words.

    Earlier means in a document with a smaller id, or further up in the same
    text. Rows that share an id do not repeat each other, whether their texts
    are equal or not; rows without an id are left out.
    """
    text = F.col("text").cast("binary")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def selected(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(_selected(w) for w in _words(batch))])

    repeats = repeated_keys(texts.select("text"), selected, power_of_two(size // 6 * BITS_PER_WORD, MIN_BITS, MAX_BITS))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(PREFIXES), PREFIX_SLOTS), np.int64)
        for batch in rows:
            for words in _words(batch):
                _, many, slots = _suffixes(words, repeats)
                for level, own in enumerate(slots):
                    np.add.at(total[level], own, many)
        level, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(slot), pa.array(total[level, slot])], ["level", "slot", "n"])

    counts = np.zeros((len(PREFIXES), PREFIX_SLOTS), np.int64)
    for level, slot, n in texts.select("text").mapInArrow(count, "level long, slot long, n long").groupBy("level", "slot").agg(F.sum("n")).collect():
        counts[level, slot] = n
    plan = Plan(counts)

    def found(runs: Runs) -> Iterator[pa.RecordBatch]:
        """Repeats on their way back to their documents; their groups are below zero."""
        return _packets(-1 - runs.ids % plan.total, runs)

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, offset = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            *columns, at, slots = (np.concatenate(x, axis=-1) for x in list(zip(*held))[:-1])
            words, runs = np.concatenate([x[-1] for x in held]), Runs(*columns)
            order = _sorted(runs)
            runs, at = runs.take(order), at[order]
            groups, parts = plan.place(slots[:, order])
            later = later_suffixes(runs, words, at)
            yield from found(_cut(runs, later, np.zeros(len(at), bool))[0])
            left, old, inside = _cut(runs, ~later, parts > 1)
            at, groups, parts = at[old] + inside, groups[old], parts[old]
            if (parts > 1).any():
                groups = groups + (window_codes(words, WINDOW)[at] % parts.astype(np.uint64)).astype(np.int64)
            yield from _packets(groups, left, words, at)

        for batch in rows:
            for doc_id, digest, words in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), _words(batch)):
                starts, many, slots = _suffixes(words, repeats)
                if len(starts):
                    held.append((np.full(len(starts), doc_id), np.full(len(starts), digest), starts, many, starts + offset, slots, words))
                    n, offset = n + int(many.sum()), offset + len(words)
                if n >= BLOCK:
                    yield from flush()
                    held, n, offset = [], 0, 0
        if held:
            yield from flush()

    def subtree(rows: pa.Table) -> pa.Table:
        runs, words = _unpacked(rows)
        if rows["group"][0].as_py() < 0:
            return rows.select(["group", "ids", "digests", "starts", "many", "words"])
        order, lengths = _sorted(runs), runs.many + WINDOW - 1
        at = (np.cumsum(lengths) - lengths)[order]
        runs = runs.take(order)
        again = found(_cut(runs, later_suffixes(runs, words, at), np.zeros(len(at), bool))[0])
        return pa.Table.from_batches(again, rows.schema)

    def by_document(rows: pa.Table) -> pa.Table:
        runs, _ = _unpacked(rows)
        ids, digests, starts, many = runs.take(_sorted(runs))
        text = np.concatenate([[True], (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])])
        # Positions that grow from text to text, so that passages are joined for all texts at once.
        shift = np.cumsum(text) << 32
        ends = np.maximum.accumulate(starts + many + WINDOW - 1 + shift)
        fresh = np.flatnonzero(np.concatenate([[True], (starts + shift)[1:] > ends[:-1]]))
        ends = (ends - shift)[np.append(fresh[1:], len(ends)) - 1]
        cuts = pa.array(np.append(np.flatnonzero(text[fresh]), len(fresh)), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (starts[fresh], ends)]
        return pa.table({"doc_id": ids[text], "digest": digests[text], "starts": lists[0], "ends": lists[1]})

    dealt = texts.select("text", "doc_id", "digest").mapInArrow(deal, PACKET)
    return dealt.groupBy("group").applyInArrow(subtree, PACKET).groupBy("group").applyInArrow(by_document, FOUND)


def drop_repeated_passages(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """Documents without the words of windows that also start earlier in the corpus.

    Returns the documents with all their columns, their ``text`` now the words
    kept, joined by single spaces, and the names of two columns added: words
    before, and words removed. Null texts stay null and have no words. Rows
    without a ``doc_id`` keep all their words, and rows that share one do not
    repeat each other.
    """
    n_words, n_removed, starts, ends = (unused(docs, x) for x in ("n_words", "n_removed", "starts", "ends"))
    at = [c.lower() for c in docs.columns].index("text")

    def apply(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            *columns, first, last = batch.columns
            texts, before, removed = [], [], []
            for text, begins, stops in zip(columns[at].cast(pa.binary()), first.to_pylist(), last.to_pylist()):
                text = text.as_py()
                words = (text or b"").split()
                before.append(len(words))
                if begins:
                    words = [w for i, j in zip([0, *stops], [*begins, len(words)]) for w in words[i:j]]
                removed.append(before[-1] - len(words))
                texts.append(None if text is None else b" ".join(words))
            columns[at] = pa.array(texts, pa.binary()).cast(columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(removed, pa.int64())], [*batch.schema.names[:-2], n_words, n_removed])

    found = find_repeats(docs)
    same = (docs["doc_id"] == found["doc_id"]) & (F.xxhash64(docs["text"].cast("binary")) == found["digest"])
    joined = docs.join(found, same, "left").select(*(docs[c] for c in docs.columns), found["starts"].alias(starts), found["ends"].alias(ends))
    schema = T.StructType([*docs.schema.fields, T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType())])
    return joined.mapInArrow(apply, schema), n_words, n_removed


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts, and a digest of the words it keeps."""
    kept, n_words, n_removed = drop_repeated_passages(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", n_words, n_removed, F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
