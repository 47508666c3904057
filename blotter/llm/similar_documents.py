"""Near-duplicate documents: an exact join of word-shingle sets by Jaccard similarity.

Most documents have no near-duplicate. Comparing a fixed share of all shingles
shows which ones have too many of their own to be similar to anything. The sets
of the others, equal ones united, are ordered from rare to common shingles;
similar sets share one of their first. In a large corpus unrelated sets meet there
as well, so those that sketches prove to be far apart are not gathered into one
cluster. Within a cluster, a prefix tree finds the similar sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.set_trie import SetTrie
from blotter.llm.sketches import power_of_two, rough_counts
from blotter.llm.words import LOWER_CASE, mixed, window_codes, word_codes
from blotter.operators.enrich import broadcast_if_small, join_on_id
from blotter.operators.graph import connected_components
from blotter.sources.inputs import ensure_checkpoint_dir, read_input

SHINGLE = 5
PERCENT = 80
# Candidates are found by shingles with codes below this share of the range. It
# must exceed the share of shingles that similar sets may differ in.
SEEN_SHARE = 0.3
# Documents noted together, and the holder of a code that several of them have.
SLICE, SHARED = 1000, 0xFFFF
# Text whose low shingles are compared in one task, and the fewest such tasks.
BUCKET_BYTES, MIN_BUCKETS = 1 << 26, 24
# Candidates (an id and 24 bytes each) that may be sent to every task.
BROADCAST_ROWS = 200_000
NOTES = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary(), "missing": pa.int64(), "slice": pa.int64(), "place": pa.int64(),
         "bucket": pa.int64(), "codes": pa.binary(), "holders": pa.binary()}
# Slots for rough counts of shingles, which only decide their order.
MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 22
# Shingles that one prefix tree may hold; larger clusters are joined in blocks.
TREE_SHINGLES = 1_500_000
# The fewest bits of a set's sketch.
MIN_WIDTH = 512
# Sets compared with all others that share an element, before the rest is taken for one cluster.
MAX_PIVOTS = 256


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted codes of the distinct word shingles; a text of fewer words is one shingle."""
    words = word_codes(text, LOWER_CASE)
    if 0 < len(words) < SHINGLE:
        return mixed(window_codes(words, len(words)) + np.uint64(len(words)))
    return np.unique(window_codes(words, SHINGLE))


def _binary_sets(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in batch.column(column).to_pylist()]


def _noted(texts: DataFrame, percent: int, buckets: int) -> DataFrame:
    """A row for every document, and packets of its low shingle codes to compare with other tasks.

    ``missing`` says how many low shingles must still turn up elsewhere before
    the document can be similar to another. A packet holds the codes of one
    slice of documents that fall into one bucket, each code once.
    """
    limit = np.uint64(int(SEEN_SHARE * 2**64))

    def note(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in rows:
            for start in range(0, batch.num_rows, SLICE):
                part, number = batch.slice(start, SLICE), number + 1
                sets = [shingles(text.as_py()) for text in part.column(1)]
                sizes = np.array([len(s) for s in sets])
                low = [s[:np.searchsorted(s, limit)] for s in sets]
                owners = np.repeat(np.arange(len(sets)), [len(x) for x in low])
                codes, first, place, counts = np.unique(np.concatenate(low), return_index=True, return_inverse=True, return_counts=True)
                own = np.bincount(owners[counts[place] == 1], minlength=len(sets))
                missing = np.maximum(own - (100 - percent) * sizes // 100, 0)
                yield _rows(len(sets), doc_id=part.column(0), n_shingles=sizes, digest=[_digest(s) for s in sets], missing=missing, slice=np.full(len(sets), number), place=np.arange(len(sets)))
                holders = np.where(counts > 1, SHARED, owners[first]).astype(np.uint16)
                bucket = (codes & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                groups = [g for g in np.split(order, cuts) if len(g)]
                yield _rows(len(groups), slice=np.full(len(groups), number), bucket=[bucket[g[0]] for g in groups],
                            codes=[(codes[g] >> np.uint64(32)).astype(np.uint32).tobytes() for g in groups], holders=[holders[g].tobytes() for g in groups])

    return texts.mapInArrow(note, ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in NOTES.items()))


def _rows(n: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[c], kind) if c in columns else pa.nulls(n, kind) for c, kind in NOTES.items()], list(NOTES))


def _digest(codes: np.ndarray) -> bytes | None:
    return np.array([codes.sum(), np.bitwise_xor.reduce(mixed(codes + np.uint64(1))), len(codes)], np.uint64).tobytes() if len(codes) else None


def _found_elsewhere(packets: pa.Table) -> pa.Table:
    """How many codes of each document in one bucket also occur in other slices."""
    codes = [np.frombuffer(x, np.uint32) for x in packets["codes"].to_pylist()]
    holders = np.concatenate([np.frombuffer(x, np.uint16) for x in packets["holders"].to_pylist()]).astype(np.int64)
    of_slice = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    _, place, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    met = (counts[place] > 1) & (holders != SHARED)
    docs, found = np.unique(of_slice[met] << 16 | holders[met], return_counts=True)
    return pa.table({"slice": pa.array(packets["slice"].to_numpy()[docs >> 16], pa.int64()), "place": pa.array(docs & 0xFFFF, pa.int64()), "found": pa.array(found, pa.int64())})


def _candidates(noted: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``n`` of each distinct shingle set that may have a partner."""
    packets = noted.where("bucket is not null").select("bucket", "slice", "codes", "holders")
    found = packets.groupBy("bucket").applyInArrow(lambda rows: _found_elsewhere(rows), "slice long, place long, found long")
    found = found.groupBy("slice", "place").agg(F.sum("found").alias("found"))
    docs = noted.where("bucket is null and digest is not null and doc_id is not null")
    return (docs.join(found, ["slice", "place"], "left").where("missing <= coalesce(found, 0)")
            .groupBy("digest").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n")))


def _sets(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``id``, ``n`` and the shingle codes of the candidates, from their texts."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                sets = [shingles(text.as_py()) for text in part.column(2)]
                # Another text may have the same document id.
                same = [i for i, (s, digest) in enumerate(zip(sets, part.column(1).to_pylist())) if _digest(s) == digest]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(same, pa.int64())), pa.array([len(sets[i]) for i in same], pa.int64()),
                                                  pa.array([sets[i].tobytes() for i in same], pa.binary())], ["id", "n", "codes"])

    # Most texts are no candidates, and stay where they are.
    wanted = join_on_id(texts.select(F.col("doc_id").alias("id"), "text"), candidates.select("id", "digest"), BROADCAST_ROWS)
    return wanted.select("id", "digest", "text").mapInArrow(read, "id long, n long, codes binary")


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component``: sets that share an element among the first of their order, unless they are far apart."""
    total = sets.agg(F.sum("n")).first()[0] or 0
    slots = power_of_two(total, MIN_SLOTS, MAX_SLOTS)
    counts = rough_counts(sets.select("codes"), lambda batch: np.concatenate([np.zeros(0, np.uint64), *_binary_sets(batch, "codes")]), slots)

    def first_elements(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, widths, found = [], [], []
            for key, codes in zip(batch.column("id").to_pylist(), _binary_sets(batch, "codes")):
                common = counts[(codes & np.uint64(slots - 1)).astype(np.int64)]
                # Similar sets meet within the first elements, as many as they may differ in and one more.
                n = len(codes) - -(-percent * len(codes) // 100) + 1
                first = np.lexsort((codes, common))[:n]
                first = codes[first[common[first] > 1]]  # others occur in no other set
                for width in _widths(len(codes), percent):
                    found.append(first)
                    ids += [key] * len(first)
                    widths += [width] * len(first)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(widths, pa.int64()), pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())], ["id", "width", "code"])

    first = sets.select("id", "codes").mapInArrow(first_elements, "id long, width long, code long")
    # Copies share many elements. Of elements that the same sets share, one is enough.
    mark = F.sum(F.shiftright(F.xxhash64("id"), 24))
    shared = first.groupBy("code", "width").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("many"), mark.alias("mark")).where("low < high")
    shared = shared.groupBy("low", "high", "many", "mark", "width").agg(F.min("code").alias("code")).select("code", "width")
    buckets = max(MIN_BUCKETS, total // TREE_SHINGLES)
    members = first.join(shared, ["code", "width"]).join(_sketches(sets, percent), ["id", "width"]).withColumn("bucket", F.pmod(F.xxhash64("code"), F.lit(buckets)))
    return connected_components(members.groupBy("bucket", "width").applyInArrow(lambda rows: _near_pairs(rows, percent), "a long, b long").distinct())


def _widths(size: int, percent: int) -> list[int]:
    """Bits for sketches of a set, over twice its size; similar sets have a width in common."""
    return sorted({max(MIN_WIDTH, 2 << n.bit_length()) for n in (size, size * 100 // percent)})


def _sketches(sets: DataFrame, percent: int) -> DataFrame:
    """``id``, ``n`` and sketches: for each of ``width`` bits, whether an odd number of the set's codes fall on it.

    Sketches of two sets differ in at most as many bits as the sets in elements.
    """

    def sketch(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(key, len(codes), width, np.packbits(np.bincount((codes >> np.uint64(20)).astype(np.int64) % width, minlength=width) % 2 == 1).tobytes())
                     for key, codes in zip(batch.column("id").to_pylist(), _binary_sets(batch, "codes")) for width in _widths(len(codes), percent)]
            yield pa.RecordBatch.from_pylist([dict(zip(("id", "n", "width", "sketch"), x)) for x in found], pa.schema({"id": pa.int64(), "n": pa.int64(), "width": pa.int64(), "sketch": pa.binary()}))

    return sets.select("id", "codes").mapInArrow(sketch, "id long, n long, width long, sketch binary")


def _near_pairs(rows: pa.Table, percent: int) -> pa.Table:
    """Pairs that connect all sets which share a code and may be similar.

    In each round the first set left of every code is compared with the others.
    Sets so near to it that all sets similar to them were paired with it as well
    are done; the others stay for the next round.
    """
    ids, sizes, code = (rows[c].to_numpy() for c in ("id", "n", "code"))
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
    # A set of n elements differs from similar ones in at most this many.
    radius = sizes * (100 - percent) / percent
    left, found = np.lexsort((ids, code)), []
    for turn in range(MAX_PIVOTS + 1):
        starts = np.flatnonzero(np.concatenate([[True], np.diff(code[left]) != 0]))
        many = np.diff(starts, append=len(left))
        left, pivot = left[np.repeat(many > 1, many)], np.repeat(left[starts], many)[np.repeat(many > 1, many)]
        if not len(left):
            break
        # Sets also differ in at least as many elements as their sizes do.
        apart = np.concatenate([np.bitwise_count(sketches[left[i:i + SLICE]] ^ sketches[pivot[i:i + SLICE]]).sum(axis=1, dtype=np.int64) for i in range(0, len(left), SLICE)])
        apart = np.maximum(apart, np.abs(sizes[left] - sizes[pivot]))
        reach = 2 * radius[pivot] if turn < MAX_PIVOTS else np.inf
        near = (apart <= reach) & (left != pivot)
        found.append(np.stack([ids[pivot[near]], ids[left[near]]]))
        left = left[(apart + radius[left] > reach) & (left != pivot)]
        if not len(left):
            break
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Enough links between similar sets to connect all that similarity connects."""
    members = sets.select("id", "n").join(clusters, "id")
    weights = members.groupBy("component").agg(F.sum("n").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    shared = total // TREE_SHINGLES + 1
    # A cluster too large for one tree is cut into blocks, and each pair of blocks is joined.
    blocks = F.ceil(F.col("weight") / TREE_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    split = (members.join(weights, "component").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    task = F.when(F.col("blocks") == 1, F.struct(F.lit(-1).cast("long").alias("c"), F.pmod(F.xxhash64("component"), F.lit(shared)).alias("i"), F.lit(0).cast("long").alias("j"))).otherwise(
        F.struct(F.col("component").alias("c"), F.least("own", "other").cast("long").alias("i"), F.greatest("own", "other").cast("long").alias("j")))

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("component").combine_chunks()
        component, ids = rows["component"].to_numpy(), rows["id"].to_numpy()
        cuts = np.flatnonzero(np.diff(component)) + 1
        a, b = [], []
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            if high - low > 1:
                part = [np.frombuffer(x, np.uint64) for x in rows["codes"].slice(low, high - low).to_pylist()]
                for i, j in SetTrie(part).spanning_links(percent):
                    a.append(ids[low + i])
                    b.append(ids[low + j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Sets travel once, to their tasks: where each one goes is settled on rows without them.
    places = split.select(task.alias("task"), "component", "id").checkpoint()
    return join_on_id(sets.select("id", "codes"), places).select("task", "component", "id", "codes").groupBy("task").applyInArrow(lambda rows: join(rows.drop_columns(["task"])), "a long, b long")


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable over similar documents.

    Texts are compared by distinct five-word shingles in ASCII lower case; texts of
    fewer words by their whole word sequence. Null, empty and blank texts have no
    shingles and no partner. ``percent`` must be above 65. Every row of ``docs``
    gives one row; rows without an id stay alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    noted = _noted(texts, percent, max(MIN_BUCKETS, size // BUCKET_BYTES)).checkpoint()
    candidates = _candidates(noted).checkpoint()
    sets = _sets(texts, candidates).checkpoint()
    groups = connected_components(_links(sets, _clusters(sets, percent), percent))
    found = candidates.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    # Documents without shingles pass through the join under keys of their own.
    light = noted.where("bucket is null").select("doc_id", "n_shingles", F.coalesce("digest", F.col("doc_id").cast("string").cast("binary")).alias("digest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return light.join(found, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of similar ones, with its own columns."""
    gone = broadcast_if_small(similar_groups(docs).where("doc_id > component_id").select(F.col("doc_id").alias("_gone")).distinct().checkpoint())
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return similar_groups(read_input(spark, tables_dir, "documents"))
