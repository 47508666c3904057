"""Removal of lines that repeat across documents, such as menus and licence notes.

Two Bloom filters over all lines, one for keys seen at least once and one for
keys seen in at least two documents, single out the lines that may repeat. Only
those are shuffled, to confirm the repeat exactly and to find the document that
keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from blotter.llm.columns import unused
from blotter.llm.sketches import Bits, power_of_two, repeated_keys
from blotter.sources.inputs import read_input

# Shorter lines are never removed.
MIN_CODE_POINTS = 10
# Filter bits per line, and the bounds of a filter's size. Past the upper bound
# more unrepeated lines pass the filter, and the exact step sorts them out.
BITS_PER_LINE = 8
MIN_BITS, MAX_BITS = 1 << 16, 1 << 28


def line_key(line: bytes) -> bytes | None:
    """The line without outer white space and in ASCII lower case; None if it is too short to count."""
    key = line.strip().lower()
    if len(key) >= 4 * MIN_CODE_POINTS or len(key) >= MIN_CODE_POINTS and len(key.decode("utf-8", "replace")) >= MIN_CODE_POINTS:
        return key
    return None


def keys_of(text: bytes | None) -> set[bytes]:
    keys = {line_key(x) for x in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)


def repeated_filter(texts: DataFrame) -> Bits:
    """The filter of keys seen in two rows or more; its size is bounded by ``MAX_BITS``."""
    text = F.col(texts.columns[0])
    lines = texts.agg(F.sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    return repeated_keys(texts.select(text.cast("binary")), lambda batch: _hashes(k for t in batch.column(0).to_pylist() for k in keys_of(t)),
                         power_of_two(BITS_PER_LINE * lines, MIN_BITS, MAX_BITS))


def drop_repeated_lines(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """Documents without the lines that an earlier document (smaller ``doc_id``) holds.

    Returns the documents with all their columns, and the names of two columns
    added: lines before, and lines dropped. Lines are compared by ``line_key``.
    Null texts stay null and count as one empty line. Rows that share a
    ``doc_id`` are one document; null ids are never first and lose nothing.
    """
    seen = repeated_filter(docs.select("text"))

    def suspects(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = list(keys_of(text))
                own = [k for k, hit in zip(own, seen.has(_hashes(own))) if hit]
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(keys, pa.binary())], ["doc_id", "key"])

    id_type = docs.schema["doc_id"].dataType
    found = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary")).mapInArrow(
        suspects, T.StructType([T.StructField("doc_id", id_type), T.StructField("key", T.BinaryType())]))
    # One row per key and task before the shuffle, however common a line is.
    first = found.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    drops = found.join(first, "key").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("key").alias("drop"))

    n_lines, n_dropped = unused(docs, "n_lines"), unused(docs, "n_dropped")
    drop = unused(docs, "drop")
    at = [c.lower() for c in docs.columns].index("text")

    def apply(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            *columns, gone = batch.columns
            texts, before, dropped = [], [], []
            for text, keys in zip(columns[at].to_pylist(), gone.to_pylist()):
                lines = (text or "").split("\n")
                if keys:
                    keys = set(keys)
                    kept = [x for x in lines if line_key(x.encode()) not in keys]
                    text = "\n".join(kept)
                else:
                    kept = lines
                texts.append(text)
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], [*batch.schema.names[:-1], n_lines, n_dropped])

    gone = drops.select(F.col("doc_id").alias("_id"), F.col("drop").alias(drop))
    joined = docs.join(gone, docs["doc_id"] == gone["_id"], "left").drop("_id")
    schema = T.StructType([*docs.schema.fields, T.StructField(n_lines, T.LongType()), T.StructField(n_dropped, T.LongType())])
    return joined.mapInArrow(apply, schema), n_lines, n_dropped


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts, and a digest of the lines it keeps."""
    kept, n_lines, n_dropped = drop_repeated_lines(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", n_lines, n_dropped, F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
