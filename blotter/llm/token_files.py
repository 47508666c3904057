"""Token ids in Arrow files of equal-length sequences, for training jobs to map into memory.

Every file holds record batches with two fixed-size-list columns, ``tokens``
and ``mask``, in two bytes and one bit a token where the vocabulary allows. Sequence ``i`` of a file is row ``i % rows_per_batch`` of batch
``i // rows_per_batch``, and its values lie at a fixed place in the mapped file,
so that reading one copies nothing. Documents follow each other without gaps;
the mask is 0 only on the padding that ends a file. A second file beside each
lists where its documents start.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import ranges
from blotter.sources.fs import filesystem
from blotter.sources.inputs import ensure_checkpoint_dir, fresh_dir, read_input

SEQUENCE_LENGTH = 2048
ROWS_PER_BATCH = 256
END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Encoded pieces of text that a worker process remembers.
CACHE_ENTRIES = 350_000
# Pieces that are encoded at once, and words that are encoded as one text.
ENCODED_AT_ONCE, WORDS_IN_TEXT = 10_000, 500

# The tokenizer starts a new word at a single space between other characters,
# so text can be cut there and each piece encoded on its own.
CUT = re.compile(r"(?<=\S) (?=\S)")
UNEVEN_SPACES = re.compile(r" \s|\s ")

# Byte-level tokenizers cut texts further, into words, numbers, signs and white
# space. The pattern is theirs; for other scripts than Latin it is left to them.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PLAIN = re.compile(rf"[\n -~{LATIN}]*")
PARTS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")

PART = "number long, path string, n_tokens long, n_documents long, n_sequences long"
DOCUMENT = "doc_id long, part_start long, n_tokens long, ids_crc32 long, path string"


class PieceEncoder:
    """Encodes texts with a tokenizer, each piece once as long as it is remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = id_type(self.tokenizer.get_vocab_size())
        # A special token's name in a text gives that token.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts_words = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.pre_tokenizer.use_regex
        vocabulary = self.tokenizer.get_vocab()
        # Ids that start with a space, which byte-level tokenizers write as this letter.
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, self.id_type), np.zeros(0, np.int64)

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text, which encoded one by one give the same ids."""
        if self.cuts_words and PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return PARTS.findall(text)
        words = CUT.split(text)
        return [words[0], *[f" {w}" for w in words[1:]]]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and how many each has, encoded one by one."""
        found = [e.ids for i in range(0, len(texts), ENCODED_AT_ONCE)
                 for e in self.tokenizer.encode_batch_fast(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), self.id_type), np.fromiter(map(len, found), np.int64, len(found))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with a space before them, which take less time as running text."""
        texts = ["".join(words[i:i + WORDS_IN_TEXT]) for i in range(0, len(words), WORDS_IN_TEXT)]
        if not any(s in text for text in texts for s in self.special):
            ids, _ = self._ids(texts)
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(words):
                return ids, np.diff(starts, append=len(ids))
        return self._ids(words)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        cut = [self._cut(text) for text in texts]
        if len(self.number) > CACHE_ENTRIES:
            self._forget()
        if new := set().union(*cut).difference(self.number):
            words = [piece for piece in new if self.cuts_words and piece[:1] == " " and piece[1:].isalpha()]
            others = list(new.difference(words))
            self.number.update(zip(chain(words, others), range(len(self.sizes), len(self.sizes) + len(new))))
            (ids, sizes), (more, many) = self._word_ids(words), self._ids(others)
            self.ids, self.sizes = np.concatenate([self.ids, ids, more]), np.concatenate([self.sizes, sizes, many])
        ends = np.cumsum([0, *map(len, cut)])
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
        sizes = self.sizes[number]
        before = np.concatenate([[0], np.cumsum(sizes)])[ends]
        return self.ids[ranges((np.cumsum(self.sizes) - self.sizes)[number], sizes)], np.diff(before)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a worker process, which keeps its pieces from task to task."""
    return PieceEncoder(path)


def id_type(vocabulary: int) -> str:
    """Two bytes hold the ids of most vocabularies."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _lists(values: np.ndarray, length: int) -> pa.FixedSizeListArray:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


def write_part(rows: Iterator[pa.RecordBatch], folder: str, tokenizer: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode one partition into one file; yields the row that describes it."""
    encoder, filesystem_, name = None, None, None
    pending, held, total, sequences, ids, sizes = [], 0, 0, 0, [], []
    for batch in rows:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            if encoder is None:
                encoder = piece_encoder(tokenizer)
                kind = np.dtype(encoder.id_type)
                schema = pa.schema({"tokens": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
                filesystem_, root = filesystem(folder)
                filesystem_.create_dir(root, recursive=True)
                name = f"{uuid.uuid4().hex}.arrow"
                writer = pa.ipc.new_file(filesystem_.open_output_stream(f"{root}/{name}"), schema)
            found, many = encoder.encode([text or "" for text in part.column(1).to_pylist()])
            ids += part.column(0).to_pylist()
            sizes += (many + 1).tolist()
            pending.append(np.insert(found, np.cumsum(many), end_id))
            held += len(pending[-1])
            block = length * ROWS_PER_BATCH
            if held >= block:
                values = np.concatenate(pending)
                whole = held // block * block
                for i in range(0, whole, block):
                    writer.write_batch(pa.record_batch([_lists(values[i:i + block], length), _lists(np.ones(block, bool), length)], schema=schema))
                pending, held, total, sequences = [values[whole:].copy()], held - whole, total + whole, sequences + whole // length
    if encoder is None:
        return
    if held:
        padded = -(-held // length) * length
        values = np.zeros(padded, kind)
        values[:held] = np.concatenate(pending)
        mask = np.arange(padded) < held
        writer.write_batch(pa.record_batch([_lists(values, length), _lists(mask, length)], schema=schema))
        total, sequences = total + held, sequences + padded // length
    writer.close()
    sizes = np.asarray(sizes, np.int64)
    documents = pa.table({"doc_id": pa.array(ids, pa.int64()), "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
    with filesystem_.open_output_stream(f"{root}/{name}.documents") as out, pa.ipc.new_file(out, documents.schema) as index:
        index.write_table(documents)
    yield pa.RecordBatch.from_pydict({"number": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [name], "n_tokens": [total], "n_documents": [len(ids)], "n_sequences": [sequences]})


class TokenFile:
    """Random access to the sequences, their masks and stretches of tokens of one file.

    A local file is mapped into memory. What is returned are views of its bytes.
    """

    def __init__(self, filesystem_, path: str):
        local = isinstance(filesystem_, pafs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else filesystem_.open_input_file(path))
        self.length = self.reader.schema.field("tokens").type.list_size
        self.at, self.values, self.marks = -1, None, None

    def _batch(self, i: int) -> np.ndarray:
        if i != self.at:
            batch = self.reader.get_batch(i)
            self.at, self.marks = i, batch.column("mask").flatten()
            self.values = batch.column("tokens").flatten().to_numpy(zero_copy_only=True)
        return self.values

    def sequence(self, i: int) -> np.ndarray:
        row = i % ROWS_PER_BATCH
        return self._batch(i // ROWS_PER_BATCH)[row * self.length:(row + 1) * self.length]

    def mask(self, i: int) -> pa.BooleanArray:
        """Which tokens of a sequence are text, in one bit each."""
        self._batch(i // ROWS_PER_BATCH)
        return self.marks.slice(i % ROWS_PER_BATCH * self.length, self.length)

    def count(self) -> int:
        """Tokens that the masks mark as text, in the whole file."""
        return sum(self.reader.get_batch(i).column("mask").flatten().true_count for i in range(self.reader.num_record_batches))

    def tokens(self, start: int, count: int) -> np.ndarray:
        block, found = self.length * ROWS_PER_BATCH, []
        while count > 0:
            here = self._batch(start // block)[start % block:][:count]
            found.append(here)
            start, count = start + len(here), count - len(here)
        return found[0] if len(found) == 1 else np.concatenate(found or [np.zeros(0, np.uint16)])


def read_documents(parts: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Place, size and checksum of each document, from the files alone."""
    filesystem_, root = filesystem(folder)
    for batch in parts:
        for name in batch.column("path").to_pylist():
            tokens = TokenFile(filesystem_, f"{root}/{name}")
            with filesystem_.open_input_file(f"{root}/{name}.documents") as source:
                table = pa.ipc.open_file(source).read_all()
            if tokens.count() != sum(table["n_tokens"].to_pylist()):
                raise ValueError(f"masks and documents of {name} disagree")
            sums = [zlib.crc32(tokens.tokens(s, n).astype("<u4")) for s, n in zip(table["start"].to_pylist(), table["n_tokens"].to_pylist())]
            for out in pa.table({"doc_id": table["doc_id"], "part_start": table["start"], "n_tokens": table["n_tokens"],
                                 "ids_crc32": pa.array(sums, pa.int64()), "path": [name] * len(sums)}).to_batches(10_000):
                yield out


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT, seed: int | None = None) -> DataFrame:
    """Encode all documents into files below ``folder``, in ascending order of ``doc_id``.

    With a ``seed`` they are shuffled instead, which keeps repeated documents
    apart. Returns one row per file, with ``start``, the tokens in all files
    before it. Only listed files belong to the result: a task that ran twice
    leaves a second file that no row names. Null texts are empty and hold just
    the end id; rows with equal ids follow each other; no documents give no files.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if seed is None:
        ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    else:
        ordered = rows.withColumn("place", F.rand(seed)).repartitionByRange("place").sortWithinPartitions("place").drop("place")
    parts = ordered.mapInArrow(lambda rows: write_part(rows, folder, tokenizer, length, end_id), PART).checkpoint()
    before = Window.orderBy("number", "path").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def token_documents(docs: DataFrame, tokenizer: str | None = None, seed: int | None = None) -> DataFrame:
    """Write documents as token files and read back where each one lies."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "tokens")
    parts = write_tokens(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), seed=seed)
    # A few files a task. Without a number of tasks, the short list of files would go to a single one.
    files = max(1, parts.count())
    found = parts.select("path").repartition(files, "path").mapInArrow(lambda rows: read_documents(rows, folder), DOCUMENT)
    starts = parts.select("path", F.col("start").alias("file_start"))
    return found.join(F.broadcast(starts), "path").select(
        "doc_id", (F.col("file_start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, written and read back."""
    return token_documents(read_input(spark, tables_dir, "documents"))
