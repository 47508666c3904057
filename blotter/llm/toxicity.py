"""Toxicity scores from weak supervision.

Many weak voters, each a word or a word stem, look at a document. A generative
model of their votes estimates how often each fires on toxic and on harmless
documents and which voters repeat each other, and turns votes into a
probability per document. A linear classifier learns those probabilities from
more words than the voters know, and scores every document.

Voters come from labelled documents, so they suit whatever languages the corpus
has; no word list is built in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from blotter.llm.words import PLAIN_WORDS
from blotter.sources.inputs import read_input

# The model is fitted on at most this many labelled documents, the first in hash order.
MAX_LABELLED = 10_000
MAX_VOTERS = 64
MAX_WEIGHTS = 512
MIN_FIRED = 5
STEMS = (3, 4, 5, 6)
SLOTS = 1 << 22
ROUNDS = 25
LABEL_TRUST = 0.95
RIDGE = 1.0


def word_slots(word: bytes) -> tuple[int, ...]:
    """Hash slots of a word and of its stems."""
    text = word.decode("utf-8", "replace")
    parts = {text[:k] for k in STEMS if len(text) > k}
    return tuple(xxh3_64_intdigest(p.encode()) % SLOTS for p in (f"={text}", *(f"^{p}" for p in parts)))


def distinct_words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode("utf-8", "replace").translate(PLAIN_WORDS).split())


@dataclass
class Votes:
    """Slots found in each document: ``slots[i]`` occurs in document ``docs[i]``."""

    slots: np.ndarray
    docs: np.ndarray
    n_docs: int

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.slots, None if weights is None else weights[self.docs], SLOTS)

    def matrix(self, chosen: np.ndarray) -> np.ndarray:
        place = np.full(SLOTS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        at = place[self.slots]
        found = np.zeros((self.n_docs, len(chosen)), np.float32)
        found[self.docs[at >= 0], at[at >= 0]] = 1
        return found


def choose_voters(votes: Votes, toxic: np.ndarray) -> np.ndarray:
    """Slots that mark toxic documents; each next one is chosen for those still little covered."""
    positive, harmless = votes.count(toxic.astype(float)), votes.count((~toxic).astype(float))
    lift = np.log((positive + 0.5) / (toxic.sum() + 1)) - np.log((harmless + 0.5) / ((~toxic).sum() + 1))
    lift[(positive < MIN_FIRED) | (lift < 1)] = 0
    open_, voters = toxic.astype(float), []
    while len(voters) < MAX_VOTERS:
        gain = votes.count(open_) * lift
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        voters.append(best)
        lift[best] = 0
        open_[votes.docs[votes.slots == best]] *= 0.5
    return np.array(voters, np.int64)


def label_model(fired: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Probability that each document is toxic, from all its votes.

    Expectation maximisation estimates how often each voter fires in either
    class. The given label is one more voter, right with ``LABEL_TRUST``, so that
    wrong labels can be outvoted. Within each class, voters that fire together
    count for less.
    """
    belief = np.where(toxic, LABEL_TRUST, 1 - LABEL_TRUST)
    given = np.log(belief / (1 - belief))
    for _ in range(ROUNDS):
        rates, overlap = [], np.zeros((fired.shape[1],) * 2)
        for weight in (belief, 1 - belief):
            rate = (weight @ fired + 0.5) / (weight.sum() + 1)
            rest = fired - rate
            together = (rest * weight[:, None]).T @ rest / max(weight.sum(), 1)
            scale = np.sqrt(np.maximum(np.diag(together), 1e-9))
            overlap = np.maximum(overlap, np.clip(together / np.outer(scale, scale), 0, 1) ** 2)
            rates.append(rate)
        trust = 1 / overlap.sum(axis=1).clip(1)
        on, off = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = given + fired @ (trust * (on - off)) + (trust * off).sum()
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def linear_weights(found: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """Ridge logistic regression on probabilities, by Newton's method; the last weight is the constant."""
    x = np.hstack([found, np.ones((len(found), 1), np.float32)]).astype(np.float64)
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
        w += np.linalg.solve(curve + np.diag(penalty), x.T @ (belief - p) - penalty * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[dict[int, float], float]:
    """Weights by slot, and the constant, learned from labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1; others and nulls are ignored).
    Without labels of both kinds every document gets the same score: the share
    of toxic labels, 0 if there are none.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))

    def extract(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            slots = [sorted({s for w in distinct_words(t) for s in word_slots(w)}) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(slots, pa.list_(pa.int32()))], ["toxic", "slots"])

    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(extract, "toxic int, slots array<int>").toArrow()
    toxic = known["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return {}, 30.0 if len(toxic) and toxic.all() else -30.0
    slots = known["slots"].combine_chunks()
    votes = Votes(slots.flatten().to_numpy(), np.repeat(np.arange(len(slots), dtype=np.int32), np.diff(slots.offsets.to_numpy())), len(slots))
    voters = choose_voters(votes, toxic)
    if not len(voters):
        share = toxic.mean()
        return {}, float(np.log(share / (1 - share)))
    belief = label_model(votes.matrix(voters), toxic)
    # Words and stems whose presence says most about the probabilities.
    seen, with_ = votes.count().astype(float), votes.count(belief)
    expected = seen * belief.mean()
    says = np.where(seen >= MIN_FIRED, (with_ - expected) ** 2 / (expected * (1 - belief.mean()) + 1), 0)
    picked = np.union1d(voters, np.argsort(-says)[:MAX_WEIGHTS - len(voters)])
    w = linear_weights(votes.matrix(picked), belief)
    return dict(zip(picked.tolist(), w[:-1].tolist())), float(w[-1])


def score(docs: DataFrame, weights: dict[int, float], constant: float) -> DataFrame:
    """``doc_id`` and the ``score`` of each whole text, from 0 to 1; null texts count as empty."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, ...]] = {}
        for batch in rows:
            odds = []
            for text in batch.column(1).to_pylist():
                found = set()
                for word in distinct_words(text):
                    slots = known.get(word)
                    if slots is None:
                        if len(known) >= 500_000:
                            known.clear()
                        slots = known[word] = tuple(s for s in word_slots(word) if s in weights)
                    if slots:
                        found.update(slots)
                odds.append(constant + sum(weights[s] for s in sorted(found)))
            values = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw a held-out label."""
    docs = read_input(spark, tables_dir, "documents")
    labels = read_input(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score(docs, *fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
