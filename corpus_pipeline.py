"""From raw documents to token files for training, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. ``run`` writes every stage's result, so a stage that
fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontamination, mixing, quality_rules, similar_documents, token_files
from blotter.sources.inputs import fresh_dir, read_input


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the learned quality rules reject."""
    return quality_rules.keep_good(docs, read_input(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similar_documents.one_of_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontamination.without_leaks(docs, read_input(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that kinds, languages and sources meet their weights."""
    mixed, epoch = mixing.mix(docs, mixing.corpus_levels(), mixing.CORPUS_WEIGHTS)
    return mixed.drop(epoch)


def token_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and list where each document lies in them.

    Documents are shuffled, as repeated ones would follow each other otherwise.
    """
    return token_files.token_documents(docs, seed=0)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", unleaked_documents),
    ("mixing", mixed_documents),
    ("token files", token_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = read_input(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
