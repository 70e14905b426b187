"""From raw documents to shuffled token sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that
is written as Parquet and read again as the next stage's ``docs``.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieveworks.llm import decontamination, mixing, quality, similarity, training_order
from sieveworks.session import scratch
from sieveworks.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike by 0.8 or more."""
    return similarity.keep_one_of_each(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs)


def write_token_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences in training order."""
    return training_order.order_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("training order", write_token_order),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; the last one's table is returned."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
