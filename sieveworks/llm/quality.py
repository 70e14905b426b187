"""Text quality from hashed word n-grams and a logistic regression.

The regression is fitted by follow-the-regularised-leader updates on a
bounded sample of labelled documents, in one task, and gives a weight vector
of fixed length.  Scoring is one sparse dot product per document, wherever
the document is read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sieveworks.sources.tables import read_table

# A word, or a run of signs: "STOP!!" has two tokens.
TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 18
# Labelled documents the regression is fitted on, at most.
SAMPLE_ROWS = 10_000
PASSES = 10
KEEP_FROM = 0.3
REMEMBERED_TOKENS = 100_000
_REPEAT = 97  # bucket of a token followed by itself, whatever the token


class TokenHashes(dict):
    """Hash by token, filled as tokens appear."""

    def __missing__(self, token: str) -> int:
        if len(self) > REMEMBERED_TOKENS:
            self.clear()
        value = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        if len(token) <= 64:
            self[token] = value
        return value


def features(text: str | None, hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's one- and two-token runs, and their values.

    A value is the root of the bucket's share of all runs, so the length of
    a text does not matter and the values' squares add up to one.
    """
    tokens = TOKEN.findall(text) if text else []
    if not tokens:
        return np.zeros(0, np.int64), np.zeros(0)
    one = np.fromiter(map(hashes.__getitem__, tokens), np.int64, len(tokens))
    two = (one[:-1] * 0x9E3779B1 + one[1:]) >> 7
    two[one[:-1] == one[1:]] = _REPEAT
    buckets, counts = np.unique(np.concatenate([one, two]) & (BUCKETS - 1), return_counts=True)
    return buckets, np.sqrt(counts / counts.sum())


def fit(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES, rate: float = 3.0,
        l1: float = 0.3, l2: float = 0.1) -> np.ndarray:
    """Weights by bucket, the last one for the intercept.

    Each coordinate keeps its summed gradients and squared gradients; its
    weight is the regularised minimum given these, zero while the evidence
    stays under ``l1``.
    """
    examples = [(np.append(b, BUCKETS), np.append(x, 1.0), y) for b, x, y in examples]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((1.0 + np.sqrt(n[at])) / rate + l2))

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(examples)):
            at, x, y = examples[k]
            w = weights(at)
            gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    return weights(np.arange(BUCKETS + 1))


def _fit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, examples = TokenHashes(), []
    for batch in batches:
        examples += [(*features(text, hashes), int(label)) for text, label in zip(batch["text"], batch["quality"])]
    yield pd.DataFrame({"weights": [fit(examples).astype(np.float32).tobytes()]})


def held_out(key: Column) -> Column:
    """Whether a document is one of the fifth that is kept for tests and never learnt from."""
    return F.crc32(key.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from at most ``sample_rows`` labelled documents that are not held out.

    The sample is the labels first by hash of their doc_id, the same in
    every run.  A document labelled both ways counts as 0.  Without labelled
    documents all weights are zero and every score is a half.
    """
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        .select(F.col("doc_id").alias("labelled"), "quality")
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))  # sample_rows at most
        .repartition(1).sortWithinPartitions("doc_id", "text").select("text", "quality")
        .mapInPandas(_fit_rows, "weights binary").collect()
    )
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros(BUCKETS + 1, np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """A column with the chance that a text is good; null and empty texts get the intercept's."""
    sent = spark.sparkContext.broadcast(weights)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, w = TokenHashes(), sent.value.astype(float)
        for batch in texts:
            found = (features(text, hashes) for text in batch)
            sums = np.array([w[buckets] @ values for buckets, values in found], float) + w[-1]
            yield pd.Series(1.0 / (1.0 + np.exp(-np.clip(sums, -35, 35))))

    return F.pandas_udf(score, DoubleType())(text)


def score_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Score and decision for every row of ``docs``, from its text alone."""
    score = quality_score(docs.sparkSession, train(docs, labels), docs["text"])
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= keep_from).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, all columns as they were."""
    return docs.filter(quality_score(docs.sparkSession, train(docs, labels), docs["text"]) >= keep_from)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, to drop boilerplate, shouting and loops before training."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
