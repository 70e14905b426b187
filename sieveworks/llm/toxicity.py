"""Toxic text from few dense features, boosted trees and isotonic calibration.

A lexicon is learnt from labelled texts: words, and starts of words for
languages that inflect, that stand in many contexts of toxic texts and in few
of others.  A text becomes a handful of numbers: how dense such words are, how
often they are near a "you", and how many words shout or hide letters behind
signs.  Boosted trees turn these into a score, and an isotonic step function
learnt on other texts turns the score into a chance.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sieveworks.sources.tables import read_table

# Labelled documents the model is fitted on, at most.
SAMPLE_ROWS = 6_000
TOXIC_FROM = 0.3
# Letters that stand for all inflections of a word.
START = 4
# How much likelier a lexicon word is in toxic texts, and the contexts it must have been seen in.
STRONG, WEAK, LEAST_CONTEXTS = 30.0, 6.0, 3
FOLDS = 5
N_FEATURES = 8
REMEMBERED_WORDS = 100_000

# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted".split())
# Signs and digits that stand for letters, and those letters.
DISGUISE = str.maketrans("013457@$!|*", "oieastasiii")
NEAR = 4  # words between an insult and the "you" it is aimed at, at most
STRONG_WORD, WEAK_WORD, YOU, CAPITALS, SHOUT, HIDDEN, DISGUISED = (1 << k for k in range(7))
_HIDDEN = re.compile(r"[^\W\d_][\d@$!|*]+[^\W\d_]")
_EDGES = " \t\n.,;:!?\"'()[]{}<>«»„“”‘’¡¿…-–—"


def word_of(token: str) -> str:
    """A token in lower case without the signs around it."""
    return token.strip(_EDGES).lower()


def _number(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


class Contexts:
    """The neighbours that each term of some labelled texts has, text fold by text fold.

    What counts is the number of different neighbours, so a text that was
    copied a hundred times weighs as one.
    """

    def __init__(self, texts: list[str], toxic: np.ndarray, fold: np.ndarray):
        seen: dict[str, int] = {}
        met = [np.zeros((2, 0), np.int64)]
        for text, label, part in zip(texts, toxic, fold):
            words = [word for word in map(word_of, text.split()) if word]
            around = np.array([0, *map(_number, words), 0], np.int64)
            around = (around[:-2] * 31 + around[2:]) & 0x7FFFFFFF
            for form in (words, [word[:START] + "-" for word in words]):
                term = np.fromiter((seen.setdefault(each, len(seen)) for each in form), np.int64, len(form))
                met.append(np.stack([term << 32 | around << 1 | int(label), np.full(len(form), part)]))
        self.names = np.array(list(seen), object)
        every = np.concatenate(met, axis=1)
        self.met, self.fold = every[:, np.argsort(every[0], kind="stable")]

    def lexicon(self, without: int | None = None) -> dict[str, int]:
        """Terms of toxic texts, strong or weak, learnt without one fold.

        A start of a word is written with a trailing ``-``.
        """
        met = self.met[self.fold != without] if without is not None else self.met
        met = met[np.diff(met, prepend=-1) > 0]
        bad, good = (np.bincount(met[met & 1 == label] >> 32, minlength=len(self.names)) for label in (1, 0))
        ratio = (bad + 0.1) / max(1, bad.sum()) / ((good + 0.1) / max(1, good.sum()))
        found = np.flatnonzero((bad >= LEAST_CONTEXTS) & (ratio >= WEAK))
        return {self.names[k]: STRONG_WORD if ratio[k] >= STRONG else WEAK_WORD for k in found}


class TokenSigns(dict):
    """What a token says about its text, as bits by token, filled as tokens appear."""

    def __init__(self, lexicon: dict[str, int]):
        super().__init__()
        self.tier = lexicon

    def _tier(self, word: str) -> int:
        found = self.tier.get(word, 0) | self.tier.get(word[:START] + "-", 0)
        return STRONG_WORD if found & STRONG_WORD else found

    def __missing__(self, token: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        word = word_of(token)
        signs = self._tier(word) | YOU * (word in SECOND_PERSON) | SHOUT * ("!" in token)
        if len(word) > 2 and token.isupper():
            signs |= CAPITALS
        if not word.isalpha() and _HIDDEN.search(token):
            signs |= HIDDEN | DISGUISED * (self._tier(word.translate(DISGUISE)) == STRONG_WORD)
        if len(token) <= 64:
            self[token] = signs
        return signs


def features(text: str | None, signs: TokenSigns) -> np.ndarray:
    """The numbers a text is judged by; all zero without words."""
    tokens = text.split() if text else []
    found = np.fromiter(map(signs.__getitem__, tokens), np.uint8, len(tokens))
    counts = np.array([np.count_nonzero(found & sign) for sign in (STRONG_WORD | DISGUISED, WEAK_WORD, CAPITALS, SHOUT, HIDDEN)])
    insults, you = np.flatnonzero(found & (STRONG_WORD | DISGUISED)), np.flatnonzero(found & YOU)
    aimed = 0.0
    if len(insults) and len(you):
        after = np.searchsorted(you, insults)
        gaps = np.minimum(np.abs(insults - you[np.minimum(after, len(you) - 1)]), np.abs(insults - you[np.maximum(after - 1, 0)]))
        aimed = np.mean(gaps <= NEAR)
    return np.array([*counts / max(1, len(tokens)), np.log1p(counts[0]), np.log1p(counts[1]), aimed])


class Trees:
    """Boosted trees whose nodes of one level ask the same question, so a text's leaf is a number of bits."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, l2: float = 1.0):
        self.rounds, self.depth, self.rate, self.bins, self.l2 = rounds, depth, rate, bins, l2
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        share = (y.sum() + 0.5) / (len(y) + 1.0)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column[column > column.min()] if np.ptp(column) else column,
                                      np.linspace(0, 1, self.bins))) for column in x.T]
        questions = [(k, cut - 1e-12) for k, each in enumerate(cuts) for cut in each]
        answers = np.array([x[:, k] > cut for k, cut in questions])
        total = np.full(len(y), self.base)
        for _ in range(self.rounds):
            chance = 1.0 / (1.0 + np.exp(-total))
            gradient, weight, leaf, asked = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                gain = []
                for answer in answers:
                    at = leaf | answer << level
                    gain.append((np.bincount(at, gradient) ** 2 / (np.bincount(at, weight) + self.l2)).sum())
                best = int(np.argmax(gain))
                asked.append(questions[best])
                leaf |= answers[best].astype(np.int64) << level
            size = 1 << self.depth
            values = self.rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + self.l2)
            self.trees.append((asked, values))
            total += values[leaf]
        return self

    def __call__(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for asked, values in self.trees:
            total += values[sum((x[:, k] > cut).astype(np.int64) << level for level, (k, cut) in enumerate(asked))]
        return total


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the labels: scores, and the chance from each on.

    Neighbouring steps that would fall are pooled until none does.
    """
    steps: list[list[float]] = []
    for score, count, hits in zip(*_by_score(scores, labels)):
        steps.append([score, count, hits])
        while len(steps) > 1 and steps[-2][2] * steps[-1][1] >= steps[-1][2] * steps[-2][1]:
            _, count, hits = steps.pop()
            steps[-1][1] += count
            steps[-1][2] += hits
    return np.array([step[0] for step in steps]), np.array([step[2] / step[1] for step in steps])


def _by_score(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, place = np.unique(scores, return_inverse=True)
    return values, np.bincount(place, minlength=len(values)), np.bincount(place, labels, len(values))


class Model:
    """Lexicon, trees and calibration, small enough to travel with every task."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        """Learn from texts with labels 0 and 1.

        A text's features for the trees come from a lexicon that was learnt
        without its fold, and the last fold only calibrates.
        """
        fold = np.array([_number(text) % FOLDS for text in texts], np.int64)
        contexts, x = Contexts(texts, toxic, fold), np.zeros((len(texts), N_FEATURES))
        for k in range(FOLDS):
            signs = TokenSigns(contexts.lexicon(without=k))
            for i in np.flatnonzero(fold == k):
                x[i] = features(texts[i], signs)
        self.lexicon = contexts.lexicon()
        last = fold == FOLDS - 1
        if last.all() or not last.any():
            last = np.arange(len(texts)) % 2 == 0
        self.trees = Trees().fit(x[~last], toxic[~last])
        self.scores, self.chances = isotonic(self.trees(x[last]), toxic[last])

    def __call__(self, texts: list[str | None], signs: TokenSigns) -> np.ndarray:
        x = np.array([features(text, signs) for text in texts]).reshape(-1, N_FEATURES)
        return np.interp(self.trees(x), self.scores, self.chances) if len(texts) else np.zeros(0)


def _fit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches) or [pd.DataFrame({"text": [], "toxic": []})])
    if len(rows) > 1:
        yield pd.DataFrame({"model": [pickle.dumps(Model(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64)))]})


def held_out(key: Column) -> Column:
    """Whether a document is one of the quarter that is kept for tests and never learnt from."""
    return F.crc32(key.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """A model of at most ``sample_rows`` labelled documents that are not held out.

    The sample is the labels first by hash of their doc_id, the same in every
    run.  A document labelled both ways counts as toxic.  None with fewer than
    two labelled texts.
    """
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        .select(F.col("doc_id").alias("labelled"), "toxic")
    )
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))  # sample_rows at most
        .repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")
        .mapInPandas(_fit_rows, "model binary").collect()
    )
    return pickle.loads(rows[0]["model"]) if rows else None


def toxicity(spark: SparkSession, model: Model | None, text: Column) -> Column:
    """A column with the chance that a text is toxic; 0 for all texts without a model."""
    if model is None:
        return F.lit(0.0)
    sent = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        signs = TokenSigns(sent.value.lexicon)
        for batch in texts:
            yield pd.Series(sent.value(batch.tolist(), signs))

    return F.pandas_udf(score, DoubleType())(text)


def score_documents(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Score and decision for every row of ``docs``, from its text alone.

    Null and empty texts are scored like a text without any sign of toxicity.
    """
    score = toxicity(docs.sparkSession, train(docs, labels), docs["text"])
    return docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxic_from).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to insult or threaten, to keep such text out of training."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
