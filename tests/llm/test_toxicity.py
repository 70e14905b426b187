"""The toxicity model: its parts by hand, the whole on held-out labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sieveworks.llm import toxicity


def test_isotonic_steps_rise_and_pool():
    scores, chances = toxicity.isotonic(np.array([1.0, 2.0, 3.0, 4.0, 4.0]), np.array([0, 1, 0, 1, 1]))
    assert scores.tolist() == [1, 2, 4] and chances.tolist() == [0, 0.5, 1]


def test_features_see_disguise_shouting_and_whom_it_is_aimed_at():
    signs = toxicity.TokenSigns({"fool": toxicity.STRONG_WORD, "silly": toxicity.WEAK_WORD})
    found = toxicity.features("You are a f0ol, a SILLY one! ok", signs)
    assert found[:5] == pytest.approx(np.array([1, 1, 1, 1, 1]) / 8) and found[-1] == 1.0
    assert not toxicity.features(None, signs).any() and not toxicity.features(" \n", signs).any()


def test_copies_of_a_text_teach_no_words():
    texts = ["you utter fool"] * 50 + [f"{k}x fool {k}y" for k in range(5)] + [f"good day {k}" for k in range(50)]
    toxic = np.array([1] * 55 + [0] * 50)
    assert set(toxicity.Contexts(texts, toxic, toxic).lexicon()) == {"fool", "fool-"}


def test_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = toxicity.document_toxicity(spark, tables).join(labels, "doc_id").filter("held_out")
    caught, left = got.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
                           F.avg(F.when(F.col("toxic") == 0, 1 - F.col("predicted")))).first()
    assert caught > 0.9 and left > 0.98


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (None, "You FOOL", None), (4, "a " * 100_000, "z")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (4, 1), (4, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = toxicity.score_documents(docs, known).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
