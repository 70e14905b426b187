"""Parsing of awkward pages and bodies, deep menus and large numbering; all inputs are made up for the test."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F
from sieveworks.operators.incremental import number_within_groups
from sieveworks.operators.responses import is_json_object
from sieveworks.operators.titles import title_items
from sieveworks.sources import html as H
from sieveworks.sources.html import parse
from sieveworks.sources.tables import read_table


def test_only_whole_json_objects_count(spark):
    bodies = {'{"a":1}': True, ' {"a": [1, {"b": "}"}]} ': True, "{}": True, '{"a":1} trailing': False, '{"a":1}}': False,
              "{'a':1}": False, '{"a":1},{"b":2}': False, '{"a":': False, "[1]": False, "": False, None: False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in df.select("body", is_json_object(F.col("body")).alias("ok")).collect()} == bodies


def test_numbering_keeps_every_row_of_a_wide_table(spark):
    rows = spark.range(200_000).select("id", (F.col("id") % 3 == 0).alias("g"), F.repeat(F.lit("x"), 20).alias("more"))
    got = number_within_groups(rows, ["g"], [F.col("id").desc()], "n")
    per = got.groupBy("g").agg(F.count("*").alias("rows"), F.count_distinct("n").alias("numbers"), F.min("n").alias("low"), F.max("n").alias("high"))
    assert sorted(tuple(r)[1:] for r in per.collect()) == [(66_667, 66_667, 1, 66_667), (133_333, 133_333, 1, 133_333)]


def test_a_table_without_a_required_column_fails(spark, tmp_path):
    spark.createDataFrame([("1", "x")], "id string, name string").write.parquet(str(tmp_path / "catalog.parquet"))
    with pytest.raises(ValueError, match="url"):
        read_table(spark, str(tmp_path), "catalog")


def test_tags_that_never_end_become_text_in_one_pass():
    rng = random.Random(2)
    for _ in range(3000):
        page = "".join(rng.choice(["<", ">", '"', "'", "a", " ", "</", "<b ", "é"]) for _ in range(rng.randint(0, 14)))
        expected = list(page)
        for k, sign in enumerate(page):
            if sign == "<" and (page[k + 1:k + 2].isalpha() or page[k + 1:k + 2] == "/") and page[k + 1:k + 2] != "é":
                if not re.match(r"""<(?:"[^"]*"|'[^']*'|[^"'>])*>""", page[k:]):
                    expected[k] = "&lt;"
            elif sign == "<" and ">" not in page[k:]:
                expected[k] = "&lt;"
        assert H.closed_tags(page) == "".join(expected)
    for piece in ("<p ", '<a b="', "<!-- ", "<li>x", "</a "):
        started = time.process_time()
        H.parse(piece * (1_000_000 // len(piece)))
        assert time.process_time() - started < 10  # reading each rest of the page again would take hours
