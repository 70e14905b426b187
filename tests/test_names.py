"""Fuzzy matching against comparing everything, and rules given as a table; names are made up for the test."""

import random

from pyspark.sql import functions as F

from sieveworks.operators import names
from sieveworks.plans import catalog as pc


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng: random.Random, word: str) -> str:
    letters = list(word)
    for _ in range(rng.randint(0, 1 + len(word) // 6)):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "ab"])
    return "".join(letters)


def test_closest_equals_comparing_with_every_word(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abc ") for _ in range(rng.randint(1, 45))) for _ in range(250)] + ["pane", "pane", ""]
    asked = [misspelt(rng, rng.choice(words)) for _ in range(250)] + ["pana", "", "zz"]
    vocabulary = spark.createDataFrame([(w, f"{k:03d}") for k, w in enumerate(words)], "word string, id string")
    got = {r.name: (r.id, round(r.score, 9)) for r in names.closest(spark.createDataFrame([(a,) for a in asked], "name string"), vocabulary).collect()}
    expected = {}
    for name in set(asked) - {""}:
        scored = [(-100 * (1 - d / n), f"{k:03d}") for k, w in enumerate(words) if w
                  for d, n in [(edits(name, w), max(len(name), len(w)))] if 20 * d <= 3 * n]
        if scored:
            expected[name] = (min(scored)[1], round(-min(scored)[0], 9))
    assert got == expected and 50 < len(expected)


def test_foods_find_their_product(spark):
    foods = spark.createDataFrame([("Pasta  Integrale!",), ("pasta integrale",), ("Pesca",), ("%%",)], "name string")
    columns = ["id", "name", "price_per_kg", "category", "url", "saturated_fat", "sugar", "fat", "carbohydrate", "energy", "protein", "fibre", "salt"]
    rows = [("9", "Pasta integrali", "2,50"), ("10", "pasta integrale.", "1.046"), ("7", "Latte", "1")]
    catalog = spark.createDataFrame([(*row, *[""] * 10, k) for k, row in enumerate(rows)], ", ".join(f"{c} string" for c in columns) + ", line_no long")
    got = {r.name: (r.product_id, r.product_name, r.price_per_kg, r.score) for r in pc.match_foods(foods, catalog).collect()}
    found = ("10", "pasta integrale.", 1.046, 100.0)
    assert got == {"Pasta  Integrale!": found, "pasta integrale": found, "Pesca": (None,) * 4, "%%": (None,) * 4}


def test_the_first_rule_in_order_names_a_label(spark):
    rules = spark.createDataFrame([("vitamina c", "C", 3), ("vnr", None, 0), ("vitamina", "other", 4), ("ferro", "Fe", 1), ("ferro", "late", 9)],
                                  "term string, name string, place int")
    labels = ["di cui Vitamina C", "Vitamina-C", "vitamina c e ferro", "Ferro (%VNR)", "vitamina B", None, "acqua"]
    df = spark.createDataFrame([(label,) for label in labels], "label string")
    named = names.named_by_rules(F.col("label"), rules)
    assert [r[0] for r in df.select(named).collect()] == ["C", "other", "Fe", None, "other", None, None]
    assert {r[0] for r in df.select(names.named_by_rules(F.col("label"), rules.limit(0))).collect()} == {None}


def test_amounts_come_from_the_cells_or_else_from_the_table(spark):
    import json

    def body(cells, table):
        return json.dumps({"displayableProduct": {"code": "1"}, "informations": [
            {"type": "SPM_VALORI_NUTRIZIONALI", "cells": cells}, {"label": "Valori nutrizionali", "value": table}]})

    table = "<tr><td>Calcio</td><td>120&nbsp;mg</td></tr><tr><td>Zinco</td><td>0,01 G</td></tr>"
    docs = spark.createDataFrame([("a", body({"Ferro": ["1,5 mg"], "Ferro tot": ["9 mg"], "Calcio VNR": ["3 mg"]}, table)),
                                  ("b", body({"Ferro": ["tracce 5"]}, table)), ("c", body({}, ""))], "key string, body string")
    rules = spark.createDataFrame([(*rule, k) for k, rule in enumerate(pc.MICRONUTRIENT_RULES)], "term string, name string, place int")
    got = {(r.code, r.nutrient): round(r.amount_mg, 9) for r in pc.named_amounts(docs, rules).collect()}
    assert got == {("a", "Ferro"): 1.5, ("b", "Calcio"): 120.0, ("b", "Zinco"): 10.0}
