"""The basket from a whole catalogue against one program over all foods; foods are made up for the test."""

import random

import numpy as np
import pytest

from sieveworks.operators import catalog_basket as cb

SCHEMA = ("id string, name string, shelf string, price_per_kg double, cap_kg double, energy double, fat double, "
          "carbohydrate double, protein double, fibre double, sugar double, salt double")


def foods(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    shelves = ["Uova", "Pesce Fresco", "Verdura Fresca", "Pane", "Olio Extra Vergine"]
    return [(f"{k:03d}", f"food {k}", rng.choice(shelves), rng.uniform(1, 30), rng.choice([0.05, 0.5, 0.5]), rng.uniform(100, 6000),
             rng.uniform(0, 300), rng.uniform(0, 800), rng.uniform(0, 350), rng.uniform(0, 150), rng.uniform(0, 200), rng.uniform(0, 15))
            for k in range(n)]


@pytest.mark.parametrize("seed", range(4))
def test_equals_one_program_over_all_foods(spark, monkeypatch, seed):
    monkeypatch.setattr(cb, "NEW_PER_ROUND", 6)
    monkeypatch.setattr(cb, "FIRST_TRY", 8)
    table = spark.createDataFrame(foods(seed, 70), SCHEMA)
    whole = cb._smallest(table.toPandas(), cb.BALANCED_DAY)
    cost, lines = cb.best_basket(table)
    assert whole.status == "Optimal" and cost == pytest.approx(whole.cost, abs=1e-7) == lines["cost"].sum()

    chosen = table.toPandas().merge(lines[["id", "kg"]], on="id")
    for name, (low, high) in cb.BALANCED_DAY.nutrients.items():
        total = (chosen[name] * chosen["kg"]).sum()
        assert total >= (low or 0) - 1e-5 and total <= (high or np.inf) + 1e-5
    assert 5 <= len(chosen) <= 12 and (chosen["kg"] >= 0.001 - 1e-9).all() and (chosen["kg"] <= chosen["cap_kg"] + 1e-9).all()
    assert chosen["kg"][chosen["shelf"] == "Verdura Fresca"].sum() >= 0.2 - 1e-7


def test_no_basket(spark):
    rows = foods(1, 40)
    no_protein = spark.createDataFrame([(*row[:8], 0.0, *row[9:]) for row in rows], SCHEMA)
    assert cb.best_basket(no_protein) is None
    assert cb.best_basket(no_protein.limit(3)) is None and cb.best_basket(no_protein.limit(0)) is None
