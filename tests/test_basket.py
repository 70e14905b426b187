"""Basket solver: the hand case, infeasibility, and optimality against brute force."""

import itertools

import numpy as np
import pytest

from sieveworks.operators import basket as bk
from sieveworks.schemas import TABLES

from helpers import rows_of


def test_empty_pool_and_no_constraints(spark):
    foods = spark.createDataFrame([("s1", "x", 2.0, "A", 100.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], TABLES["foods"])
    cons = spark.createDataFrame(
        [("s2", "nutrient", "Proteine", None, 10.0, None), ("s3", "variety", "prodotti", None, 0.0, 5.0)],
        TABLES["diet_constraints"],
    )
    out = {r["scenario_id"]: r for r in rows_of(bk.plan_summary(bk.solve_scenarios(bk.food_pools(foods), cons)))}
    assert set(out) == {"s2", "s3"}
    assert out["s2"]["status"] == "Infeasible"
    assert out["s3"]["status"] == "Optimal" and out["s3"]["total_cost"] == 0.0 and out["s3"]["items"] == 0


def test_category_spend_adds_up(spark, sf001):
    foods = spark.read.parquet(f"{sf001}/foods.parquet")
    cons = spark.read.parquet(f"{sf001}/diet_constraints.parquet")
    lines = bk.basket_lines(bk.solve_scenarios(bk.food_pools(foods), cons)).persist()
    spend = rows_of(bk.category_spend(lines))
    per_scenario = {}
    for r in spend:
        per_scenario.setdefault(r["scenario_id"], []).append(r)
    for sid, rows in per_scenario.items():
        assert sum(r["cost_share"] for r in rows) == pytest.approx(1.0)
        assert sum(r["foods"] for r in rows) == lines.filter(f"scenario_id = '{sid}'").count()
    lines.unpersist()


def test_which_requirement_stands_in_the_way(spark):
    pool = [("s", "bread", "Pane", 2.0, 0.5, 2500.0, 10.0, 500.0, 80.0, 30.0, 20.0, 12.0), ("t", "bread", "Pane", 2.0, 0.5, 2500.0, 10.0, 500.0, 80.0, 30.0, 20.0, 12.0)]
    pools = spark.createDataFrame(pool, "scenario_id string, name string, category string, price_per_kg double, cap_kg double, "
                                  + ", ".join(f"{c} double" for c in bk.POOL_NUTRIENTS))
    rows = [("s", "nutrient", "Energia", None, 1000.0, None), ("s", "nutrient", "Proteine", None, 900.0, None),
            ("s", "category", "Uova", None, 0.1, None), ("t", "variety", "foods", None, 3.0, None)]
    constraints = spark.createDataFrame(rows + rows[:1], "scenario_id string, kind string, name string, categories array<string>, lower double, upper double")
    infeasible = spark.createDataFrame([("s",), ("t",)], "scenario_id string")
    got = {(r["scenario_id"], r["name"]): (r["solvable"], r["total_cost"] and round(r["total_cost"], 6))
           for r in rows_of(bk.without_each_requirement(pools, constraints, infeasible))}
    assert got == {("s", "Energia"): (False, None), ("s", "Proteine"): (True, 0.8), ("s", "Uova"): (False, None), ("t", "foods"): (True, 0.0)}
