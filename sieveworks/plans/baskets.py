"""Basket-planning queries: pools, coverage, optimal baskets, lines and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators import basket as bk
from sieveworks.operators import catalog as cat
from sieveworks.operators import catalog_basket
from sieveworks.plans.catalog import recategorize_catalog
from sieveworks.session import stage
from sieveworks.sources.tables import read_table


def _pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.food_pools(read_table(spark, tables_dir, "foods"))


def _solutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.solve_scenarios(_pools(spark, tables_dir), read_table(spark, tables_dir, "diet_constraints"))


def food_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete, distinct candidate foods per scenario, nutrients per kg, with a quantity cap."""
    return _pools(spark, tables_dir)


def catalog_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foods a basket can be planned from, taken from the collected catalogue with its categories filled."""
    products = cat.first_products(read_table(spark, tables_dir, "catalog")).drop("category")
    foods = products.join(recategorize_catalog(spark, tables_dir).select("line_no", "category"), "line_no").filter(
        (F.col("name") != "") & ~cat.is_missing_category(F.col("category")))
    return bk.food_pools(foods.withColumnRenamed("id", "scenario_id")).withColumnRenamed("scenario_id", "id")


def plan_catalog_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest balanced basket that the collected catalogue offers, as one row with its lines."""
    foods = catalog_foods(spark, tables_dir).withColumn("shelf", F.element_at(F.split("category", " -> "), -1))
    found = catalog_basket.best_basket(stage(foods.drop("category"), "basket"))
    row = ("Optimal", float(found[0]), [tuple(line) for line in found[1].itertuples(index=False)]) if found else ("Infeasible", None, [])
    return spark.createDataFrame(
        [row], "status string, total_cost double, lines array<struct<id: string, name: string, kg: double, cost: double>>")


def constraint_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool foods each category or group minimum can draw on, and whether it applies."""
    return bk.constraint_coverage(_pools(spark, tables_dir), read_table(spark, tables_dir, "diet_constraints"))


def plan_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, least cost and item count of the optimal basket per scenario."""
    return bk.plan_summary(_solutions(spark, tables_dir))


def explain_infeasible_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario without a basket and per requirement, whether leaving it out gives one, and at what cost."""
    pools, constraints = stage(_pools(spark, tables_dir), "basket"), read_table(spark, tables_dir, "diet_constraints")
    summary = bk.plan_summary(bk.solve_scenarios(pools, constraints))
    infeasible = stage(summary.filter("status = 'Infeasible'").select("scenario_id"), "basket")
    return bk.without_each_requirement(pools, constraints, infeasible)


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopping lines of each optimal basket: kg, grams, cost and nutrient amounts."""
    return bk.basket_lines(_solutions(spark, tables_dir))


def basket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each optimal basket's cost and nutrient totals beside the scenario's bounds."""
    solutions = stage(_solutions(spark, tables_dir), "basket")
    return bk.basket_totals(
        bk.basket_lines(solutions), bk.plan_summary(solutions), read_table(spark, tables_dir, "diet_constraints")
    )


def basket_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per optimal basket and category: foods, kg, cost and share of the basket's cost."""
    return bk.category_spend(bk.basket_lines(_solutions(spark, tables_dir)))
