"""Basket planning across many scenarios (a store on a day, a diet).

Pools and constraints are plain DataFrames; only the per-scenario solve
crosses into Python, as a co-grouped ``applyInPandas`` that runs each
scenario's small mixed-integer program independently in parallel tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveworks.operators import basket_solver as bs

POOL_NUTRIENTS = ["energy", "fat", "carbohydrate", "protein", "fibre", "sugar", "salt"]
# Constraint names of the nutrients, mapped to pool columns.
NUTRIENT_NAMES = {
    "Energia": "energy",
    "Proteine": "protein",
    "Grassi": "fat",
    "Carboidrati": "carbohydrate",
    "Fibre": "fibre",
    "Zuccheri": "sugar",
    "Sale": "salt",
}
# Categories whose foods are capped at 50 g (oils and dressings), else 500 g.
SMALL_CAP_MARKERS = ("Olio", "Condimenti")
SMALL_CAP_KG = 0.05
DEFAULT_CAP_KG = 0.5


def _present(col: str, dtype: str):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) if dtype == "double" else c.isNotNull()


def food_pools(foods: DataFrame) -> DataFrame:
    """Complete, distinct candidate foods with nutrients per kg and a quantity cap."""
    needed = ["scenario_id", "name", "price_per_kg", "category", *POOL_NUTRIENTS]
    types = dict(foods.dtypes)
    complete = F.lit(True)
    for c in needed:
        complete = complete & _present(c, types[c])
    cat = F.col("category")
    small = F.lit(False)
    for marker in SMALL_CAP_MARKERS:
        small = small | cat.contains(marker)
    pools = foods.select(*needed).distinct().filter(complete & (F.col("price_per_kg") > 0))
    return pools.select(
        "scenario_id",
        "name",
        "category",
        "price_per_kg",
        F.when(small, F.lit(SMALL_CAP_KG)).otherwise(F.lit(DEFAULT_CAP_KG)).alias("cap_kg"),
        *[(F.col(c) * F.lit(10.0)).alias(c) for c in POOL_NUTRIENTS],
    )


def constraint_rows(constraints: DataFrame) -> DataFrame:
    """Constraint rows, repeated rows once."""
    return constraints.select("scenario_id", "kind", "name", "categories", "lower", "upper").distinct()


SOLUTION_SCHEMA = (
    "scenario_id string, row_kind string, status string, total_cost double, items int, nodes int, "
    "name string, category string, price_per_kg double, cap_kg double, kg double, "
    + ", ".join(f"{c} double" for c in POOL_NUTRIENTS)
)


SOLUTION_COLUMNS = [c.split()[0] for c in SOLUTION_SCHEMA.split(", ")]


_INT_COLUMNS = ("items", "nodes")
_STR_COLUMNS = ("scenario_id", "row_kind", "status", "name", "category")


def _solve_group(key, pool: pd.DataFrame, cons: pd.DataFrame) -> pd.DataFrame:
    out = _solve_scenario(key[0], pool, cons).reindex(columns=SOLUTION_COLUMNS)
    typed = {}
    for c in SOLUTION_COLUMNS:
        if c in _INT_COLUMNS:
            typed[c] = pd.array(out[c].tolist(), dtype="Int32")
        elif c in _STR_COLUMNS:
            typed[c] = out[c].astype(object).where(out[c].notna(), None)
        else:
            typed[c] = pd.to_numeric(out[c], errors="coerce").astype("float64")
    return pd.DataFrame(typed, columns=SOLUTION_COLUMNS)


def _solve_scenario(scenario, pool: pd.DataFrame, cons: pd.DataFrame) -> pd.DataFrame:
    if cons.empty:
        return pd.DataFrame(columns=SOLUTION_COLUMNS)
    pool = pool.sort_values(["name", "category", "price_per_kg"], kind="mergesort").reset_index(drop=True)
    nutr = pool[POOL_NUTRIENTS].to_numpy(dtype=float) if len(pool) else np.zeros((0, len(POOL_NUTRIENTS)))
    nutrient_bounds, variety, mins = [], [], []
    for row in cons.itertuples(index=False):
        if row.kind == "nutrient" and row.name in NUTRIENT_NAMES:
            nutrient_bounds.append((POOL_NUTRIENTS.index(NUTRIENT_NAMES[row.name]), row.lower, row.upper))
        elif row.kind == "variety":
            variety.append((row.lower, row.upper))
        elif row.kind == "category":
            mins.append(({row.name}, row.lower))
        elif row.kind == "group":
            members = set(row.categories) if row.categories is not None else set()
            mins.append((members, row.lower))
    model = bs.build_model(
        pool["price_per_kg"].to_numpy(dtype=float),
        pool["cap_kg"].to_numpy(dtype=float),
        nutr,
        list(pool["category"]),
        nutrient_bounds,
        variety,
        mins,
    )
    sol = bs.solve(model)
    base = {"scenario_id": scenario, "status": sol.status, "nodes": sol.nodes}
    if sol.status != "Optimal":
        summary = dict(base, row_kind="summary", total_cost=None, items=None)
        return pd.DataFrame([summary])
    chosen = pool[sol.q > 0].copy()
    chosen["kg"] = sol.q[sol.q > 0]
    summary = dict(base, row_kind="summary", total_cost=sol.cost, items=int((sol.q > 0).sum()))
    lines = chosen.assign(row_kind="line", status=sol.status, total_cost=sol.cost,
                          items=summary["items"], nodes=sol.nodes)
    lines = lines.drop(columns=["scenario_id"]).assign(scenario_id=scenario)
    return pd.concat([pd.DataFrame([summary]), lines], ignore_index=True)


def solve_scenarios(pools: DataFrame, constraints: DataFrame, partitions: int | None = None) -> DataFrame:
    """Summary row and chosen-food rows of every scenario that has constraints.

    The inputs are small but the solves are CPU-bound, so both sides are
    hash-partitioned by scenario into a fixed number of partitions (the
    session's parallelism by default): adaptive execution would otherwise
    coalesce the few megabytes into one partition and solve every scenario
    in a single task.  The co-group reuses that partitioning without
    another shuffle.
    """
    spark = pools.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cons = constraint_rows(constraints).repartition(n, "scenario_id")
    return (
        pools.repartition(n, "scenario_id")
        .groupBy("scenario_id")
        .cogroup(cons.groupBy("scenario_id"))
        .applyInPandas(_solve_group, SOLUTION_SCHEMA)
    )


def plan_summary(solutions: DataFrame) -> DataFrame:
    return solutions.filter(F.col("row_kind") == "summary").select("scenario_id", "status", "total_cost", "items")


def without_each_requirement(pools: DataFrame, constraints: DataFrame, infeasible: DataFrame) -> DataFrame:
    """For the ``infeasible`` scenarios, what leaving out any one requirement would do.

    Each scenario is solved again once per (kind, name) of its constraints,
    without these rows.  Such a variant is a scenario of its own, so all are
    solved in parallel.
    """
    rows = constraint_rows(constraints).join(infeasible.select("scenario_id"), "scenario_id")
    left_out = rows.select("scenario_id", F.col("kind").alias("without"), F.col("name").alias("named")).distinct().withColumn(
        "variant", F.to_json(F.struct("scenario_id", "without", "named")))
    others = rows.join(left_out, "scenario_id").filter(~(F.col("kind").eqNullSafe(F.col("without")) & F.col("name").eqNullSafe(F.col("named"))))
    solved = plan_summary(solve_scenarios(
        pools.join(left_out.select("scenario_id", "variant"), "scenario_id").drop("scenario_id").withColumnRenamed("variant", "scenario_id"),
        others.select(F.col("variant").alias("scenario_id"), "kind", "name", "categories", "lower", "upper")))
    # A scenario whose only requirement is left out is met by buying nothing.
    found = left_out.join(solved.select(F.col("scenario_id").alias("variant"), "status", "total_cost"), "variant", "left")
    return found.select(
        "scenario_id", F.col("without").alias("kind"), F.col("named").alias("name"),
        F.coalesce(F.col("status") == "Optimal", F.lit(True)).alias("solvable"),
        F.when(F.col("status").isNull(), 0.0).otherwise(F.col("total_cost")).alias("total_cost"))


def basket_lines(solutions: DataFrame) -> DataFrame:
    """Shopping lines of each optimal basket: foods above 1 g with grams, cost and nutrient amounts."""
    lines = solutions.filter((F.col("row_kind") == "line") & (F.col("kg") > bs.MIN_KG))
    return lines.select(
        "scenario_id",
        "name",
        "category",
        "kg",
        (F.col("kg") * F.lit(1000.0)).alias("grams"),
        (F.col("price_per_kg") * F.col("kg")).alias("cost"),
        *[(F.col(c) * F.col("kg")).alias(c) for c in POOL_NUTRIENTS],
    )


def basket_totals(lines: DataFrame, summary: DataFrame, constraints: DataFrame) -> DataFrame:
    """Cost and nutrient totals of each optimal basket beside the scenario's bounds."""
    sums = lines.groupBy("scenario_id").agg(
        F.sum("cost").alias("cost"), *[F.sum(c).alias(c) for c in POOL_NUTRIENTS]
    )
    optimal = summary.filter(F.col("status") == "Optimal").select("scenario_id")
    sums = optimal.join(sums, "scenario_id", "left")
    col_of = F.create_map(*[F.lit(x) for kv in NUTRIENT_NAMES.items() for x in kv])
    bounds = (
        constraint_rows(constraints)
        .filter((F.col("kind") == "nutrient") & F.col("name").isin(*NUTRIENT_NAMES))
        .groupBy("scenario_id", "name")
        .agg(F.max("lower").alias("lower"), F.min("upper").alias("upper"))
        .withColumn("_col", F.element_at(col_of, F.col("name")))
    )
    long = sums.unpivot(
        ["scenario_id"], ["cost", *POOL_NUTRIENTS], "_col", "total"
    ).withColumn("total", F.coalesce(F.col("total"), F.lit(0.0)))
    nutrient_rows = bounds.join(long, ["scenario_id", "_col"], "inner").select(
        "scenario_id", "name", "total", "lower", "upper"
    )
    cost_rows = long.filter(F.col("_col") == "cost").select(
        "scenario_id",
        F.lit("cost").alias("name"),
        "total",
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    return nutrient_rows.unionByName(cost_rows)


def constraint_coverage(pools: DataFrame, constraints: DataFrame) -> DataFrame:
    """How many pool foods each category or group minimum can draw on.

    Group members are exploded into (scenario, member category) keys and
    joined to per-(scenario, category) pool counts: an equi-join on a fine
    key, never the pairs of a scenario's rows.
    """
    rows = (
        constraint_rows(constraints)
        .filter(F.col("kind").isin("category", "group"))
        .select("scenario_id", "kind", "name", "categories")
        .dropDuplicates(["scenario_id", "kind", "name"])
    )
    members = rows.select(
        "scenario_id",
        "kind",
        "name",
        F.explode_outer(
            F.when(F.col("kind") == "category", F.array(F.col("name"))).otherwise(F.array_distinct("categories"))
        ).alias("member"),
    )
    per_cat = pools.groupBy("scenario_id", F.col("category").alias("member")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = pools.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("pool_size"))
    counted = (
        members.join(per_cat, ["scenario_id", "member"], "left")
        .groupBy("scenario_id", "kind", "name")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("foods"))
    )
    return counted.join(sizes, "scenario_id", "left").select(
        "scenario_id",
        "kind",
        "name",
        "foods",
        F.coalesce(F.col("pool_size"), F.lit(0)).cast("long").alias("pool_size"),
        (F.col("foods") > 0).alias("applied"),
    )


def category_spend(lines: DataFrame) -> DataFrame:
    """Spend per (scenario, category) of the basket lines, with its share of the basket."""
    per_cat = lines.groupBy("scenario_id", "category").agg(
        F.count(F.lit(1)).alias("foods"), F.sum("kg").alias("kg"), F.sum("cost").alias("cost")
    )
    totals = lines.groupBy("scenario_id").agg(F.sum("cost").alias("_total"))
    return per_cat.join(totals, "scenario_id").select(
        "scenario_id", "category", F.col("foods").cast("long").alias("foods"), "kg", "cost",
        F.when(F.col("_total") > 0, F.col("cost") / F.col("_total")).alias("cost_share"),
    )
