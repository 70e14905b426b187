"""The least-cost basket from a catalogue of any size, by column generation.

A few foods are enough to state what each requirement costs: one more gram of
protein, one gram of salt less.  Spark prices every food of the catalogue at
these rates and hands back the few that would make the basket cheaper.  When
none is left, the rates give a lower bound for any basket.  Only foods that fit
between this bound and a basket already found can be part of a better one, and
a small mixed-integer program over these settles the basket exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.operators import basket_solver as bs

# Foods that join the small program per round, and that the first basket is looked for among.
NEW_PER_ROUND, FIRST_TRY = 20, 25


@dataclass(frozen=True)
class Diet:
    """What a basket has to hold: bounds per nutrient, a number of foods, and least kg per group of categories."""

    nutrients: dict[str, tuple[float | None, float | None]]
    foods: tuple[int, int]
    groups: tuple[tuple[frozenset[str], float], ...] = ()


# A balanced day: kcal and grams, kg per group of shelf names.
BALANCED_DAY = Diet(
    {"energy": (1900, 2000), "protein": (150, None), "fat": (50, 60), "carbohydrate": (200, 230), "fibre": (30, None),
     "sugar": (None, 50), "salt": (None, 5)},
    (5, 12),
    ((frozenset({"Verdura Fresca"}), 0.2), (frozenset({"Frutta Fresca"}), 0.15), (frozenset({"Olio Extra Vergine"}), 0.02),
     (frozenset({"Pollo E Tacchino", "Pesce Fresco", "Uova", "Carne Bovina", "Pesce E Carne In Scatola"}), 0.2)),
)


@dataclass(frozen=True)
class _Need:
    """One requirement, ``amount of a basket >= least``: so much per kg of a food, and so much per food."""

    least: float
    nutrient: str | None = None
    sign: float = 1.0
    shelves: frozenset[str] = frozenset()
    per_food: float = 0.0

    def per_kg(self, foods: pd.DataFrame) -> np.ndarray:
        if self.nutrient:
            return self.sign * foods[self.nutrient].to_numpy(float)
        return foods["shelf"].isin(self.shelves).to_numpy(float)

    def column(self) -> Column:
        return F.col(self.nutrient) * self.sign if self.nutrient else F.col("shelf").isin(*self.shelves).cast("double") if self.shelves else F.lit(0.0)


def _needs(diet: Diet) -> list[_Need]:
    needs = [_Need(diet.foods[0], per_food=1.0), _Need(-diet.foods[1], per_food=-1.0)]
    for name, (low, high) in diet.nutrients.items():
        needs += [_Need(bound * sign, name, sign) for bound, sign in ((low, 1.0), (high, -1.0)) if bound is not None]
    return needs + [_Need(kg, shelves=shelves) for shelves, kg in diet.groups]


def _rates(foods: pd.DataFrame, needs: list[_Need], most: float) -> np.ndarray:
    """What one unit of each requirement costs at best, given only these foods.

    A requirement that is missed altogether costs ``most``, which is more than
    any basket, so the rates stay finite where these foods allow no basket.
    """
    price, cap, n = foods["price_per_kg"].to_numpy(float), foods["cap_kg"].to_numpy(float), len(foods)
    per_kg = np.array([need.per_kg(foods) for need in needs]).T
    per_food = np.array([need.per_food for need in needs])
    rows = [np.hstack([per_kg * q[:, None] + per_food, -np.eye(n)]) for q in (np.full(n, bs.MIN_KG), cap)]
    limits = np.hstack([np.eye(len(needs)), np.zeros((len(needs), n))])
    worst = np.array([most / max(abs(need.least), 1e-3) for need in needs])
    gain = np.concatenate([[-need.least for need in needs], np.ones(n)])
    _, found, _ = bs.linprog(gain, np.vstack([*rows, limits]), np.concatenate([price * bs.MIN_KG, price * cap, worst]),
                             ["<="] * (2 * n + len(needs)))
    return found[:len(needs)]


def _smallest(foods: pd.DataFrame, diet: Diet) -> bs.Solution:
    """The best basket from these foods alone."""
    names = list(diet.nutrients)
    return bs.solve(bs.build_model(
        foods["price_per_kg"], foods["cap_kg"], foods[names].to_numpy(float), list(foods["shelf"]),
        [(names.index(name), *bounds) for name, bounds in diet.nutrients.items()], [diet.foods],
        [(set(shelves), kg) for shelves, kg in diet.groups]))


def best_basket(foods: DataFrame, diet: Diet = BALANCED_DAY) -> tuple[float, pd.DataFrame] | None:
    """Cost and lines (``id, name, kg, cost``) of the cheapest basket, or None if there is none.

    ``foods`` has ``id, name, shelf, price_per_kg, cap_kg`` and the diet's
    nutrients per kg; it is read once per round and should be stored.  A group
    minimum that no food can serve is skipped.  Each food is left out, or
    taken from 1 g up to its cap.
    """
    known = foods.agg(F.count(F.lit(1)), F.max(F.col("price_per_kg") * F.col("cap_kg")),
                      *[F.count_if(F.col("shelf").isin(*shelves)) for shelves, _ in diet.groups]).first()
    if known[0] < diet.foods[0]:
        return None
    diet = Diet(diet.nutrients, diet.foods, tuple(group for group, served in zip(diet.groups, known[2:]) if served))
    dearest, needs = known[1] * diet.foods[1], _needs(diet)
    pool, bound = foods.limit(0).toPandas(), -np.inf
    rates = np.array([100 * dearest / max(abs(need.least), 1e-3) if need.least > 0 else 0.0 for need in needs])
    while True:
        worth = sum((need.column() * float(rate) for need, rate in zip(needs, rates)), F.lit(0.0))
        each = float(sum(need.per_food * rate for need, rate in zip(needs, rates)))
        over = F.col("price_per_kg") - worth
        priced = foods.withColumn("extra", F.least(over * bs.MIN_KG, over * F.col("cap_kg")) - each)
        reached = float(sum(need.least * rate for need, rate in zip(needs, rates))) + priced.agg(
            F.sum(F.least("extra", F.lit(0.0)))).first()[0]
        if reached > bound:
            bound, best = reached, priced
        if bound > dearest + 1e-6:
            return None
        new = priced.filter((F.col("extra") < -1e-7) & ~F.col("id").isin(pool["id"].tolist())).orderBy("extra", "id").limit(NEW_PER_ROUND).toPandas()
        if not len(new):
            break
        pool = pd.concat([pool, new.drop(columns="extra")], ignore_index=True) if len(pool) else new.drop(columns="extra")
        rates = _rates(pool, needs, 100 * dearest)

    # A basket with a food costs at least the bound and what the food is over its worth.
    tried, cost = FIRST_TRY, np.inf
    while True:
        some = best.orderBy("extra", "id").limit(tried).toPandas()
        found = _smallest(some, diet)
        cost = found.cost if found.status == "Optimal" else np.inf
        rest = best.filter(F.col("extra") <= float(min(cost, dearest) - bound) + 1e-9).count() if len(some) == tried else 0
        if rest <= len(some):
            break
        tried = min(rest, 2 * tried)
    if cost == np.inf:
        return None
    lines = some[["id", "name"]].assign(kg=found.q, cost=found.q * some["price_per_kg"])
    return cost, lines[lines["kg"] > 0].sort_values("id", ignore_index=True)
