"""Exact medians on skewed groups with repeated values and NULLs."""

import random
import statistics

from pyspark.sql import functions as F

from sieveworks.operators.stats import median_by, value_range

from helpers import rows_of


def test_median_by_matches_statistics(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else f"g{i % 11}"
        v = None if i % 97 == 0 else float(rng.choice([1, 2, 2, 3, 5, 8, 13]) * (1 + i % 5))
        rows.append((g, v))
    rows.append(("single", 4.5))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["m"], r["n"]) for r in rows_of(median_by(df, ["g"], "v", "m", "n"))}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g] == (statistics.median(vals), len(vals))


def test_only_the_middle_of_a_hot_group_is_sorted(spark):
    rng = random.Random(3)
    rows = [(None if k % 2 else "b", rng.choice([-1, 1]) * rng.lognormvariate(0, 4)) for k in range(4001)]
    rows += [("edge", v) for v in (0.0, -0.5, 2.0, 1.9999999999999998, 1e305, -3e-310)] + [("two", 1.0), ("two", 1e9)]
    got = {r["g"]: r["m"] for r in rows_of(median_by(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", "m"))}
    assert got == {g: statistics.median(v for h, v in rows if h == g) for g in (None, "b", "edge", "two")}
    values = sorted({v for _, v in rows})
    places = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(value_range(F.col("v"))).collect()]
    assert places == sorted(places) and len(set(places)) > 0.8 * len(places)
