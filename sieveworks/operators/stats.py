"""Exact order statistics that stay within memory for skewed groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of values per doubling, so a range holds values that differ by a thousandth at most.
RANGES = 1024


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows, equal only for values that are close."""
    size = F.abs(value.cast("double"))
    power = F.floor(F.log2(size))
    place = (power + 1100) * 4 * RANGES + F.floor(size / F.pow(F.lit(2.0), power) * RANGES)
    known = F.when(size == 0, F.lit(0)).when(F.isnan(size) | (size > 1e300), F.lit(1 << 40)).otherwise(place)
    return F.when(value < 0, -known).otherwise(known).cast("long")


def median_by(df: DataFrame, keys: list[str], value: str, out: str, count_out: str | None = None) -> DataFrame:
    """Exact interpolated median of ``value`` per group (mean of the two middle values).

    Rows are first combined into (group, value, count) with a map-side
    partial aggregate, so repeated values cost nothing.  Counts per range of
    values then show which one or two ranges hold the middle ranks, and only
    the values in these are sorted: a group with half of all rows is spread
    over all tasks.  NULL values are ignored; groups with only NULLs are absent.
    """
    v = F.col(value)
    counts = df.filter(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", value_range(v))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in"))
    rising = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumns({"_upto": F.sum("_in").over(rising), "_n": F.sum("_in").over(Window.partitionBy(*keys))})
    lo, hi = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    before = F.col("_upto") - F.col("_in")
    middle = ranges.filter((F.col("_upto") >= lo) & (before < hi)).select(
        *[F.col(k).alias(f"_of_{i}") for i, k in enumerate(keys)], F.col("_range").alias("_middle"), before.alias("_before"), "_n")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{i}")) for i, k in enumerate(keys)], F.col("_range") == F.col("_middle"))
    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, same).withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    agg = [((F.min(F.when(F.col("_cum") >= lo, v)) + F.min(F.when(F.col("_cum") >= hi, v))) / F.lit(2.0)).alias(out)]
    if count_out:
        agg.append(F.max("_n").cast("long").alias(count_out))
    return ranked.groupBy(*keys).agg(*agg)
