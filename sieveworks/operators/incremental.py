"""Incremental maintenance: anti-joins, keep-first merges and dense numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieveworks.session import stage


def unseen(batch: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is in no row of ``known`` (a left anti-join)."""
    return batch.join(known.select(*keys), keys, "left_anti")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending).

    ``min_by`` over a struct of the order columns is a hash aggregate with a
    map-side partial step, so a key repeated many times is combined before
    the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def merge_keep_first(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Union in which stored rows always win: batch rows only add new keys."""
    return stored.unionByName(unseen(batch, stored, keys), allowMissingColumns=True)


def number_within_groups(df: DataFrame, group: list[str], order: list[Column], out: str,
                         start: Column | None = None) -> DataFrame:
    """Dense 1-based numbering within each group in ``order``, plus ``start``.

    A ``row_number`` partitioned only by the group would move a whole group
    (say, every new listing of one segment) into one task.  Instead the rows
    are range-partitioned by (group, order) across all tasks and sorted
    within each, and written once with their task's number: what the counts
    per task and what the rows say then always agree, whichever columns a
    later step reads.  A table with one row per (task, group) gives every
    task its offset within the group.  ``order`` should be a total order
    (unique keys); an empty ``group`` numbers all rows.
    """
    keys = [F.col(g) for g in group]
    placed = stage(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}),
        "numbering",
    )
    sizes = placed.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_part").alias("_at"), *[F.col(g).alias(f"_in_{g}") for g in group], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_part") == F.col("_at")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_in_{g}"))
    number = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    if start is not None:
        number = number + start
    return (
        placed.join(offsets, same)
        .withColumn(out, number.cast("long"))
        .drop("_part", "_mid", "_first", "_offset", "_at", *[f"_in_{g}" for g in group])
    )


# Running aggregates: how rows of one task are summed up, and how an earlier task's total joins in.
_RUNNING = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def running(df: DataFrame, group: list[str], order: list[Column], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with running totals within each group in ``order``, a row's own value included.

    ``totals`` maps a new column to ``("sum" or "xor", column of whole
    numbers)``.  As in :func:`number_within_groups`, a group is spread over
    all tasks: each task adds up its own rows, and a table with one row per
    (task, group) says what came before it.
    """
    keys = [F.col(g) for g in group]
    placed = stage(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}),
        "running",
    )
    sums = placed.groupBy("_part", *group).agg(*[_RUNNING[how][0](of).alias(f"_{out}") for out, (how, of) in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        F.col("_part").alias("_at"), *[F.col(g).alias(f"_in_{g}") for g in group],
        *[F.coalesce(_RUNNING[how][0](f"_{out}").over(earlier), F.lit(0)).alias(f"_{out}") for out, (how, _) in totals.items()])
    same = F.col("_part") == F.col("_at")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_in_{g}"))
    within = Window.partitionBy("_part", *group).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    own = placed.withColumns({out: _RUNNING[how][0](of).over(within) for out, (how, of) in totals.items()})
    return own.join(before, same).select(
        *[F.col(c) for c in df.columns],
        *[_RUNNING[how][1](F.col(f"_{out}"), F.col(out)).cast("long").alias(out) for out, (how, _) in totals.items()])
