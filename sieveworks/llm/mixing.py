"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, and each of its documents the
same fractional number of copies.  The fractions become whole by letting two
documents trade words until one of them is taken or left: the sum of words
never changes, and every document keeps its expected number of copies.
Blocks of documents are settled in parallel; each leaves at most one open
document, and these meet in the blocks of the next level until one per
source is left.  That one is taken by chance, and documents from all over the
source are taken or left to even out the words this is off by.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators.incremental import number_within_groups
from sieveworks.session import stage
from sieveworks.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
# No document is repeated more often than this.
MOST_COPIES = 3
# Documents settled together by one call.
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The words each source should give; together all words there are.

    ``sizes`` has one row per source with its ``source_size``.  Sources in
    code-point order (null last) take the weights in turn.  A target stops
    at ``most`` times the source's size, and what is over is shared again by
    weight among the others until none is above its limit.
    """
    numbered = number_within_groups(sizes, [], [F.col("source").asc_nulls_last()], "place")
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = stage(
        numbered.withColumn("weight", F.get(table, (F.col("place") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * float(most)),
        "mixing",
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        over = F.col("weight") * share > F.col("limit")
        now = weighed.agg(
            F.count_if(over).alias("full"),
            F.coalesce(F.sum(F.when(over, F.col("limit"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("weights"),
        ).first()
        if now["full"] == full or not now["weights"]:
            break
        full, share = now["full"], (total - now["given"]) / now["weights"]
    return weighed.select("source", "source_size", F.least("limit", F.col("weight") * share).alias("target"))


def _chance(hashed: Column) -> Column:
    """A hash as a number from 0 to 1."""
    return F.pmod(F.xxhash64(hashed, F.lit("chance")), F.lit(2**53 - 1)) / float(2**53)


def settle(block: pd.DataFrame) -> pd.DataFrame:
    """Make the fractions of one block whole, but for one document at most.

    ``part`` is the open fraction of a copy, ``chance`` a fixed number from 0
    to 1.  Large documents trade first.
    """
    block = block.sort_values(["size", "chance"], ascending=[False, True], kind="stable", ignore_index=True)
    part, size, chance = block["part"].to_numpy(float, copy=True), block["size"].to_numpy(float), block["chance"].to_numpy()
    held = -1
    for i in range(len(part)):
        if not 0.0 < part[i] < 1.0:
            continue
        if held < 0:
            held = i
            continue
        up = min((1.0 - part[held]) * size[held], part[i] * size[i])
        down = min(part[held] * size[held], (1.0 - part[i]) * size[i])
        moved = up if chance[i] * (up + down) < down else -down
        mine, theirs = part[held] + moved / size[held], part[i] - moved / size[i]
        part[held] = round(mine) if abs(mine - round(mine)) < 1e-9 else mine
        part[i] = round(theirs) if abs(theirs - round(theirs)) < 1e-9 else theirs
        if not 0.0 < part[held] < 1.0:
            held = i if 0.0 < part[i] < 1.0 else -1
    return block[["doc_id", "source", "size"]].assign(part=np.clip(part, 0.0, 1.0))


def close(sizes: pd.DataFrame) -> pd.DataFrame:
    """Whether a source's open document is taken, and how many others change for it.

    ``sizes`` has the number ``n`` of documents by ``size`` and ``part``, with
    the open document's own size, part and chance in every row.  The open one
    is taken with its part as chance.  The words this is off by are evened
    out by documents taken before or left before, large ones first.  Where
    the others are too few for that, the choice that is off by less counts.
    """
    sizes = sizes.sort_values(["size", "part"], ascending=False, ignore_index=True)
    open_size, open_part, chance = sizes.loc[0, ["open_size", "open_part", "chance"]]
    whole = sizes["part"].isin([0.0, 1.0])

    def evened(taken: bool) -> tuple[float, list[int]]:
        over, changes = (taken - open_part) * open_size, []
        for size, part, n, others in zip(sizes["size"], sizes["part"], sizes["n"], whole):
            gain = size if part else -size
            changes.append(min(n, max(0, math.ceil(over / gain - 0.5))) if others else int(taken))
            over -= gain * changes[-1] if others else 0
        return abs(over), changes

    off, changes = evened(chance < open_part)
    if not whole.any() or off > sizes["size"][whole].min() / 2:
        changes = min((off, changes), evened(chance >= open_part))[1]
    return sizes[["source", "size", "part"]].assign(changes=changes)


def round_copies(open_docs: DataFrame, seed: int, block: int = BLOCK) -> DataFrame:
    """Whole copies for documents with a fraction ``part`` each, source by source.

    Takes and returns ``doc_id, source, size, part``.
    """
    schema, done, level = "doc_id long, source string, size long, part double", None, 0
    left, is_open = stage(open_docs, "mixing"), F.expr("part > 0 and part < 1")
    while True:
        counts = left.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        most = counts.agg(F.max("blocks")).first()[0] or 0
        place = F.xxhash64(F.lit(seed), F.lit(level), "doc_id", "size")
        settled = stage(
            left.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod(place, F.col("blocks")))
            .withColumn("chance", _chance(place))
            .select("doc_id", "source", "size", "part", "chance", "block")
            .groupBy("source", "block")
            .applyInPandas(settle, schema),
            "mixing",
        )
        whole = settled if most <= 1 else settled.filter(~is_open)
        done = whole if done is None else done.unionByName(whole)
        if most <= 1:
            break
        left, level = settled.filter(is_open), level + 1

    place = F.xxhash64(F.lit(seed), F.lit("close"), "doc_id", "size")
    last = done.filter(is_open).select(F.col("source").alias("of"), F.col("size").alias("open_size"),
                                       F.col("part").alias("open_part"), _chance(place).alias("chance"))
    changes = (
        done.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(last), F.col("source").eqNullSafe(F.col("of"))).drop("of")  # a row per source
        .groupBy("source").applyInPandas(close, "source string, size long, part double, changes long")
    )
    changes = stage(changes.filter(is_open | (F.col("changes") > 0)).select(
        F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("part").alias("of_part"), "changes"), "mixing")
    found = done.join(changes, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
                      & (F.col("part") == F.col("of_part")), "left").drop("of", "of_size", "of_part")
    numbered = number_within_groups(found.filter("changes is not null").withColumn("place", place),
                                    ["source", "size", "part"], [F.col("place"), F.col("doc_id")], "number")
    part = F.when(is_open, F.col("changes")).when(F.col("number") <= F.col("changes"), 1 - F.col("part")).otherwise(F.col("part"))
    return found.filter("changes is null").drop("changes").unionByName(
        numbered.select("doc_id", "source", "size", part.cast("double").alias("part")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document, one row per input row.

    Size is the number of words; null and blank texts have none and are not
    taken.  Rows that repeat a doc_id within a source are one document: they
    are taken or left together.  A source's taken words differ from its
    target by about its smallest document, or by half of one that outweighs
    the rest.  The same rows and seed give the
    same mix.  No rows give no rows; other columns are not read.
    """
    sized = stage(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"),
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sums, weights), "mixing")
    rates = targets.select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    whole = F.floor(F.col("rate") + 1e-9)
    units = (
        sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).filter("size > 0")
        .join(rates, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("part", F.greatest(F.lit(0.0), F.col("rate") - whole))
        .select("doc_id", "source", "size", "part")
    )
    rounded = round_copies(units, seed).select(
        F.col("doc_id").alias("id"), F.col("source").alias("from"), F.col("part").cast("long").alias("extra"))
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .join(rounded, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")), "left")
        .withColumn("copies", F.when(F.col("size") > 0, whole + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                "copies", "source")
    )


def repeat_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it."""
    mixed = mix_sources(docs, seed=seed).filter("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = rows.join(mixed, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training mix takes, and how often, so that sources weigh 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
