"""A trie of conversations: which beginnings they share, and what reusing these would save.

A conversation is cut into blocks of a few turns.  Conversations are grouped
by the digest of everything up to a block's end first, so that those that go
on alike stay one row.  Single turns matter only in blocks where conversations
that were alike until then go different ways; there the distinct blocks, not
the conversations, are compared turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.operators.incremental import number_within_groups, running
from sieveworks.session import stage

BLOCK_TURNS = 4
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _turn_digests(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, length and two 64-bit hashes of place and content.

    The xor of these hashes over the first turns tells one beginning from another.
    """
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    read = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"], F.length(text).cast("long").alias("chars"),
        F.xxhash64(role, F.lit("|"), text).alias("one"), F.xxhash64(text, F.lit("/"), role).alias("two"))
    placed = number_within_groups(read, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")], "depth")
    return placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "one", "two").alias("a"),
                         F.xxhash64("two", "one", F.lit("b"), "depth").alias("b"))


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Blocks of each conversation with the digests ``a, b`` at their end and ``from_a, from_b`` before."""
    blocks = (
        turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("turns"),  # `size` turns at most
             F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"), F.sum("chars").alias("own_chars"))
    )
    ends = running(blocks, ["conv_id"], [F.col("block")],
                   {"a": ("xor", "own_a"), "b": ("xor", "own_b"), "chars": ("sum", "own_chars")})
    return stage(ends.select(
        "conv_id", "block", "turns", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("from_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("from_b"), "chars", (F.col("chars") - F.col("own_chars")).alias("from_chars"),
    ), "prefixes")


def _nodes(blocks: DataFrame, sums: dict[str, Column], diverge: DataFrame) -> DataFrame:
    """Every distinct beginning ``a, b`` with ``sums`` added up over its conversations.

    ``diverge`` lists the block ends after which conversations part.
    """
    alike = stage(blocks.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(value).alias(out) for out, value in sums.items()],
        *[F.any_value(c).alias(c) for c in ("turns", "from_a", "from_b", "from_chars", "block")]), "prefixes")

    def up_to(last: Column, name: str, start: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, last), start, lambda total, turn: (
            total + turn[name] if name == "chars" else total.bitwiseXOR(turn[name])))

    def each_turn(rows: DataFrame) -> DataFrame:
        at = F.col("at")
        turn = F.element_at("turns", at)
        return rows.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("turns")))).select(
            up_to(at, "a", F.col("from_a")).alias("a"), up_to(at, "b", F.col("from_b")).alias("b"),
            up_to(at - 1, "a", F.col("from_a")).alias("parent_a"), up_to(at - 1, "b", F.col("from_b")).alias("parent_b"),
            turn["depth"].alias("depth"), turn["chars"].alias("chars"), up_to(at - 1, "chars", F.col("from_chars")).alias("before"),
            "conv_id", *sums)

    # The very first blocks always part; looking them up would send all of them to one task.
    first, parts = F.col("block") == 0, diverge.select(F.col("a").alias("from_a"), F.col("b").alias("from_b"))
    later = alike.filter(~first)
    split = alike.filter(first).unionByName(later.join(parts, ["from_a", "from_b"], "left_semi").select(*alike.columns))
    together = later.join(parts, ["from_a", "from_b"], "left_anti").select(*alike.columns)
    refined = each_turn(split).groupBy("a", "b").agg(
        *[F.any_value(c).alias(c) for c in ("parent_a", "parent_b", "depth", "chars", "before")],
        F.min("conv_id").alias("conv_id"), *[F.sum(out).alias(out) for out in sums])
    return refined.unionByName(each_turn(together))


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of one node as text, a batch's worth in a row."""
    for batch in batches:
        ids = batch.assign(ids=batch["conv_id"].astype(str)).groupby(["a", "b"], sort=False)
        yield ids.agg(first=("conv_id", "min"), ids=("ids", ",".join)).reset_index()


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, fed piece by piece."""
    at, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == at:
                state.update(b"," + ids.encode())
                continue
            if at is not None:
                done.append((*at, state.hexdigest()))
            at, state = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(*at, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node, however many these are."""
    pieces = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInPandas(
        _joined_ids, "a long, b long, first long, ids string")
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInPandas(
        _hashed_ids, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``; null turns come first, null
    roles and texts count as empty.  Turns with the same number go in a fixed
    order, and repeated rows are repeated turns.  ``conversations`` may name
    further ``conv_id`` that have no turns.  Other columns are not read.

    A node is named by its smallest conversation (``conv_id``) and ``depth``.
    ``n_convs`` conversations begin with it; ``n_children`` beginnings are one
    turn longer; ``n_leaves`` nodes below it (or itself) go no further.
    ``saved_tokens`` is what its subtree saves in code points when each turn
    is read once instead of once per conversation.  ``ends_sha256`` digests
    the ids of the conversations that end here.  No conversations, no rows.
    """
    blocks = _blocks(_turn_digests(turns), block)
    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct("a", "b", "chars"), "block").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.withColumns({c: F.lit(0).cast("long") for c in ("a", "b", "chars")}))
    last = stage(last, "prefixes")
    whole = last.agg(F.min("conv_id"), F.count(F.lit(1))).first()

    follow = blocks.filter("block > 0").select("from_a", "from_b", "a", "b").distinct()
    diverge = stage(follow.groupBy(F.col("from_a").alias("a"), F.col("from_b").alias("b")).agg(F.count(F.lit(1)).alias("ways"))
                    .filter("ways > 1").select("a", "b"), "prefixes")
    nodes = stage(_nodes(blocks, {"n_convs": F.lit(1).cast("long")}, diverge), "prefixes")
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stage(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "prefixes")

    # From some depth on a conversation is the smallest of its nodes; those nodes are its own, and so every node is some one's.
    own = nodes.groupBy("conv_id").agg(F.sum("chars").alias("own"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    shared = stage(last.join(own, "conv_id", "left").select(
        "conv_id", (F.col("chars") - F.coalesce("own", F.lit(0))).alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "prefixes")
    below = _nodes(blocks.join(shared, "conv_id"), {"shared": F.col("shared"), "leaf": F.col("leaf")}, diverge).select("a", "b", "shared", "leaf")
    saved = F.col("shared") - F.col("mine") - (F.col("n_convs") - 1) * F.col("before")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"))
    named = nodes.filter("depth > 1").join(parents, ["parent_a", "parent_b"]).unionByName(
        nodes.filter("depth = 1").withColumn("parent", F.lit(whole[0]).cast("long")))
    found = (
        named.join(below, ["a", "b"]).join(shared.select("conv_id", F.col("shared").alias("mine")), "conv_id")
        .select("a", "b", "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                F.col("leaf").alias("n_leaves"), saved.alias("saved_tokens"))
    )
    root = shared.agg(F.sum("shared").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")).filter("n_leaves is not null").join(
        nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"))).select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(whole[0]).cast("long").alias("conv_id"),
        F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(whole[1]).cast("long").alias("n_convs"), "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    return found.unionByName(root).join(_ends(last.select("conv_id", "a", "b")), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
