"""A Merkle manifest of a table: proofs per row, and what a changed row does to the root.

Rows are leaves.  The leaves of each part of the table form a tree, and the
roots of all parts form one more tree above them.  Trees are built and read
in blocks of a few thousand neighbours, each in one call, so a part may hold
any share of the table; the blocks' tops are the nodes of the next stage.

A parent hashes its children one after another.  It keeps a copy of its hash
state from before each child, so putting another child in a slot takes up the
hashing there: nothing to the left is read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.operators.incremental import number_within_groups
from sieveworks.session import stage

# Children of a parent, and levels of parents that one call builds: 4,096 leaves.
CHILDREN, LEVELS = 2, 12
STEPS = "array<struct<left: string, right: string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """Neighbouring nodes and all parents above them."""

    def __init__(self, digests: list[str], children: int, levels: int | None):
        """Build ``levels`` levels of parents, or as many as lead to a single node."""
        self.children, self.parents = children, []
        nodes = [digest.encode() for digest in digests]
        while len(nodes) > 1 if levels is None else len(self.parents) < levels:
            row, above = [], []
            for at in range(0, len(nodes), children):
                run, state, states = nodes[at:at + children], hashlib.sha256(), []
                for digest in run:
                    states.append(state.copy())
                    state.update(digest)
                row.append((run, states))
                above.append(state.hexdigest().encode())
            self.parents.append(row)
            nodes = above
        self.top = nodes[0].decode()

    def steps(self, at: int) -> Iterator[tuple]:
        """Per level above node ``at``: siblings to the left, the state they lead to, siblings to the right."""
        for row in self.parents:
            at, slot = divmod(at, self.children)
            run, states = row[at]
            yield b"".join(run[:slot]), states[slot], b"".join(run[slot + 1:])


def fold(digest: str, steps: list[tuple]) -> str:
    """The top that a node with this digest leads to, going on from the states its parents kept."""
    for _, before, right in steps:
        state = before.copy()
        state.update(digest.encode() + right)
        digest = state.hexdigest()
    return digest


class Forest:
    """One tree per group of ``nodes``, which has ``group, place, digest`` with places from 0 on."""

    def __init__(self, nodes: DataFrame, children: int = CHILDREN, levels: int = LEVELS):
        """Build all trees, stage by stage, until each group has one top."""
        self.children, self.levels, self.size = children, levels, children**levels
        self.stages, tops = [], None
        while True:
            nodes = nodes.withColumn("block", F.floor(F.col("place") / self.size))
            tops = stage(nodes.groupBy("group", "block").applyInPandas(self._build(), "group string, place long, low string, high string"), "manifest")
            counts = tops.groupBy(F.col("group").alias("of")).agg((F.count(F.lit(1)) == 1).alias("alone"))
            tops = stage(tops.join(counts, F.col("group").eqNullSafe(F.col("of"))).select(
                "group", "place", "alone", F.when(F.col("alone"), F.col("low")).otherwise(F.col("high")).alias("digest")), "manifest")
            self.stages.append((nodes, tops))
            if tops.filter("not alone").isEmpty():
                break
            nodes = tops
        self.roots = tops.select("group", "digest")

    def _build(self):
        children, levels = self.children, self.levels

        def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            block = Block(rows.sort_values("place")["digest"].tolist(), children, None)
            high = block.top
            for _ in range(levels - len(block.parents)):  # alone in its block, but not in its tree
                high = hashlib.sha256(high.encode()).hexdigest()
            return pd.DataFrame({"group": [rows["group"].iloc[0]], "place": [key[1]], "low": [block.top], "high": [high]})

        return build

    def descend(self, above: DataFrame, read, schema: str) -> DataFrame:
        """``read`` applied to each block of the lowest nodes with the steps from its top on.

        ``above`` has ``group, steps``: what lies above each root.
        """
        for k, (nodes, tops) in reversed(list(enumerate(self.stages))):
            steps = above.select("group", F.lit(0).cast("long").alias("place"), "steps") if k == len(self.stages) - 1 else above
            found = tops.join(steps.select(F.col("group").alias("of"), F.col("place").alias("at"), "steps"),
                              F.col("group").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))).select(
                "group", F.col("place").alias("block"), "alone", "steps")
            above = nodes.groupBy("group", "block").cogroup(found.groupBy("group", "block")).applyInPandas(
                self._read(read if k == 0 else _inner_steps), schema if k == 0 else f"group string, place long, steps {STEPS}")
            above = above if k == 0 else stage(above, "manifest")
        return above

    def _read(self, read):
        children, levels = self.children, self.levels

        def one(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place", ignore_index=True)
            block = Block(rows["digest"].tolist(), children, None if found["alone"].iloc[0] else levels)
            above = [(step["left"].encode(), hashlib.sha256(step["left"].encode()), step["right"].encode())
                     for step in found["steps"].iloc[0]]
            return read(rows, [[*block.steps(at), *above] for at in range(len(rows))])

        return one


def _inner_steps(rows: pd.DataFrame, steps: list[list[tuple]]) -> pd.DataFrame:
    return rows[["group", "place"]].assign(
        steps=[[{"left": left.decode(), "right": right.decode()} for left, _, right in each] for each in steps])


def prove(leaves: DataFrame, children: int = CHILDREN, levels: int = LEVELS) -> DataFrame:
    """Every row's place in the manifest, and whether the row as it is now still leads to the root.

    ``leaves`` has ``part`` (which tree), ``key`` (a number, the order in it),
    ``leaf`` (the recorded digest) and ``now`` (the digest of the row as found
    now).  Added are the part's ``subroot``, the ``root`` of all, a digest of
    the siblings on the way up (``proof_sha256``), the ``folded_root`` that
    ``now`` leads to, and ``verified``.  Null parts come first, and so do null
    keys; rows with the same key go by digest.  No leaves give no rows.
    """
    wanted = leaves.select(F.col("part").cast("string").alias("group"), F.col("key").cast("long").alias("key"), "leaf", "now")
    placed = number_within_groups(wanted, ["group"], [F.col("key").asc_nulls_first(), F.col("leaf"), F.col("now")], "place")
    placed = stage(placed.select("group", (F.col("place") - 1).alias("place"), "key", F.col("leaf").alias("digest"), "now"), "manifest")
    trees = Forest(placed, children, levels)

    parts = number_within_groups(trees.roots, [], [F.col("group").asc_nulls_first()], "place")
    parts = stage(parts.select(F.lit("").alias("group"), (F.col("place") - 1).alias("place"), "digest", F.col("group").alias("part")), "manifest")
    top = Forest(parts, children, levels)
    row = top.roots.first()
    root = row["digest"] if row else ""

    def part_steps(rows: pd.DataFrame, steps: list[list[tuple]]) -> pd.DataFrame:
        return _inner_steps(rows, steps).assign(group=rows["part"])[["group", "steps"]]

    def proofs(rows: pd.DataFrame, steps: list[list[tuple]]) -> pd.DataFrame:
        return rows[["group", "key"]].assign(
            leaf=rows["digest"],
            proof_sha256=[hashlib.sha256(b"".join(left + right for left, _, right in each)).hexdigest() for each in steps],
            folded_root=[fold(now, each) for now, each in zip(rows["now"], steps)])

    nothing_above = top.roots.select("group", F.array().cast(STEPS).alias("steps"))
    above = stage(top.descend(nothing_above, part_steps, f"group string, steps {STEPS}"), "manifest")
    found = trees.descend(above, proofs, "group string, key long, leaf string, proof_sha256 string, folded_root string")
    subroots = trees.roots.select(F.col("group").alias("of"), F.col("digest").alias("subroot"))
    return found.join(subroots, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("group").alias("part"), "key", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))


def document_leaf(docs: DataFrame, n_chars: Column | None = None) -> Column:
    """The digest of a row of documents; ``n_chars`` stands in for the stored number."""
    return record_digest(docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"] if n_chars is None else n_chars, docs["text"])
