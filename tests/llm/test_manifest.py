"""Merkle proofs against a tree built by hand, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sieveworks.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(level: list[str], children: int) -> list[list[str]]:
    levels = [level]
    while len(levels[-1]) > 1:
        level = levels[-1]
        levels.append([sha(*level[i:i + children]) for i in range(0, len(level), children)])
    return levels


def climb(levels: list[list[str]], at: int, digest: str, children: int) -> tuple[list[str], str]:
    siblings = []
    for level in levels[:-1]:
        at, slot = divmod(at, children)
        run = level[at * children:(at + 1) * children]
        siblings += run[:slot] + run[slot + 1:]
        run[slot] = digest
        digest = sha(*run)
    return siblings, digest


@pytest.mark.parametrize("children,levels", [(2, 12), (2, 2), (3, 1)])
def test_proofs_equal_a_tree_built_by_hand(spark, children, levels):
    parts = {None: 1, "": 2, "a": 37, "z": 9, "é": 4}
    rows = [(part, k, sha(str(part), str(k)), sha(str(part), str(k + (k % 5 == 3)))) for part, n in parts.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "part string, key long, leaf string, now string").repartition(4)
    trees = {part: tree([r[2] for r in rows if r[0] == part], children) for part in parts}
    top = tree([trees[part][-1][0] for part in parts], children)
    expected = {}
    for place, part in enumerate(parts):
        for _, k, leaf, now in (r for r in rows if r[0] == part):
            siblings, digest = climb(trees[part], k, now, children)
            above, digest = climb(top, place, digest, children)
            expected[part, k] = (leaf, trees[part][-1][0], top[-1][0], sha(*siblings, *above), digest, k % 5 != 3)
    got = {(r.part, r.key): tuple(r)[2:] for r in manifest.prove(leaves, children, levels).collect()}
    assert got == expected


def test_repeated_and_null_keys_and_no_rows(spark):
    rows = [("a", None, "x", "x"), ("a", 1, "y", "y"), ("a", 1, "y", "y"), ("a", 1, "b", "b")]
    leaves = spark.createDataFrame(rows, "part string, key long, leaf string, now string")
    got = manifest.prove(leaves).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert {r.root for r in got} == {sha(sha("x", "b"), sha("y", "y"))}
    assert manifest.prove(leaves.limit(0)).count() == 0


def test_record_digest_tells_fields_apart(spark):
    df = spark.createDataFrame([("é", None, 12), ("", "é", 12), (None, "é12", None)], "a string, b string, n long")
    got = [r[0] for r in df.select(manifest.record_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [sha("2:é", "-", "2:12"), sha("0:", "2:é", "2:12"), sha("-", "4:é12", "-")]
