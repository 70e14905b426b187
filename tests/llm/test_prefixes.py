"""The trie of conversations against one built from tuples; all chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from sieveworks.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth long"  # ``depth`` clashes with a result column


def plain(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    below = {}
    for node in sorted(members, key=len, reverse=True):
        under = [below[child] for child in children[node]]
        below[node] = (sum(leaves for leaves, _ in under) or 1,
                       sum(saved for _, saved in under) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0))
    return {(members[n][0], len(n)): (
        members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *below[n],
        hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in list(members)}


@pytest.mark.parametrize("block", [1, 4])
def test_trie_equals_one_of_tuples(spark, block):
    rng = random.Random(5)
    talks = {}
    for conv_id in range(120):
        told = talks[rng.randrange(conv_id)] if conv_id and rng.random() < 0.8 else []
        told = told[:rng.randint(0, len(told))]
        talks[conv_id] = told + [(rng.choice(["user", ""]), rng.choice(["hi", "é", "", "go on"])) for _ in range(rng.randint(0, 5))]
    talks |= {k: [("user", "same")] * 11 for k in range(900, 980)} | {500: [("user", f"turn {k}") for k in range(300)]}
    rows = [(c, t or None, role or None, text or None, 7) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    silent = spark.createDataFrame([(c,) for c in [*talks, 7, 2000]], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefixes.prefix_trie(turns, silent, block).collect()}
    assert got == plain(talks | {2000: []})


def test_no_turns_and_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_trie(nothing).count() == 0
    got = prefixes.prefix_trie(nothing, spark.createDataFrame([(3,), (1,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]
