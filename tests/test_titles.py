"""Title extraction and the stop rules against a plain simulation."""

import datetime

import pytest

from sieveworks.operators import titles as tt
from sieveworks.schemas import TABLES

import brute
from helpers import rows_of

TS = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def snap(titles):
    items = "".join(f'<div class="x" data-testid="titleItem" data-title="{t}"></div>' for t in titles)
    return f'<div class="grid">{items}<div data-testid="skeleton" data-title="decoy"></div></div>'


def snapshots(spark, runs):
    rows = []
    for run_id, passes in runs.items():
        for k, titles in enumerate(passes, start=1):
            rows.append((run_id, "/feed", k, TS + datetime.timedelta(seconds=k), snap(titles)))
    return spark.createDataFrame(rows, TABLES["title_snapshots"])


def test_stable_collection_fixture(spark):
    passes = [["a", "b"], ["b", "c"]] + [["c"]] * 5 + [["d"]]
    df = snapshots(spark, {"r": passes})
    assert sorted(r["title"] for r in rows_of(tt.collect_titles(df))) == ["a", "b", "c"]
    assert sorted(r["title"] for r in rows_of(tt.collect_titles(df, cap=2))) == ["a", "b"]


def test_early_stop_and_entities(spark):
    df = snapshots(spark, {"empty": [[], [], ["z"]], "ent": [["  L&#39;Ombra ", "la notte", "La Notte", ""]]})
    got = rows_of(tt.collect_titles(df))
    assert {r["title"] for r in got if r["run_id"] == "empty"} == set()
    assert {r["title"] for r in got if r["run_id"] == "ent"} == {"L'Ombra", "la notte", "La Notte"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_simulation_on_stored_snapshots(spark, data_root, scale):
    stored = spark.read.parquet(f"{data_root}/{scale}/title_snapshots.parquet")
    per_run = {}
    for r in rows_of(stored.dropDuplicates(["run_id", "pass_no"])):
        per_run.setdefault(r["run_id"], {})[r["pass_no"]] = [brute.unescape(t) for t in brute.title_items(r["html"])]
    for cap, patience in ((1400, 5), (100, 2), (30, 5)):
        got = {(r["run_id"], r["title"], r["first_pass"]) for r in rows_of(tt.collect_titles(stored, cap, patience))}
        expected = set()
        for run_id, passes in per_run.items():
            ordered = [[t.strip() for t in passes[k] if t.strip()] for k in sorted(passes)]
            for t, k in brute.collect(ordered, cap, patience):
                expected.add((run_id, t, k))
        assert got == expected, (cap, patience)


def test_growth_and_approx(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/title_snapshots.parquet")
    growth = rows_of(tt.title_growth(stored))
    firsts = rows_of(tt.first_seen(tt.extract_titles(stored)))
    for run in {r["run_id"] for r in growth}:
        last = max((r for r in growth if r["run_id"] == run), key=lambda r: r["pass_no"])
        assert last["cumulative"] == sum(1 for f in firsts if f["run_id"] == run)
    exact = {}
    for r in rows_of(tt.extract_titles(stored)):
        exact.setdefault(r["feed"], set()).add(r["title"])
    for r in rows_of(tt.approx_distinct_titles(stored)):
        n = len(exact.get(r["feed"], ()))
        assert abs(r["approx_titles"] - n) <= 0.05 * n
