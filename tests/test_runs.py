"""Runs that follow each other: market days, alerts, catalogue runs, flashcard runs and response ties."""

import datetime

import pytest
from sieveworks.operators.catalog_basket import BALANCED_DAY
from sieveworks.operators.responses import latest_response
from sieveworks.plans import baskets, cards, catalog, daily, market
from sieveworks.schemas import TABLES
from sieveworks.sources.tables import read_table

from helpers import rows_of

TS = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def test_equal_times_take_lowest_status_then_greatest_texts(spark):
    # made-up responses for the test
    rows = [
        ("geo", "a", TS, 500, "t", "z", None), ("geo", "a", TS, 200, "t", None, None),
        ("geo", "a", TS, 200, "s", "b", None), ("geo", "a", TS, 200, "t", "b", None),
        ("geo", "a", TS, 200, "t", "b", None), ("geo", "b", TS, None, None, None, "x"),
        ("geo", "b", TS, None, None, None, None), ("product", "a", TS, 100, "t", "z", None),
    ]
    got = {r["key"]: r for r in rows_of(latest_response(spark.createDataFrame(rows, TABLES["responses"]), "geo"))}
    assert (got["a"]["status"], got["a"]["body"], got["a"]["content_type"], got["a"]["attempts"]) == (200, "b", "t", 4)
    assert (got["b"]["status"], got["b"]["error"], got["b"]["attempts"]) == (None, "x", 2)


def test_shop_day_buys_from_the_catalogue_it_wrote(spark, sf001, tmp_path):
    pages, responses, docs, stored = (read_table(spark, sf001, n) for n in ("result_pages", "responses", "site_documents", "catalog"))
    bought = daily.run_shop_day(pages, responses, docs, stored, str(tmp_path)).toPandas()
    whole = spark.read.parquet(str(tmp_path / "catalogue")).toPandas().set_index("id")
    assert whole.index.is_unique and set(whole["run"]) == {0, 1} and whole["backfilled"].any()
    assert not whole.loc[whole["backfilled"], "category"].isin(["", "Nessuna", "N/A"]).any()

    lines = bought.join(whole[["price_per_kg", "protein", "energy", "run"]], on="id")
    assert lines["cost"].tolist() == pytest.approx((lines["kg"] * lines["price_per_kg"]).tolist())
    assert (lines["added_today"] == (lines["run"] > 0)).all()
    for name in ("protein", "energy"):
        low, high = BALANCED_DAY.nutrients[name]
        total = (lines["kg"] * lines[name] * 10).sum()
        assert (low or 0) - 1e-5 <= total <= (high or float("inf")) + 1e-5
    assert bought["cost"].sum() <= baskets.plan_catalog_basket(spark, sf001).first()["total_cost"] + 1e-6

    nothing = daily.run_shop_day(pages.limit(0), responses.limit(0), docs.limit(0), stored.limit(0), str(tmp_path / "none"))
    assert nothing.count() == 0


def test_log_of_deliveries_keeps_the_first_message(spark, tmp_path):
    log, shape = str(tmp_path / "log"), "id string, message string"
    market.send_alerts(spark.createDataFrame([("a", "old")], shape), log, "1", lambda i, m: True)
    market.send_alerts(spark.createDataFrame([("a", "new"), ("b", "b")], shape), log, "2", lambda i, m: True)
    got = {r["id"]: (r["message"], r["run"], r["deliveries"]) for r in rows_of(market.deliveries(spark, log))}
    assert got == {"a": ("old", "1", 1), "b": ("b", "2", 1)}


def test_catalogue_runs_resume_from_the_file_before(spark, sf001, tmp_path):
    root = str(tmp_path / "catalogue")
    stored, docs, responses = (read_table(spark, sf001, n) for n in ("catalog", "site_documents", "responses"))
    catalog.start_catalog(stored, root)
    assert catalog.extend_catalog(responses.filter("requested_at < '2026-07-01'"), docs, root, 1)
    assert catalog.extend_catalog(responses, docs, root, 2)
    assert catalog.extend_catalog(responses, docs, root, 3) is None
    file = spark.read.parquet(root)
    assert file.count() == file.select("code").distinct().count()
    assert {r["run"] for r in rows_of(file.select("run").distinct())} == {0, 1, 2} and "salt" in file.columns


def test_flashcard_run_asks_only_for_missing_replies(spark, tmp_path):
    # made-up pages, drafts and replies for the test
    text = "\n\n".join(" ".join(f"{p}{i}" for i in range(12)) for p in "abcd")
    pages = spark.createDataFrame([(1, "/x.pdf", 1, text)], TABLES["document_pages"])
    rows = [(1, 1, "uno due tre", "{{c1::uno}}", TS), (1, 2, "uno due tre quattro", " ", TS), (1, 3, None, "x", TS),
            (1, 9, "no paragraph", None, TS)]
    drafts = spark.createDataFrame(rows, TABLES["card_drafts"])
    asked = spark.sparkContext.accumulator(0)

    def model(prompt):
        asked.add(1)
        return "risposta con {{c1::nota}}"

    store = str(tmp_path / "drafts")
    got = {r["para_no"]: (r["calls_due"], r["card"]) for r in
           rows_of(cards.resume_flashcards(pages, drafts, model, store, "1"))}
    reply = "risposta con {{c1::nota}}"
    assert got == {1: (0, "{{c1::uno}}"), 2: (1, reply), 3: (2, reply), 4: (2, reply)}
    assert asked.value == 5
    both = drafts.unionByName(spark.read.parquet(store).select(*drafts.columns))
    again = rows_of(cards.resume_flashcards(pages, both, model, store, "2"))
    assert {r["calls_due"] for r in again} == {0} and asked.value == 5
