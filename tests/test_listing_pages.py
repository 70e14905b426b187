"""Listing-card extraction against hand-built pages and a plain HTML parser."""

import datetime

import pytest

from pyspark.sql import functions as F

from sieveworks.plans import ingest
from sieveworks.schemas import TABLES
from sieveworks.sources import listing_pages as lp

import brute
from helpers import rows_of

TS = datetime.datetime(2026, 3, 1, 10, 0, tzinfo=datetime.timezone.utc)


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(c, "homes", seg, None, p, TS + datetime.timedelta(minutes=p), h) for c, seg, p, h in rows],
        TABLES["result_pages"],
    )


# Listing pages below are made up for the tests.
CARD = ('<article class="item" data-element-id="7"><a class="item-link">Casa</a>'
        '<span class="item-price">90.000€</span><span class="item-detail">60 m²</span></article>')
MESSY = (
    '<article data-online="1" class="extended-item item" data-element-id=\'8\'>'
    '<a href="/x" class="title item-link">Villa <strong>al</strong> mare &amp; orto&nbsp;</a>'
    '<span class="item-price h2"><span class="cur">€</span> 185.000</span>'
    '<span class="item-price-by-area">1.850 €/m²</span>'
    '<span class="item-detail">Trilocale</span><span class="item-detail">85,5 m²</span>'
    '<span class="item-detail">4 locali</span></article>'
    '<article class="item-card" data-element-id="9"><a class="item-link">Non un annuncio</a></article>'
    '<article class="item" data-element-id=""><a class="item-link">Senza id</a></article>'
    '<article class="item" data-element-id="10"><span class="item-price">Prezzo su richiesta</span></article>'
)


def test_fixture_card(spark):
    rows = rows_of(lp.extract_listings(pages_df(spark, [("c1", "flipping", 1, CARD)])))
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["title"], r["price"], r["area"], r["price_mq"], r["position"]) == ("7", "Casa", 90000, 60, 1500.0, 1)


def test_messy_markup(spark):
    rows = sorted(rows_of(lp.extract_listings(pages_df(spark, [("c1", "premium", 1, MESSY)]))), key=lambda r: r["position"])
    assert [r["id"] for r in rows] == ["8", "10"]
    villa, other = rows
    assert villa["title"] == "Villa al mare & orto"
    assert villa["price"] == 185000 and villa["price_mq"] == 1850.0
    assert villa["area"] == 855 and villa["rooms"] == 4
    assert other["title"] == "N/A" and other["price"] == 0 and other["area"] == 0 and other["price_mq"] == 0.0


def test_pages_until_empty_stops_at_first_empty(spark):
    empty = '<div class="empty-results"></div>'
    rows = [("c1", "flipping", 1, CARD), ("c1", "flipping", 2, empty), ("c1", "flipping", 3, CARD),
            ("c2", "premium", 1, CARD), ("c2", "premium", 2, CARD), ("c2", "premium", 3, CARD),
            ("c2", "premium", 2, CARD)]
    kept = {(r["crawl_id"], r["page_no"]) for r in rows_of(lp.pages_until_empty(pages_df(spark, rows)))}
    assert kept == {("c1", 1), ("c2", 1), ("c2", 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_parser_on_stored_pages(spark, data_root, scale):
    pages = spark.read.parquet(f"{data_root}/{scale}/result_pages.parquet").filter(F.col("site") == "homes")
    got = rows_of(lp.extract_listings(pages))
    expected = []
    for p in rows_of(pages.dropDuplicates(["crawl_id", "page_no"])):
        for i, c in enumerate(brute.listing_cards(p["html"]), start=1):
            expected.append(dict(c, crawl_id=p["crawl_id"], page_no=p["page_no"], position=i))
    def key(r):
        return (r["crawl_id"], r["page_no"], r["position"])

    got_by = {key(r): r for r in got}
    assert set(got_by) == {key(r) for r in expected}
    for e in expected:
        g = got_by[key(e)]
        for col in ("id", "title", "price", "price_mq", "rooms", "area"):
            assert g[col] == e[col], (col, g, e)


def test_ingest_admits_new_ids_once(spark, sf001):
    added = ingest.ingest_listings(spark, sf001, run_date="2026-06-01")
    rows = rows_of(added)
    assert len({(r["segment"], r["id"]) for r in rows}) == len(rows)
    stored = spark.read.parquet(f"{sf001}/listings.parquet").select("segment", "id")
    assert added.join(stored, ["segment", "id"], "left_semi").count() == 0
    by_seg = {}
    for r in rows:
        by_seg.setdefault(r["segment"], []).append(r["seq"])
    last = {r["segment"]: r["m"] for r in stored.sparkSession.read.parquet(f"{sf001}/listings.parquet")
            .groupBy("segment").agg(F.max("seq").alias("m")).collect()}
    for seg, seqs in by_seg.items():
        assert sorted(seqs) == list(range(last[seg] + 1, last[seg] + 1 + len(seqs)))


def test_price_changes_are_real_changes(spark, sf001):
    changes = rows_of(ingest.listing_price_changes(spark, sf001))
    stored = {(r["segment"], r["id"]): r for r in rows_of(
        spark.read.parquet(f"{sf001}/listings.parquet").orderBy("seq").dropDuplicates(["segment", "id"]))}
    assert all(r["current_price"] != r["stored_price"] for r in changes)
    assert all((r["segment"], r["id"]) in stored for r in changes)
    assert len({(r["segment"], r["id"]) for r in changes}) == len(changes)


def test_repairable_zones_resolve_sentinels(spark, sf001):
    rows = rows_of(ingest.repairable_zones(spark, sf001))
    bad = {"PENDING", "TIMEOUT", "N/A", "TIMEOUT_OR_PARSE_FAIL", "CHALLENGE_BLOCKED", "CRITICAL_WORKER_ERROR"}
    for r in rows:
        assert r["stored_geo_id"] is None or r["stored_geo_id"] in bad or r["stored_geo_id"].startswith("ERROR")
        assert r["resolved_geo_id"] not in bad and not r["resolved_geo_id"].startswith("ERROR")


def test_unquoted_attributes(spark):
    # made-up card with unquoted attribute values
    page = ("<article class=item data-element-id=42><a class=item-link href=/x>Casa</a>"
            "<span class=item-price>120.000 €</span><span class=item-detail>70 m²</span></article>")
    rows = rows_of(lp.extract_listings(pages_df(spark, [("c1", "flipping", 1, page)])))
    assert [(r["id"], r["title"], r["price"], r["area"]) for r in rows] == [("42", "Casa", 120000, 70)]
