"""Listing ingest: stored search pages and geo look-ups into the segment masters.

The batch job admits every (segment, id) once: ids already in a master are
never re-added, stored rows are never updated, and failed zones are not
retried.  The new master is written as a new version next to the one read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.functions.text import _c, utc_date
from sieveworks.operators import market as mk
from sieveworks.operators.incremental import first_per_key, number_within_groups, unseen
from sieveworks.operators.responses import enrich_geo as _enrich_geo
from sieveworks.operators.responses import geo_status_counts as _geo_status_counts
from sieveworks.sources import listing_pages as lp
from sieveworks.sources.tables import read_table

LISTING_URL_PREFIX = "https://www.casedimora.example/immobile/"
ARTICLE_ORDER = ["fetched_at", "crawl_id", "page_no", "position"]


def listing_url(listing_id: Column | str) -> Column:
    """The public listing URL of an id."""
    return F.concat(F.lit(LISTING_URL_PREFIX), _c(listing_id), F.lit("/"))


def kept_articles(pages: DataFrame) -> DataFrame:
    """Cards of the pages a crawl would have read (page limits, stop at an empty page)."""
    return lp.explode_cards(lp.pages_until_empty(pages))


def first_occurrences(articles: DataFrame) -> DataFrame:
    """Each (segment, id) once: its first card by (fetched_at, crawl_id, page_no, position)."""
    return first_per_key(articles, ["segment", "id"], ARTICLE_ORDER)


def admitted_rows(pages: DataFrame, responses: DataFrame, listings: DataFrame,
                  first_seen: Column) -> DataFrame:
    """New listings of this batch, typed as master rows, with ``seq`` still open."""
    firsts = first_occurrences(kept_articles(pages))
    new = unseen(firsts, listings, ["segment", "id"])
    geo = _enrich_geo(responses).select(F.col("listing_id").alias("id"), "geo_id")
    return new.join(geo, "id", "left").select(
        "id",
        first_seen.cast("date").alias("first_seen"),
        "title",
        "price",
        "price_mq",
        "rooms",
        "area",
        listing_url(F.col("id")).alias("url"),
        F.coalesce(F.col("geo_id"), F.lit("PENDING")).alias("geo_id"),
        "segment",
        *ARTICLE_ORDER,
    )


def number_admitted(admitted: DataFrame, listings: DataFrame) -> DataFrame:
    """``seq`` continues after each segment's largest stored ``seq``."""
    last = listings.groupBy("segment").agg(F.max("seq").alias("_last"))
    with_last = admitted.join(last, "segment", "left").withColumn("_last", F.coalesce("_last", F.lit(0)))
    numbered = number_within_groups(
        with_last, ["segment"], [F.col(c) for c in ARTICLE_ORDER], "seq", start=F.col("_last")
    )
    return numbered.select(*mk.LISTING_COLS)


def default_run_date(pages: DataFrame) -> Column:
    """The run date when none is given: UTC date of the latest stored homes page."""
    latest = pages.filter(F.col("site") == "homes").agg(F.max("fetched_at")).scalar()
    return utc_date(latest)


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "result_pages"),
        read_table(spark, tables_dir, "responses"),
        read_table(spark, tables_dir, "listings"),
    )


def ingest_rows(pages: DataFrame, responses: DataFrame, listings: DataFrame,
                run_date: str | None = None) -> DataFrame:
    """Rows one ingest run adds to the masters, numbered after each segment's stored rows."""
    first_seen = default_run_date(pages) if run_date is None else F.lit(run_date).cast("date")
    return number_admitted(admitted_rows(pages, responses, listings, first_seen), listings)


# --- registered queries ---------------------------------------------------

def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing card on the stored homes pages as typed fields."""
    pages = read_table(spark, tables_dir, "result_pages")
    return lp.extract_listings(pages).select(
        "crawl_id", "segment", "page_no", "position", "id", "title", "price", "price_mq", "rooms", "area"
    )


def pages_until_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each crawl would read: within the page limit and before the first empty page."""
    pages = read_table(spark, tables_dir, "result_pages")
    return lp.pages_until_empty(pages).select("crawl_id", "segment", "page_no", "articles")


def enrich_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone id or failure sentinel of every looked-up listing."""
    return _enrich_geo(read_table(spark, tables_dir, "responses"))


def geo_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How geo look-ups ended, with counts and shares."""
    return _geo_status_counts(_enrich_geo(read_table(spark, tables_dir, "responses")))


def new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on this run's kept pages that the segment masters do not hold yet."""
    pages, _, listings = _inputs(spark, tables_dir)
    firsts = first_occurrences(kept_articles(pages))
    return unseen(firsts, listings, ["segment", "id"]).select("segment", "id", "crawl_id", "page_no", "position")


def ingest_listings(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """New master rows this run adds, each (segment, id) once, seq continuing the stored order."""
    pages, responses, listings = _inputs(spark, tables_dir)
    return ingest_rows(pages, responses, listings, run_date)


def merge_master(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The next master: stored rows unchanged plus the rows this run adds."""
    pages, responses, listings = _inputs(spark, tables_dir)
    stored = mk.stored_listings(listings).select(*mk.LISTING_COLS)
    return stored.unionByName(ingest_rows(pages, responses, listings, run_date))


def listing_run_summary(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """One row of run counts: scraped, new, zone-resolved, failed, analysed, accepted."""
    pages, responses, listings = _inputs(spark, tables_dir)
    history = read_table(spark, tables_dir, "deal_history")
    scraped = kept_articles(pages).select(F.count(F.lit(1))).scalar()
    added = ingest_rows(pages, responses, listings, run_date)
    counts = added.agg(
        F.count(F.lit(1)).alias("unseen"),
        F.count(F.when(mk.is_resolved_zone(F.col("geo_id")), F.lit(1))).alias("geo_ok"),
    )
    scored = mk.score_candidates(mk.valid_listings(listings), history)
    analysed = scored.select(F.count(F.lit(1))).scalar()
    accepted = scored.filter(F.col("is_deal")).select(F.count(F.lit(1))).scalar()
    return counts.select(
        scraped.cast("long").alias("scraped"),
        F.col("unseen").cast("long"),
        F.col("geo_ok").cast("long"),
        (F.col("unseen") - F.col("geo_ok")).cast("long").alias("geo_failed"),
        analysed.cast("long").alias("analysed"),
        accepted.cast("long").alias("accepted"),
    )


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings whose card on this run's kept pages shows another price.

    Stored rows never update, so this is the view of what changed on the
    site: one row per (segment, id) found in both, with the stored and the
    current price and price per m², the change in euro and percent, and the
    page where the current card was first seen.
    """
    pages, _, listings = _inputs(spark, tables_dir)
    current = first_occurrences(kept_articles(pages)).select(
        "segment", "id", F.col("price").alias("current_price"), F.col("price_mq").alias("current_price_mq"),
        "crawl_id", "page_no", "fetched_at",
    )
    stored = mk.stored_listings(listings).select(
        "segment", "id", F.col("price").alias("stored_price"), F.col("price_mq").alias("stored_price_mq")
    )
    joined = current.join(stored, ["segment", "id"], "inner").filter(F.col("current_price") != F.col("stored_price"))
    change = F.col("current_price") - F.col("stored_price")
    return joined.select(
        "segment", "id", "stored_price", "current_price", change.alias("price_change"),
        F.when(F.col("stored_price") > 0, F.round(change / F.col("stored_price") * 100.0, 2)).alias("change_pct"),
        "stored_price_mq", "current_price_mq", "crawl_id", "page_no", "fetched_at",
    )


def repairable_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings with an unresolved zone that the stored geo responses now resolve.

    Failed look-ups are final in the masters (stored rows never change), so
    this lists, per (segment, id), the stored sentinel and the zone the
    latest geo response gives, for a deliberate repair run.
    """
    _, responses, listings = _inputs(spark, tables_dir)
    stored = mk.stored_listings(listings).filter(~mk.is_resolved_zone(F.col("geo_id")))
    geo = _enrich_geo(responses).select(F.col("listing_id").alias("id"), F.col("geo_id").alias("resolved_geo_id"),
                                        "requested_at")
    return stored.join(geo, "id", "inner").filter(mk.is_resolved_zone(F.col("resolved_geo_id"))).select(
        "segment", "id", F.col("geo_id").alias("stored_geo_id"), "resolved_geo_id", "requested_at"
    )


@dataclass
class IngestRun:
    counts: dict
    master_path: str | None


def run_ingest(pages: DataFrame, responses: DataFrame, listings: DataFrame, out_root: str,
               version: str, run_date: str, history: DataFrame | None = None) -> IngestRun:
    """The ingest job: write the next master version, one folder per segment.

    Each segment's folder holds its stored rows followed by its added rows
    (``seq`` continues the stored order).  Nothing is written when no row is
    new; the version being read is never touched.  Returns the run counts.
    """
    added = ingest_rows(pages, responses, listings, run_date).persist()
    counts = added.agg(
        F.count(F.lit(1)).alias("unseen"),
        F.count(F.when(mk.is_resolved_zone(F.col("geo_id")), F.lit(1))).alias("geo_ok"),
    ).first().asDict()
    counts["scraped"] = kept_articles(pages).count()
    counts["geo_failed"] = counts["unseen"] - counts["geo_ok"]
    if history is not None:
        scored = mk.score_candidates(mk.valid_listings(listings), history)
        counts["analysed"] = scored.count()
        counts["accepted"] = scored.filter(F.col("is_deal")).count()
    path = None
    if counts["unseen"] > 0:
        stored = mk.stored_listings(listings).select(*mk.LISTING_COLS)
        merged = stored.unionByName(added)
        path = os.path.join(out_root, f"version={version}")
        merged.write.mode("errorifexists").partitionBy("segment").parquet(path)
    added.unpersist()
    return IngestRun(counts, path)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """A master version with the fixed listing schema; a missing path is an error."""
    from sieveworks.schemas import LISTING_COLUMNS

    if not path:
        raise ValueError("master path is required")
    return spark.read.schema(LISTING_COLUMNS).parquet(os.path.join(path))
