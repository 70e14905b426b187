"""Whole daily runs, each step working on what the one before has written.

The market run admits new listings to the masters and screens them.  The shop
run adds new products to the catalogue, fills their missing categories and
plans the cheapest balanced basket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators import catalog as cat
from sieveworks.operators import catalog_basket
from sieveworks.operators import market as mk
from sieveworks.operators.basket import food_pools
from sieveworks.plans.catalog import extend_catalog, start_catalog
from sieveworks.plans.ingest import IngestRun, read_master, run_ingest
from sieveworks.plans.market import FIND_DEALS_COLS, ScreeningRun, screen_listings
from sieveworks.session import scratch
from sieveworks.sources.tables import read_table


@dataclass
class MarketDay:
    """The deals (or near misses) of a day, and what its two jobs wrote."""

    result: DataFrame
    ingest: IngestRun
    screening: ScreeningRun


def run_market_day(pages: DataFrame, responses: DataFrame, listings: DataFrame, history: DataFrame, out_dir: str,
                   run_id: str, run_ts: str, run_date: str | None = None) -> MarketDay:
    """Write the next master version, then screen it: history, outbox and report go to ``out_dir`` too.

    Without new listings no master is written and the stored one is screened.
    """
    ingest = run_ingest(pages, responses, listings, f"{out_dir}/masters", run_id, run_date)
    master = read_master(pages.sparkSession, ingest.master_path) if ingest.master_path else listings
    screening = screen_listings(master, history, out_dir, run_ts, run_id)
    found = screening.result
    stored = (
        listings.filter(F.col("segment") == mk.FLIPPING).join(found.select("id"), "id", "left_semi")
        .select("id", F.lit(False).alias("admitted_today")).distinct()
    )
    flagged = found.join(stored, "id", "left").select(
        *FIND_DEALS_COLS, F.coalesce("admitted_today", F.lit(True)).alias("admitted_today"))
    return MarketDay(flagged, ingest, screening)


def market_day(spark: SparkSession, tables_dir: str) -> MarketDay:
    """The run over the stored tables, one day after the latest accepted deal."""
    history = read_table(spark, tables_dir, "deal_history")
    latest = F.coalesce(F.max("accepted_at") + F.expr("INTERVAL 1 DAY"), F.current_timestamp())
    return run_market_day(
        read_table(spark, tables_dir, "result_pages"), read_table(spark, tables_dir, "responses"),
        read_table(spark, tables_dir, "listings"), history, scratch(spark, "market-day"), "1",
        history.agg(latest.cast("string")).first()[0],
    )


def daily_market_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals or near misses after today's listings joined the masters, marking those admitted today."""
    return market_day(spark, tables_dir).result


def run_shop_day(pages: DataFrame, responses: DataFrame, site_documents: DataFrame, catalog: DataFrame, out_dir: str,
                 diet: catalog_basket.Diet = catalog_basket.BALANCED_DAY) -> DataFrame:
    """Shopping lines of the cheapest basket from today's catalogue; none if no basket meets ``diet``.

    The catalogue with today's products goes to ``out_dir/products`` and the
    one with its missing categories filled to ``out_dir/catalogue``.  Products
    without a name, price, category or nutrient the diet needs are never bought.
    """
    spark = catalog.sparkSession
    start_catalog(catalog, f"{out_dir}/products")
    extend_catalog(responses, site_documents, f"{out_dir}/products", 1)
    links = cat.first_category_per_url(cat.product_links(pages))
    products = spark.read.parquet(f"{out_dir}/products").withColumnRenamed("code", "id")
    cat.backfill_categories(products, links).write.parquet(f"{out_dir}/catalogue")

    stored = spark.read.parquet(f"{out_dir}/catalogue")
    named = stored.filter((F.col("name") != "") & ~cat.is_missing_category(F.col("category")))
    foods = food_pools(named.withColumnRenamed("id", "scenario_id")).withColumnRenamed("scenario_id", "id")
    foods.withColumn("shelf", F.element_at(F.split("category", " -> "), -1)).drop("category").write.parquet(f"{out_dir}/foods")
    found = catalog_basket.best_basket(spark.read.parquet(f"{out_dir}/foods"), diet)
    lines = [tuple(line) for line in found[1].itertuples(index=False)] if found else []
    bought = spark.createDataFrame(lines, "id string, name string, kg double, cost double")
    about = stored.select("id", "category", "backfilled", (F.col("run") > 0).alias("added_today"))
    return bought.join(about, "id").select("id", "name", "category", "kg", "cost", "backfilled", "added_today")


def daily_shop_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to buy today: the cheapest balanced basket after new products and missing categories were added."""
    return run_shop_day(*[read_table(spark, tables_dir, name) for name in ("result_pages", "responses", "site_documents", "catalog")],
                        scratch(spark, "shop-day"))
