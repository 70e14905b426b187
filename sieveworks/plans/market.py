"""Market-screening queries over a folder of stored tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
``screen_listings`` is the full job: it also writes the new deal-history
version, the alert outbox and the case-study report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators import market as mk
from sieveworks.session import path_exists, stage
from sieveworks.sources.sinks import write_lines, write_new_version
from sieveworks.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.valid_listings(read_table(spark, tables_dir, "listings"))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(spark, tables_dir)
    history = read_table(spark, tables_dir, "deal_history")
    return mk.score_candidates(valid, history)


def valid_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings usable for valuation: first row per (segment, id), positive price per m², resolved zone."""
    return _valid(spark, tables_dir).select(*mk.LISTING_COLS)


def zone_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median premium price per m² and listing count per zone."""
    return mk.zone_medians(_valid(spark, tables_dir))


def zone_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate premium median per zone from a fixed-size sketch, with the exact count."""
    return mk.zone_medians_approx(_valid(spark, tables_dir)).select(
        "geo_id", "approx_median_mq", "premium_count"
    )


def zone_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level of every zone by month, quarter and year, from summaries stored per day."""
    summaries = stage(mk.daily_prices(_valid(spark, tables_dir)), "daily-prices")
    day, year = F.col("first_seen"), F.date_format("first_seen", "yyyy")
    return mk.prices_by_period(summaries, F.date_format(day, "yyyy-MM"), F.concat(year, F.lit("-Q"), F.quarter(day)), year)


def zone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per m² and number of to-renovate listings per zone."""
    return mk.zone_stats(_valid(spark, tables_dir))


def deal_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new to-renovate listing valued against its zone, with the deal flag."""
    return _scored(spark, tables_dir).select(*mk.ANALYSIS_COLS)


FIND_DEALS_COLS = [
    "id", "title", "price", "price_mq", "area", "geo_id", "url", *mk.METRIC_COLS, "label",
]


def find_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals labelled Arbitrage, or the three best near misses when there is no deal."""
    return mk.deals_or_near_misses(_scored(spark, tables_dir)).select(*FIND_DEALS_COLS)


def near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most profitable candidates passing the sanity tests, only when no deal exists."""
    return mk.near_misses(_scored(spark, tables_dir))


def top_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most profitable deals (or candidates when none), with short chart labels."""
    return mk.top_deals(_scored(spark, tables_dir))


def deal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert outbox: one message per deal whose title is fit for notification."""
    return mk.alert_messages(_scored(spark, tables_dir).filter(F.col("is_deal")))


def case_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown case-study blocks of the top three deals or near misses."""
    return mk.case_studies(_scored(spark, tables_dir))


def deviation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins of the candidates' price deviation, empty bins included."""
    return mk.deviation_histogram(_scored(spark, tables_dir))


def price_area_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area and price of every candidate with the deal flag, for a scatter view."""
    return mk.price_area_points(_scored(spark, tables_dir))


def merge_deal_history(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    """Deal history after this run: stored deals plus new ones, one row per id."""
    history = read_table(spark, tables_dir, "deal_history")
    scored = mk.score_candidates(_valid(spark, tables_dir), history)
    if run_ts is None:
        accepted_at = history.agg(F.max("accepted_at") + F.expr("INTERVAL 1 DAY")).scalar()
    else:
        accepted_at = F.lit(run_ts).cast("timestamp")
    return mk.merge_deal_history(history, scored, accepted_at)


def revalue_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal accepted in the past, valued at today's zone prices."""
    return mk.revalue_deals(read_table(spark, tables_dir, "deal_history"), zone_medians(spark, tables_dir))


def profit_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total positive renovation profit per province centroid, for a map layer."""
    stored = mk.stored_listings(read_table(spark, tables_dir, "listings"))
    provinces = read_table(spark, tables_dir, "provinces")
    return mk.profit_by_province(mk.mappable_profit(stored), provinces)


def province_segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, median price per m², mean area and total price per province and segment."""
    return mk.province_segment_stats(_valid(spark, tables_dir))


def deal_roi_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five deals with the best return on investment per province."""
    return mk.deal_roi_ranking(_scored(spark, tables_dir))


def zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: premium and to-renovate counts and medians, candidates and deals."""
    valid = _valid(spark, tables_dir)
    history = read_table(spark, tables_dir, "deal_history")
    return mk.zone_report(valid, mk.score_candidates(valid, history))


ALERT_LOG = "id string, message string, delivered boolean, version string"


def alert_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every message handed over so far, with the run (``version``) that did so and whether it was delivered."""
    if path_exists(spark, log_dir):
        return spark.read.schema(ALERT_LOG).parquet(log_dir)
    return spark.createDataFrame([], ALERT_LOG)


def deliveries(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per announced listing: its message, the run that sent it and how often it was delivered."""
    first = F.min_by(F.struct("message", "version"), "version")
    return alert_log(spark, log_dir).filter("delivered").groupBy("id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("deliveries")
    ).select("id", "_first.message", F.col("_first.version").alias("run"), "deliveries")


def send_alerts(outbox: DataFrame, log_dir: str, run_id: str, send_fn) -> str:
    """Send the messages of ``outbox`` that no earlier run delivered, and log every outcome.

    The outcomes are written once, as this run's part of the log, before the
    function returns; the next run skips all ids delivered so far and tries
    failed ones again.  Should a task or the job be lost after a message went
    out and before its outcome is stored, that message is sent again.
    """
    sent = alert_log(outbox.sparkSession, log_dir).filter("delivered")
    return write_new_version(mk.deliver_alerts(outbox, sent, send_fn), log_dir, run_id)


@dataclass
class ScreeningRun:
    """What one screening run produced and where it wrote it."""

    result: DataFrame
    deals: int
    history_path: str | None
    outbox_path: str | None
    report_path: str | None


def screen_listings(listings: DataFrame, history: DataFrame, out_dir: str, run_ts: str,
                    run_id: str) -> ScreeningRun:
    """The screening job: label deals (or near misses) and persist what follows.

    * the new deal-history version (stored rows win; near misses never enter),
      written only when there is a deal, under ``out_dir/deal_history/<run_id>``;
    * the alert outbox (one message per alertable deal, keyed by id so a
      re-delivery can skip ids already sent) under ``out_dir/outbox/<run_id>``;
    * the case-study Markdown report of the top three rows.

    Every output goes to a new path named by ``run_id``; a path that already
    exists makes the write fail rather than overwrite a version being read.
    """
    valid = mk.valid_listings(listings)
    scored = mk.score_candidates(valid, history).persist()
    result = mk.deals_or_near_misses(scored).select(*FIND_DEALS_COLS)
    deals = scored.filter(F.col("is_deal"))
    n_deals = deals.count()
    history_path = outbox_path = report_path = None
    if n_deals > 0:
        merged = mk.merge_deal_history(history, scored, F.lit(run_ts).cast("timestamp"))
        history_path = write_new_version(merged, os.path.join(out_dir, "deal_history"), run_id)
        outbox = mk.alert_messages(deals)
        outbox_path = write_new_version(outbox, os.path.join(out_dir, "outbox"), run_id)
    blocks = mk.case_studies(scored).persist()
    label = mk.DEAL_LABEL if n_deals > 0 else mk.NEAR_MISS_LABEL
    n_cases = blocks.count()
    header = blocks.sparkSession.createDataFrame(
        [(0, f"# {label}: {n_cases} listings, {run_ts}\n")], "rank INT, markdown STRING"
    )
    slug = label.lower().replace(" ", "_").replace("/", "_")
    lines = header.unionByName(blocks.select("rank", "markdown"))
    if n_cases > 0:
        report_path = write_lines(
            lines, os.path.join(out_dir, "reports", run_id, f"case_studies_{slug}"),
            order_by=["rank"], value_col="markdown",
        )
    blocks.unpersist()
    scored.unpersist()
    return ScreeningRun(result, n_deals, history_path, outbox_path, report_path)
