"""Continuous listing ingest: search pages arriving as a stream.

Two records live in Spark's state store.  Per crawl: which pages have come,
and the cards of those that wait for an earlier page.  A page is released once
every earlier page of its crawl is there and held listings, so the page-limit
and empty-page rules hold whatever order pages arrive in.  Per (segment, id):
that it was admitted.  Each is admitted once for ever, and admitted rows are
appended to files that a restarted or repeated batch never writes twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sieveworks.functions.text import utc_date
from sieveworks.operators import market as mk
from sieveworks.operators.incremental import first_per_key, number_within_groups, unseen
from sieveworks.operators.responses import enrich_geo
from sieveworks.plans.ingest import ARTICLE_ORDER, listing_url
from sieveworks.schemas import TABLES
from sieveworks.session import path_exists
from sieveworks.sources import listing_pages as lp

# A page's cards travel as one JSON text, so that Python never takes them apart.
CRAWL_STATE = "page_nos array<int>, articles array<int>, waiting array<struct<page_no: int, fetched_at: timestamp, cards: string>>"
CARDS = f"array<{lp.CARD_TYPE}>"
FOUND = "segment string, id string, fetched_at timestamp, crawl_id string, page_no int, position int, card string"
LOCATED = f"{FOUND}, geo_id string"
ADMITTED = f"{LOCATED}, admitted_at timestamp"


def _release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hand on the pages of a crawl that nothing earlier can hold back any more."""
    page_nos, articles, waiting = state.get if state.exists else ([], [], [])
    seen, held = dict(zip(page_nos, articles)), {page["page_no"]: page for page in waiting}
    for batch in batches:
        for page_no, count, fetched_at, cards in zip(batch["page_no"], batch["articles"], batch["fetched_at"], batch["cards"]):
            if page_no not in seen:
                seen[int(page_no)] = int(count)
                held[int(page_no)] = {"page_no": int(page_no), "fetched_at": fetched_at.to_pydatetime(), "cards": cards}
    full = 0
    while seen.get(full + 1, 0) > 0:
        full += 1
    free = [held.pop(page_no) for page_no in sorted(held) if page_no <= full]
    state.update((list(seen), list(seen.values()), [(p["page_no"], p["fetched_at"], p["cards"]) for p in held.values()]))
    yield pd.DataFrame({"crawl_id": key[0], "segment": key[1], "page_no": [p["page_no"] for p in free],
                        "fetched_at": pd.to_datetime([p["fetched_at"] for p in free]), "cards": [p["cards"] for p in free]})


def _admit(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first article of an id that was never admitted, by :data:`ARTICLE_ORDER`."""
    rows = pd.concat(list(batches))
    if not state.exists:
        state.update((True,))
        yield rows.sort_values(ARTICLE_ORDER).head(1)


def _cards_of(pages: DataFrame) -> DataFrame:
    card = F.col("card")
    return pages.select("segment", "crawl_id", "page_no", "fetched_at", F.explode(F.from_json("cards", CARDS)).alias("card")).select(
        "segment", card["id"].alias("id"), "fetched_at", "crawl_id", "page_no", card["position"].alias("position"),
        F.to_json(card).alias("card"))


def _within_limit(limits: dict[str, int]) -> Column:
    within = F.lit(False)
    for segment, pages in limits.items():
        within = within | ((F.col("segment") == segment) & (F.col("page_no") <= pages))
    return within


def _with_geo(rows: DataFrame, responses: DataFrame) -> DataFrame:
    geo = enrich_geo(responses).select(F.col("listing_id").alias("id"), "geo_id")
    return rows.join(geo, "id", "left").withColumn("geo_id", F.coalesce("geo_id", F.lit("PENDING")))


def _run(rows: DataFrame, path: str, checkpoint: str) -> None:
    (rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_listing_stream(spark: SparkSession, pages_source: str, responses: DataFrame, listings: DataFrame, root: str,
                       max_files_per_trigger: int | None = None, limits: dict[str, int] = lp.PAGE_LIMITS) -> DataFrame:
    """Process every page file available now, then return all admitted rows.

    ``pages_source`` is a folder (or glob) of Parquet files with the stored
    page schema.  Released articles, admitted rows and progress are kept under
    ``root``; calling again with it goes on where the last call ended.
    """
    reader = spark.readStream.schema(TABLES["result_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = lp.page_rows(reader.parquet(pages_source)).filter(_within_limit(limits)).select(
        "crawl_id", "segment", "page_no", "articles", "fetched_at", F.to_json("cards").alias("cards"))
    released = pages.groupBy("crawl_id", "segment").applyInPandasWithState(
        _release, "crawl_id string, segment string, page_no int, fetched_at timestamp, cards string", CRAWL_STATE, "append",
        GroupStateTimeout.NoTimeout)
    _run(_cards_of(released), f"{root}/released", f"{root}/progress-released")
    if path_exists(spark, f"{root}/released"):
        articles = spark.readStream.schema(FOUND).parquet(f"{root}/released")
        # Zones are looked up first: Spark cannot shuffle the rows that a Python state function returns.
        located = _with_geo(unseen(articles, listings, ["segment", "id"]), responses).select(*articles.columns, "geo_id")
        new = located.groupBy("segment", "id").applyInPandasWithState(
            _admit, LOCATED, "admitted boolean", "append", GroupStateTimeout.NoTimeout)
        _run(new.withColumn("admitted_at", F.current_timestamp()), f"{root}/admitted", f"{root}/progress-admitted")
    return admitted_rows(spark, responses, listings, root)


def waiting_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles on pages whose crawl lacks an earlier page, unless an empty page came before them."""
    crawls = spark.read.format("statestore").load(f"{root}/progress-released").select("key.*", "value.groupState.*")
    empty = F.array_min(F.transform(F.filter(F.arrays_zip("page_nos", "articles"), lambda p: p["articles"] == 0), lambda p: p["page_nos"]))
    pages = crawls.select("crawl_id", "segment", empty.alias("empty"), F.inline("waiting"))
    return _cards_of(pages.filter(F.col("empty").isNull() | (F.col("page_no") < F.col("empty"))))


def admitted_rows(spark: SparkSession, responses: DataFrame, listings: DataFrame, root: str) -> DataFrame:
    """Master rows the stream has added so far, numbered in the order they were admitted.

    Articles that still wait for an earlier page are shown after them, as a
    batch job would take them; they are stored once the gap closes.
    """
    if not path_exists(spark, f"{root}/admitted"):
        return spark.createDataFrame([], listings.select(*mk.LISTING_COLS).schema)
    stored = spark.read.schema(ADMITTED).parquet(f"{root}/admitted")
    known = listings.select("segment", "id").unionByName(stored.select("segment", "id"))
    waiting = unseen(first_per_key(waiting_articles(spark, root), ["segment", "id"], ARTICLE_ORDER), known, ["segment", "id"])
    rows = stored.unionByName(_with_geo(waiting, responses), allowMissingColumns=True)
    card = F.from_json("card", lp.CARD_TYPE)
    last = listings.groupBy("segment").agg(F.max("seq").alias("last"))
    typed = rows.withColumn("card", card).join(last, "segment", "left").select(
        "id", utc_date(F.col("fetched_at")).alias("first_seen"), "card.title", "card.price", "card.price_mq", "card.rooms", "card.area",
        listing_url(F.col("id")).alias("url"), "geo_id", "segment", F.coalesce("last", F.lit(0)).alias("last"), "admitted_at", *ARTICLE_ORDER)
    order = [F.col("admitted_at").asc_nulls_last(), *[F.col(c) for c in ARTICLE_ORDER]]
    return number_within_groups(typed, ["segment"], order, "seq", start=F.col("last")).select(*mk.LISTING_COLS)
