"""Listing cards from stored search-result pages.

A page holds ``<article class="item ..." data-element-id="...">`` cards with
a title link ``a.item-link``, a price ``span.item-price``, an optional
``span.item-price-by-area`` and several ``span.item-detail`` spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveworks.functions.numbers import parse_integer, round_half_away
from sieveworks.functions.text import trim_ws
from sieveworks.operators.incremental import first_per_key
from sieveworks.sources import html as H

# Page limits per segment: how many result pages a crawl may read.
PAGE_LIMITS = {"flipping": 3, "premium": 2}


def homes_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("site") == "homes")


def listing_articles(page: H.Element) -> list[dict]:
    """Texts of the page's listing cards: articles of class ``item`` with a non-empty id."""
    def first(card: H.Element, tag: str, name: str) -> str | None:
        return next((x.text() for x in card.find(tag, name)), None)

    return [
        {"id": card.attrs["data-element-id"], "title": first(card, "a", "item-link"),
         "price": first(card, "span", "item-price"), "by_area": first(card, "span", "item-price-by-area"),
         "details": [x.text() for x in card.find("span", "item-detail")]}
        for card in page.find("article", "item") if card.attrs.get("data-element-id")
    ]


ARTICLES = "array<struct<id: string, title: string, price: string, by_area: string, details: array<string>>>"


def page_rows(pages: DataFrame) -> DataFrame:
    """Homes pages parsed where they are read: card count and typed cards per stored page."""
    with_arts = homes_pages(pages).select(
        "crawl_id", F.col("section").alias("segment"), "page_no", "fetched_at",
        H.read_pages("html", listing_articles, ARTICLES).alias("_articles"),
    )
    return with_arts.select(
        "crawl_id", "segment", "page_no", "fetched_at",
        F.size("_articles").cast("int").alias("articles"),
        page_cards(F.col("_articles")).alias("cards"),
    )


def parsed_pages(pages: DataFrame) -> DataFrame:
    """:func:`page_rows` with identical repeated pages (same crawl and page number) kept once.

    Parsing happens before any shuffle, so only the small parsed rows move.
    """
    return first_per_key(page_rows(pages), ["crawl_id", "page_no"], ["fetched_at"])


def pages_until_empty(pages: DataFrame, limits: dict[str, int] = PAGE_LIMITS) -> DataFrame:
    """Per crawl, the pages within the limit that come before the first empty page.

    Returns parsed page rows (``articles`` count and ``cards``).  The window
    is per crawl over page rows, and a crawl has a handful of pages.
    """
    within = F.lit(False)
    for segment, n in limits.items():
        within = within | ((F.col("section") == segment) & (F.col("page_no") <= n))
    parsed = parsed_pages(pages.filter(within))  # later pages cannot change the result, so they are not parsed
    w = Window.partitionBy("crawl_id")
    first_empty = F.min(F.when(F.col("articles") == 0, F.col("page_no"))).over(w)
    return (
        parsed.withColumn("_first_empty", first_empty)
        .filter(F.col("_first_empty").isNull() | (F.col("page_no") < F.col("_first_empty")))
        .drop("_first_empty")
    )


CARD_TYPE = (
    "struct<position: int, id: string, title: string, price: bigint, price_mq: double, rooms: bigint, area: bigint>"
)


def card_fields(a: F.Column, position: F.Column) -> F.Column:
    """Typed fields of one listing card (see :func:`listing_articles`)."""
    title, price_text, by_area_text = trim_ws(a["title"]), a["price"], a["by_area"]
    details = F.transform(a["details"], F.lower)
    area_d = F.try_element_at(F.filter(details, lambda d: d.contains("m²")), F.lit(-1))
    rooms_d = F.try_element_at(
        F.filter(details, lambda d: ~d.contains("m²") & d.rlike("bilocale|trilocale|quadrilocale|local")),
        F.lit(-1),
    )
    rooms = (
        F.when(rooms_d.isNull(), F.lit(0).cast("bigint"))
        .when(rooms_d.contains("bilocale"), F.lit(2).cast("bigint"))
        .when(rooms_d.contains("trilocale"), F.lit(3).cast("bigint"))
        .when(rooms_d.contains("quadrilocale"), F.lit(4).cast("bigint"))
        .otherwise(parse_integer(rooms_d))
    )
    price = F.when(price_text.isNull(), F.lit(0).cast("bigint")).otherwise(parse_integer(price_text))
    area = F.when(area_d.isNull(), F.lit(0).cast("bigint")).otherwise(parse_integer(area_d))
    shown = F.when(by_area_text.isNull(), F.lit(0).cast("bigint")).otherwise(parse_integer(by_area_text)).cast("double")
    price_mq = F.when((shown == 0) & (area > 0), round_half_away(price / area, 2)).otherwise(shown)
    return F.struct(
        position.cast("int").alias("position"),
        a["id"].alias("id"),
        F.coalesce(title, F.lit("N/A")).alias("title"),
        price.alias("price"),
        price_mq.alias("price_mq"),
        rooms.alias("rooms"),
        area.alias("area"),
    )


def page_cards(articles: F.Column) -> F.Column:
    """Array of typed cards of a page, positions numbered from 1."""
    return F.transform(articles, lambda a, i: card_fields(a, i + 1))


def explode_cards(pages: DataFrame) -> DataFrame:
    """One row per card of parsed page rows."""
    return pages.select("crawl_id", "segment", "page_no", "fetched_at", F.inline("cards"))


def extract_listings(pages: DataFrame) -> DataFrame:
    """Every listing card on every stored homes page (no page limit)."""
    return explode_cards(parsed_pages(pages))
