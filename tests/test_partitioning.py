"""Results do not depend on how the work is partitioned."""

import pytest

from sieveworks.plans import cards, ingest, market, titles

from helpers import assert_same_rows, rows_of

QUERIES = [
    market.deal_analysis,
    market.zone_report,
    ingest.ingest_listings,
    titles.collect_titles,
    cards.split_paragraphs,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_rows_under_other_partition_counts(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = query(spark, sf001)
            results.append((rows_of(df), df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (a, cols), (b, _) = results
    assert_same_rows(a, b, cols)
