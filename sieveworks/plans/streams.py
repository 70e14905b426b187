"""Stream queries over a folder of stored tables.

Each reads one stored table as a file stream (every file available now),
keeps its state under a fresh folder of the session's shared checkpoint
root, and returns the stream's final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sieveworks.session import scratch
from sieveworks.sources.tables import read_table, table_glob
from sieveworks.streaming import listings as sl
from sieveworks.streaming import products as sp
from sieveworks.streaming import titles as st


def ingest_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows admitted by the listing stream over every stored page file, each (segment, id) once."""
    root = scratch(spark, "ingest_listings_stream")
    return sl.run_listing_stream(
        spark,
        table_glob(tables_dir, "result_pages"),
        read_table(spark, tables_dir, "responses"),
        read_table(spark, tables_dir, "listings"),
        root,
    )


def collect_titles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles each run collects when its snapshots arrive as a stream, with bounded per-run state."""
    root = scratch(spark, "collect_titles_stream")
    return st.run_title_stream(spark, table_glob(tables_dir, "title_snapshots"), os.path.join(root, "checkpoint"))


def ingest_products_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows admitted by the product stream, each code once, dead letters kept aside."""
    root = scratch(spark, "ingest_products_stream")
    return sp.run_product_stream(
        spark,
        table_glob(tables_dir, "responses"),
        read_table(spark, tables_dir, "site_documents"),
        read_table(spark, tables_dir, "catalog"),
        root,
    )
