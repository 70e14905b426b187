"""Title-collection queries over stored scroll snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators import titles as tt
from sieveworks.sources.tables import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_snapshots")


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visible titles per run and pass."""
    return tt.extract_titles(_snapshots(spark, tables_dir)).select("run_id", "pass_no", "title")


def new_titles_per_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first pass showing each title of a run (no stop rule)."""
    return tt.first_seen(tt.extract_titles(_snapshots(spark, tables_dir))).select(
        "run_id", "title", F.col("first_pass").cast("int").alias("first_pass")
    )


def feed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles per feed with the runs that saw them and when first."""
    return tt.feed_titles(tt.extract_titles(_snapshots(spark, tables_dir)))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact run count and approximate distinct titles per feed."""
    return tt.approx_distinct_titles(_snapshots(spark, tables_dir))


def title_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and pass: visible titles, new titles and the running distinct count."""
    return tt.title_growth(_snapshots(spark, tables_dir))


def collect_titles(spark: SparkSession, tables_dir: str, cap: int | None = tt.CAP,
                   patience: int = tt.PATIENCE) -> DataFrame:
    """Titles each run collects under the cap, patience and pass-limit rules."""
    return tt.collect_titles(_snapshots(spark, tables_dir), cap, patience)


def title_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty collected titles of each run in code-point order."""
    return tt.title_preview(tt.collect_titles(_snapshots(spark, tables_dir)))


def write_title_files(collected: DataFrame, out_dir: str, run_ts: str) -> str:
    """One folder per run, ``<run>_<count>_titles_<timestamp>``, titles sorted one per line.

    The sort is by (run folder, title) over all tasks; each run's lines land
    in its own folder through a partitioned write, never through the driver.
    """
    counts = collected.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    stamp = run_ts.replace(":", "").replace("-", "").replace(" ", "_")
    named = collected.join(counts, "run_id").withColumn(
        "file", F.concat_ws("_", F.col("run_id"), F.col("_n").cast("string"), F.lit("titles"), F.lit(stamp))
    )
    path = os.path.join(out_dir, "titles")
    (
        named.repartitionByRange("file", "title")
        .sortWithinPartitions("file", "title")
        .select("file", "title")
        .write.mode("errorifexists")
        .partitionBy("file")
        .text(path)
    )
    return path
