"""Catalogue ingest from product responses arriving as a stream.

One stream reads the responses: usable documents with nutrients become typed
rows, and status-200 responses without a usable product become dead letters.
Anything else waits for a later response of the same code (for example a 200
after a run of 429s).  A second stream reads these rows and lets each code pass
once; Spark's state store remembers the codes for ever.  A batch that is
repeated after a stop hands on its rows again, and they are dropped there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.functions.text import trim_ws
from sieveworks.operators import hierarchy as hi
from sieveworks.operators.incremental import unseen
from sieveworks.plans.catalog import PRODUCT_COLUMNS, catalog_rows
from sieveworks.schemas import NUTRIENTS, TABLES
from sieveworks.session import path_exists, stage
from sieveworks.sources import product_docs as pd_

ADMITTED = (
    "code STRING, id STRING, name STRING, price_per_kg DOUBLE, category STRING, url STRING, "
    + ", ".join(f"{c} DOUBLE" for c in NUTRIENTS)
)
DEAD = "code STRING, requested_at TIMESTAMP, body STRING"


def _read_responses(batch: DataFrame, paths: DataFrame, catalog: DataFrame, root: str) -> None:
    """Append a batch's typed rows and dead letters, leaving out products the catalogue has."""
    todo = unseen(pd_.latest_product_responses(batch), catalog.select(trim_ws("id").alias("key")), ["key"])
    rows, rejected = catalog_rows(pd_.parsed_documents(todo), paths)
    letters = pd_.dead_letters(todo).unionByName(
        rejected.join(todo.select(F.col("key").alias("code"), "requested_at", "body"), "code", "inner"))
    rows.select("code", *PRODUCT_COLUMNS).write.mode("append").parquet(f"{root}/read")
    letters.write.mode("append").parquet(f"{root}/dead_letters")


def run_product_stream(spark: SparkSession, responses_source: str, site_documents: DataFrame, catalog: DataFrame,
                       root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every response file available now; return all admitted catalogue rows.

    Rows and progress are kept under ``root``; calling again with it goes on
    where the last call ended.
    """
    paths = stage(hi.strip_common_root(hi.category_paths(hi.menu_items(site_documents))), "menu")
    reader = spark.readStream.schema(TABLES["responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (
        reader.parquet(responses_source)
        .writeStream.foreachBatch(lambda batch, _: _read_responses(batch, paths, catalog, root))
        .option("checkpointLocation", f"{root}/progress-read").trigger(availableNow=True).start().awaitTermination()
    )
    if not path_exists(spark, f"{root}/read"):
        return spark.createDataFrame([], ADMITTED)
    (
        spark.readStream.schema(ADMITTED).parquet(f"{root}/read").dropDuplicates(["code"])
        .writeStream.format("parquet").option("path", f"{root}/admitted")
        .option("checkpointLocation", f"{root}/progress-admitted").trigger(availableNow=True).start().awaitTermination()
    )
    return spark.read.schema(ADMITTED).parquet(f"{root}/admitted")


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Responses that held no usable product, each once."""
    return spark.read.schema(DEAD).parquet(f"{root}/dead_letters").distinct()
