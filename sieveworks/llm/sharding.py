"""Size-bounded shards by extendible hashing.

Every document gets a hash; a shard is a prefix of its bits.  One shard
holds everything at first, and only shards over the byte limit split on one
more bit, so the directory is deep just where the data is heavy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.session import stage
from sieveworks.sources.tables import read_table

HASH_BITS = 63
# Bits looked at beyond the expected depth before the data is read once more.
SPARE_BITS = 4
SHARD_BYTES = 64 * 1024 * 1024


def _prefix(bits):
    """The first ``bits`` bits of a row's hash, as a number."""
    return F.expr(f"shiftright(hash, {HASH_BITS} - {bits})")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every document, none over ``max_bytes`` of UTF-8 text.

    A document larger than the limit gets a shard of its own.  The hash
    covers id and text, so rows that share only the id can be parted; rows
    equal in both cannot, and if they alone pass the limit their shard says
    ``fits = false``.  Null text counts no bytes.  Extra columns are ignored.

    Bytes are first summed by a prefix a few bits longer than the depth the
    total suggests; the sums of all shorter prefixes follow from those cells.
    Only cells still too heavy are read again, with more bits.
    """
    rows = stage(
        docs.select(
            docs[key].alias("doc_id"),
            F.coalesce(F.octet_length(docs[text].cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(docs[key], docs[text]).bitwiseAND(F.lit(2**HASH_BITS - 1)).alias("hash"),
        ),
        "shards",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, max(0, math.ceil(math.log2(max(1.0, total / max_bytes)))) + SPARE_BITS)
    least, parts = 0, []
    while True:
        cells = rows.groupBy(_prefix(bits).alias("cell")).agg(
            F.sum("n_bytes").alias("cell_bytes"), F.count(F.lit(1)).alias("cell_docs"))
        by_depth = cells.select("*", F.explode(F.sequence(F.lit(least), F.lit(bits))).alias("depth"))
        shards = (
            by_depth.groupBy("depth", F.expr(f"shiftright(cell, {bits} - depth)").alias("prefix"))
            .agg(F.sum("cell_bytes").alias("shard_bytes"), F.sum("cell_docs").alias("shard_docs"))
            .filter((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | (F.col("depth") == bits))
        )
        leaf = (
            by_depth.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
            .join(shards, ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes", "shard_docs")).alias("leaf"))
            .select("cell", "leaf.*")
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1))
        )
        leaf = stage(leaf, "shards")
        placed = rows.withColumn("cell", _prefix(bits)).join(leaf, "cell")
        heavy = leaf.filter(~F.col("fits")).select("cell")
        if bits == HASH_BITS or heavy.isEmpty():
            parts.append(placed)
            break
        parts.append(placed.filter("fits"))
        rows = rows.withColumn("cell", _prefix(bits)).join(heavy, "cell", "left_semi").drop("cell")
        least, bits = bits + 1, min(HASH_BITS, bits + 8)
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.unionByName(part)
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.conv("prefix", 10, 2), F.col("depth"), F.lit("0")))
    return placed.select("doc_id", "n_bytes", F.concat(F.lit("shard-"), name).alias("shard"), "depth",
                         "shard_bytes", "shard_docs", "fits")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard each document is stored in, so that no file of a release passes 64 MiB of text."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
