"""Stored HTTP responses: pick each key's outcome and route it.

Look-ups are stored, not made: each key's outcome is its latest response,
and the routing rules turn status, content type and body into a zone id, a
failure sentinel or a fetch status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_STATUS = 2**31 - 1


def latest_response(responses: DataFrame, source: str) -> DataFrame:
    """One row per key: its latest response by ``requested_at``, and ``attempts``.

    Among equal times the lowest status wins, then the greatest body,
    content type and error in turn; NULL loses to any value.  The maximum of
    one struct holds both the order and the row, so a task sends at most one
    body per key.  ``attempts`` counts the key's distinct responses, each
    body represented by its 64-bit hash.
    """
    ranked = F.struct(
        "requested_at",
        (-F.coalesce(F.col("status"), F.lit(_NO_STATUS))).alias("_rank"),
        "body", "content_type", "error", "status",
    )
    seen = F.struct("requested_at", "status", "content_type", "error", F.xxhash64("body").alias("_b"))
    return (
        responses.filter(F.col("source") == source)
        .groupBy("key")
        .agg(F.max(ranked).alias("_r"), F.count_distinct(seen).cast("int").alias("attempts"))
        .select("key", "_r.requested_at", "_r.status", "_r.content_type", "_r.body", "_r.error", "attempts")
    )


def is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing after it."""
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.json_object_keys(body).isNotNull() & (F.size(alone) == 1), F.lit(False))


def geo_outcome(status: Column, content_type: Column, body: Column, error: Column) -> Column:
    """Zone id or failure sentinel of one geo look-up."""
    is_json = F.coalesce(F.lower(content_type).contains("application/json"), F.lit(False))
    zone = F.coalesce(F.get_json_object(body, "$.geoLocationId"), F.lit("N/A"))
    return (
        F.when(status.isNull(),
               F.when(F.coalesce(error.startswith("WorkerError"), F.lit(False)), F.lit("CRITICAL_WORKER_ERROR"))
               .otherwise(F.lit("TIMEOUT_OR_PARSE_FAIL")))
        .when(status != 200, F.concat(F.lit("ERROR_"), status.cast("string")))
        .when(is_json & is_json_object(body), zone)
        .when(is_json, F.lit("TIMEOUT_OR_PARSE_FAIL"))
        .otherwise(F.lit("CHALLENGE_BLOCKED"))
    )


def enrich_geo(responses: DataFrame) -> DataFrame:
    """Each looked-up listing id with its zone id or failure sentinel."""
    latest = latest_response(responses, "geo")
    return latest.select(
        F.col("key").alias("listing_id"),
        geo_outcome(F.col("status"), F.col("content_type"), F.col("body"), F.col("error")).alias("geo_id"),
        "requested_at",
    )


GEO_FAILURES = ("N/A", "CHALLENGE_BLOCKED", "TIMEOUT_OR_PARSE_FAIL", "CRITICAL_WORKER_ERROR")


def geo_status_counts(enriched: DataFrame) -> DataFrame:
    """How look-ups ended: resolved zones versus each failure sentinel."""
    g = F.col("geo_id")
    outcome = F.when(g.isin(*GEO_FAILURES) | g.startswith("ERROR_"), g).otherwise(F.lit("zone"))
    total = enriched.select(F.count(F.lit(1))).scalar()
    return (
        enriched.groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lookups"))
        .withColumn("share", F.col("lookups") / total)
    )
