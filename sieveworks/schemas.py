"""Fixed schemas of the stored tables the jobs read.

Reading with a declared schema keeps ids as text and makes a file with the
wrong shape fail loudly instead of being inferred into something else.
"""

from __future__ import annotations

LISTING_COLUMNS = (
    "id STRING, first_seen DATE, title STRING, price BIGINT, price_mq DOUBLE, rooms BIGINT, "
    "area BIGINT, url STRING, geo_id STRING, segment STRING, seq BIGINT"
)

DEAL_METRIC_COLUMNS = (
    "premium_median_mq DOUBLE, flipping_median_mq DOUBLE, zone_density BIGINT, "
    "estimated_resale_value DOUBLE, total_investment DOUBLE, potential_profit DOUBLE, "
    "deviation_pct DOUBLE"
)

TABLES: dict[str, str] = {
    "listings": LISTING_COLUMNS,
    "deal_history": f"{LISTING_COLUMNS}, {DEAL_METRIC_COLUMNS}, accepted_at TIMESTAMP",
    "provinces": "code STRING, name STRING, lat DOUBLE, lon DOUBLE",
    "result_pages": (
        "crawl_id STRING, site STRING, section STRING, section_rank INT, page_no INT, "
        "fetched_at TIMESTAMP, html STRING"
    ),
    "responses": (
        "source STRING, key STRING, requested_at TIMESTAMP, status INT, content_type STRING, "
        "body STRING, error STRING"
    ),
    "site_documents": "doc_id STRING, kind STRING, url STRING, fetched_at TIMESTAMP, body STRING",
    "catalog": (
        "id STRING, name STRING, price_per_kg STRING, category STRING, url STRING, "
        "saturated_fat STRING, sugar STRING, fat STRING, carbohydrate STRING, energy STRING, "
        "protein STRING, fibre STRING, salt STRING, line_no BIGINT"
    ),
    "foods": (
        "scenario_id STRING, name STRING, price_per_kg DOUBLE, category STRING, energy DOUBLE, "
        "fat DOUBLE, carbohydrate DOUBLE, protein DOUBLE, fibre DOUBLE, sugar DOUBLE, salt DOUBLE"
    ),
    "diet_constraints": (
        "scenario_id STRING, kind STRING, name STRING, categories ARRAY<STRING>, lower DOUBLE, "
        "upper DOUBLE"
    ),
    "document_pages": "doc_id BIGINT, path STRING, page_no INT, text STRING",
    "card_drafts": (
        "doc_id BIGINT, para_no INT, explanation STRING, cloze STRING, generated_at TIMESTAMP"
    ),
    "title_snapshots": (
        "run_id STRING, feed STRING, pass_no INT, captured_at TIMESTAMP, html STRING"
    ),
}


NUTRIENTS = ("saturated_fat", "sugar", "fat", "carbohydrate", "energy", "protein", "fibre", "salt")
