"""Each query with reference SQL returns the same rows as that SQL."""

import pytest

from sieveworks.plans import baskets, cards, catalog, ingest, market
from sieveworks.plans.reference_sql import ORACLES

from helpers import assert_same_rows, duckdb_rows, rows_of

QUERIES = {
    "revalue_deals": market.revalue_deals,
    "valid_listings": market.valid_listings,
    "zone_medians": market.zone_medians,
    "zone_stats": market.zone_stats,
    "deal_analysis": market.deal_analysis,
    "province_segment_stats": market.province_segment_stats,
    "catalog_category_counts": catalog.catalog_category_counts,
    "food_pools": baskets.food_pools,
    "constraint_coverage": baskets.constraint_coverage,
    "enrich_geo": ingest.enrich_geo,
    "typed_catalog": catalog.typed_catalog,
    "category_price_stats": catalog.category_price_stats,
    "cheapest_protein": catalog.cheapest_protein,
    "top_deals": market.top_deals,
    "near_misses": market.near_misses,
    "deal_roi_ranking": market.deal_roi_ranking,
    "price_area_points": market.price_area_points,
    "zone_report": market.zone_report,
    "geo_status_counts": ingest.geo_status_counts,
    "product_fetch_status": catalog.product_fetch_status,
    "dead_letter_products": catalog.dead_letter_products,
    "repair_clozes": cards.repair_clozes,
    "find_deals": market.find_deals,
    "profit_map": market.profit_map,
    "deviation_histogram": market.deviation_histogram,
    "merge_deal_history": market.merge_deal_history,
    "catalog_nutrient_coverage": catalog.catalog_nutrient_coverage,
    "repairable_zones": ingest.repairable_zones,
    "product_fields": catalog.product_fields,
    "map_categories": catalog.map_categories,
    "product_categories": catalog.product_categories,
    "category_links": catalog.category_links,
    "recategorize_catalog": catalog.recategorize_catalog,
    "backfill_summary": catalog.backfill_summary,
    "pages_until_empty": ingest.pages_until_empty,
    "new_listings": ingest.new_listings,
    "fallback_clozes": cards.fallback_clozes,
    "listing_run_summary": ingest.listing_run_summary,
    "build_notes": cards.build_notes,
    "dedupe_notes": cards.dedupe_notes,
    "deal_alerts": market.deal_alerts,
}
TABLES = ["listings", "deal_history", "catalog", "foods", "diet_constraints", "responses", "card_drafts",
          "provinces", "site_documents", "result_pages", "document_pages"]


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = QUERIES[name](spark, tables_dir)
    expected = duckdb_rows(tables_dir, ORACLES[name], TABLES)
    assert_same_rows(rows_of(df), expected, df.columns)
