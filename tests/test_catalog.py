"""Catalogue: documents, nutrient rules, category tree, sitemaps and backfill."""

import datetime
import json

import pytest
from sieveworks.schemas import TABLES

from helpers import rows_of

TS = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def responses(spark, rows):
    return spark.createDataFrame(
        [("product", k, TS + datetime.timedelta(seconds=i), s, "application/json", b, e)
         for i, (k, s, b, e) in enumerate(rows)],
        TABLES["responses"],
    )


def doc(cells=None, table=None, code="1", label="4,50 € / kg", menu=(10, 20)):
    info = []
    if cells is not None:
        info.append({"type": "SPM_VALORI_NUTRIZIONALI", "label": "Valori nutrizionali", "cells": cells})
    if table is not None:
        info.append({"type": "SPM_TABELLA", "label": "Valori nutrizionali", "value": table})
    dp = {"code": code, "description": "Prodotto", "label": label}
    if menu is not None:
        dp["menuItemPath"] = list(menu)
    return json.dumps({"displayableProduct": dp, "informations": info})


def menu_doc(spark, items):
    body = json.dumps({"leftMenuItems": [{"id": i, "label": lbl, "parentMenuItemId": p} for i, lbl, p in items]})
    return spark.createDataFrame([("m1", "menu", "u", TS, body)], TABLES["site_documents"])


def test_nutrient_coverage_shares(spark, sf001):
    from sieveworks.plans.catalog import catalog_nutrient_coverage

    rows = rows_of(catalog_nutrient_coverage(spark, sf001))
    assert rows and all(0.0 <= r["energy_share"] <= 1.0 for r in rows)
    total = sum(r["products"] for r in rows)
    assert total == spark.read.parquet(f"{sf001}/catalog.parquet").select("id").distinct().count()
