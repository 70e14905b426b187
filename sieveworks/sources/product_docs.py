"""Product documents: stored JSON responses of the shop's product endpoint.

A usable document is a non-empty JSON object without an ``error`` key and
with a ``displayableProduct`` object.  Its nutrition comes either from the
first ``SPM_VALORI_NUTRIZIONALI`` block's ``cells`` or, when those yield
nothing, from the HTML table of the first block labelled 'Valori nutrizionali'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.functions.numbers import kcal as kcal_of
from sieveworks.functions.numbers import price_per_kg
from sieveworks.operators import nutrients as nu
from sieveworks.operators.responses import is_json_object, latest_response

PRODUCT_URL_PREFIX = "https://spesa.bottega.example/commerce/nav/supermercato/store/prodotto/"

INFORMATIONS_SCHEMA = (
    "array<struct<type: string, label: string, value: string, cells: map<string, array<string>>>>"
)


def product_url(code: Column) -> Column:
    return F.concat(F.lit(PRODUCT_URL_PREFIX), code, F.lit("/"))


def is_usable_document(body: Column) -> Column:
    keys = F.json_object_keys(body)
    dp = F.get_json_object(body, "$.displayableProduct")
    return (
        is_json_object(body)
        & (F.size(keys) > 0)
        & ~F.array_contains(keys, "error")
        & is_json_object(dp)
    )


def latest_product_responses(responses: DataFrame) -> DataFrame:
    return latest_response(responses, "product")


def fetch_status(responses: DataFrame) -> DataFrame:
    """Route each product code by its latest response."""
    latest = latest_product_responses(responses)
    s = F.col("status")
    status = (
        F.when(s.isNull(), F.lit("TIMEOUT"))
        .when((s == 200) & is_usable_document(F.col("body")), F.lit("SUCCESS"))
        .when(s == 200, F.lit("PARSE_FAILURE"))
        .when(s == 404, F.lit("NOT_FOUND"))
        .when(s == 429, F.lit("RATE_LIMITED"))
        .otherwise(F.lit("HTTP_ERROR"))
    )
    return latest.select(
        F.col("key").alias("code"), status.alias("status"), F.col("status").alias("http_status"), "attempts"
    )


def parsed_documents(latest: DataFrame) -> DataFrame:
    """Successful outcomes with a usable document, body kept for nutrient parsing."""
    return latest.filter((F.col("status") == 200) & is_usable_document(F.col("body")))


def dead_letters(latest: DataFrame) -> DataFrame:
    """Status-200 outcomes whose body holds no usable product document."""
    ok = F.coalesce(is_usable_document(F.col("body")), F.lit(False))
    return latest.filter((F.col("status") == 200) & ~ok).select(
        F.col("key").alias("code"), "requested_at", "body"
    )


def product_fields(docs: DataFrame) -> DataFrame:
    """Descriptive fields of each parsed product document."""
    dp = F.get_json_object(F.col("body"), "$.displayableProduct")
    menu = F.from_json(F.get_json_object(dp, "$.menuItemPath"), "array<string>")
    last_menu = F.try_element_at(menu, F.lit(-1)).try_cast("bigint")
    code = F.get_json_object(dp, "$.code")
    label = F.get_json_object(dp, "$.label")
    return docs.select(
        F.col("key").alias("code"),
        code.alias("product_code"),
        F.get_json_object(dp, "$.description").alias("name"),
        label.alias("label"),
        product_url(code).alias("url"),
        F.when(F.size(menu) > 0, last_menu).alias("last_menu_id"),
        price_per_kg(label).alias("price_per_kg"),
    )


def _nutrition_blocks(body: Column) -> tuple[Column, Column]:
    info = F.from_json(F.get_json_object(body, "$.informations"), INFORMATIONS_SCHEMA)
    spm = F.try_element_at(F.filter(info, lambda i: i["type"] == "SPM_VALORI_NUTRIZIONALI"), F.lit(1))
    table_html = F.try_element_at(F.filter(info, lambda i: i["label"] == "Valori nutrizionali"), F.lit(1))["value"]
    return spm["cells"], F.coalesce(table_html, F.lit(""))


def label_entries(docs: DataFrame) -> DataFrame:
    """One row per nutrition entry: (code, origin, pos, label, t).

    ``origin`` is 'cells' (entries of the first nutrition block's cells with
    a non-empty value list, first value) or 'table' (rows of the HTML table
    with two cells and a digit in the value); ``pos`` keeps document order.
    """
    cells, table_html = _nutrition_blocks(F.col("body"))
    typ = "struct<origin: string, pos: int, label: string, t: string>"

    def tag(arr: Column, origin: str) -> Column:
        return F.transform(
            arr,
            lambda e, i: F.struct(
                F.lit(origin).alias("origin"), i.alias("pos"), e["label"].alias("label"), e["t"].alias("t")
            ),
        )

    both = F.concat(
        F.coalesce(tag(nu.cell_entries(cells), "cells"), F.array().cast(f"array<{typ}>")),
        F.coalesce(tag(nu.table_rows(table_html), "table"), F.array().cast(f"array<{typ}>")),
    )
    return docs.select(F.col("key").alias("code"), F.explode(both).alias("_e")).select(
        "code", "_e.origin", "_e.pos", "_e.label", "_e.t"
    )


def document_nutrients(docs: DataFrame) -> DataFrame:
    """Eight nutrient columns per parsed product (NULL where none was found).

    Each entry is classified where it is parsed (no join, no second parse of
    the documents); entries are then regrouped per product — a group holds
    one document's entries — and read in order with array functions.
    """
    entries = nu.classify_labels(label_entries(docs), "label", "_c")
    valued = entries.select(
        "code",
        F.struct(
            "origin",
            "pos",
            F.col("_c.nutrient").alias("n"),
            nu.nutrient_value(F.col("_c.nutrient"), F.col("t")).alias("v"),
            kcal_of(F.col("t")).alias("k"),
            F.coalesce(F.regexp_replace(F.col("label"), r"(?U)^\s+|\s+$", "") == "", F.lit(True)).alias("blank"),
        ).alias("e"),
    )
    grouped = valued.groupBy("code").agg(F.array_sort(F.collect_list("e")).alias("_es"))
    cells = F.filter(F.col("_es"), lambda e: e["origin"] == "cells")
    table = F.filter(F.col("_es"), lambda e: e["origin"] == "table")
    picked = grouped.select(
        "code",
        nu.nutrients_from_cells(cells).alias("_c"),
        nu.nutrients_from_table(table).alias("_t"),
    )
    resolved = nu.resolve_nutrients(F.col("_c"), F.col("_t"))
    source = F.when(nu.any_nutrient(F.col("_c")), F.lit("cells")).when(nu.any_nutrient(F.col("_t")), F.lit("table"))
    out = picked.select("code", resolved.alias("_n"), source.alias("nutrient_source"))
    out = out.select("code", *[F.col(f"_n.{c}").alias(c) for _, c in nu.CANONICAL], "nutrient_source")
    return docs.select(F.col("key").alias("code")).join(out, "code", "left")


def document_labels(docs: DataFrame) -> DataFrame:
    """Every raw nutrient label a product document shows, with where it came from."""
    cells, table_html = _nutrition_blocks(F.col("body"))
    typ = "array<struct<label: string, origin: string>>"
    cell_labels = F.transform(F.map_keys(cells), lambda k: F.struct(k.alias("label"), F.lit("cells").alias("origin")))
    table_labels = F.transform(
        nu.table_rows(table_html), lambda p: F.struct(p["label"].alias("label"), F.lit("table").alias("origin"))
    )
    both = F.concat(F.coalesce(cell_labels, F.array().cast(typ)), F.coalesce(table_labels, F.array().cast(typ)))
    return docs.select(F.col("key").alias("code"), F.explode(both).alias("_l")).select(
        "code", "_l.label", "_l.origin"
    )
