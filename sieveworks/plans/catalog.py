"""Catalogue queries: product documents, category tree, sitemaps and backfill."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.functions.numbers import parse_locale_float
from sieveworks.functions.text import trim_ws
from sieveworks.operators import catalog as cat
from sieveworks.operators import hierarchy as hi
from sieveworks.operators import names
from sieveworks.operators import nutrients as nu
from sieveworks.operators.ranking import ranked_per_group as ranked_top_per_group
from sieveworks.operators.incremental import first_per_key, unseen
from sieveworks.session import scratch
from sieveworks.schemas import NUTRIENTS
from sieveworks.sources import product_docs as pd_
from sieveworks.sources import sitemaps as sm
from sieveworks.sources.csv_files import write_catalog
from sieveworks.sources.sinks import (
    write_json_lines,
    write_new_version,
    write_snapshot,
)
from sieveworks.sources.tables import read_table

PRODUCT_COLUMNS = ["id", "name", "price_per_kg", "category", "url", *NUTRIENTS]


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pd_.latest_product_responses(read_table(spark, tables_dir, "responses"))


def _paths(spark: SparkSession, docs: DataFrame) -> DataFrame:
    return hi.strip_common_root(hi.category_paths(hi.menu_items(docs)))


# --- catalogue rows ---------------------------------------------------------

def typed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored catalogue rows with decimal-comma numbers read as doubles."""
    return cat.typed_catalog(read_table(spark, tables_dir, "catalog"))


def catalog_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and rows per stored category text, flagging missing categories."""
    return cat.category_counts(read_table(spark, tables_dir, "catalog"))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-per-kg count, minimum, median and maximum per top-level category."""
    return cat.category_price_stats(read_table(spark, tables_dir, "catalog"))


def cheapest_protein(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most protein per euro in each top-level category."""
    products = cat.first_products(read_table(spark, tables_dir, "catalog")).filter(
        (F.col("price_per_kg") > 0) & F.col("protein").isNotNull() & ~cat.is_missing_category(F.col("category"))
    )
    scored = products.select(
        cat.top_category(F.col("category")).alias("top_category"),
        "id",
        "name",
        (F.col("protein") * F.lit(10.0) / F.col("price_per_kg")).alias("protein_per_euro"),
    )
    return ranked_top_per_group(scored, ["top_category"], 10, [F.desc("protein_per_euro"), F.asc("id")]).select(
        "top_category", "rank", "id", "name", "protein_per_euro"
    )


def catalog_nutrient_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level category: products and the share of them with each nutrient filled.

    Products are the first stored row per id, read as in typed_catalog;
    missing categories are grouped under their stored text.  A low share
    points at labels the nutrient rules do not recognise yet.
    """
    products = cat.first_products(read_table(spark, tables_dir, "catalog"))
    top = F.when(cat.is_missing_category(F.col("category")), F.col("category")).otherwise(
        cat.top_category(F.col("category"))
    )
    return products.groupBy(top.alias("top_category")).agg(
        F.count(F.lit(1)).alias("products"),
        *[F.round(F.avg(F.col(c).isNotNull().cast("double")), 4).alias(f"{c}_share") for c in NUTRIENTS],
    )


# --- category pages and backfill -------------------------------------------

def category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each canonical product URL with the first configured category that lists it."""
    pages = read_table(spark, tables_dir, "result_pages")
    return cat.first_category_per_url(cat.product_links(pages))


def _recategorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = cat.require_columns(read_table(spark, tables_dir, "catalog"))
    links = cat.first_category_per_url(cat.product_links(read_table(spark, tables_dir, "result_pages")))
    return cat.backfill_categories(catalog, links)


def recategorize_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue categories with missing ones filled from the category pages."""
    return _recategorized(spark, tables_dir).select("line_no", "id", "url", "category", "backfilled")


def backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured category: URLs it claims first and catalogue rows it filled."""
    pages = read_table(spark, tables_dir, "result_pages")
    sections = pages.filter(F.col("site") == "grocery").groupBy(F.col("section").alias("category")).agg(
        F.min("section_rank").cast("int").alias("section_rank")
    )
    links = cat.first_category_per_url(cat.product_links(pages))
    urls = links.groupBy("category").agg(F.count(F.lit(1)).alias("urls"))
    filled = (
        _recategorized(spark, tables_dir)
        .filter(F.col("backfilled"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("backfilled"))
    )
    return sections.join(urls, "category", "left").join(filled, "category", "left").select(
        "category",
        "section_rank",
        F.coalesce(F.col("urls"), F.lit(0)).cast("long").alias("urls"),
        F.coalesce(F.col("backfilled"), F.lit(0)).cast("long").alias("backfilled"),
    )


@dataclass
class BackfillRun:
    backfilled: int
    catalog_path: str


def run_recategorize(catalog: DataFrame, pages: DataFrame, out_root: str, version: str) -> BackfillRun:
    """Backfill job: check columns first, write the updated catalogue as a new version."""
    cat.require_columns(catalog)
    links = cat.first_category_per_url(cat.product_links(pages))
    updated = cat.backfill_categories(catalog, links).persist()
    n = updated.filter(F.col("backfilled")).count()
    path = write_new_version(updated.drop("backfilled"), out_root, version)
    updated.unpersist()
    return BackfillRun(n, path)


# --- menu and sitemaps ------------------------------------------------------

def map_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root-first category paths, first three levels and a cycle flag per menu id."""
    return _paths(spark, read_table(spark, tables_dir, "site_documents"))


def write_category_paths(paths: DataFrame, path: str) -> str | None:
    """The category path file: ``;``-separated with a header."""
    return write_snapshot(paths, path, sep=";")


def write_category_urls(urls: DataFrame, path: str) -> str | None:
    """The category id and URL file with a header; nothing is written when no URL is found."""
    return write_snapshot(urls.select("category_id", "url"), path)


def write_dead_letters(letters: DataFrame, root: str, run_id: str) -> str | None:
    """Dead letters as JSON lines in a new file per run, written only when there are rows.

    Readers take the latest run folder, so a run with no dead letters leaves
    the previous file in place.
    """
    return write_json_lines(letters, os.path.join(root, f"run={run_id}"))


def extract_category_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ids and URLs listed in the stored sitemaps."""
    return sm.category_urls(read_table(spark, tables_dir, "site_documents"))


def sitemap_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes listed in the stored sitemaps, duplicates kept."""
    return sm.product_codes(read_table(spark, tables_dir, "site_documents"))


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = sm.product_codes(read_table(spark, tables_dir, "site_documents")).select("code").distinct()
    stored = read_table(spark, tables_dir, "catalog").select(
        F.regexp_replace(F.col("id"), r"(?U)^\s+|\s+$", "").alias("code")
    )
    return unseen(codes, stored, ["code"])


def pending_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sitemap product codes not yet in the catalogue."""
    return _pending(spark, tables_dir)


def sample_codes(pending: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, |pending|)`` codes; the same inputs and seed give the same sample.

    Codes are ordered by a seeded 64-bit hash, which is a uniformly random
    permutation for a given seed, and the first ``n`` are kept with a
    distributed top-k (no global sort of the whole set).
    """
    return pending.orderBy(F.xxhash64(F.lit(seed), F.col("code")), F.col("code")).limit(n)


def sample_pending_codes(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n pending codes (all when fewer)."""
    return sample_codes(_pending(spark, tables_dir), n, seed)


# --- product documents -----------------------------------------------------

def product_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product code's outcome: parsed, parse failure, not found, rate limited, timeout or error."""
    return pd_.fetch_status(read_table(spark, tables_dir, "responses"))


def product_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code, name, price label, URL, last menu id and price per kg of each parsed product."""
    return pd_.product_fields(pd_.parsed_documents(_latest(spark, tables_dir)))


def dead_letter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bodies of status-200 responses without a usable product document."""
    return pd_.dead_letters(_latest(spark, tables_dir))


def categorize(fields: DataFrame, paths: DataFrame) -> DataFrame:
    """Category path of each product from the last id of its menu path."""
    joined = fields.join(
        paths.select(F.col("category_id").alias("last_menu_id"), F.col("path")), "last_menu_id", "left"
    )
    category = (
        F.when(F.col("last_menu_id").isNull(), F.lit("N/A"))
        .when(F.col("path").isNull(), F.concat(F.lit("Unknown_ID_"), F.col("last_menu_id").cast("string")))
        .otherwise(F.col("path"))
    )
    return joined.withColumn("category", category).drop("path")


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category path of each parsed product from its menu path's last id."""
    fields = pd_.product_fields(pd_.parsed_documents(_latest(spark, tables_dir)))
    paths = _paths(spark, read_table(spark, tables_dir, "site_documents"))
    return categorize(fields, paths).select("code", "category")


def product_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight nutrient values per parsed product from its cells, else its HTML table."""
    return pd_.document_nutrients(pd_.parsed_documents(_latest(spark, tables_dir)))


def nutrient_label_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw label, its canonical nutrient (or none) and the rule that decided.

    Labels are made distinct first (a map-side partial aggregate), so the
    rule cascade runs once per distinct label.
    """
    docs = pd_.parsed_documents(_latest(spark, tables_dir))
    distinct = pd_.document_labels(docs).groupBy("label").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("code").alias("products")
    )
    classified = nu.classify_labels(distinct, "label", "c")
    return classified.select(
        "label",
        F.col("c.cleaned").alias("cleaned"),
        F.col("c.nutrient").alias("nutrient"),
        F.col("c.rule").alias("rule"),
        F.round(F.col("c.score"), 2).alias("fuzzy_score"),
        "occurrences",
        "products",
    )


def unrecognized_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank labels no rule recognised, most frequent first, to grow the rules."""
    m = nutrient_label_map(spark, tables_dir)
    return m.filter(F.col("rule") == "unrecognized").select(
        "label", "cleaned", "fuzzy_score", "occurrences", "products"
    ).orderBy(F.desc("occurrences"), F.asc("label"))


def match_foods(foods: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct ``name`` of ``foods`` the catalogue product with the closest name, all NULL where none is close."""
    foods = foods.select("name").distinct().withColumn("clean", names.clean_name("name"))
    products = cat.first_products(catalog).select("id", "name", "price_per_kg")
    vocabulary = products.select("id", names.clean_name("name").alias("word"))
    found = names.closest(foods.select(F.col("clean").alias("name")), vocabulary).select(
        F.col("name").alias("clean"), F.col("id").alias("product_id"), "score")
    named = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price_per_kg")
    return foods.join(found.join(named, "product_id"), "clean", "left").select(
        "name", "product_id", "product_name", "price_per_kg", "score")


def match_foods_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue product, and its price, that each planned food can be bought as."""
    return match_foods(read_table(spark, tables_dir, "foods"), read_table(spark, tables_dir, "catalog"))


# Terms of labels that are about a portion or a daily share, then minerals and vitamin C.
MICRONUTRIENT_RULES = [
    ("porzion", None), ("vnr", None), ("nrv", None), ("riferimento", None), ("calcio", "Calcio"), ("ferro", "Ferro"),
    ("magnesio", "Magnesio"), ("potassio", "Potassio"), ("zinco", "Zinco"), ("vitamina c", "Vitamina C"),
]


def named_amounts(docs: DataFrame, rules: DataFrame) -> DataFrame:
    """Amounts in mg that the caller's label ``rules`` find in product documents, one per code and nutrient.

    ``rules`` is a table of ``term, name, place`` as
    :func:`names.named_by_rules` takes it.  The nutrition block's cells count;
    where they give no amount, the nutrition table does.
    """
    entries = pd_.label_entries(docs).withColumn("nutrient", names.named_by_rules(F.col("label"), rules))
    number = r"([0-9.,]+)(?U:\s*)"
    unit = F.lower(F.regexp_extract("t", rf"(?i){number}(mg|g)", 2))
    amount = parse_locale_float(F.regexp_extract("t", rf"(?i){number}(mg|g)", 1)) * F.when(unit == "g", 1000.0).otherwise(1.0)
    amounts = entries.filter("nutrient is not null").withColumn("amount_mg", F.when(unit != "", amount)).filter("amount_mg is not null")
    # 'cells' sorts before 'table', so the first origin is the cells' where they give any amount.
    firsts = amounts.groupBy("code", "origin", "nutrient").agg(F.min_by("amount_mg", "pos").alias("amount_mg"))
    per_code = firsts.groupBy("code").agg(F.min("origin").alias("origin"), F.collect_list(F.struct("origin", "nutrient", "amount_mg")).alias("found"))
    return per_code.select("code", "origin", F.explode("found").alias("one")).filter("one.origin = origin").select(
        "code", "one.nutrient", "one.amount_mg")


def product_micronutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minerals and vitamin C of each product, named by a table of label rules."""
    rules = spark.createDataFrame([(*rule, place) for place, rule in enumerate(MICRONUTRIENT_RULES)], "term string, name string, place int")
    return named_amounts(pd_.parsed_documents(_latest(spark, tables_dir)), rules)


def catalog_rows(docs: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed product rows and the products rejected for having no nutrient."""
    fields = pd_.product_fields(docs)
    with_cat = categorize(fields, paths)
    nutrients = pd_.document_nutrients(docs)
    joined = with_cat.join(nutrients, "code", "inner")
    has = nu.any_nutrient(F.struct(*[F.col(c) for c in NUTRIENTS]))
    rows = joined.filter(has).select(F.col("product_code").alias("id"), *PRODUCT_COLUMNS[1:], F.col("code"))
    rejected = joined.filter(~has).select("code")
    return rows, rejected


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue rows for product codes not already stored.

    Resumes after the stored catalogue: a code whose id is already in it is
    skipped.  Documents that fail to parse are dead letters
    (:func:`dead_letter_products`); parsed products without any nutrient are
    rejected here.
    """
    latest = _latest(spark, tables_dir)
    stored = read_table(spark, tables_dir, "catalog").select(
        F.regexp_replace(F.col("id"), r"(?U)^\s+|\s+$", "").alias("key")
    )
    docs = unseen(pd_.parsed_documents(latest), stored, ["key"])
    paths = _paths(spark, read_table(spark, tables_dir, "site_documents"))
    rows, _ = catalog_rows(docs, paths)
    return rows.select(*PRODUCT_COLUMNS)


CATALOG_FILE = ["code", "name", "price_per_kg", "category", "url", *NUTRIENTS]


def start_catalog(catalog: DataFrame, root: str) -> str:
    """Begin a catalogue table with each stored product once (its lowest line), as run 0."""
    typed = cat.typed_catalog(catalog).withColumn("code", trim_ws("id"))
    path = f"{root}/run=0"
    first_per_key(typed, ["code"], ["line_no"]).select(*CATALOG_FILE).write.parquet(path)
    return path


def extend_catalog(responses: DataFrame, site_documents: DataFrame, root: str, run: int) -> str | None:
    """One catalogue run: add the listed products that the table at ``root`` lacks.

    Products come from the sitemaps; those without a usable document or any
    nutrient are left for a later run.  Rows of earlier runs never change.
    Returns the folder written, None when there is nothing to add.
    """
    stored = responses.sparkSession.read.parquet(root).select("code")
    todo = unseen(sm.product_codes(site_documents).select("code").distinct(), stored, ["code"])
    wanted = responses.join(todo.withColumnRenamed("code", "key"), "key", "left_semi")
    docs = pd_.parsed_documents(pd_.latest_product_responses(wanted))
    paths = hi.strip_common_root(hi.category_paths(hi.menu_items(site_documents)))
    rows = catalog_rows(docs, paths)[0].select(*CATALOG_FILE).persist()
    path = None if rows.isEmpty() else f"{root}/run={run}"
    if path:
        rows.write.parquet(path)
    rows.unpersist()
    return path


def product_catalog_history(spark: SparkSession, tables_dir: str, first_run_until: str = "2026-07-01") -> DataFrame:
    """The catalogue after two runs, the first over responses before a date (UTC), with the run that wrote each row."""
    root = scratch(spark, "catalogue")
    responses = read_table(spark, tables_dir, "responses")
    site_documents = read_table(spark, tables_dir, "site_documents")
    start_catalog(read_table(spark, tables_dir, "catalog"), root)
    early = F.col("requested_at") < F.lit(f"{first_run_until} 00:00:00 UTC").cast("timestamp")
    extend_catalog(responses.filter(early), site_documents, root, 1)
    extend_catalog(responses, site_documents, root, 2)
    return spark.read.parquet(root).select("code", "run", "name", "price_per_kg", "category", "url")


@dataclass
class CatalogRun:
    appended: int
    catalog_path: str | None
    dead_letter_path: str | None


def run_build_catalog(spark: SparkSession, responses: DataFrame, site_documents: DataFrame,
                      catalog: DataFrame, out_dir: str, run_id: str) -> CatalogRun:
    """Catalogue job: append typed rows (decimal comma, ``;``) and write dead letters.

    The appended file, read with ``read_delimited``, is the next run's
    ``catalog``, so that run goes on where this one ended.

    Dead letters hold the raw body of every status-200 response that is not
    a usable document, plus parsed products without any nutrient; they go to
    a new file per run, written only when there are some.
    """
    latest = pd_.latest_product_responses(responses)
    stored = catalog.select(F.regexp_replace(F.col("id"), r"(?U)^\s+|\s+$", "").alias("key"))
    todo = unseen(latest, stored, ["key"]).persist()
    docs = pd_.parsed_documents(todo)
    paths = hi.strip_common_root(hi.category_paths(hi.menu_items(site_documents)))
    rows, rejected = catalog_rows(docs, paths)
    rows = rows.persist()
    n = rows.count()
    path = None
    if n > 0:
        path = write_catalog(rows, os.path.join(out_dir, "catalog"))
    letters = pd_.dead_letters(todo).unionByName(
        rejected.join(todo.select(F.col("key").alias("code"), "requested_at", "body"), "code", "inner")
    )
    dl_path = write_json_lines(letters, os.path.join(out_dir, "dead_letters", run_id))
    rows.unpersist()
    todo.unpersist()
    return CatalogRun(n, path, dl_path)
