"""Streams survive stops and restarts and end equal to their batch forms."""

import functools
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sieveworks.operators import titles as tt
from sieveworks.plans import catalog as pc
from sieveworks.plans import ingest
from sieveworks.streaming import listings as sl
from sieveworks.streaming import products as sp
from sieveworks.streaming import titles as st

from helpers import rows_of


def split_table(src, out_dir, parts, order_key=None, reverse=False):
    """Write the rows of a stored table as several files, in a shuffled arrival order."""
    table = pq.read_table(src)
    df = table.to_pandas()
    if order_key:
        df = df.sort_values(order_key, ascending=not reverse, kind="mergesort")
    os.makedirs(out_dir, exist_ok=True)
    chunks = [df.iloc[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        import pyarrow as pa

        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def test_listing_stream_restart_equals_batch(spark, sf001, tmp_path):
    all_dir = tmp_path / "all"
    split_table(f"{sf001}/result_pages.parquet", str(all_dir), 4, order_key=["page_no"], reverse=True)
    src = tmp_path / "src"
    src.mkdir()
    files = sorted(os.listdir(all_dir))
    responses = spark.read.parquet(f"{sf001}/responses.parquet")
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    run = functools.partial(sl.run_listing_stream, spark, str(src), responses, listings, str(tmp_path / "stream"),
                            max_files_per_trigger=1)
    for f in files[:2]:
        os.link(all_dir / f, src / f)
    run()
    for f in files[2:]:
        os.link(all_dir / f, src / f)
    out, again = run(), run()
    cols = ["id", "title", "price", "price_mq", "rooms", "area", "url", "geo_id", "segment"]
    batch = ingest.ingest_listings(spark, sf001).select(*cols)
    assert out.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(out.select(*cols)).count() == 0
    assert again.exceptAll(out).count() == 0 and again.count() == out.count()
    assert out.groupBy("segment", "id").count().filter(F.col("count") > 1).count() == 0


def test_crawl_without_its_first_page_counts_as_in_the_batch_job(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/result_pages.parquet").filter("site = 'homes'")
    gap = pages.filter("page_no > 1")
    none = spark.createDataFrame([], spark.read.parquet(f"{sf001}/listings.parquet").schema)
    responses = spark.read.parquet(f"{sf001}/responses.parquet")
    source, root = str(tmp_path / "src"), str(tmp_path / "stream")
    expected = {(r.segment, r.id) for r in ingest.first_occurrences(ingest.kept_articles(gap)).collect()}
    gap.coalesce(1).write.parquet(source)
    got = {(r.segment, r.id) for r in sl.run_listing_stream(spark, source, responses, none, root).collect()}
    assert got == expected and expected
    pages.filter("page_no = 1").coalesce(1).write.mode("append").parquet(source)
    got = {(r.segment, r.id) for r in sl.run_listing_stream(spark, source, responses, none, root).collect()}
    assert got == {(r.segment, r.id) for r in ingest.first_occurrences(ingest.kept_articles(pages)).collect()}


def test_listing_stream_with_zones_too_many_to_send_to_every_task(spark, sf001, tmp_path):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = sl.run_listing_stream(spark, f"{sf001}/result_pages.parque[t]", spark.read.parquet(f"{sf001}/responses.parquet"),
                                    spark.read.parquet(f"{sf001}/listings.parquet"), str(tmp_path / "stream"))
        got = sorted((r.segment, r.id, r.url, r.geo_id) for r in out.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == sorted((r.segment, r.id, r.url, r.geo_id) for r in ingest.ingest_listings(spark, sf001).collect()) and got


def test_title_stream_any_pass_order_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "src"
    split_table(f"{sf001}/title_snapshots.parquet", str(src), 5, order_key=["pass_no"], reverse=True)
    for cap, patience in ((1400, 5), (40, 2)):
        checkpoint = str(tmp_path / f"ck{cap}")
        out = st.run_title_stream(spark, str(src), checkpoint, cap, patience, max_files_per_trigger=1)
        batch = tt.collect_titles(spark.read.parquet(f"{sf001}/title_snapshots.parquet"), cap, patience)
        assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
        state = spark.read.format("statestore").load(checkpoint)
        assert state.agg(F.max(F.size("value.groupState.titles"))).first()[0] <= cap


def test_product_stream_admits_each_code_once(spark, sf001, tmp_path):
    src = tmp_path / "src"
    split_table(f"{sf001}/responses.parquet", str(src), 3, order_key=["requested_at"])
    docs = spark.read.parquet(f"{sf001}/site_documents.parquet")
    catalog = spark.read.parquet(f"{sf001}/catalog.parquet")
    out = sp.run_product_stream(spark, str(src), docs, catalog, str(tmp_path / "products"), max_files_per_trigger=1)
    assert out.groupBy("code").count().filter(F.col("count") > 1).count() == 0
    batch_codes = {r["id"] for r in rows_of(pc.build_catalog(spark, sf001))}
    # a code whose latest response succeeds is admitted by the stream at some batch
    assert batch_codes <= {r["id"] for r in rows_of(out)}
    again = sp.run_product_stream(spark, str(src), docs, catalog, str(tmp_path / "products"), max_files_per_trigger=1)
    assert again.count() == out.count() and sp.dead_letters(spark, str(tmp_path / "products")).count() > 0
