"""Jobs write new versions, write nothing when there is nothing new, and rerun idempotently."""

import json
import os
from sieveworks.operators import titles as tt
from sieveworks.plans import catalog as pc
from sieveworks.plans.cards import write_notes_payload
from sieveworks.plans.titles import write_title_files
from sieveworks.plans.market import send_alerts
from sieveworks.sources.csv_files import read_delimited
from sieveworks.sources.tables import read_table

from helpers import rows_of


def test_catalogue_job_appends_rows_and_dead_letters(spark, sf001, tmp_path):
    def t(name):
        return read_table(spark, sf001, name)

    run = pc.run_build_catalog(spark, t("responses"), t("site_documents"), t("catalog"), str(tmp_path), "r1")
    assert run.appended > 0 and run.dead_letter_path
    rows = read_delimited(spark, run.catalog_path)
    assert rows.count() == run.appended and "price_per_kg" in rows.columns
    stored = t("catalog").select("id").unionByName(rows.select("id"))
    again = pc.run_build_catalog(spark, t("responses"), t("site_documents"), stored, str(tmp_path / "next"), "r2")
    assert again.appended == 0 and again.catalog_path is None
    letters = [json.loads(line) for f in os.listdir(run.dead_letter_path) if f.endswith(".json")
               for line in open(os.path.join(run.dead_letter_path, f))]
    assert letters and all("code" in x for x in letters)


def test_files_for_urls_titles_and_notes(spark, sf001, tmp_path):
    urls = pc.extract_category_urls(spark, sf001)
    assert pc.write_category_urls(urls, str(tmp_path / "urls"))
    assert pc.write_category_urls(urls.limit(0), str(tmp_path / "none")) is None
    assert not os.path.exists(tmp_path / "none")
    collected = tt.collect_titles(read_table(spark, sf001, "title_snapshots"))
    path = write_title_files(collected, str(tmp_path), "2026-01-01 10:00:00")
    folders = [f for f in os.listdir(path) if f.startswith("file=")]
    assert len(folders) == collected.select("run_id").distinct().count()
    one = os.path.join(path, folders[0])
    lines = [ln.rstrip("\n") for f in sorted(os.listdir(one)) if f.startswith("part") for ln in open(os.path.join(one, f))]
    assert lines == sorted(lines) and str(len(lines)) in folders[0]
    from sieveworks.plans.cards import build_notes

    notes_path = write_notes_payload(build_notes(spark, sf001), str(tmp_path / "notes"))
    payload = spark.read.json(notes_path)
    assert set(payload.columns) == {"deckName", "modelName", "fields", "options", "tags"}


def test_alert_log_outlives_the_run(spark, tmp_path):
    outbox = spark.createDataFrame([("a", "m1"), ("b", "m2")], "id string, message string")
    log = str(tmp_path / "log")
    send_alerts(outbox, log, "r1", lambda i, m: i == "a")
    second = send_alerts(outbox, log, "r2", lambda i, m: True)
    assert rows_of(spark.read.parquet(second)) == [{"id": "b", "message": "m2", "delivered": True}]
    assert spark.read.parquet(send_alerts(outbox, log, "r3", lambda i, m: True)).count() == 0


def test_category_path_file_and_backfill_job(spark, sf001, tmp_path):
    paths = pc.map_categories(spark, sf001)
    written = pc.write_category_paths(paths, str(tmp_path / "paths"))
    back = spark.read.option("header", True).option("sep", ";").csv(written)
    assert back.count() == paths.count() and "path" in back.columns
    run = pc.run_recategorize(read_table(spark, sf001, "catalog"), read_table(spark, sf001, "result_pages"),
                              str(tmp_path / "catalog"), "v2")
    updated = spark.read.parquet(run.catalog_path)
    assert updated.count() == read_table(spark, sf001, "catalog").count()
    assert run.backfilled == pc.recategorize_catalog(spark, sf001).filter("backfilled").count()
