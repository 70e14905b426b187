"""CSV masters and the semicolon catalogue: exact round trips and header checks."""

import pytest
from pyspark.sql import functions as F

from sieveworks.plans.catalog import PRODUCT_COLUMNS
from sieveworks.sources import csv_files as cf
from sieveworks.sources.sinks import write_delimited_decimal_comma

from helpers import rows_of


def test_master_round_trip_keeps_ids_and_order(spark, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/listings.parquet").filter(F.col("segment") == "premium")
    stored = stored.dropDuplicates(["seq"]).orderBy("seq").limit(200)
    path = cf.write_master(stored, str(tmp_path / "premium"))
    back = cf.read_master(spark, path, "premium")
    cols = ["id", "first_seen", "title", "price", "rooms", "area", "url", "geo_id", "segment"]
    assert rows_of(back.orderBy("seq").select(*cols)) == rows_of(stored.orderBy("seq").select(*cols))
    assert [r["seq"] for r in rows_of(back.orderBy("seq"))] == list(range(1, stored.count() + 1))


def test_missing_master_is_empty_and_corrupt_fails(spark, tmp_path):
    assert cf.read_master(spark, str(tmp_path / "absent.csv"), "flipping").count() == 0
    # a deliberately corrupt master file, made up for the test
    bad = tmp_path / "bad.csv"
    bad.write_text("ID,First_Seen,Title,Price,Price_MQ,Rooms,Area,URL,GeoID\n1,not-a-date,x,abc,1,1,1,u,g\n")
    with pytest.raises(Exception):
        cf.read_master(spark, str(bad), "flipping").collect()


def test_catalogue_round_trip_with_decimal_comma(spark, tmp_path):
    rows = spark.createDataFrame(
        [("001", "Pane", 3.5, "Pane -> Fresco", "u1", 0.5, 1.0, 2.25, 40.0, 250.0, 8.0, 3.0, 1.2)],
        "id string, name string, price_per_kg double, category string, url string, saturated_fat double, "
        "sugar double, fat double, carbohydrate double, energy double, protein double, fibre double, salt double",
    )
    path = write_delimited_decimal_comma(rows, str(tmp_path / "cat"), PRODUCT_COLUMNS)
    header = [(c, c) for c in PRODUCT_COLUMNS]
    back = rows_of(cf.read_delimited(spark, path, header=header, required=("id", "url")))
    assert back[0]["id"] == "001" and back[0]["price_per_kg"] == "3,5" and back[0]["fat"] == "2,25"
    with pytest.raises(ValueError):
        cf.read_delimited(spark, path, header=header, required=("id", "missing"))


def test_rows_of_other_lengths_do_not_depend_on_the_columns_read(spark, tmp_path):
    # a damaged catalogue file, made up for the test: one row too short, one too long
    (tmp_path / "c.csv").write_text("ID;Nome Prodotto;URL\n1;Pane;u1\n2;Latte\n3;Olio;u3;more\n")
    rows = cf.read_delimited(spark, str(tmp_path / "c.csv"))
    assert sorted(tuple(r.values()) for r in rows_of(rows)) == [("1", "Pane", "u1"), ("2", "Latte", "")]
    assert rows.count() == rows.select("id").count() == len(rows_of(rows.select("url"))) == 2
