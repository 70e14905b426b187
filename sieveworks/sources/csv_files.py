"""CSV interchange files: segment masters and the semicolon product catalogue.

Masters are comma-separated with a header (``ID,First_Seen,Title,Price,
Price_MQ,Rooms,Area,URL,GeoID``); ids are read as text so leading zeros
survive.  A missing master is an empty table, but a file that does not
parse fails the job instead of silently becoming empty (and then being
overwritten).  The catalogue is ``;``-separated with a BOM and decimal
commas; it is read all-string, with '' for missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators.incremental import number_within_groups
from sieveworks.schemas import LISTING_COLUMNS
from sieveworks.session import path_exists
from sieveworks.sources.sinks import write_delimited_decimal_comma

# Header names of a stored master file, in file order, with our column names.
MASTER_HEADER = [
    ("ID", "id"), ("First_Seen", "first_seen"), ("Title", "title"), ("Price", "price"),
    ("Price_MQ", "price_mq"), ("Rooms", "rooms"), ("Area", "area"), ("URL", "url"), ("GeoID", "geo_id"),
]
MASTER_FILE_SCHEMA = (
    "ID STRING, First_Seen DATE, Title STRING, Price BIGINT, Price_MQ DOUBLE, Rooms BIGINT, Area BIGINT, "
    "URL STRING, GeoID STRING"
)

# Header of the stored product catalogue file, with our column names.
CATALOG_HEADER = [
    ("ID", "id"), ("Nome Prodotto", "name"), ("Prezzo al Kg", "price_per_kg"), ("Categoria", "category"),
    ("URL", "url"), ("Grassi saturi", "saturated_fat"), ("Zuccheri", "sugar"), ("Grassi", "fat"),
    ("Carboidrati", "carbohydrate"), ("Energia", "energy"), ("Proteine", "protein"), ("Fibre", "fibre"),
    ("Sale", "salt"),
]


def read_master(spark: SparkSession, path: str, segment: str) -> DataFrame:
    """One segment master as listing rows; ``seq`` is the file line order.

    Malformed rows fail the read (``FAILFAST``).  Line order comes from the
    file offset of each row, so it is stable however the file is split.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LISTING_COLUMNS)
    raw = (
        spark.read.schema(MASTER_FILE_SCHEMA)
        .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    renamed = raw.select(*[F.col(src).alias(dst) for src, dst in MASTER_HEADER], "_file", "_pos")
    ordered = renamed.withColumn("segment", F.lit(segment))
    numbered = number_within_groups(ordered, ["segment"], [F.col("_file"), F.col("_pos")], "seq")
    cols = [c.split()[0] for c in LISTING_COLUMNS.split(", ")]
    return numbered.select(*cols)


def read_delimited(spark: SparkSession, path: str, header: list[tuple[str, str]] = CATALOG_HEADER,
                   required: tuple[str, ...] = ("ID", "URL"), sep: str = ";") -> DataFrame:
    """All-string read of a delimited file with a header; missing values are ''.

    The header is checked before any work: a missing required column raises.
    Rows with text beyond the last column are dropped, shorter rows are
    filled up with ''; neither depends on the columns a caller selects.
    """
    probe = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("sep", sep).csv(path)
    names = [c.lstrip("﻿") for c in probe.columns]
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    schema = ", ".join(f"`{c}` STRING" for c in [*probe.columns, "_beyond"])
    rows = (
        spark.read.schema(schema)
        .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .filter("_beyond is null").drop("_beyond")
    )
    rows = rows.toDF(*names)
    wanted = [(src, dst) for src, dst in header if src in names]
    return rows.select(*[F.coalesce(F.col(f"`{src}`"), F.lit("")).alias(dst) for src, dst in wanted])


def write_catalog(products: DataFrame, path: str) -> str:
    """Append typed product rows to the catalogue file, as :func:`read_delimited` reads it back."""
    named = products.select(*[F.col(dst).alias(src) for src, dst in CATALOG_HEADER])
    return write_delimited_decimal_comma(named, path, named.columns)


def write_master(listings: DataFrame, path: str) -> str:
    """A segment master as a comma CSV with the stored header, rows in ``seq`` order."""
    out = listings.orderBy("seq").select(*[F.col(dst).alias(src) for src, dst in MASTER_HEADER])
    out.write.mode("errorifexists").option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path
