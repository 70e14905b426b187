"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sieveworks.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables.

    Known tables are read with their fixed schema.  A file that lacks one of
    its columns fails the job: read with that schema, the column would come
    back as nulls and the result silently be empty.
    """
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path)
    if name not in TABLES:
        return stored
    declared = StructType.fromDDL(TABLES[name])
    if missing := sorted(set(declared.names) - set(stored.columns)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(declared).parquet(path)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly the stored file of a table, usable as a file-stream source."""
    return os.path.join(tables_dir, f"{name}.parque[t]")
