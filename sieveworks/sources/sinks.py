"""Sinks: versioned table writes, CSV interchange files and line files.

State is never rewritten in place: a job reads one version and writes the
next one to a new path.  Writers use Spark's default ``errorifexists`` mode
for versions, so an accidental reuse of a version name fails instead of
clobbering the data being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_new_version(df: DataFrame, root: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as version ``version`` under ``root``; fail if it exists."""
    path = os.path.join(root, f"version={version}")
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_snapshot(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> str | None:
    """Write a CSV snapshot with a header; nothing is written when ``df`` is empty."""
    if df.isEmpty():
        return None
    df.write.mode("errorifexists").option("header", header).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("sep", sep).csv(path)
    return path


def write_delimited_decimal_comma(df: DataFrame, path: str, columns: list[str], sep: str = ";",
                                  mode: str = "append") -> str:
    """Append rows in a fixed column order with decimal commas (``;``-separated).

    Each appended part file carries its own header, as Spark's CSV writer does.
    """
    out = []
    for c in columns:
        dtype = dict(df.dtypes)[c]
        if dtype in ("double", "float") or dtype.startswith("decimal"):
            out.append(F.translate(F.col(c).cast("string"), ".", ",").alias(c))
        else:
            out.append(F.col(c))
    df.select(*out).write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("sep", sep).csv(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str | None:
    """Write JSON lines to a new path; nothing is written when ``df`` is empty."""
    if df.isEmpty():
        return None
    df.write.mode("errorifexists").json(path)
    return path


def write_lines(df: DataFrame, path: str, order_by: list[str], value_col: str) -> str:
    """One value per line in ``order_by`` order, as a single sorted text output.

    ``orderBy`` range-partitions the data, and the text writer keeps the
    part files in range order, so reading the parts in name order gives the
    sorted lines without funnelling them through one task.
    """
    df.orderBy(*order_by).select(F.col(value_col).cast("string")).write.mode("errorifexists").text(path)
    return path
