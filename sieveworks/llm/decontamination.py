"""Benchmark passages in documents, found by pigeonhole edit matching.

A test item with an error budget of k is cut into k + 1 pieces.  If a
document holds the item with at most k edits, at least one piece stands in
it unchanged.  An automaton finds all exact pieces in one reading of the
text; around each hit a bit-parallel edit distance decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.sources.tables import read_table

# Edits allowed per character of an item.
ERROR_RATE = 1 / 16
# Bytes of items that are searched together.
BLOCK_BYTES = 8 * 1024 * 1024
_GAPS = re.compile(r"[\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: no spaces stand between their words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LEAKS = "array<struct<item_id: long, distance: int, passage: string>>"


def plain(text: str | None) -> str:
    """Lower-case letters and digits with single spaces, so layout and signs cost no edits."""
    return _GAPS.sub(" ", text.lower()).strip() if text else ""


def inside_word(text: str, at: int) -> bool:
    """Whether a word goes on from before ``at`` to after it, as far as spaces tell."""
    around = text[at - 1:at + 1] if at else ""
    return len(around) == 2 and " " not in around and not _UNSPACED.search(around)


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edits that turn ``item`` into some part of ``text``, and that part's end.

    One column of the edit table is two integers of as many bits as the item
    has characters (Myers 1999).
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score, best, end = full, 0, len(item), len(item), 0
    for i, char in enumerate(text):
        equal = masks.get(char, 0)
        vertical = equal | minus
        carried = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(carried | plus)), plus & carried
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if score < best:
            best, end = score, i + 1
    return best, end


class ItemSearch:
    """Finds items of a benchmark in texts, each with its own error budget."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float = ERROR_RATE):
        self.items = items
        self.budgets = [int(len(text) * error_rate) for _, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            pieces = self.budgets[k] + 1
            cuts = [len(text) * i // pieces for i in range(pieces + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, at in places.items():
            self.pieces.add_word(piece, (len(piece), at))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int, str]]:
        """Item id, edits and passage of each item in ``text`` (as :func:`plain` gives it), best match only."""
        starts: dict[int, set[int]] = {}
        exact: set[int] = set()
        for last, (length, at) in self.pieces.iter(text):
            for k, offset in at:
                if self.budgets[k]:
                    starts.setdefault(k, set()).add(last + 1 - length - offset)
                elif k not in exact and (" " in self.items[k][1] or not (
                        inside_word(text, last + 1 - length) or inside_word(text, last + 1))):
                    exact.add(k)
        found = [(self.items[k][0], 0, self.items[k][1]) for k in exact]
        for k, begins in starts.items():
            (item_id, item), budget = self.items[k], self.budgets[k]
            best, begins = None, sorted(begins)
            while begins:
                first = last = begins.pop(0)
                while begins and begins[0] <= last + 2 * budget:
                    last = begins.pop(0)
                low = max(0, first - budget)
                distance, end = best_match(item, text[low:last + len(item) + budget])
                if distance <= budget and (best is None or distance < best[0]):
                    best = distance, text[max(0, low + end - len(item)):low + end]
            if best:
                found.append((item_id, *best))
        return sorted(found, key=lambda x: (x[0] is None, x[0] or 0, *x[1:]))


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's items as :func:`plain` text, a bounded block at a time.

    Only items without any letter or digit are left out.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    for k in range(blocks):
        rows = benchmark.filter(part == k).select("item_id", "text").distinct().collect()
        items = [(row["item_id"], plain(row["text"])) for row in rows]
        if items := sorted((x for x in items if x[1]), key=lambda x: (x[0] is None, x[0] or 0, x[1])):
            yield items


def leaks(spark: SparkSession, items: list[tuple[int | None, str]], text: Column) -> Column:
    """A column with the items of one block that a text holds; null for none of them."""
    sent = spark.sparkContext.broadcast(items)

    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = ItemSearch(sent.value)
        for batch in texts:
            found = (known.find(plain(text)) for text in batch)
            yield pd.Series([[dict(zip(("item_id", "distance", "passage"), x)) for x in one] or None for one in found],
                            dtype=object)

    return F.pandas_udf(search, LEAKS)(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item it holds, with edits and passage.

    An item counts as held if some part of the document differs from it by
    at most one edit in sixteen characters, signs, case and white space
    aside.  An item of one word under sixteen characters must stand there as
    a word, not inside another.  Repeated rows are reported each, items
    without an id with a null ``item_id``; texts and items that are null or
    empty match nothing.
    """
    found = None
    for items in item_blocks(benchmark):
        part = docs.select("doc_id", F.explode(leaks(docs.sparkSession, items, docs["text"])).alias("leak")).select(
            "doc_id", "leak.*")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("int").alias("distance"),
                           F.lit(None).cast("string").alias("passage")).filter(F.lit(False))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns as they were."""
    for items in item_blocks(benchmark):
        docs = docs.filter(leaks(docs.sparkSession, items, docs["text"]).isNull())
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents would leak test items into training."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
