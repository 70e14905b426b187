"""Groups of near-equal documents: an exact Jaccard join on word n-grams.

The join is size-aware.  Two small sets that are alike share a subset of a
fixed size, so small sets list such subsets and meet in equal ones.  Large
sets are found through inverted lists of their rarest shingles.  The size
where one gives way to the other is the one that costs fewer rows.

Lists name one member as centre; all others are compared with it first.
Only members that are then still in different components are compared with
each other, so a group of many near copies costs a row per copy and list,
not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.llm.batches import slices
from sieveworks.llm.graphs import components
from sieveworks.operators.incremental import number_within_groups
from sieveworks.session import stage
from sieveworks.sources.tables import read_table

WORDS = 4
PERCENT = 85
# Shingles in more documents than this are looked up last.
COMMON = 50
# Bits that mark common shingles, or documents to compare: 2 MiB and 8 MiB.
SHINGLE_BITS, DOC_BITS = 1 << 24, 1 << 26
# Largest set that is ever considered small, and the cost of comparing a pair in rows.
MOST_SMALL, COMPARISON = 20, 10
REMEMBERED_WORDS = 100_000


class WordHashes(dict):
    """64-bit hash by word, filled as words appear."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


def shingles(text: str | None, hashes: WordHashes, width: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words, A-Z in lower case.

    A shorter text is one run as a whole; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(each))
    mixed = np.zeros(len(each) - width + 1, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k:k + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def least_overlap(size: int, other: int, percent: int = PERCENT) -> int:
    """Shingles two sets of these sizes must share to be linked."""
    return -(-percent * (size + other) // (100 + percent))


def spare(size):
    """Shared shingles asked for beyond the first among a set's rarest ones."""
    return size // 64


def looked_up(size: int, percent: int = PERCENT) -> int:
    """How many of a set's rarest shingles find every link, :func:`spare` ones included."""
    return min(size, size + percent * -size // 100 + 1 + spare(size)) if size else 0


def subset_sizes(size: int, small: int, percent: int = PERCENT) -> list[int]:
    """Sizes of the subsets that a small set shares with the small sets it is linked to."""
    others = range(-(-percent * size // 100), min(small, 100 * size // percent) + 1)
    return sorted({least_overlap(size, other, percent) for other in others} - {0})


def boundary(candidates: float, percent: int = PERCENT) -> int:
    """The largest size at which listing subsets costs no more than looking up shingles.

    ``candidates`` is the mean number of other sets in a looked-up list.
    """
    small = 0
    for size in range(1, MOST_SMALL + 1):
        rows = sum(comb(size, k) for k in subset_sizes(size, size, percent))
        if rows > looked_up(size, percent) * (1 + candidates * COMPARISON):
            break
        small = size
    return small


def parities(found: np.ndarray) -> np.ndarray:
    """512 bits: whether an odd number of a set's shingles falls to each place.

    Two sets differ in at least as many shingles as these bits do.
    """
    return np.packbits(np.bincount(found & 511, minlength=512).astype(np.uint8) & 1).view(np.int64)


def bit_table(bits: DataFrame, length: int) -> np.ndarray:
    """A fixed-length table with the bits set that column ``bit`` names."""
    place = F.col("bit") + 1  # Spark's bitmaps count places from one
    found = bits.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(length // 8, np.uint8)
    for row in found.toLocalIterator():
        start = (row["part"] - 1) * len(row["bits"])
        table[start:start + len(row["bits"])] |= np.frombuffer(row["bits"], np.uint8)
    return table


def has_bit(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


def _bit(value: Column, length: int) -> Column:
    return F.pmod(value, F.lit(length)).alias("bit")


class NearCopies:
    """The steps of one join over the texts of ``docs``."""

    def __init__(self, docs: DataFrame, width: int = WORDS, percent: int = PERCENT):
        self.spark, self.width, self.percent = docs.sparkSession, width, percent
        self.docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))

    def sets(self) -> DataFrame:
        """Size, fingerprint and the lowest shingles of every document's set."""
        width, percent = self.width, self.percent

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in slices(batches):
                found = [shingles(text, hashes, width) for text in batch["text"]]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "size": [len(x) for x in found],
                    "print": [xxhash.xxh3_128_digest(x.tobytes()) for x in found],
                    "lowest": [x[:looked_up(len(x), percent)] for x in found], "odd": [parities(x) for x in found]})

        return self.docs.mapInPandas(read, "doc_id long, size int, print binary, lowest array<long>, odd array<long>")

    def keys(self, common: np.ndarray, small: int) -> DataFrame:
        """What each set is found by: its rarest shingles, or its subsets if it is small."""
        sent, width, percent = self.spark.sparkContext.broadcast(common), self.width, self.percent

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in slices(batches):
                rarest, subsets = [], []
                for text in batch["text"]:
                    found = shingles(text, hashes, width)
                    listed = [(k, xxhash.xxh3_64_intdigest(np.array(part).tobytes()) >> 1)
                              for k in (subset_sizes(len(found), small, percent) if len(found) <= small else ())
                              for part in combinations(found, k)]
                    subsets.append([{"shared": k, "key": key} for k, key in listed])
                    if 100 * len(found) < percent * (small + 1):
                        found = found[:0]  # too small for any large set
                    late = has_bit(sent.value, found & (SHINGLE_BITS - 1))
                    rarest.append(np.concatenate([found[~late], found[late]])[:looked_up(len(found), percent)])
                yield pd.DataFrame({"doc_id": batch["doc_id"], "rarest": rarest, "subsets": subsets})

        return self.docs.mapInPandas(
            read, "doc_id long, rarest array<long>, subsets array<struct<shared: int, key: long>>")

    def whole_sets(self, wanted: np.ndarray) -> DataFrame:
        """All shingles of the documents whose bit is set in ``wanted``."""
        sent, width = self.spark.sparkContext.broadcast(wanted), self.width

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in slices(batches):
                batch = batch[has_bit(sent.value, batch["doc_id"].to_numpy() % DOC_BITS)]
                if len(batch):
                    yield pd.DataFrame({"doc_id": batch["doc_id"], "all": [shingles(t, hashes, width) for t in batch["text"]]})

        return self.docs.filter("doc_id is not null").mapInPandas(read, "doc_id long, all array<long>")

    def linked(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose whole sets are alike enough."""
        pairs = stage(pairs, "similarity")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        sets = stage(self.whole_sets(bit_table(ends.select(_bit(F.col("doc_id"), DOC_BITS)), DOC_BITS))
                     .join(ends.distinct(), "doc_id"), "similarity")
        both = (
            pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("all").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("all").alias("two")), "b")
            .select("a", "b", F.size(F.array_intersect("one", "two")).alias("shared"),
                    (F.size("one") + F.size("two")).alias("sizes"))
        )
        return stage(both.filter(F.col("shared") * (100 + self.percent) >= F.col("sizes") * self.percent)
                     .select("a", "b"), "similarity")

    def may_link(self) -> Column:
        """Whether two sets, ``a`` and ``b``, differ in so few :func:`parities` that they may be linked."""
        differ = sum((F.bit_count(F.col("odd_a")[k].bitwiseXOR(F.col("odd_b")[k])) for k in range(1, 8)),
                     F.bit_count(F.col("odd_a")[0].bitwiseXOR(F.col("odd_b")[0])))
        return differ * (100 + self.percent) <= (F.col("size_a") + F.col("size_b")) * (100 - self.percent)

    def enough(self, pairs: DataFrame) -> DataFrame:
        """Pairs of possible sizes that share as many looked-up shingles as any link does."""
        low, high = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
        return (
            pairs.filter(low * 100 >= high * self.percent)
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.min(low).alias("low"))
            .filter(F.col("met") > F.floor(F.col("low") / 64)).select("a", "b")
        )

    def groups(self) -> DataFrame:
        """``doc_id, n_shingles, component_id`` for every row."""
        sets = stage(self.sets(), "similarity")
        lists = sets.select(F.explode("lowest").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
        lists = stage(lists.filter("n > 1"), "similarity")
        common = bit_table(lists.filter(F.col("n") > COMMON).select(_bit(F.col("shingle"), SHINGLE_BITS)), SHINGLE_BITS)
        rare = lists.filter(F.col("n") <= COMMON).agg(F.sum(F.col("n") * (F.col("n") - 1)), F.sum("n")).first()
        small = boundary((rare[0] or 0) / max(1, rare[1] or 0), self.percent)

        firsts = stage(sets.filter("size > 0").groupBy("print").agg(
            F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("odd").alias("odd")), "similarity")
        signs = {side: firsts.select(F.col("first").alias(side), F.col("size").alias(f"size_{side}"), F.col("odd").alias(f"odd_{side}"))
                 for side in "ab"}
        keys = stage(self.keys(common, small).join(firsts.select(F.col("first").alias("doc_id"), "size"), "doc_id"), "similarity")

        subsets = keys.select("doc_id", "size", F.explode("subsets").alias("of")).select("doc_id", "size", "of.*")
        least = subsets.groupBy("shared", "key").agg(F.min(F.struct("size", "doc_id")).alias("least"))
        links = subsets.join(least, ["shared", "key"]).filter(
            (F.col("doc_id") != F.col("least.doc_id"))
            & (F.col("shared") * (100 + self.percent) >= (F.col("size") + F.col("least.size")) * self.percent)
        ).select(F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b"))

        looked = keys.select("doc_id", "size", F.explode("rarest").alias("shingle"))
        centres = looked.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "size")).alias("centre"))
        shared = stage(looked.join(centres.filter("n > 1").drop("n"), "shingle"), "similarity")
        compared = stage(self.enough(shared.filter(F.col("doc_id") != F.col("centre.doc_id")).select(
            F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b"), F.col("size").alias("size_a"),
            F.col("centre.size").alias("size_b"))).join(signs["a"], "a").join(signs["b"], "b").filter(self.may_link())
            .select("a", "b"), "similarity")
        links = stage(links.unionByName(self.linked(compared)), "similarity")

        reached = components(links)
        placed = shared.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "shingle", "doc_id", "size", F.coalesce("least", "doc_id").alias("least"))
        placed = stage(placed, "similarity")
        mixed = placed.groupBy("shingle").agg(F.min("least").alias("low"), F.max("least").alias("high"))
        left = placed.join(mixed.filter("low < high").select("shingle"), "shingle").join(
            firsts.select(F.col("first").alias("doc_id"), "odd"), "doc_id")
        left = stage(left, "similarity")
        one, two = (left.select("shingle", *[F.col(c).alias(n + side) for c, n in
                                             (("doc_id", ""), ("size", "size_"), ("least", "least_"), ("odd", "odd_"))])
                    for side in "ab")
        rest = self.enough(one.join(two, "shingle").filter((F.col("a") > F.col("b")) & (F.col("least_a") != F.col("least_b"))
                                                           & self.may_link()))
        more = self.linked(rest.join(compared, ["a", "b"], "left_anti"))
        reached = components(links.unionByName(more)) if not more.isEmpty() else reached

        groups = firsts.join(reached.withColumnRenamed("node", "first"), "first", "left").select(
            "print", F.coalesce("least", "first").alias("component"))
        return sets.select("doc_id", F.col("size").cast("long").alias("n_shingles"), "print").join(groups, "print", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copy_groups(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with the size of its shingle set and the group it is in.

    Two documents are linked when the sets of their ``width``-word shingles
    have at least ``percent`` in common of all shingles in either; a group
    is all that links reach, named by its smallest doc_id.  Texts that are
    null or have no words are in no link.  Rows that repeat a doc_id count
    as the same document.
    """
    return NearCopies(docs, width, percent).groups()


def keep_one_of_each(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near copies, all columns as they were.

    The row with the smallest doc_id stays.  Rows that share a doc_id, or
    have none, are documents of their own here: copies among them go, other
    texts stay.  A copy without a doc_id goes before one that has one.
    """
    if docs.groupBy(docs["doc_id"]).agg(F.count(F.lit(1)).alias("rows")).filter((F.col("rows") > 1) | F.col("doc_id").isNull()).isEmpty():
        groups = near_copy_groups(docs, width, percent)
        copies = groups.filter("doc_id != component_id").select("doc_id")
        return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].cast("long").alias("id"), docs["text"].alias("text"))
    rows = stage(number_within_groups(rows, [], [F.col("id").asc_nulls_last(), F.xxhash64("text")], "doc_id"), "similarity")
    first = near_copy_groups(rows, width, percent).filter("doc_id = component_id").select("doc_id")
    return rows.join(first, "doc_id").select("row.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, to keep one of each in a corpus."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
