"""Removal of long passages that already stand earlier in the corpus.

A passage is a run of 100 bytes that starts at some place (a window).  Equal
windows have the same anchor, the lowest hash among their 32-byte parts, so
neighbouring windows with one anchor travel together as a segment, and only
segments whose anchor occurs more than once travel at all.  Segments equal
as a whole are settled by their first occurrence.  Where segments of one
anchor differ, a suffix array of them brings equal windows next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.llm.similarity import DOC_BITS, bit_table, has_bit
from sieveworks.session import stage
from sieveworks.sources.tables import read_table

WINDOW = 100
PART = 32
# Bits that mark repeated anchors: 32 MiB.  When it is full, segments that
# occur once are compared too.
ANCHOR_BITS = 1 << 28
# Windows of a long text handled at a time, and bytes sorted at a time, which
# take about a hundred times their size in memory.
TEXT_STEP, SORTED_BYTES = 1 << 20, 1 << 20
# An anchor with more different segments is divided by a longer common part,
# and a part with more different pieces by whole windows.
CROWDED = 5_000
SPANS = "doc_id long, start long, windows int"


def part_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``PART`` bytes."""
    value, factor, step = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while step < PART:
        value = value[:-step] * np.uint64(factor) + value[step:]
        factor, step = factor * factor % 2**64, 2 * step
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(29)
    return value.view(np.int64)


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every run of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values, step = best(values[:-step], values[step:]), 2 * step
    return best(values[:step - width], values[width - step:]) if step < width else values


def segments(text: bytes, loops: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A text's segments: anchors, first windows, numbers of windows, and how often the anchor stands there.

    That number may be too high, but it is one only if no window repeats
    inside the segment.  Without ``loops`` it is left at one.
    """
    width = WINDOW - PART + 1
    edge = np.full(width - 1, np.iinfo(np.int64).min)
    for start in range(0, len(text) - WINDOW + 1, TEXT_STEP):
        data = np.frombuffer(text, np.uint8, min(len(text) - start, TEXT_STEP + WINDOW - 1), start)
        parts = part_hashes(data)
        low = _sliding(np.minimum, parts, width)
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        windows = np.diff(first, append=len(low))
        if not loops:
            yield low[first], first + start, windows, np.ones(len(first), np.int64)
            continue
        lowest = np.flatnonzero(parts == _sliding(np.maximum, np.concatenate([edge, low, edge]), width))
        again = lowest[1:][parts[lowest[1:]] == parts[lowest[:-1]]]
        times = 1 + np.searchsorted(again, first + windows + width - 1) - np.searchsorted(again, first, "right")
        yield low[first], first + start, windows, times


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number; ``data`` ends in padding."""
    value = data.astype(np.uint64)
    for step in (1, 2, 4):
        value = (value[:-step] << np.uint64(8 * step)) | value[step:]
    return value


def suffix_order(data: np.ndarray, depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` in order of the text from there on, and common prefixes.

    Only suffixes smaller than their successor are compared directly, on
    their first ``depth`` bytes or a little more.  The others follow from a
    scan of the buckets by first byte: each suffix already placed puts its
    predecessor next into that one's bucket.  The second array has the
    length each suffix shares with the one before it, up to ``depth``.
    """
    size = len(data)
    words = _words(np.concatenate([data, np.zeros(depth + 16, np.uint8)]))
    ends = np.flatnonzero(data[1:] != data[:-1])
    rising = np.repeat(np.append(data[ends] < data[ends + 1], False), np.diff(ends, prepend=-1, append=size - 1))

    places = np.flatnonzero(rising)
    group, open_ = np.zeros(len(places), np.int64), np.arange(len(places))
    for skip in range(0, depth, 8):
        key = words[places[open_] + skip]
        order = np.lexsort((key, group[open_]))
        placed, key = places[open_[order]], key[order]
        same = group[open_]  # ``open_`` is in group order, and groups keep their ranges
        new = np.append(True, (same[1:] != same[:-1]) | (key[1:] != key[:-1]))[:len(placed)]
        places[open_] = placed
        first = np.flatnonzero(new)
        lengths = np.diff(first, append=len(placed))
        group[open_] = np.repeat(open_[first], lengths)
        open_ = open_[np.repeat(lengths > 1, lengths)]
        if not len(open_):
            break

    starts = np.searchsorted(data[places], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size:
        waiting[data[-1]].append(np.array([size - 1]))
    result = []
    for byte in range(256):
        front = np.concatenate(waiting[byte]) if waiting[byte] else places[:0]
        bucket = [front]
        while len(front):
            before = front[front > 0] - 1
            front = before[(data[before] == byte) & ~rising[before]]
            bucket.append(front)
        bucket.append(places[starts[byte]:starts[byte + 1]])
        done = np.concatenate(bucket)
        result.append(done)
        before = done[done > 0] - 1
        before = before[(data[before] > byte) & ~rising[before]]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[data[part[0]]].append(part)
    order = np.concatenate(result)

    common, alike = np.zeros(size, np.int64), np.arange(1, size)
    for skip in range(0, depth, 8):
        differ = words[order[alike] + skip] ^ words[order[alike - 1] + skip]
        common[alike] += sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(8))
        alike = alike[differ == 0]
    return order, np.minimum(common, depth)


def _runs(doc: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Windows, sorted by document and start, as spans of neighbours."""
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[:len(doc)])
    return pd.DataFrame({"doc_id": doc[first], "start": start[first], "windows": np.diff(first, append=len(doc))})


def later_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of the segments in ``rows`` that also start earlier in one of them."""
    sizes = rows["segment"].str.len().to_numpy()
    data = np.frombuffer(b"".join(rows["segment"]), np.uint8)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    real = inside <= np.repeat(sizes, sizes) - WINDOW
    doc, start = np.repeat(rows["doc_id"].to_numpy(), sizes), np.repeat(rows["start"].to_numpy(), sizes) + inside
    order, common = suffix_order(data)
    text = np.cumsum(common < WINDOW)[real[order]]
    order = order[real[order]]
    by_place = np.lexsort((start[order], doc[order], text))
    order, text = order[by_place], text[by_place]
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
    earliest = order[np.repeat(first, np.diff(first, append=len(text)))]
    later = order[(doc[order] != doc[earliest]) | (start[order] != start[earliest])]
    later = later[np.lexsort((start[later], doc[later]))]
    return _runs(doc[later], start[later])


def _sorted_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """:func:`later_windows` of rows in order of ``key``, many whole keys at a time."""
    held, size = [], 0
    for batch in batches:
        while len(batch):
            fill = np.cumsum(batch["segment"].str.len().to_numpy())
            cut = int(np.searchsorted(fill, max(1, SORTED_BYTES - size))) + 1
            while cut < len(batch) and batch["key"].iloc[cut] == batch["key"].iloc[cut - 1]:
                cut += 1
            if held and size >= SORTED_BYTES:
                key = held[-1]["key"].iloc[-1]
                cut = int(np.searchsorted((batch["key"] != key).to_numpy(), True))
                held.append(batch[:cut])
                if cut < len(batch):
                    yield later_windows(pd.concat(held, ignore_index=True))
                    held, size = [], 0
            else:
                held.append(batch[:cut])
                size += int(fill[min(cut, len(batch)) - 1])
            batch = batch[cut:]
    if held:
        yield later_windows(pd.concat(held, ignore_index=True))


def _divided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments cut into runs of up to eight windows, with the 93 bytes all of these share as key.

    Runs are aligned to the anchor's place, so equal windows get equal keys.
    """
    for batch in batches:
        rows = []
        for doc_id, start, key, segment in zip(batch["doc_id"], batch["start"], batch["key"], batch["segment"]):
            found = np.flatnonzero(part_hashes(np.frombuffer(segment, np.uint8)) == key)
            window = np.arange(len(segment) - WINDOW + 1)
            anchor = found[np.searchsorted(found, window)]
            last = anchor - (anchor - window) // 8 * 8
            for first in np.flatnonzero(np.append(True, last[1:] != last[:-1])):
                end = int(last[first])
                stop = min(end, len(segment) - WINDOW)
                core = xxhash.xxh3_64_intdigest(segment[end:end + WINDOW - 7]) - 2**63
                rows.append((doc_id, start + int(first), core, segment[first:stop + WINDOW]))
        yield pd.DataFrame(rows, columns=["doc_id", "start", "key", "segment"])


def _first_places(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first place of each different piece, and the spans of its later places."""
    firsts = stage(pieces.groupBy("key", "segment").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("start", F.struct("doc_id", "start")).alias("start"),
        F.count(F.lit(1)).alias("n")), "repeats")
    copied = firsts.filter("n > 1").select("key", "segment", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start"))
    later = pieces.join(copied, ["key", "segment"]).filter("doc_id != first_doc or start != first_start").select(
        "doc_id", "start", (F.length("segment") - (WINDOW - 1)).alias("windows"))
    return firsts.select("doc_id", "start", "key", "segment"), later


def settle_equal(pieces: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Pieces still to be compared, at most ``most`` under one key, and spans found to be later copies.

    Equal pieces are settled by their first place.  Where more than ``most``
    different ones share a key, each window is settled by its own.
    """
    firsts, later = _first_places(pieces)
    crowded = stage(firsts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).select("key"), "repeats")
    if crowded.isEmpty():
        return firsts, later
    windows = (
        firsts.join(crowded, "key")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length("segment") - WINDOW)))
        .select("doc_id", (F.col("start") + F.col("at")).alias("start"), "key",
                F.substring("segment", F.col("at") + 1, F.lit(WINDOW)).alias("segment"))
    )
    return firsts.join(crowded, "key", "left_anti"), later.unionByName(_first_places(windows)[1])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Spans of windows that also start earlier: ``doc_id, start, windows``, in bytes.

    Earlier means in a document with a smaller doc_id, or before in the same
    one.  Spans may overlap.
    """
    texts = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch["text"]:
                for anchor, _, _, times in segments(text):
                    found += anchor, anchor[times > 1]
            yield pd.DataFrame({"anchor": np.concatenate(found)})

    counts = texts.mapInPandas(anchors, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")

    def marked(keys: DataFrame) -> np.ndarray:
        return bit_table(keys.select(F.pmod("key", F.lit(ANCHOR_BITS)).alias("bit")), ANCHOR_BITS)

    repeated = texts.sparkSession.sparkContext.broadcast(marked(counts.withColumnRenamed("anchor", "key")))

    def list_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                doc_ids, parts, prints = [], [], []
                for doc_id, text in zip(batch["doc_id"][at:at + 1000], batch["text"][at:at + 1000]):
                    for found in segments(text):
                        kept = has_bit(repeated.value, found[0] & (ANCHOR_BITS - 1))
                        parts.append([part[kept] for part in found])
                        doc_ids.append(np.full(int(kept.sum()), doc_id))
                        prints += [xxhash.xxh3_64_intdigest(text[start:start + count + WINDOW - 1]) for start, count in
                                   zip(parts[-1][1].tolist(), parts[-1][2].tolist())]
                if prints:
                    key, start, windows, times = (np.concatenate(part) for part in zip(*parts))
                    yield pd.DataFrame({"doc_id": np.concatenate(doc_ids), "start": start, "windows": windows, "again": times > 1,
                                        "key": key, "print": np.array(prints, np.uint64).view(np.int64)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[has_bit(holders.value, batch["doc_id"].to_numpy() % DOC_BITS)]
            for at in range(0, len(batch), 1000):
                rows = []
                for doc_id, text in zip(batch["doc_id"][at:at + 1000], batch["text"][at:at + 1000]):
                    for key, first, windows, _ in segments(text, loops=False):
                        kept = has_bit(varied_keys.value, key & (ANCHOR_BITS - 1))
                        rows += [(doc_id, start, k, text[start:start + count + WINDOW - 1]) for k, start, count in
                                 zip(key[kept].tolist(), first[kept].tolist(), windows[kept].tolist())]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "key", "segment"])

    found = stage(texts.mapInPandas(list_segments, "doc_id long, start long, windows int, again boolean, key long, print long"),
                  "repeats")
    firsts = stage(found.groupBy("key", "print").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("start", F.struct("doc_id", "start")).alias("start"),
        F.bool_or("again").alias("again"), F.count(F.lit(1)).alias("n")), "repeats")
    copied = firsts.filter("n > 1").select("key", "print", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start"))
    copies = found.select("doc_id", "start", "windows", "key", "print").join(copied, ["key", "print"]).filter(
        "doc_id != first_doc or start != first_start").select("doc_id", "start", "windows")

    varied = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bool_or("again").alias("loop")).filter("n > 1 or loop")
    single = stage(firsts.select("doc_id", "start", "key").join(varied.select("key", "n"), "key"), "repeats")
    varied_keys = texts.sparkSession.sparkContext.broadcast(marked(single.select("key")))
    holders = texts.sparkSession.sparkContext.broadcast(
        bit_table(single.select(F.pmod("doc_id", F.lit(DOC_BITS)).alias("bit")), DOC_BITS))
    compared = single.join(texts.mapInPandas(cut, "doc_id long, start long, key long, segment binary"),
                           ["doc_id", "start", "key"]).dropDuplicates(["doc_id", "start", "key"])
    shape = "doc_id long, start long, key long, segment binary"
    if single.filter(F.col("n") > CROWDED).isEmpty():
        grouped = compared.drop("n")
    else:
        compared = stage(compared, "repeats")
        pieces = stage(compared.filter(F.col("n") > CROWDED).drop("n").mapInPandas(_divided, shape), "repeats")
        different, equal = settle_equal(pieces, CROWDED)
        grouped, copies = compared.filter(F.col("n") <= CROWDED).drop("n").unionByName(different), copies.unionByName(equal)
    later = grouped.repartition("key").sortWithinPartitions("key").mapInPandas(_sorted_groups, SPANS)
    return copies.unionByName(later)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's bytes without passages that stand earlier.

    Each byte covered by a 100-byte string that also starts earlier is
    removed, judged on the texts as they came.  ``spans`` lists what went as
    ``start, end`` in bytes, ``kept`` is the rest; it may begin or end inside
    a character.  Null texts count as empty, texts under 100 bytes stay, and
    rows that repeat a doc_id count as the same document.
    """
    spans = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("windows"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text")).join(spans, "doc_id", "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for text, windows in zip(batch["text"], batch["windows"]):
                gone, rest, at = [], [], 0
                for start, end in sorted((w["start"], w["start"] + w["windows"] + WINDOW - 1) for w in
                                         (windows if windows is not None else ())):
                    if gone and start <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], end)
                    else:
                        gone.append([start, end])
                for start, end in gone:
                    rest.append(text[at:start])
                    at = end
                spans.append([{"start": start, "end": end} for start, end in gone])
                kept.append(b"".join([*rest, text[at:]]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["text"].str.len(), "spans": spans, "kept": kept})

    return rows.mapInPandas(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
