"""Token sequences laid out in training order.

Documents become token IDs packed into sequences of one length.  Sequence i
goes to slot p(i), where p is a keyed permutation of 0 .. n - 1: a Feistel
network over the next power of four, walked until it lands below n.  Slots
are stored in order, so many in each shard, each of the same width: reading
the shards from any slot on is reading a shuffled corpus sequentially.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sieveworks.session import stage
from sieveworks.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256
SEQUENCE_TOKENS = 2048
# Sequences in a shard: 32 MiB of two-byte IDs.
SHARD_SEQUENCES = 8192
# Sequences a task hands over at once: 1 MiB.
HELD_SEQUENCES = 256
PACKED = "part long, place long, n_tokens int, doc_ids array<long>, starts array<int>, tokens binary"


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit hash of each number (the finaliser of splitmix64)."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Permutation:
    """A keyed permutation of 0 .. n - 1 that needs no table."""

    def __init__(self, n: int, seed: int, rounds: int = 6):
        self.n, self.half = n, np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, rounds)]

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in reversed(self.keys) if back else self.keys:
            if back:
                left, right = right ^ (_mixed(left, key) & self.mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & self.mask)
        return left << self.half | right

    def _walk(self, places: np.ndarray, back: bool) -> np.ndarray:
        x = self._once(np.asarray(places).astype(np.uint64), back)
        while (outside := x >= self.n).any():
            x[outside] = self._once(x[outside], back)
        return x.astype(np.int64)

    def slot(self, index: np.ndarray) -> np.ndarray:
        """The slots of sequences."""
        return self._walk(index, back=False)

    def index(self, slot: np.ndarray) -> np.ndarray:
        """The sequences in slots."""
        return self._walk(slot, back=True)


@lru_cache(maxsize=1)
def _encoding(ranks_file: bytes):
    """The tokenizer of a rank file, built once per worker process."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack(docs: DataFrame, ranks_path: str, length: int) -> DataFrame:
    """Documents as token sequences of ``length``, each scan task's own one after another.

    An end mark follows every document.  ``starts`` says where in the
    sequence each of ``doc_ids`` begins or goes on.  The last sequence of a
    task is filled up with end marks; ``n_tokens`` does not count these.
    """
    with open(ranks_path, "rb") as lines:
        sent = docs.sparkSession.sparkContext.broadcast(lines.read())

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(sent.value).encode_ordinary
        part, place = TaskContext.get().partitionId(), 0
        held, ids, starts = array("H"), [], []
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = array("H", encode(text) if text else ())
                tokens.append(END_OF_TEXT)
                done = 0
                while done < len(tokens):
                    ids.append(doc_id)
                    starts.append(len(held))
                    taken = min(length - len(held), len(tokens) - done)
                    held += tokens[done:done + taken]
                    done += taken
                    if len(held) == length:
                        rows.append((part, place, length, ids, starts, held.tobytes()))
                        place, held, ids, starts = place + 1, array("H"), [], []
                if len(rows) >= HELD_SEQUENCES:
                    yield pd.DataFrame(rows, columns=["part", "place", "n_tokens", "doc_ids", "starts", "tokens"])
                    rows = []
            yield pd.DataFrame(rows, columns=["part", "place", "n_tokens", "doc_ids", "starts", "tokens"])
        if held:
            filled = held + array("H", [END_OF_TEXT]) * (length - len(held))
            yield pd.DataFrame({"part": [part], "place": [place], "n_tokens": [len(held)], "doc_ids": [ids],
                                "starts": [starts], "tokens": [filled.tobytes()]})

    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)).alias("doc_id"), docs["text"].cast("string"))
    return rows.mapInPandas(packed, PACKED)


def training_order(docs: DataFrame, ranks_path: str, seed: int = 11, length: int = SEQUENCE_TOKENS,
                   per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """The corpus as token sequences in shuffled order, one row per slot.

    ``tokens`` holds ``length`` little-endian two-byte IDs; ``shard`` and
    ``offset`` say where a slot stands when shards are read as files of
    fixed stride.  Written out, each shard is one file, sorted by slot, so a
    reader that stopped at a slot goes on from there.  Null and empty texts
    give an end mark only, null doc_ids are written as -1, and an empty
    table gives no slots.
    """
    packed = stage(pack(docs, ranks_path, length), "sequences")
    sizes = packed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per scan task
    offsets = sizes.select(F.col("part").alias("of"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    total = packed.count()
    order = Permutation(total, seed)
    slot = F.pandas_udf(lambda index: pd.Series(order.slot(index.to_numpy())), LongType())
    shards = max(1, -(-total // per_shard))
    return (
        packed.join(F.broadcast(offsets), F.col("part") == F.col("of"))  # 16 bytes per scan task
        .withColumn("slot", slot(F.col("before") + F.col("place")))
        .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
        .select("slot", "shard", (F.col("slot") % per_shard * (2 * length)).alias("offset"), "n_tokens", "doc_ids",
                "starts", "tokens")
    )


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`training_order` as one binary file per shard.

    ``folder`` must be one that all executors and readers share.  A sequence
    stands at its ``offset``, and nothing else is in the files.  A shard is
    written under a name of its task's own and then renamed, so a task that
    runs again, or twice at once, leaves the same file.  Returns ``shard,
    path, first_slot, sequences``.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        out, own, shard, first, last = None, None, None, 0, 0
        for batch in batches:
            for slot, at, tokens in zip(batch["slot"], batch["shard"], batch["tokens"]):
                if out is None:
                    store.create_dir(root)
                    own, shard, first = f"{root}/.task-{TaskContext.get().taskAttemptId()}", int(at), int(slot)
                    out = store.open_output_stream(own)
                elif at != shard or slot != last + 1:
                    raise ValueError("write_shards needs the rows as training_order returns them")
                out.write(tokens)
                last = int(slot)
        if out is not None:
            out.close()
            store.move(own, f"{root}/{_shard_name(shard)}")
            yield pd.DataFrame({"shard": [shard], "path": [f"{root}/{_shard_name(shard)}"], "first_slot": [first],
                                "sequences": [last - first + 1]})

    return stage(ordered.select("slot", "shard", "tokens").mapInPandas(
        write, "shard int, path string, first_slot long, sequences long"), "shards")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def read_from(folder: str, slot: int = 0, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order, as a trainer reads them."""
    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    while store.get_file_info(path := f"{root}/{_shard_name(slot // per_shard)}").is_file:
        with store.open_input_file(path) as shard:
            shard.seek(slot % per_shard * 2 * length)
            while tokens := shard.read(2 * length):
                yield np.frombuffer(tokens, np.uint16)
                slot += 1
        if slot % per_shard:
            return


def training_sequences(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as shuffled token sequences, ready for a trainer that only reads forward.

    ``ranks_path`` defaults to the 50k byte-level vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    return order_documents(read_table(spark, tables_dir, "documents"), ranks_path)


def order_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """:func:`training_order` with the default vocabulary, for any table of documents."""
    return training_order(docs, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
