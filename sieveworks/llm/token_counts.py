"""Greedy longest-match token counts from a vocabulary automaton.

A trie of the vocabulary gets a failure link and a popped-token count per
node.  Reading a word then takes one step per byte: where the trie has no
next edge, the link's popped count is added and reading goes on from the
link's target.  No piece is ever built, and no byte is read twice.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sieveworks.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Words a task remembers the counts of before it starts a new memory.
REMEMBERED_WORDS = 400_000


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the tokens greedy longest-match segmentation gives a byte string.

    Single bytes missing from the vocabulary are added to it, so every input
    has a segmentation.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: dict[int, int] = {}
        whole = [False]
        children: list[list[tuple[int, int]]] = [[]]
        for token in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in token:
                following = self.edges.get(node << 8 | byte)
                if following is None:
                    following = len(whole)
                    self.edges[node << 8 | byte] = following
                    whole.append(False)
                    children.append([])
                    children[node].append((byte, following))
                node = following
            whole[node] = True
        self.link = [0] * len(whole)
        self.popped = [0] * len(whole)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, child in children[node]:
                self._set_link(node, byte, child, whole[child])
                waiting.append(child)

    def _set_link(self, parent: int, byte: int, child: int, is_token: bool) -> None:
        """Where reading goes on when ``child`` has no fitting edge, and the tokens passed."""
        if is_token:
            self.link[child], self.popped[child] = 0, 1
            return
        count, node = self.popped[parent], self.link[parent]
        while (node << 8 | byte) not in self.edges:
            count += self.popped[node]
            node = self.link[node]
        self.link[child], self.popped[child] = self.edges[node << 8 | byte], count

    def count(self, word: bytes) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = total = 0
        for byte in word:
            following = edges.get(node << 8 | byte)
            while following is None:
                total += popped[node]
                node = link[node]
                following = edges.get(node << 8 | byte)
            node = following
        while node:
            total += popped[node]
            node = link[node]
        return total


class WordCounts(dict):
    """Token count by word, filled as words appear; long words are not kept."""

    def __init__(self, automaton: LongestMatch):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        count = self.automaton.count(b" " + word.encode("utf-8", "surrogatepass"))
        if len(word) <= 64:
            self[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: list[bytes], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Words and greedy longest-match tokens of every text.

    A word is a run without white space; it is segmented with one leading
    space, as in byte-level vocabularies, and white space itself is not
    counted.  Null, empty and blank texts have no words and no tokens.
    Repeated rows stay, each with its own counts, and other columns are not
    read.  The vocabulary is a fixed file of a few MB, sent to each executor
    once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LongestMatch(sent.value)
        known = WordCounts(automaton)
        for batch in batches:
            words, tokens = [], []
            for value in batch["text"]:
                found = value.split() if value else []
                words.append(len(found))
                tokens.append(sum(map(known.__getitem__, found)))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})

    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInPandas(counted, "doc_id long, n_words long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of every document, to plan training budgets before tokenizing.

    ``vocabulary_path`` defaults to the 50k byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(path))
