"""Names matched to a vocabulary of any size: the closest one, or the first rule that applies."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sieveworks.functions.text import clean_label, trim_ws

# Names are alike when at most 3 in 20 characters differ: a score of 85.
EDITS, OUT_OF = 3, 20


def clean_name(name: Column | str) -> Column:
    """The form names are compared in: lower case, only a-z, 0-9 and single spaces."""
    return trim_ws(clean_label(name))


def _edits(length: Column) -> Column:
    """The most edits between a word of this length and any name it is alike to."""
    return F.floor(F.floor(length * OUT_OF / (OUT_OF - EDITS)) * EDITS / OUT_OF).cast("int")


def _span(low: Column, high: Column) -> Column:
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))


def _pieces(length: Column, starts) -> Column:
    """``starts(piece's first place, its width, edits)`` of each piece of a word of this length, with its number.

    A word is cut into one piece more than edits are allowed, so any name it
    is alike to holds one of the pieces unchanged, and not far from its place.
    """
    edits = _edits(length)
    def cut(i: Column) -> Column:
        return F.floor(i * length / (edits + 1)).cast("int")
    return F.flatten(F.transform(F.sequence(F.lit(0), edits), lambda i: F.transform(
        starts(cut(i), cut(i + 1) - cut(i), edits),
        lambda at: F.struct(length.cast("int").alias("length"), i.cast("int").alias("piece"), at.alias("at"), (cut(i + 1) - cut(i)).alias("width")))))


def _texts(word: str, places: Column) -> Column:
    return F.array_distinct(F.transform(places, lambda p: F.struct(
        p["length"].alias("length"), p["piece"].alias("piece"), F.substring(F.col(word), p["at"] + 1, p["width"]).alias("part"))))


def closest(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each clean ``name`` the closest ``word`` of ``vocabulary`` and its ``score``; names without one are absent.

    The score is 100 times the share of the longer text's characters that no
    edit touches, 85 at least.  ``vocabulary`` has ``word`` and ``id``; equal
    scores go by the smaller id.  Only words that share a piece of text with a
    name at about the same place are compared with it.  Empty texts match nothing.
    """
    words = vocabulary.filter("word != ''").groupBy("word").agg(F.min("id").alias("id"))
    size = F.length("word")
    indexed = words.select("word", "id", F.inline(_texts("word", _pieces(size, lambda at, width, edits: F.array(at)))))
    long = F.length("name")
    shortest, longest = F.ceil(long * (OUT_OF - EDITS) / OUT_OF).cast("int"), F.floor(long * OUT_OF / (OUT_OF - EDITS)).cast("int")

    def near(at: Column, width: Column, edits: Column) -> Column:
        return _span(F.greatest(F.lit(0), at - edits), F.least(long - width, at + edits))

    places = F.flatten(F.transform(_span(shortest, longest), lambda length: _pieces(length, near)))
    probes = names.select("name").filter("name != ''").distinct().select("name", F.inline(_texts("name", places)))
    pairs = probes.join(indexed, ["length", "piece", "part"]).select("name", "word", "id").distinct()
    longer = F.greatest(long, size)
    found = pairs.withColumn("edits", F.levenshtein("name", "word")).filter(F.col("edits") * OUT_OF <= longer * EDITS)
    scored = found.withColumn("score", 100.0 * (1.0 - F.col("edits") / longer))
    return scored.groupBy("name").agg(F.min_by(F.struct("word", "id", "score"), F.struct(-F.col("score"), "id")).alias("best")).select(
        "name", "best.*")


def named_by_rules(label: Column, rules: DataFrame) -> Column:
    """The name that a table of rules gives to each label, null for none.

    ``rules`` has ``term, name, place``.  The rule with the lowest place whose
    term the clean label contains decides; a null name drops the label.  All
    terms are looked for at once, in one reading of the label.  The table goes
    to every task and may hold some ten thousand terms.
    """
    rows = rules.orderBy("place").collect()
    sent = rules.sparkSession.sparkContext.broadcast([(row["term"], row["name"]) for row in rows if row["term"]])

    def decide(labels: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        found, names = ahocorasick.Automaton(), [name for _, name in sent.value]
        for place, (term, _) in enumerate(sent.value):
            if term not in found:
                found.add_word(term, place)
        if names:
            found.make_automaton()
        for batch in labels:
            first = (min((place for _, place in found.iter(text)), default=None) if names and text else None for text in batch)
            yield pd.Series([None if place is None else names[place] for place in first], dtype=object)

    return F.pandas_udf(decide, StringType())(clean_label(label))
