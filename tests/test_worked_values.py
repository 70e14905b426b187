"""Results worked out by hand for small inputs; all rows and model replies are made up for the test."""

import datetime

from sieveworks.operators import cards as cd
from sieveworks.operators import titles as tt
from sieveworks.plans.cards import make_flashcards
from sieveworks.schemas import TABLES

from helpers import rows_of

PARAGRAPHS = [" ".join(f"{letter}{i}" for i in range(11)) for letter in "abcde"]


def test_flashcard_job(spark):
    def stand_in_model(prompt: str) -> str | None:
        """Explains a paragraph by its first letter and turns three of the explanations into clozes."""
        for letter in "abcde":
            if f"{letter}0 {letter}1" in prompt:
                return None if letter == "e" else f" {letter} one two three "
            if f"{letter} one two three" in prompt:
                return {"a": "{c1::same} card", "b": "{{c1::same}} card", "c": "no marker", "d": None}[letter]
        raise AssertionError(prompt)

    pages = spark.createDataFrame([(1, "/d/My File.pdf", 1, "\n\n".join(PARAGRAPHS))], TABLES["document_pages"])
    notes = {r["para_no"]: r for r in rows_of(make_flashcards(pages, stand_in_model, deck="D", tag="t"))}
    # b repeats the text of a, d has no cloze and e no explanation
    assert {k: (n["fields"]["Text"], n["fields"]["Extra"]) for k, n in notes.items()} == {
        1: ("{{c1::same}} card", "a one two three"), 3: ("{{c1::c one two}} three", "c one two three")}
    assert all(n["deckName"] == "D" and n["tags"][0] == "t" and not n["options"]["allowDuplicate"] for n in notes.values())
    first = make_flashcards(pages, stand_in_model, n=2, existing=spark.createDataFrame(
        [("Documents", "{{c1::same}} card")], "deckName string, Text string"))
    assert first.count() == 0


def test_first_paragraphs(spark):
    rows = spark.createDataFrame([(d, k, "x") for d in (1, 2) for k in range(1, 2 + 3 * d)], "doc_id long, para_no int, text string")
    assert sorted((r["doc_id"], r["para_no"]) for r in rows_of(cd.first_paragraphs(rows, 5))) == [
        (1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (2, 5)]
    assert cd.first_paragraphs(rows, 0).count() == 11


def test_title_preview_and_feeds(spark):
    at = [datetime.datetime(2026, 1, day) for day in (1, 2, 3)]
    seen = spark.createDataFrame(
        [("r1", "f", "b", at[1]), ("r1", "f", "B", at[1]), ("r1", "f", "é", at[2]), ("r2", "f", "b", at[0]), ("r2", "g", "b", at[2])],
        "run_id string, feed string, title string, captured_at timestamp")
    assert sorted((r["run_id"], r["n"], r["title"]) for r in rows_of(tt.title_preview(seen.filter("feed = 'f'"), 2))) == [
        ("r1", 1, "B"), ("r1", 2, "b"), ("r2", 1, "b")]
    feeds = {(r["feed"], r["title"]): (r["runs"], r["first_captured"].day) for r in rows_of(tt.feed_titles(seen))}
    assert feeds == {("f", "b"): (2, 1), ("f", "B"): (1, 2), ("f", "é"): (1, 3), ("g", "b"): (1, 3)}
