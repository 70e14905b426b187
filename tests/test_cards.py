"""Paragraph splitting, cloze repair and fallback, notes and dedupe."""

import datetime
import random

import pytest

from sieveworks.operators import cards as cd
from sieveworks.schemas import TABLES

import brute
from helpers import rows_of

W10 = " ".join(f"w{i}" for i in range(10))
W11 = " ".join(f"v{i}" for i in range(11))
TS = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def pages(spark, rows):
    return spark.createDataFrame(rows, TABLES["document_pages"])


def test_ten_words_dropped_eleven_kept_and_break_crossing(spark):
    rows = [
        (1, "/d/A.pdf", 1, f"{W10}\n\n{W11}\n\nuno due tre quattro cinque"),
        (1, "/d/A.pdf", 2, "sei sette otto nove dieci undici\n\nfine"),
        (1, "/d/A.pdf", 2, "sei sette otto nove dieci undici\n\nfine"),  # repeated page counts once
        (2, "/d/B.pdf", 1, "   "),
        (2, "/d/B.pdf", 3, ""),
    ]
    got = rows_of(cd.split_paragraphs(pages(spark, rows)))
    texts = [(r["doc_id"], r["para_no"], r["text"]) for r in sorted(got, key=lambda r: (r["doc_id"], r["para_no"]))]
    assert texts == [
        (1, 1, W11),
        (1, 2, "uno due tre quattro cinque sei sette otto nove dieci undici"),
    ]


def test_whitespace_page_separates_paragraphs(spark):
    a = " ".join(f"a{i}" for i in range(12))
    b = " ".join(f"b{i}" for i in range(12))
    got = rows_of(cd.split_paragraphs(pages(spark, [(1, "p", 1, a), (1, "p", 2, " \t "), (1, "p", 3, b)])))
    assert sorted(r["text"] for r in got) == sorted(brute.paragraphs([a, " \t ", b]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_split_on_stored_pages(spark, data_root, scale):
    stored = spark.read.parquet(f"{data_root}/{scale}/document_pages.parquet")
    got = {}
    for r in rows_of(cd.split_paragraphs(stored)):
        got.setdefault(r["doc_id"], []).append((r["para_no"], r["text"], r["n_words"]))
    docs = {}
    for r in rows_of(stored.dropDuplicates(["doc_id", "page_no"])):
        docs.setdefault(r["doc_id"], []).append((r["page_no"], r["text"]))
    for doc_id, ps in docs.items():
        expected = brute.paragraphs([t for _, t in sorted(ps)])
        mine = [t for _, t, _ in sorted(got.get(doc_id, []))]
        assert mine == expected, doc_id
        assert all(n == len(t.split()) for _, t, n in got.get(doc_id, []))


def test_one_document_of_many_pages(spark):
    rng = random.Random(5)
    parts = ["uno due tre quattro cinque sei", "sette otto nove dieci undici", "\n", " ", "\n\n", "\n \t\n", ""]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(3000)]
    stored = pages(spark, [(1, "p", k, text) for k, text in enumerate(texts)]).repartition(7)
    expected = brute.paragraphs(texts)
    got = sorted(rows_of(cd.split_paragraphs(stored)), key=lambda r: r["para_no"])
    assert [r["para_no"] for r in got] == list(range(1, len(expected) + 1))
    assert [r["text"] for r in got] == expected


def test_fallback_and_notes(spark):
    drafts = spark.createDataFrame(
        [
            (1, 1, "uno due tre quattro", "{c1::ok} bene", TS),
            (1, 2, "uno due tre quattro", "senza marcatori", TS),
            (1, 3, "uno due", "senza marcatori", TS),
            (1, 4, "qualcosa", "   ", TS),
            (1, 5, "vecchia", "{{c1::vecchia}}", TS),
            (1, 5, "nuova spiegazione qui", None, TS + datetime.timedelta(seconds=5)),
            (1, 6, None, "niente", TS),
            (2, 1, "uno due tre quattro", "{c1::ok} bene", TS),
        ],
        TABLES["card_drafts"],
    )
    cards = {(r["doc_id"], r["para_no"]): r for r in rows_of(cd.fallback_clozes(drafts))}
    assert cards[(1, 1)]["text"] == "{{c1::ok}} bene" and cards[(1, 1)]["source"] == "model"
    assert cards[(1, 2)]["text"] == "{{c1::uno due tre}} quattro" and cards[(1, 2)]["source"] == "fallback"
    assert (1, 3) not in cards and (1, 4) not in cards and (1, 5) not in cards and (1, 6) not in cards
    pg = pages(spark, [(1, "/x/Storia Antica-2.pdf", 1, "t"), (1, "/y/other.pdf", 2, "t")])
    notes = rows_of(cd.build_notes(cd.fallback_clozes(drafts), pg))
    n11 = next(n for n in notes if (n["doc_id"], n["para_no"]) == (1, 1))
    assert n11["tags"] == ["generated", "source_storia_antica_2"]
    assert n11["options"]["duplicateScopeOptions"] == {"deckName": "Documents", "checkChildren": False}
    n21 = next(n for n in notes if n["doc_id"] == 2)
    assert n21["tags"][1] == "source_"
    kept = rows_of(cd.dedupe_notes(cd.build_notes(cd.fallback_clozes(drafts), pg)))
    assert {(r["doc_id"], r["para_no"]) for r in kept} == {(1, 1), (1, 2)}
    existing = spark.createDataFrame([("Documents", "{{c1::ok}} bene")], "deckName string, Text string")
    kept2 = rows_of(cd.dedupe_notes(cd.build_notes(cd.fallback_clozes(drafts), pg), existing))
    assert {(r["doc_id"], r["para_no"]) for r in kept2} == {(1, 2)}


def test_model_calls_failures_become_null(spark):
    df = spark.createDataFrame([(1, 1, "ok"), (1, 2, "boom"), (1, 3, "blank")], "doc_id long, para_no int, prompt string")

    def model(prompt):
        if prompt == "boom":
            raise RuntimeError("made-up failure for the test")
        return "  " if prompt == "blank" else "  risposta  "

    out = {r["para_no"]: r for r in rows_of(cd.generate_text(df, "prompt", model, "reply"))}
    assert out[1]["reply"] == "risposta" and out[1]["reply_error"] is None
    assert out[2]["reply"] is None and "RuntimeError" in out[2]["reply_error"]
    assert out[3]["reply"] is None
