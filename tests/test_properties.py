"""Property checks of the text helpers against plain-Python statements of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sieveworks.functions import numbers as N
from sieveworks.functions import text as T

NUMBERISH = st.text(alphabet="0123456789.,- €ekg/ ", max_size=12)
CLOZEISH = st.text(alphabet="{}c12:ab x", max_size=24)


def py_locale_float(s):
    if s is None:
        return None
    s = s.strip()
    if "," in s:
        s = s.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return None
    return float(s)


def py_repair(s):
    return re.sub(r"\{+c(\d+)::(.*?)\}+", r"{{c\1::\2}}", s)


@settings(max_examples=60, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=40))
def test_locale_float_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["o"] for r in df.select(N.parse_locale_float(F.col("v")).alias("o")).collect()]
    assert got == [py_locale_float(v) for v in values]


@settings(max_examples=60, deadline=None)
@given(st.lists(CLOZEISH, min_size=1, max_size=40))
def test_repair_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(T.repair_cloze(F.col("v")).alias("o"))
    got = [r["o"] for r in once.collect()]
    assert got == [py_repair(v) for v in values]
    twice = [r["o"] for r in once.select(T.repair_cloze(F.col("o")).alias("o")).collect()]
    assert twice == got


PAGE = st.lists(st.sampled_from(["w", "x ", " ", "\n", "\t", "\u00a0", "\n\n"]), max_size=40).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(PAGE, min_size=1, max_size=5), min_size=1, max_size=4))
def test_paragraphs_match_join_and_split(spark, docs):
    import brute
    from sieveworks.operators import cards as cd
    from sieveworks.schemas import TABLES

    rows = [(d, "/x/doc.pdf", p + 1, text) for d, pages in enumerate(docs) for p, text in enumerate(pages)]
    got = {}
    for r in cd.split_paragraphs(spark.createDataFrame(rows, TABLES["document_pages"])).collect():
        got.setdefault(r["doc_id"], []).append((r["para_no"], r["text"]))
    for d, pages in enumerate(docs):
        assert [t for _, t in sorted(got.get(d, []))] == brute.paragraphs(pages)
