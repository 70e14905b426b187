"""Scalar column helpers on hand-derived cases, including odd inputs."""

import pytest
from pyspark.sql import functions as F

from sieveworks.functions import numbers as N
from sieveworks.functions import text as T


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("185.000 €", 185000), ("85,5 m²", 855), ("n.d.", 0), (None, 0), ("€ 1.250.000", 1250000),
])
def test_parse_integer(spark, text, expected):
    assert one(spark, N.parse_integer, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.234,5", 1234.5), ("1.046", 1.046), ("1.2.3", None), ("", None), (None, None), (" 4,50 ", 4.5), ("abc", None),
])
def test_parse_locale_float(spark, text, expected):
    assert one(spark, N.parse_locale_float, text) == expected


@pytest.mark.parametrize("text,expected", [("<0,5 g", 0.5), ("120 mg", None), ("3,2G", 3.2), (None, None)])
def test_grams(spark, text, expected):
    assert one(spark, N.grams, text) == expected


@pytest.mark.parametrize("text,expected", [("1046 kJ / 250 kcal", 250.0), ("1046 kJ", None), ("433,1 KCAL", 433.1)])
def test_kcal(spark, text, expected):
    assert one(spark, N.kcal, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("4,50 € / kg", 4.5), ("0,02 €/g", 20.0), ("3 €/kg", None), ("1.234,56 €/kg", 234.56), ("2,10 €/l", 2.1),
    ("2,10 €/KG", None), (None, None),
])
def test_price_per_kg(spark, text, expected):
    got = one(spark, N.price_per_kg, text)
    assert (got is None and expected is None) or abs(got - expected) < 1e-9


def test_clean_label(spark):
    assert one(spark, T.clean_label, "Umidità (%)") == "umidit "
    assert one(spark, T.clean_label, None) == ""
    assert one(spark, T.clean_label, "  Grassi  SATURI* ") == "grassi saturi"


@pytest.mark.parametrize("geo,expected", [("0-EU-IT-FI-01", "FI"), ("PENDING", "Unknown"), (None, "Unknown"),
                                          ("0-EU-IT", "Unknown")])
def test_province_code(spark, geo, expected):
    assert one(spark, T.province_code, geo) == expected


def test_source_tag_and_slug(spark):
    assert one(spark, T.source_tag, "/x/Storia Antica-2.pdf") == "source_storia_antica_2"
    assert one(spark, T.source_tag, "notes.v2.pdf") == "source_notes.v2"
    assert one(spark, T.report_slug, "Near-Miss / Best Available") == "near-miss___best_available"


@pytest.mark.parametrize("raw,fixed,repairs", [
    ("{c1::a}", "{{c1::a}}", 1), ("{{c1::a}}", "{{c1::a}}", 0), ("{{{c2::b}}} e {c3::c}", "{{c2::b}} e {{c3::c}}", 2),
    ("nessuna", "nessuna", 0), (None, None, 0),
])
def test_repair_cloze(spark, raw, fixed, repairs):
    assert one(spark, T.repair_cloze, raw) == fixed
    assert one(spark, T.cloze_repairs, raw) == repairs
    assert one(spark, lambda c: T.repair_cloze(T.repair_cloze(c)), raw) == fixed


def test_fill_template_keeps_braces(spark):
    template = "A {{c1::x}} {text} and {text}!"
    # made-up paragraph text containing braces, for the test
    out = one(spark, lambda c: T.fill_template(template, c), "t {x}")
    assert out == "A {{c1::x}} t {x} and t {x}!"


def test_decode_and_trim(spark):
    assert one(spark, lambda c: T.trim_ws(T.inner_text(c)), " <b>Casa</b>&nbsp;&amp; orto ") == "Casa & orto"


def test_label_cut(spark):
    assert one(spark, lambda c: T.first_chars_label(c, 5), "abcdef") == "abcde…"
    assert one(spark, lambda c: T.first_chars_label(c, 5), "abcde") == "abcde"


def test_euro_and_decimal(spark):
    assert one(spark, N.euro, -1234567.9, "double") == "-1,234,567"
    assert one(spark, N.short_decimal, -33.33, "double") == "-33.33"
    assert one(spark, N.short_decimal, 0.0, "double") == "0.0"
    assert one(spark, lambda c: N.round_half_up(c, 2), 2.675, "double") == pytest.approx(2.68)
