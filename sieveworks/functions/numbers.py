"""Number parsing and formatting column helpers (locale-aware, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieveworks.functions.text import _c, trim_ws

# A plain decimal number as Python's float() reads it (no inf/nan).
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_integer(col: Column | str) -> Column:
    """Delete ``.`` and ``,``, take the first digit run; 0 when there is none.

    ``'185.000 €'`` is 185000 and ``'85,5 m²'`` is 855.
    """
    digits = F.regexp_extract(F.translate(_c(col), ".,", ""), r"(\d+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_locale_float(col: Column | str) -> Column:
    """Read a number written with a decimal comma or a decimal point.

    With a comma, dots are thousands marks and the comma is the decimal mark;
    otherwise the text is read as is.  Invalid text, ``''`` included, is NULL:
    ``'1.234,5'`` is 1234.5, ``'1.046'`` is 1.046 and ``'1.2.3'`` is NULL.
    """
    s = trim_ws(_c(col))
    normalised = F.when(s.contains(","), F.translate(F.regexp_replace(s, r"\.", ""), ",", ".")).otherwise(s)
    return F.when(normalised.rlike(_DECIMAL), normalised.try_cast("double"))


def _first_group(col: Column, pattern: str) -> Column:
    g = F.regexp_extract(col, pattern, 1)
    return F.when(g != "", g)


def grams(col: Column | str) -> Column:
    """First number followed by ``g`` (any case); ``mg`` does not match."""
    return parse_locale_float(_first_group(_c(col), r"(?iU)([\d.,]+)\s*g"))


def kcal(col: Column | str) -> Column:
    """First number followed by ``kcal`` (any case); kJ is not converted."""
    return parse_locale_float(_first_group(_c(col), r"(?iU)([\d.,]+)\s*kcal"))


def price_per_kg(label: Column | str) -> Column:
    """Price per kg (or litre) from a shelf label such as ``'4,50 € / kg'``.

    A price per gram is multiplied by 1000.  Case-sensitive; a price without a
    decimal separator (``'3 €/kg'``) gives NULL.
    """
    c = _c(label)
    per_kg = _first_group(c, r"(?U)(\d+[.,]\d+)\s*€\s*/\s*(kg|l)")
    per_g = _first_group(c, r"(?U)(\d+[.,]\d+)\s*€\s*/\s*g")
    return F.when(per_kg.isNotNull(), parse_locale_float(per_kg)).otherwise(
        parse_locale_float(per_g) * F.lit(1000.0)
    )


def round_half_up(col: Column | str, digits: int = 2) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d`` — rounds ties upward, identically everywhere."""
    scale = float(10**digits)
    return F.floor(_c(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_half_away(col: Column | str, digits: int = 2) -> Column:
    """Decimal rounding with ties away from zero, as written on paper."""
    return F.round(_c(col).cast("decimal(38,12)"), digits).cast("double")


def euro(col: Column | str) -> Column:
    """Amount truncated toward zero and grouped by commas: ``1,234,567``."""
    return F.format_number(_c(col).cast("long"), 0)


def short_decimal(col: Column | str) -> Column:
    """Shortest decimal form with at least one decimal (``-33.33``, ``0.0``)."""
    return _c(col).cast("double").cast("string")
