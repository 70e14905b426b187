"""Text column helpers that stay inside the JVM.

Regular expressions use Java syntax.  ``(?U)`` makes ``\\s`` and ``\\d``
Unicode-aware (so a non-breaking space counts as whitespace) and ``(?d)``
makes ``\\n`` the only line terminator for ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (``trim`` only strips spaces)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), r"(?U)\s+", " ")


def words(col: Column | str) -> Column:
    """Whitespace-separated words of a text, like Python's ``str.split()``."""
    trimmed = trim_ws(col)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"(?U)\s+")
    )


def strip_tags(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), r"<[^>]*>", "")


def decode_entities(col: Column | str) -> Column:
    """Decode HTML character references (named, decimal and hex)."""
    c = _c(col)
    pre = F.regexp_replace(c, r"&apos;", "'")
    decoded = F.call_function(
        "reflect",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        pre,
    )
    # most texts hold no character reference; they skip the reflective call
    return F.when(c.contains("&"), decoded).otherwise(c)


def inner_text(col: Column | str) -> Column:
    """Text of an HTML fragment: tags removed, then entities decoded."""
    return decode_entities(strip_tags(col))


def clean_label(col: Column | str) -> Column:
    """Lower-case, strip, keep only ``[a-z0-9]`` and whitespace, collapse whitespace.

    A NULL label gives ``''``.  Accented letters are deleted, so
    ``'Umidità (%)'`` becomes ``'umidit '``.
    """
    lowered = trim_ws(F.lower(_c(col)))
    kept = F.regexp_replace(lowered, r"(?U)[^a-z0-9\s]", "")
    return F.coalesce(collapse_ws(kept), F.lit(""))


def province_code(geo_id: Column | str) -> Column:
    """The 4th ``-``-separated token of a zone id, else ``'Unknown'``."""
    return F.coalesce(F.get(F.split(_c(geo_id), "-"), 3), F.lit("Unknown"))


def source_tag(path: Column | str) -> Column:
    """``source_`` + the file stem of a path, lower-cased, spaces and hyphens as ``_``."""
    name = F.regexp_extract(_c(path), r"[^/]*$", 0)
    stem = F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")
    return F.concat(F.lit("source_"), F.lower(F.translate(stem, " -", "__")))


def report_slug(label: Column | str) -> Column:
    """Lower-cased label with spaces and slashes as underscores."""
    return F.translate(F.lower(_c(label)), " /", "__")


def first_chars_label(col: Column | str, n: int = 35) -> Column:
    """First ``n`` code points, followed by an ellipsis only when the text is longer."""
    c = _c(col)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("…"))).otherwise(c)


# A cloze marker with any number of braces: {c1::x}, {{c1::x}}, {{{c1::x}}}.
CLOZE_ANY = r"(?d)\{+c(\d+)::(.*?)\}+"
# A well-formed double-brace cloze anywhere in the text.
CLOZE_VALID = r"(?d)\{\{c\d+::.*?\}\}"


def repair_cloze(col: Column | str) -> Column:
    """Rewrite every cloze marker to exactly two braces; NULL stays NULL."""
    return F.regexp_replace(_c(col), CLOZE_ANY, "{{c$1::$2}}")


def cloze_repairs(col: Column | str) -> Column:
    """How many cloze markers were not already exactly ``{{cN::x}}``."""
    matches = F.regexp_extract_all(_c(col), F.lit(CLOZE_ANY), 0)
    return F.coalesce(
        F.size(F.filter(matches, lambda m: ~m.rlike(r"(?d)^\{\{c\d+::[^}]*\}\}$"))),
        F.lit(0),
    )


def is_valid_cloze(col: Column | str) -> Column:
    return F.coalesce(_c(col).rlike(CLOZE_VALID), F.lit(False))


def fill_template(template: str, text: Column | str, placeholder: str = "{text}") -> Column:
    """Replace every ``placeholder`` in ``template`` literally by ``text``.

    The template is split on the placeholder on the driver (it is a constant),
    so braces in the template and in the text are never interpreted.
    """
    parts = template.split(placeholder)
    pieces: list[Column] = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces.append(_c(text))
        pieces.append(F.lit(part))
    return F.concat(*pieces)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    wall = _c(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), wall))
