"""Document text to cloze flashcards.

Paragraphs are cut from page text without gluing a whole document into one
row or task: each page is split on its own, and the two pages beside a page
break decide whether it separates paragraphs.  Pieces are then grouped per
paragraph, so a group is never larger than the paragraph it produces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieveworks.functions.text import (
    cloze_repairs,
    fill_template,
    is_valid_cloze,
    repair_cloze,
    source_tag,
    trim_ws,
    words,
)
from sieveworks.operators.incremental import first_per_key, number_within_groups, running

# A paragraph break: newline, any whitespace (possibly none), newline.
PARAGRAPH_BREAK = r"(?U)\n\s*\n"
MIN_WORDS = 11

# Prompt for a short explanation of a paragraph (Italian).
EXPLAIN_TEMPLATE = """Riassumi in due o tre frasi semplici, in italiano, che cosa insegna questo brano.
Scrivi soltanto il riassunto.
---
{text}
---
"""

# Prompt for one sentence with its key terms as numbered cloze deletions (Italian).
CLOZE_TEMPLATE = """Scrivi una frase in italiano che contenga le nozioni principali del brano.
Racchiudi ogni termine da ricordare in un segnaposto cloze numerato, come {{c1::termine}}.
Scrivi soltanto la frase.
---
{text}
---
"""

DEFAULT_DECK = "Documents"
DEFAULT_MODEL = "Cloze"
DEFAULT_TAG = "generated"


def split_paragraphs(pages: DataFrame) -> DataFrame:
    """Paragraphs of more than ten words per document, numbered from 1.

    Per page: split on paragraph breaks.  Across a page break the text is
    joined with a newline, so the break separates paragraphs when the
    whitespace around that newline holds another newline; a whole page of
    whitespace contributes the newline before it as context.  A running sum
    of breaks gives every piece its paragraph; it is taken over ranges of
    pages, so that a document with many pages is spread over all tasks.
    """
    distinct = first_per_key(pages.select("doc_id", "page_no", "text"), ["doc_id", "page_no"], ["text"])
    split = distinct.filter(F.col("text") != "").select(
        "doc_id", "page_no", F.split(F.col("text"), PARAGRAPH_BREAK, -1).alias("pieces")
    )
    numbered = number_within_groups(split, ["doc_id"], [F.col("page_no")], "page")
    ends = numbered.select(
        "doc_id", "page", F.size("pieces").alias("n"),
        F.col("pieces")[0].alias("head"), F.element_at("pieces", -1).alias("tail"),
    ).withColumn("blank", (F.col("n") == 1) & (trim_ws(F.col("head")) == ""))
    before = ends.select("doc_id", (F.col("page") + 1).alias("page"), F.col("tail").alias("_prev_tail"), F.col("blank").alias("_prev_blank"))
    after = ends.select("doc_id", (F.col("page") - 1).alias("page"), F.lit(True).alias("_has_next"))
    beside = ends.join(before, ["doc_id", "page"], "left").join(after, ["doc_id", "page"], "left")
    left_ctx = F.when(F.col("_prev_blank") & (F.col("page") > 2), F.lit("\n")).otherwise(F.lit(""))
    right_ctx = F.when(F.col("blank") & F.col("_has_next"), F.lit("\n")).otherwise(F.lit(""))
    junction = F.concat(left_ctx, F.col("_prev_tail"), F.lit("\n"), F.col("head"), right_ctx)
    breaks = beside.select(
        "doc_id", "page", (F.col("n") - 1).alias("_inside"),
        (F.col("n") - 1 + F.when(F.col("page") > 1, junction.rlike(PARAGRAPH_BREAK).cast("int")).otherwise(F.lit(0))).alias("_breaks"),
    )
    first = running(breaks, ["doc_id"], [F.col("page")], {"_cum": ("sum", "_breaks")}).select(
        "doc_id", "page", (F.col("_cum") - F.col("_inside")).alias("_first")
    )
    pieces = numbered.join(first, ["doc_id", "page"]).select(
        "doc_id", "page_no", "_first", F.posexplode("pieces").alias("k", "piece")
    ).withColumn("para", F.col("_first") + F.col("k"))
    grouped = pieces.groupBy("doc_id", "para").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "k", "piece"))).alias("_parts")
    )
    raw = F.array_join(F.transform(F.col("_parts"), lambda p: p["piece"]), "\n")
    text = F.regexp_replace(trim_ws(raw), "\n", " ")
    paras = grouped.select("doc_id", "para", text.alias("text")).withColumn("n_words", F.size(words(F.col("text"))))
    kept = paras.filter(F.col("n_words") >= MIN_WORDS)
    return number_within_groups(kept, ["doc_id"], [F.col("para")], "para_no").select(
        "doc_id",
        F.col("para_no").cast("int").alias("para_no"),
        "text",
        F.col("n_words").cast("int").alias("n_words"),
    )


def first_paragraphs(paragraphs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` paragraphs of each document; ``n <= 0`` keeps all."""
    return paragraphs if n <= 0 else paragraphs.filter(F.col("para_no") <= n)


def render_prompts(paragraphs: DataFrame, template: str = EXPLAIN_TEMPLATE) -> DataFrame:
    return paragraphs.select("doc_id", "para_no", fill_template(template, F.col("text")).alias("prompt"))


ModelFn = Callable[[str], "str | None"]


def generate_text(df: DataFrame, prompt_col: str, model_fn: ModelFn, out_col: str) -> DataFrame:
    """One model call per row, in Arrow batches on the executors.

    The reply is trimmed; a blocked (``None``), empty or failed call gives
    NULL in ``out_col`` and the error text in ``<out_col>_error``.  The result
    should be written or checkpointed before a second action, so the model
    is not called twice.
    """
    err_col = f"{out_col}_error"
    schema = T.StructType(
        [*df.schema.fields, T.StructField(out_col, T.StringType()), T.StructField(err_col, T.StringType())]
    )

    def call_batches(batches):
        for pdf in batches:
            outs, errs = [], []
            for prompt in pdf[prompt_col]:
                try:
                    reply = model_fn(prompt) if prompt is not None else None
                    reply = reply.strip() if isinstance(reply, str) else None
                    outs.append(reply or None)
                    errs.append(None if reply else "empty or blocked")
                except Exception as exc:  # a failed call yields NULL, never a failed task
                    outs.append(None)
                    errs.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(**{out_col: outs, err_col: errs})

    return df.mapInPandas(call_batches, schema)


def repair_clozes(drafts: DataFrame) -> DataFrame:
    rows = drafts.distinct()
    out = repair_cloze(F.col("cloze"))
    return rows.select(
        "doc_id", "para_no", "generated_at",
        out.alias("cloze_out"),
        cloze_repairs(F.col("cloze")).cast("int").alias("repairs"),
        is_valid_cloze(out).alias("valid"),
    )


def fallback_text(explanation: Column) -> Column:
    """``{{c1::<first three words>}} <the rest>`` of an explanation; NULL under three words."""
    w = words(explanation)
    first = F.array_join(F.slice(w, 1, 3), " ")
    rest = F.array_join(F.slice(w, 4, F.greatest(F.size(w) - 3, F.lit(0))), " ")
    return F.when(F.size(w) >= 3, F.concat(F.lit("{{c1::"), first, F.lit("}} "), rest))


def calls_due(explanation: Column, cloze: Column) -> Column:
    """Model calls a draft still needs: 0 with both replies, 1 without a cloze, 2 without an explanation."""
    explained = F.coalesce(trim_ws(explanation) != "", F.lit(False))
    clozed = F.coalesce(trim_ws(cloze) != "", F.lit(False))
    return F.when(explained & clozed, F.lit(0)).when(explained, F.lit(1)).otherwise(F.lit(2))


def choose_card_text(cards: DataFrame, cloze_col: str = "cloze", explanation_col: str = "explanation") -> DataFrame:
    """Final text per card: the repaired model cloze, else a cloze of the explanation."""
    cloze = repair_cloze(trim_ws(F.col(cloze_col)))
    valid = is_valid_cloze(cloze)
    fb = fallback_text(F.col(explanation_col))
    usable = cloze.isNotNull() & (cloze != "")
    text = F.when(usable & valid, cloze).when(usable, fb)
    source = F.when(usable & valid, F.lit("model")).when(usable & fb.isNotNull(), F.lit("fallback"))
    return cards.withColumns(
        {"text": text, "extra": F.col(explanation_col), "source": source}
    ).filter(F.col("text").isNotNull())


def latest_drafts(drafts: DataFrame) -> DataFrame:
    """Per (doc_id, para_no), the draft with the latest ``generated_at``."""
    return (
        drafts.groupBy("doc_id", "para_no")
        .agg(F.max_by(F.struct("explanation", "cloze", "generated_at"), F.col("generated_at")).alias("_d"))
        .select("doc_id", "para_no", "_d.explanation", "_d.cloze", "_d.generated_at")
    )


def fallback_clozes(drafts: DataFrame) -> DataFrame:
    return choose_card_text(latest_drafts(drafts)).select("doc_id", "para_no", "text", "extra", "source")


def document_sources(pages: DataFrame) -> DataFrame:
    """Source tag per document, from the path of its lowest page."""
    first = pages.groupBy("doc_id").agg(F.min_by("path", "page_no").alias("path"))
    return first.select("doc_id", source_tag(F.col("path")).alias("source_tag"))


def build_notes(cards: DataFrame, pages: DataFrame, deck: str = DEFAULT_DECK, model: str = DEFAULT_MODEL,
                tag: str = DEFAULT_TAG) -> DataFrame:
    """Deck notes for every card with a valid cloze, with duplicate-prevention options."""
    valid = cards.filter(is_valid_cloze(F.col("text")))
    with_src = valid.join(document_sources(pages), "doc_id", "left")
    src = F.coalesce(F.col("source_tag"), F.lit("source_"))
    return with_src.select(
        "doc_id",
        "para_no",
        F.lit(deck).alias("deckName"),
        F.lit(model).alias("modelName"),
        F.struct(F.col("text").alias("Text"), F.col("extra").alias("Extra")).alias("fields"),
        F.struct(
            F.lit(False).alias("allowDuplicate"),
            F.lit("deck").alias("duplicateScope"),
            F.struct(F.lit(deck).alias("deckName"), F.lit(False).alias("checkChildren")).alias(
                "duplicateScopeOptions"
            ),
        ).alias("options"),
        F.array(F.lit(tag), src).alias("tags"),
    )


def dedupe_notes(notes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """At most one note per (deck, text): the first by (doc_id, para_no), none already in the deck."""
    flat = notes.select("doc_id", "para_no", "deckName", F.col("fields.Text").alias("text"))
    if existing is not None:
        flat = flat.join(
            existing.select(F.col("deckName"), F.col("Text").alias("text")), ["deckName", "text"], "left_anti"
        )
    return first_per_key(flat, ["deckName", "text"], ["doc_id", "para_no"]).select(
        "doc_id", "para_no", "deckName", "text"
    )


def flashcard_summary(pages: DataFrame, paragraphs: DataFrame, drafts: DataFrame, cards: DataFrame,
                      kept_notes: DataFrame) -> DataFrame:
    docs = pages.select("doc_id").distinct()
    counts = [
        paragraphs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("paragraphs")),
        drafts.groupBy("doc_id").agg(F.count_distinct("para_no").alias("drafted")),
        cards.filter(F.col("source") == "fallback").groupBy("doc_id").agg(F.count(F.lit(1)).alias("fallbacks")),
        kept_notes.groupBy("doc_id").agg(F.count(F.lit(1)).alias("added")),
    ]
    out = docs
    for c in counts:
        out = out.join(c, "doc_id", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("paragraphs", "drafted", "fallbacks", "added")}
    return out.select(
        "doc_id", *[z[c].alias(c) for c in ("paragraphs", "drafted", "fallbacks", "added")],
        (z["drafted"] - z["added"]).alias("skipped"),
    )
