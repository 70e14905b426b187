"""Flashcard queries over stored page text and stored model drafts.

``make_flashcards`` is the full job with a caller-supplied model function:
paragraphs → explanation prompt → explanation → cloze prompt → cloze →
repair or fallback → deck notes → per-deck dedupe.  Model outputs are
written to the shared checkpoint folder before they are used twice, so a
second action never calls the model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.operators import cards as cd
from sieveworks.session import shared_root, stage
from sieveworks.sources.sinks import write_new_version
from sieveworks.sources.tables import read_table


def _paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cd.split_paragraphs(read_table(spark, tables_dir, "document_pages"))


def split_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs of more than ten words per document, page breaks bridged."""
    return _paragraphs(spark, tables_dir)


def first_paragraphs(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n paragraphs of each document (all when n <= 0)."""
    return cd.first_paragraphs(_paragraphs(spark, tables_dir), n)


def render_prompts(spark: SparkSession, tables_dir: str, template: str = cd.EXPLAIN_TEMPLATE,
                   n: int = 5) -> DataFrame:
    """The explanation prompt filled with each selected paragraph's text."""
    return cd.render_prompts(cd.first_paragraphs(_paragraphs(spark, tables_dir), n), template)


def repair_clozes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored model clozes with markers normalised to double braces, repair counts and validity."""
    return cd.repair_clozes(read_table(spark, tables_dir, "card_drafts"))


def fallback_clozes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final card text per paragraph: repaired model cloze, else an explanation fallback."""
    return cd.fallback_clozes(read_table(spark, tables_dir, "card_drafts"))


def build_notes(spark: SparkSession, tables_dir: str, deck: str = cd.DEFAULT_DECK,
                model: str = cd.DEFAULT_MODEL, tag: str = cd.DEFAULT_TAG) -> DataFrame:
    """Deck notes for every valid card, with duplicate-prevention options and tags."""
    cards = cd.fallback_clozes(read_table(spark, tables_dir, "card_drafts"))
    return cd.build_notes(cards, read_table(spark, tables_dir, "document_pages"), deck, model, tag)


def dedupe_notes(spark: SparkSession, tables_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """At most one note per (deck, text), also against notes the deck already holds."""
    return cd.dedupe_notes(build_notes(spark, tables_dir), existing)


def flashcard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: paragraphs, drafts, fallbacks, notes added and skipped."""
    pages = read_table(spark, tables_dir, "document_pages")
    drafts = read_table(spark, tables_dir, "card_drafts")
    cards = cd.fallback_clozes(drafts)
    kept = cd.dedupe_notes(cd.build_notes(cards, pages))
    return cd.flashcard_summary(pages, cd.split_paragraphs(pages), drafts, cards, kept)


def explanations(paragraphs: DataFrame, model_fn: cd.ModelFn, template: str = cd.EXPLAIN_TEMPLATE) -> DataFrame:
    """One model call per paragraph prompt: (doc_id, para_no, explanation, explanation_error)."""
    prompts = cd.render_prompts(paragraphs, template)
    return cd.generate_text(prompts, "prompt", model_fn, "explanation").drop("prompt")


def clozes(explained: DataFrame, model_fn: cd.ModelFn, template: str = cd.CLOZE_TEMPLATE) -> DataFrame:
    """One model call per non-null explanation: adds ``cloze`` and ``cloze_error``."""
    usable = explained.filter(F.col("explanation").isNotNull())
    prompts = usable.withColumn("prompt", cd.fill_template(template, F.col("explanation")))
    return cd.generate_text(prompts, "prompt", model_fn, "cloze").drop("prompt")


def make_flashcards(pages: DataFrame, model_fn: cd.ModelFn, n: int = 5, deck: str = cd.DEFAULT_DECK,
                    model: str = cd.DEFAULT_MODEL, tag: str = cd.DEFAULT_TAG,
                    existing: DataFrame | None = None) -> DataFrame:
    """The flashcard job: deck notes, one per kept card, ready to send as a JSON payload.

    The two model stages are checkpointed (reliable checkpoint in the
    session's checkpoint folder), so retries and later actions reuse the
    stored replies instead of calling the model again.
    """
    shared_root(pages.sparkSession)
    paragraphs = cd.first_paragraphs(cd.split_paragraphs(pages), n)
    explained = explanations(paragraphs, model_fn).checkpoint()
    drafted = clozes(explained, model_fn).checkpoint()
    cards = cd.choose_card_text(drafted)
    notes = cd.build_notes(cards, pages, deck, model, tag)
    kept = cd.dedupe_notes(notes, existing).select("doc_id", "para_no")
    return notes.join(kept, ["doc_id", "para_no"], "left_semi")


def resume_flashcards(pages: DataFrame, drafts: DataFrame, model_fn: cd.ModelFn, store_dir: str,
                      run_id: str) -> DataFrame:
    """Ask the model only for the replies that ``drafts`` lacks, store them and choose every card's text.

    New replies are written as version ``run_id`` under ``store_dir``, in the
    shape of ``drafts``; read together with it, they are the next run's
    drafts.  A failed call stores nothing, so the next run asks again.
    Explanations are stored before clozes are asked for; a lost task repeats
    only its own calls.
    """
    keys = ["doc_id", "para_no"]
    work = stage(
        cd.split_paragraphs(pages).join(cd.latest_drafts(drafts), keys, "left")
        .withColumn("calls_due", cd.calls_due(F.col("explanation"), F.col("cloze"))),
        "flashcard-work",
    )
    asked = stage(explanations(work.filter("calls_due = 2").select(*keys, "text"), model_fn), "flashcard-explanations")
    explained = asked.select(*keys, "explanation").unionByName(
        work.filter("calls_due = 1").select(*keys, "explanation"))
    drafted = stage(clozes(explained, model_fn).select(*keys, "explanation", "cloze"), "flashcard-clozes")
    # a reply is newer than the draft it completes, whatever the clocks say
    at = F.greatest(F.current_timestamp(), F.col("generated_at") + F.expr("INTERVAL 1 MICROSECOND"))
    replies = drafted.join(work.select(*keys, "calls_due", "generated_at"), keys).filter(
        (F.col("calls_due") == 2) | F.col("cloze").isNotNull())
    stored = write_new_version(replies.select(*keys, "explanation", "cloze", at.alias("generated_at")), store_dir, run_id)
    new = pages.sparkSession.read.schema(replies.select(*drafts.columns).schema).parquet(stored)
    cards = cd.fallback_clozes(drafts.unionByName(new)).select(*keys, F.col("text").alias("card"))
    return work.select(*keys, "calls_due").join(cards, keys, "left")


def write_notes_payload(notes: DataFrame, path: str) -> str:
    """The notes as JSON lines (one note object per line), to a new path."""
    notes.drop("doc_id", "para_no").write.mode("errorifexists").json(path)
    return path
