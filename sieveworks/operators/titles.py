"""Distinct title collection from stored scroll passes.

A collection run scrolls a catalogue feed; each pass is a stored snapshot.
The stop rules (a cap on titles, a patience of consecutive passes that add
nothing, a pass limit, and an early stop when the first two passes are
empty) are evaluated with windows over a run's passes, whose rows are
passes, not titles; titles are ranked only to apply the cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieveworks.functions.text import trim_ws
from sieveworks.operators.incremental import first_per_key
from sieveworks.operators.ranking import ranked_per_group
from sieveworks.sources import html as H

CAP = 1400
PATIENCE = 5


def max_passes(cap: int | None) -> int | None:
    return None if cap is None else cap // 10 + 20


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Identical repeated passes (same run and pass number) once."""
    return first_per_key(snapshots, ["run_id", "pass_no"], ["captured_at"])


def title_items(page: H.Element) -> list[str]:
    return H.attribute_values(page, "div", "data-title", ("data-testid", "titleItem"))


def visible_titles(snapshots: DataFrame) -> DataFrame:
    """Every stored pass with the array of its distinct visible titles, repeated passes included."""
    raw = H.read_pages("html", title_items, "array<string>")
    cleaned = F.filter(F.transform(raw, trim_ws), lambda t: t != "")
    return snapshots.select("run_id", "feed", "pass_no", "captured_at", F.array_distinct(cleaned).alias("titles"))


def pass_titles(snapshots: DataFrame) -> DataFrame:
    """Per stored pass: its run, feed, time and the array of distinct visible titles."""
    return distinct_snapshots(visible_titles(snapshots))


def titles_of(parsed: DataFrame) -> DataFrame:
    """One row per title of parsed passes (see :func:`pass_titles`)."""
    return parsed.select("run_id", "feed", "pass_no", "captured_at", F.explode("titles").alias("title"))


def items_of(parsed: DataFrame) -> DataFrame:
    return parsed.select("run_id", "feed", "pass_no", F.size("titles").cast("long").alias("items"))


def extract_titles(snapshots: DataFrame) -> DataFrame:
    """One row per distinct (run, pass, title), with the pass's feed and capture time."""
    return titles_of(pass_titles(snapshots))


def first_seen(titles: DataFrame) -> DataFrame:
    """Per (run, title), the smallest pass showing it (no stop rule)."""
    return titles.groupBy("run_id", "title").agg(F.min("pass_no").alias("first_pass"))


def pass_items(snapshots: DataFrame) -> DataFrame:
    """Per stored pass: (run, feed, pass, number of visible titles)."""
    return items_of(pass_titles(snapshots))


def growth_from(firsts: DataFrame, passes: DataFrame) -> DataFrame:
    """Per (run, pass): items, titles first seen at that pass and the running distinct count."""
    new = firsts.groupBy("run_id", F.col("first_pass").alias("pass_no")).agg(F.count(F.lit(1)).alias("new_titles"))
    joined = passes.select("run_id", "feed", "pass_no", "items").join(new, ["run_id", "pass_no"], "left").withColumn(
        "new_titles", F.coalesce(F.col("new_titles"), F.lit(0)).cast("long")
    )
    w = Window.partitionBy("run_id").orderBy("pass_no").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("cumulative", F.sum("new_titles").over(w).cast("long")).select(
        "run_id", "feed", "pass_no", "items", "new_titles", "cumulative"
    )


def title_growth(snapshots: DataFrame) -> DataFrame:
    return growth_from(first_seen(extract_titles(snapshots)), pass_items(snapshots)).drop("feed")


def stop_passes(growth: DataFrame, cap: int | None = CAP, patience: int = PATIENCE) -> DataFrame:
    """Per run, the last pass that counts (``stop_pass``) and whether it collects anything."""
    w = Window.partitionBy("run_id").orderBy("pass_no")
    stale_window = w.rowsBetween(-(patience - 1), 0)
    limit = max_passes(cap)
    marked = growth.withColumns(
        {
            "_ordinal": F.row_number().over(w),
            "_productive_recent": F.sum((F.col("new_titles") > 0).cast("int")).over(stale_window),
            "_recent": F.count(F.lit(1)).over(stale_window),
        }
    )
    stop_here = (F.col("_recent") == patience) & (F.col("_productive_recent") == 0)
    if cap is not None:
        stop_here = stop_here | (F.col("cumulative") >= cap) | (F.col("_ordinal") >= limit)
    per_run = marked.groupBy("run_id").agg(
        F.min(F.when(stop_here, F.col("pass_no"))).alias("_stop"),
        F.max("feed").alias("feed"),
        F.max("pass_no").alias("_last"),
        F.max(F.when(F.col("pass_no") == 1, F.col("items"))).alias("_items1"),
        F.max(F.when(F.col("pass_no") == 2, F.col("items"))).alias("_items2"),
    )
    return per_run.select(
        "run_id",
        "feed",
        F.coalesce(F.col("_stop"), F.col("_last")).alias("stop_pass"),
        (~(F.coalesce(F.col("_items1") == 0, F.lit(False)) & F.coalesce(F.col("_items2") == 0, F.lit(False))))
        .alias("collects"),
    )


def collect_from(firsts: DataFrame, passes: DataFrame, cap: int | None = CAP, patience: int = PATIENCE) -> DataFrame:
    """Collected titles from first-seen passes and per-pass item counts.

    At each pass, titles not yet collected are added in code-point order
    until the run holds ``cap`` titles, so a title's place is its rank by
    (first pass, title); the cap keeps the first ``cap`` of those first
    seen no later than the stop pass.  ``firsts`` may be cut to each run's
    first ``cap`` titles by that rank without changing the result.
    """
    stops = stop_passes(growth_from(firsts, passes), cap, patience).filter(F.col("collects"))
    eligible = firsts.join(stops, "run_id", "inner").filter(F.col("first_pass") <= F.col("stop_pass"))
    if cap is not None:
        eligible = ranked_per_group(eligible, ["run_id"], cap, [F.col("first_pass"), F.col("title")], "_rank")
    return eligible.select("run_id", "feed", "title", F.col("first_pass").cast("int").alias("first_pass"))


def collect_titles(snapshots: DataFrame, cap: int | None = CAP, patience: int = PATIENCE) -> DataFrame:
    """Titles each run gathers under the cap, patience and pass-limit stop rules."""
    return collect_from(first_seen(extract_titles(snapshots)), pass_items(snapshots), cap, patience)


def title_preview(collected: DataFrame, n: int = 20) -> DataFrame:
    return ranked_per_group(collected, ["run_id"], n, [F.col("title")], "n").select("run_id", "n", "title")


def feed_titles(titles: DataFrame) -> DataFrame:
    return titles.groupBy("feed", "title").agg(
        F.count_distinct("run_id").alias("runs"), F.min("captured_at").alias("first_captured")
    )


def approx_distinct_titles(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct titles per feed (HyperLogLog++, fixed memory per feed)."""
    runs = snapshots.groupBy("feed").agg(F.count_distinct("run_id").alias("runs"))
    approx = extract_titles(snapshots).groupBy("feed").agg(
        F.approx_count_distinct("title", rsd).alias("approx_titles")
    )
    return runs.join(approx, "feed", "left").select(
        "feed", "runs", F.coalesce(F.col("approx_titles"), F.lit(0)).cast("long").alias("approx_titles")
    )
