"""Title collection from snapshots arriving as a stream.

Spark's state store keeps one record per run: its first ``cap`` titles by
(first pass, title) and the item count of every pass seen.  Passes that arrive
later can only lower a title's first pass, so a title pushed out of the top
``cap`` never needs to come back, and the state stays bounded by the cap
whatever order passes arrive in.  The result at any time is the batch rule
applied to the stored state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sieveworks.operators import titles as tt
from sieveworks.schemas import TABLES

RUN_STATE = "feed string, titles array<string>, first_passes array<int>, passes array<int>, items array<long>"


def _keep_first_titles(cap: int | None):
    """A function that adds a run's new passes to what is stored of the run."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        feed, titles, first_passes, passes, items = state.get if state.exists else (None, [], [], [], [])
        first, seen = dict(zip(titles, first_passes)), dict(zip(passes, items))
        for batch in batches:
            for pass_no, name, shown in zip(batch["pass_no"], batch["feed"], batch["titles"]):
                if pass_no in seen:
                    continue  # a stored copy of the pass
                seen[int(pass_no)], feed = len(shown), name if feed is None else max(feed, name)
                for title in shown:
                    first[title] = min(int(pass_no), first.get(title, int(pass_no)))
        kept = sorted(first.items(), key=lambda found: (found[1], found[0]))[:cap]
        state.update((feed, [t for t, _ in kept], [p for _, p in kept], list(seen), list(seen.values())))
        yield pd.DataFrame({"run_id": [key[0]]})

    return update


def collected(spark: SparkSession, checkpoint: str, cap: int | None = tt.CAP, patience: int = tt.PATIENCE) -> DataFrame:
    """Each run's titles as the state store of the stream at ``checkpoint`` has them now."""
    runs = spark.read.format("statestore").load(checkpoint).select("key.run_id", "value.groupState.*")
    firsts = runs.select("run_id", F.inline(F.arrays_zip(F.col("titles").alias("title"), F.col("first_passes").alias("first_pass"))))
    passes = runs.select("run_id", "feed", F.inline(F.arrays_zip(F.col("passes").alias("pass_no"), F.col("items").alias("items"))))
    return tt.collect_from(firsts.toDF("run_id", "title", "first_pass"), passes.toDF("run_id", "feed", "pass_no", "items"), cap, patience)


def run_title_stream(spark: SparkSession, snapshots_source: str, checkpoint: str, cap: int | None = tt.CAP,
                     patience: int = tt.PATIENCE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every snapshot file available now, then return each run's collected titles.

    Calling again with the same ``checkpoint`` goes on where the last call ended.
    """
    reader = spark.readStream.schema(TABLES["title_snapshots"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        tt.visible_titles(reader.parquet(snapshots_source)).select("run_id", "feed", "pass_no", "titles")
        .groupBy("run_id")
        .applyInPandasWithState(_keep_first_titles(cap), "run_id string", RUN_STATE, "update", GroupStateTimeout.NoTimeout)
        .writeStream.format("noop").outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return collected(spark, checkpoint, cap, patience)
