"""Dense numbering across tasks and keep-first merges."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from sieveworks.operators.incremental import first_per_key, merge_keep_first, number_within_groups, running

from helpers import rows_of


def test_numbering_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7919 % 5003).alias("k")
    ).repartition(7)
    got = number_within_groups(df, ["g"], [F.col("k")], "n", start=F.lit(100))
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")) + 100)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_hot_group_numbering(spark):
    # one group holds most rows; numbering must still be dense and unique
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"), F.col("id").alias("k")
    )
    got = number_within_groups(df, ["g"], [F.col("k")], "n")
    stats = {r["g"]: r for r in rows_of(got.groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"),
                                                                 F.count_distinct("n").alias("d"), F.count("*").alias("c")))}
    for s in stats.values():
        assert s["lo"] == 1 and s["hi"] == s["c"] == s["d"]


def test_first_per_key_and_merge(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 5, "only")], "k string, o int, v string")
    first = {r["k"]: r["v"] for r in rows_of(first_per_key(df, ["k"], ["o"]))}
    assert first == {"a": "early", "b": "only"}
    stored = spark.createDataFrame([("a", "stored")], "k string, v string")
    batch = spark.createDataFrame([("a", "new"), ("c", "new")], "k string, v string")
    merged = merge_keep_first(stored, batch, ["k"])
    assert {(r["k"], r["v"]) for r in rows_of(merged)} == {("a", "stored"), ("c", "new")}
    twice = merge_keep_first(merged, batch, ["k"])
    assert twice.count() == merged.count()


def test_numbering_survives_uneven_partitions(spark):
    # many small, uneven input partitions tempt adaptive execution to coalesce
    df = spark.range(0, 3000, numPartitions=37).select(
        F.when(F.col("id") < 2900, F.lit("a")).otherwise(F.lit("b")).alias("g"), (F.col("id") * 31 % 3001).alias("k")
    )
    for _ in range(3):
        got = number_within_groups(df.filter(F.col("k") % 7 != 3), ["g"], [F.col("k")], "n").persist()
        assert got.count() == df.filter(F.col("k") % 7 != 3).count()
        stats = got.groupBy("g").agg(F.max("n").alias("hi"), F.count("*").alias("c")).collect()
        assert all(r["hi"] == r["c"] for r in stats)
        got.unpersist()


def test_running_totals_span_tasks_in_a_hot_group(spark):
    rows = [("hot", k, k * 7919 % 101 - 50, 1 << k % 60) for k in range(500)] + [("b", 1, 5, 3), (None, 2, 6, 1), (None, 1, 4, 7)]
    df = spark.createDataFrame(rows, "name string, at long, value long, bits long").repartition(7)
    got = running(df, ["name"], [F.col("at")], {"total": ("sum", "value"), "mix": ("xor", "bits")}).collect()
    expected, so_far = {}, {}
    for name, at, value, bits in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        total, mix = so_far.get(name, (0, 0))
        so_far[name] = expected[name, at] = (total + value, mix ^ bits)
    assert {(r.name, r.at): (r.total, r.mix) for r in got} == expected
