"""Skew-safe numbering and replication give the same rows as the plain forms."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators import skew
from martwright.operators.skew import number_within_groups, replicate_rows, running_totals


@pytest.fixture()
def uncoalesced(spark):
    """Let small tables have many partitions, as large ones do."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_numbering_matches_window_with_hot_and_null_keys(spark):
    rows = [(i, "hot" if i % 3 else None if i % 7 == 0 else f"t{i % 5}") for i in range(1, 400)]
    rows += [(1000 + i, "hot") for i in range(50)] + [(5000, "lonely")]
    df = spark.createDataFrame(rows, "id long, title string")
    got = number_within_groups(df, ["title"], "id", "row_num", "n", min_group_size=2)
    window = Window.partitionBy("title").orderBy("id")
    plain = (
        df.withColumn("row_num", F.row_number().over(window).cast("long"))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("title")))
        .filter("n >= 2")
    )
    as_set = lambda d: sorted(tuple(r) for r in d.select("id", "title", "row_num", "n").collect())
    assert as_set(got) == as_set(plain)


def test_replication_matches_join(spark):
    base = spark.createDataFrame([(1, "a", 3), (2, "b", 0), (3, "c", None), (4, "d", 10_000)], "k int, v string, n long")
    got = replicate_rows(base, "n", chunk=64)
    counts = {r.k: r.c for r in got.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {1: 3, 4: 10_000}
    assert got.columns == ["k", "v"]


def test_numbering_with_negative_ids_and_two_keys(spark):
    rows = [(i, "a" if i % 2 else "b", i % 3 if i % 5 else None) for i in range(-300, 300, 7)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 int")
    got = number_within_groups(df, ["k1", "k2"], "id", "rn", "n")
    window = Window.partitionBy("k1", "k2").orderBy("id")
    plain = df.withColumn("rn", F.row_number().over(window).cast("long")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("k1", "k2"))
    )
    as_set = lambda d: sorted(tuple(r) for r in d.select("id", "rn", "n").collect())
    assert as_set(got) == as_set(plain)


def test_copy_index_numbers_each_rows_copies(spark):
    base = spark.createDataFrame([(1, 5), (2, 130)], "k int, n long")
    got = replicate_rows(base, "n", chunk=16, copy_index="i")
    per_key = {}
    for r in got.collect():
        per_key.setdefault(r.k, []).append(r.i)
    assert sorted(per_key[1]) == list(range(5)) and sorted(per_key[2]) == list(range(130))


def test_a_hot_title_with_hashed_ids_is_numbered_by_several_tasks(spark, uncoalesced):
    df = spark.range(20_000).select(F.xxhash64("id").alias("id"), F.when(F.col("id") % 4 > 0, "hot").alias("title"))
    numbered = number_within_groups(df, ["title"], "id").where("title = 'hot'")
    sizes = [r.n for r in numbered.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) > 3 and max(sizes) < 7_500
    plain = df.where("title = 'hot'").withColumn("expected", F.row_number().over(Window.orderBy("id")))
    assert numbered.join(plain, "id").where("row_num = expected AND group_size = 15000").count() == 15_000


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_totals_match_a_plain_window(spark, uncoalesced, keys):
    rows = [(i, None if i % 11 == 0 else "hot" if i % 3 else f"k{i % 4}", None if i % 13 == 0 else i * 37 % 101, i % 7 - 2) for i in range(700)]
    df = spark.createDataFrame(rows, "id long, k string, at int, amount int")
    order = [F.col("at").asc_nulls_last(), F.col("id")]
    got = running_totals(df, keys, order, {"so_far": F.col("amount")}, with_totals=True)
    window = Window.partitionBy(*keys)
    running = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("*", F.sum("amount").over(running).alias("so_far"), F.sum("amount").over(window).alias("so_far_total"))
    assert sorted(got.collect(), key=lambda r: r.id) == sorted(plain.collect(), key=lambda r: r.id)
    assert running_totals(df.where("false"), keys, order, {"so_far": F.col("amount")}).collect() == []


def test_ordered_copies_are_made_after_the_sort(spark, monkeypatch):
    monkeypatch.setattr(skew, "CHUNKS_PER_TASK", 8)
    base = spark.createDataFrame([(k, k % 7, 1000 if k % 5 == 0 else k % 3) for k in range(100)], "k int, v int, n long")
    got = replicate_rows(base, "n", chunk=100, order=[F.desc("v"), "k"])
    expected = [(r.k, r.v) for r in base.orderBy(F.desc("v"), "k").collect() for _ in range(r.n)]
    assert [tuple(r) for r in got.collect()] == expected
    assert got.rdd.getNumPartitions() > 20
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
