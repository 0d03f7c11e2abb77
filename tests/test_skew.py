"""Joins with keys that hold many rows give the same rows as a plain left join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstar.operators.skew import frequent_keys, spread_left_join


@pytest.fixture(scope="module")
def tables(spark):
    # One key has most rows; some keys have no match; some rows have no key.
    key = F.when(F.col("id") % 3 != 0, F.lit(7)).when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("id") % 997)
    rows = spark.range(5000).select(key.cast("long").alias("k"), (F.col("id") % 4000).alias("row"))
    matches = spark.range(0, 600).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    return rows, matches


def bag(df):
    return Counter(tuple(r) for r in df.select("k", "row", "v").collect())


def test_same_rows_as_a_plain_join(tables):
    rows, matches = tables
    assert frequent_keys(rows, "k") == [7]
    assert bag(spread_left_join(rows, matches, "k")) == bag(rows.join(matches, "k", "left"))


def test_a_frequent_key_is_spread(spark, tables):
    rows, matches = tables
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_left_join(rows, matches.hint("shuffle_merge"), "k", [7]).where("k = 7")
        assert joined.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_the_plan_has_one_join_at_every_size(spark, tables):
    rows, matches = tables
    for size in (10, 5000):
        plan = spread_left_join(rows.limit(size), matches, "k")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 1 and "Union" not in plan


def test_no_rows(tables):
    rows, matches = tables
    assert spread_left_join(rows.where("false"), matches, "k").count() == 0
