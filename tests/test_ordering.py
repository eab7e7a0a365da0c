"""Distributed positions equal a single global window, whatever the ranges."""

import random

from pyspark.sql import Window, functions as F

from tidebook.functions.ordering import global_position


def reference(df, order):
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_many_ranges_with_tied_keys(spark, many_ranges):
    rng = random.Random(5)
    df = spark.createDataFrame([(i, rng.randint(0, 30), rng.random()) for i in range(6000)],
                               "id long, k long, v double")
    order = [F.col("k").desc(), F.col("id")]
    got = global_position(df, order)
    assert rows_of(got) == rows_of(reference(df, order))
    order = [F.col("v"), F.col("id")]
    got = global_position(df, order)
    assert rows_of(got) == rows_of(reference(df, order))


def test_single_range_and_empty(spark):
    df = spark.createDataFrame([(3, 1.0), (1, 1.0), (2, 0.5)], "id long, v double")
    got = global_position(df, [F.col("v"), F.col("id")])
    assert rows_of(got) == [(1, 1.0, 2), (2, 0.5, 1), (3, 1.0, 3)]
    empty = df.filter("id < 0")
    assert global_position(empty, [F.col("v")]).count() == 0


def test_positions_within_groups_split_hot_groups(spark, many_ranges):
    from tidebook.functions.ordering import number_within
    rng = random.Random(9)
    # One hot group (g = 1) holds most rows; ties on k are common.
    rows = [(i, 1 if rng.random() < 0.7 else rng.randint(2, 6), rng.randint(0, 40)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, g long, k long")
    order = [F.col("k").desc(), F.col("id")]
    got = number_within(df, ["g"], order)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert rows_of(got.select("id", "g", "k", "position")) == rows_of(want)


def test_max_before_splits_hot_groups(spark, many_ranges):
    from tidebook.functions.ordering import max_before
    rng = random.Random(11)
    # One hot group; many rows share an instant (they must not see each other).
    rows = [(i, 1 if rng.random() < 0.8 else 2, rng.randint(0, 60), rng.randint(0, 10 ** 6))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, g long, at long, v long")
    w = Window.partitionBy("g").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    want = rows_of(df.withColumn("m", F.max("v").over(w)))
    got = max_before(df, ["g"], "at", "v", "m")
    assert rows_of(got.select("id", "g", "at", "v", "m")) == want
