"""Heavy-hitter summary bounds and distributed ranking, checked by brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ranking import rank_all, top_k
from quarry.operators.sketches import heavy_hitters


def test_heavy_hitters_with_a_hot_item(spark):
    rng = random.Random(3)
    items = ["hot"] * 20000 + [f"w{rng.randint(0, 5000)}" for _ in range(40000)] + [None] * 500
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    got = {r.item: r for r in heavy_hitters(df, "item", 20, tracked=4096).collect()}
    assert got["hot"].total == len(items)
    assert abs(got["hot"].n_est - 20000) <= 0.001 * len(items)
    assert None not in got


def test_rank_all_equals_window_rank(spark):
    rng = random.Random(5)
    rows = [(f"k{i}", rng.randint(0, 50)) for i in range(3000)] + [(None, 7)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(9)
    order = [F.col("n").desc(), F.col("key").asc_nulls_last()]
    got = {r.key: r.rank for r in rank_all(df, order).collect()}
    expected = {r.key: r.r for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == expected


def test_top_k_keeps_k(spark):
    df = spark.range(1000).withColumn("n", F.col("id") % 7)
    rows = top_k(df, [F.col("n").desc(), F.col("id").asc()], 5).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.id for r in rows] == [6, 13, 20, 27, 34]
