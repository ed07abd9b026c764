"""Compares the values of two sets of points, term by term, by their exact distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import nth_smallest, running_totals


def split_latest_half(points: DataFrame) -> DataFrame:
    """Adds ``new``: whether a point is in the later half by line_no (the smaller half, if they differ)."""
    n = points.count()
    last_old = nth_smallest(points, "line_no", n - n // 2)
    return points.withColumn("new", F.col("line_no") > F.lit(last_old))


def drift(points: DataFrame) -> DataFrame:
    """How far the new points are from the old ones, for the label and every feature.

    ``points`` has label, features and a boolean ``new``. ``distance`` is the largest difference between the shares of
    old and new points up to any value: 0 for equal distributions, 1 for distributions that don't overlap. Equal
    values are counted before they are sorted, and the sorted counts of a term may lie in many partitions.
    Columns: term, n_old, n_new, mean_old, mean_new, distance (the last two NULL without new points).
    """
    terms = F.concat(F.array(F.struct(F.lit("label").alias("term"), F.col("label").alias("value"))),
                     F.transform("features", lambda v, i: F.struct(
                         F.concat(F.lit("f"), i.cast("string")).alias("term"), v.alias("value"))))
    counts = points.select("new", F.explode(terms).alias("t")).groupBy("t.term", "t.value").agg(
        F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new"))
    summed = running_totals(counts, "term", "value", ("old", "new"))
    sides = summed.groupBy("term").agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new"),
        F.sum(F.col("value") * F.col("old")).alias("sum_old"), F.sum(F.col("value") * F.col("new")).alias("sum_new"))
    # One row per term.
    apart = F.abs(F.try_divide("old_so_far", "n_old") - F.try_divide("new_so_far", "n_new"))
    distances = summed.join(F.broadcast(sides), "term").groupBy("term").agg(F.max(apart).alias("distance"))
    return sides.join(F.broadcast(distances), "term").select(
        "term", "n_old", "n_new", F.try_divide("sum_old", "n_old").alias("mean_old"),
        F.try_divide("sum_new", "n_new").alias("mean_new"), "distance")
