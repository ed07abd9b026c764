"""Approximate summaries for inputs too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches that a first pass makes; each takes the rows of whole partitions.
BUCKETS = 64


def heavy_hitters(df: DataFrame, item: str, k: int = 1000, tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` most frequent non-NULL values of ``item`` with estimated counts.

    Columns: item, n_est, total (rows seen, NULLs included). With 10,000 tracked values an estimate
    is off by less than 0.05% of the total, and every value more frequent than that is found.
    Partitions are summarised side by side and their sketches, of bounded size, are then combined.
    """
    sketches = df.select(F.col(item).cast("string").alias("item"),
                         (F.spark_partition_id() % BUCKETS).alias("bucket")).groupBy("bucket").agg(
        F.expr(f"approx_top_k_accumulate(item, {tracked}) filter (where item is not null)").alias("sketch"),
        F.count("*").alias("rows"))
    # Grouped, so that no row comes from an empty input.
    top = sketches.groupBy(F.lit(0).alias("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})").alias("top"),
        F.sum("rows").alias("total"))
    return top.select(F.explode("top").alias("top"), "total").select(
        "top.item", F.col("top.count").alias("n_est"), "total")
