"""Ordering helpers: top-k reports and ranks over results of any size.

``top_k`` plans as ``TakeOrderedAndProject``: every partition keeps its own k best
rows and only those meet in one task, so its cost does not grow with the input.

``rank_all`` numbers every row of a result in a total order without moving the
whole result into one partition (which is what ``row_number()`` over an
unpartitioned window would do). The rows are range-sorted, each row gets its
position inside its sorted partition, and a per-partition offset table (one row
per partition, so its size is bounded by the partition count) is broadcast to
turn positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_WITHIN_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order`` (a strict total order).

    The sorted rows are checkpointed so the positions stay fixed if a partition
    has to be recomputed after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_row_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    placed = (ordered
              .withColumn("_part", F.shiftright("_row_id", _WITHIN_BITS))
              .withColumn("_within", F.col("_row_id").bitwiseAND((1 << _WITHIN_BITS) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .select("_part", "_before"))
    ranked = placed.join(F.broadcast(offsets), "_part")
    rank = (F.col("_before") + F.col("_within") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("_row_id", "_part", "_within", "_before")


def nth_smallest(df: DataFrame, column: str, n: int):
    """The exact ``n``-th smallest value of a column, counted from 1; None if there are fewer rows."""
    row = rank_all(df.select(column), [F.col(column).asc()]).where(F.col("rank") == n).first()
    return None if row is None else row[column]


def running_totals(df: DataFrame, group: str, order: str, values: tuple[str, ...]) -> DataFrame:
    """Adds ``<value>_so_far``: the sum within the group, in ascending order, up to and with the row.

    ``order`` is unique within a group. The rows are range-sorted into slices, and a group of any size may
    take many of them: each slice is summed alone and then starts from the totals of the slices before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sliced = df.repartitionByRange(group, order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice and group in it.
    starts = sliced.groupBy(group, "_slice").agg(*(F.sum(v).alias(v) for v in values)).select(
        group, "_slice", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values))
    within = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.select("*", *(F.sum(v).over(within).alias(f"_within_{v}") for v in values))
    return summed.join(F.broadcast(starts), [group, "_slice"]).select(
        *df.columns, *((F.col(f"_before_{v}") + F.col(f"_within_{v}")).alias(f"{v}_so_far") for v in values))
