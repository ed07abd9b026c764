"""Exact numbers of different hosts for every range of days, from lists of each day's hosts.

The lists are written once and corrected for days that get late lines; no range reads the log again.
Counts of distinct values can't be added up over days. But a host counts for a range exactly once on the
first of its days in the range, so it is enough to know on how many hosts' visits of a day the visit before
lies before the range. These numbers do add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.merge import SEQ, merge_into, next_sequence, read_merged


def update_day_hosts(parsed: DataFrame, path: str) -> DataFrame:
    """Bring the lists at ``path`` up to date with a parsed log (with ``day``); returns (day, host).

    Only days whose number of rows has changed are read and listed anew. New lists are written before the
    record that names them, so an update that breaks off changes nothing for readers.
    """
    spark = parsed.sparkSession
    dated = parsed.where(F.col("day").isNotNull())
    sizes = dated.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
    if next_sequence(spark, f"{path}/days"):
        # One row per day.
        listed = F.broadcast(read_merged(spark, f"{path}/days", "day").select("day", F.col("lines").alias("had")))
        sizes = sizes.join(listed, "day", "left").where(~F.col("lines").eqNullSafe(F.col("had"))).drop("had")
    changed = sizes.collect()
    if changed:
        part = max(next_sequence(spark, f"{path}/{name}") for name in ("hosts", "days"))
        hosts = dated.where(F.col("day").isin([r.day for r in changed])).select("day", "host").distinct()
        hosts.withColumn(SEQ, F.lit(part).cast("bigint")).write.mode("append").partitionBy(SEQ).parquet(f"{path}/hosts")
        record = spark.createDataFrame([(r.day, r.lines, part) for r in changed], "day date, lines bigint, part bigint")
        merge_into(spark, f"{path}/days", record, "day", part)
    return read_day_hosts(spark, path)


def read_day_hosts(spark: SparkSession, path: str) -> DataFrame:
    """Each day's distinct hosts (day, host) as of the last finished update."""
    if not next_sequence(spark, f"{path}/days"):
        return spark.createDataFrame([], "day date, host string")
    latest = read_merged(spark, f"{path}/days", "day").select("day", F.col("part").alias(SEQ))
    hosts = spark.read.schema(f"day date, host string, {SEQ} bigint").parquet(f"{path}/hosts")
    return hosts.join(F.broadcast(latest), ["day", SEQ]).select("day", "host")


def range_unique_hosts(day_hosts: DataFrame) -> DataFrame:
    """from_day, to_day, unique_hosts for every pair of days in ``day_hosts``; the missing host is one host."""
    # One row per day, and one per range below: sized by the result, not by the log.
    days = day_hosts.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))
    visits = day_hosts.join(F.broadcast(days), "day")
    last_visit = F.lag("place", 1, 0).over(Window.partitionBy("host").orderBy("place"))
    returns = visits.withColumn("since", last_visit + 1).groupBy("since", "place").agg(F.count(F.lit(1)).alias("hosts"))
    ranges = days.select(F.explode(F.sequence(F.lit(1), "place")).alias("since"), "place", F.col("day").alias("to_day"))
    # Hosts of the day ``place`` that have not been seen earlier in a range that starts at ``since``.
    first_seen = F.sum(F.coalesce("hosts", F.lit(0))).over(Window.partitionBy("place").orderBy("since"))
    summed = ranges.join(returns, ["since", "place"], "left").withColumn("first_seen", first_seen).withColumn(
        "unique_hosts", F.sum("first_seen").over(Window.partitionBy("since").orderBy("place")))
    starts = F.broadcast(days.select(F.col("day").alias("from_day"), F.col("place").alias("since")))
    return summed.join(starts, "since").select("from_day", "to_day", "unique_hosts")
