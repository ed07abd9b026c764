"""Visits of hosts: a host's requests, split wherever it stays away for longer than a gap.

A visit is a row of host, session_start, session_end, n and total_bytes. Visits are found from parts of
visits, in any order and number: parts that lie no further apart than the gap belong together. A single
request is the smallest part, so batches, streams and late lines all use the same step.

Parts are joined within each (host, day) first and then across days. A host that sends a large share
of all requests is spread over as many tasks as there are days, and brings at most a few dozen rows a day to
the second step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logfields import instant_of

GAP_SECONDS = 1800
VISIT_COLUMNS = ("host", "session_start", "session_end", "n", "total_bytes")
VISIT_SCHEMA = "host string, session_start timestamp, session_end timestamp, n bigint, total_bytes bigint"


def request_seconds(parsed: DataFrame) -> DataFrame:
    """The smallest parts of visits: each host's requests of one second. Rows without host or time are left out."""
    timed = parsed.select("host", instant_of(F.col("time_text")).alias("session_start"), "bytes").where(
        F.col("host").isNotNull() & F.col("session_start").isNotNull())
    return timed.groupBy("host", "session_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("total_bytes")).withColumn(
        "session_end", F.col("session_start")).select(*VISIT_COLUMNS)


def _seconds(time: Column) -> Column:
    return F.unix_seconds(time)


def _join_parts(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    last_seen = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    away = _seconds(F.col("session_start")) - _seconds(last_seen)
    begins = parts.withColumn("_begins", F.when(away <= gap_seconds, 0).otherwise(1))
    numbered = begins.withColumn(
        "_visit", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n").alias("n"), F.sum("total_bytes").alias("total_bytes")).select(*VISIT_COLUMNS)


def join_visits(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Whole visits from parts of visits; exactly ``gap_seconds`` between two parts still join them."""
    of_days = _join_parts(parts.withColumn("_day", F.to_date("session_start")), ["host", "_day"], gap_seconds)
    return _join_parts(of_days, ["host"], gap_seconds)


def _page(uri: Column) -> Column:
    path = F.substring_index(uri, "?", 1)
    return F.when(F.lower(path).rlike(r"(/|\.html?)\z"), path)


def page_steps(parsed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How often visitors go from one page to the next: from_page, to_page, n and share of from_page.

    A step from NULL enters the site, a step to NULL leaves it. A page is a URI without its query that
    ends in a slash, .html or .htm, served with status 200 or 304; ``parsed`` needs a ``line_id``, and
    rows that share one count once.

    Each host's time is cut into stretches as long as the gap. A request's predecessor is then in its own
    stretch or the last request of the one before, which is handed on. No task holds more of a
    host than one stretch, and exits follow from the counts alone.
    """
    asked = parsed.where(F.col("status").isin(200, 304)).select(
        "line_id", "host", _page(F.col("uri")).alias("page"), _seconds(instant_of(F.col("time_text"))).alias("at"))
    pages = asked.where(F.col("host").isNotNull() & F.col("page").isNotNull() & F.col("at").isNotNull()) \
        .dropDuplicates(["line_id"]).withColumn("stretch", F.floor(F.col("at") / gap_seconds))
    request = F.struct("at", "line_id", "page")
    handed_on = pages.groupBy("host", "stretch").agg(F.max(request).alias("r")).select(
        "host", (F.col("stretch") + 1).alias("stretch"), "r", F.lit(False).alias("own"))
    rows = pages.select("host", "stretch", request.alias("r"), F.lit(True).alias("own")).unionByName(handed_on)
    before = F.lag("r").over(Window.partitionBy("host", "stretch").orderBy("r"))
    arrivals = rows.withColumn("before", before).where("own").select(
        F.when(F.col("r.at") - F.col("before.at") <= gap_seconds, F.col("before.page")).alias("from_page"),
        F.col("r.page").alias("to_page")).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    # Every request to a page is left again: by a step to another page or by an exit.
    moves = F.explode(F.array(F.struct(F.col("to_page").alias("page"), F.col("n")),
                              F.struct(F.col("from_page").alias("page"), (-F.col("n")).alias("n"))))
    exits = arrivals.select(moves.alias("m")).where(F.col("m.page").isNotNull()).groupBy("m.page").agg(
        F.sum("m.n").alias("n")).where(F.col("n") > 0).select(
        F.col("page").alias("from_page"), F.lit(None).cast("string").alias("to_page"), "n")
    steps = arrivals.unionByName(exits)
    totals = steps.groupBy("from_page").agg(F.sum("n").alias("total")).withColumnRenamed("from_page", "_from")
    return steps.join(totals, F.col("from_page").eqNullSafe(F.col("_from"))).select(
        "from_page", "to_page", "n", (F.col("n") / F.col("total")).alias("share"))
