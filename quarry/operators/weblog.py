"""Access-log operators: parsing, status filters and the request reports.

Every report takes the parsed log (see ``parse_log``) and is one aggregation
followed, where the report is a top list, by a distributed top-k. Aggregations
combine map-side, so a host or URI that makes a large share of all requests
only adds one partial row per input partition to the shuffle.

Conventions shared by all reports: the missing value (NULL host or URI) is a
group of its own; count ties are broken by the key ascending in code-point
order with NULL last; ranks start at 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logfields import FIELD_NAMES, bad_fields, day_of, defaulted, instant_of, raw_fields
from quarry.operators.ranking import rank_all, top_k
from quarry.operators.visits import GAP_SECONDS, join_visits, request_seconds
from quarry.session import ensure_checkpoint_dir

PARSED_COLUMNS = ("host", "time_text", "uri", "status", "bytes", "bad_fields")


def parse_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Lenient parse: one row per input row, nothing dropped, never fails.

    Output: ``keep`` columns (default: every input column but the line), then
    host, time_text, uri, status, bytes and bad_fields.
    """
    if keep is None:
        keep = [c for c in lines.columns if c != line_col]
    raw = lines.select(*keep, *raw_fields(F.col(line_col)))
    return raw.select(*keep, "host", "time_text", "uri", defaulted("status"), defaulted("bytes"),
                      bad_fields().alias("bad_fields"))


def with_day(parsed: DataFrame) -> DataFrame:
    """Adds ``day``: the calendar date written in time_text."""
    return parsed.withColumn("day", day_of(F.col("time_text")))


def fail_on_bad_lines(parsed: DataFrame, id_col: str | None) -> DataFrame:
    """Fails the job at the first row with a non-empty ``bad_fields`` (naming its id)."""
    what = F.lit("unparsable log line")
    if id_col:
        what = F.concat(what, F.lit(" "), F.col(id_col).cast("string"))
    message = F.concat(what, F.lit(": bad "), F.array_join("bad_fields", ", "))
    # A filter, not a projected column: pruning the result's columns cannot remove it.
    return parsed.where(F.when(F.size("bad_fields") > 0, F.raise_error(message)).otherwise(F.lit(True)))


def parse_log_strict(lines: DataFrame, on_error: str = "raise", line_col: str = "line",
                     keep: list[str] | None = None, id_col: str | None = "line_id") -> DataFrame:
    """Strict parse: every field must be present (a size written ``-`` is bad).

    ``on_error='raise'`` fails the job at the first bad line; ``'drop'`` leaves
    bad lines out. The output has no ``bad_fields`` column.
    """
    parsed = parse_log(lines, line_col, keep)
    if on_error == "drop":
        clean = parsed.where(F.size("bad_fields") == 0)
    elif on_error == "raise":
        clean = fail_on_bad_lines(parsed, id_col if id_col in parsed.columns else None)
    else:
        raise ValueError("on_error must be 'raise' or 'drop'")
    return clean.drop("bad_fields")


def filter_status(parsed: DataFrame, code: int = 404, mode: str = "equal") -> DataFrame:
    """Requests whose status equals ``code`` (``mode='equal'``) or differs from it (``'differ'``)."""
    if mode == "equal":
        return parsed.where(F.col("status") == code)
    if mode == "differ":
        return parsed.where(F.col("status") != code)
    raise ValueError("mode must be 'equal' or 'differ'")


def _n() -> Column:
    return F.count(F.lit(1)).alias("n")


def _by_count_desc(key: str) -> list[Column]:
    return [F.col("n").desc(), F.col(key).asc_nulls_last()]


def content_size_stats(parsed: DataFrame) -> DataFrame:
    """Smallest, largest and mean size; defaulted sizes count as 0."""
    return parsed.agg(F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"),
                      F.avg("bytes").cast("double").alias("avg_bytes"))


def counts_by(parsed: DataFrame, *keys: str) -> DataFrame:
    return parsed.groupBy(*keys).agg(_n())


def status_counts(parsed: DataFrame, limit: int = 100) -> DataFrame:
    """Requests per status, most frequent first, at most ``limit`` codes."""
    return top_k(counts_by(parsed, "status"), _by_count_desc("status"), limit)


def status_counts_sorted(parsed: DataFrame) -> DataFrame:
    """All statuses from least to most frequent (ties by status), ranked."""
    return rank_all(counts_by(parsed, "status"), [F.col("n").asc(), F.col("status").asc()])


def _share_of_total(counts: DataFrame, n: str) -> Column:
    # ``counts`` has one row per distinct status, so the unpartitioned window
    # sees a handful of rows; the log itself is read only once.
    return F.col(n) / F.sum(n).over(Window.partitionBy())


def status_share(parsed: DataFrame) -> DataFrame:
    """Each status's count and its share of all requests."""
    counts = counts_by(parsed, "status")
    return counts.select("status", "n", _share_of_total(counts, "n").alias("share"))


def unique_hosts(parsed: DataFrame) -> DataFrame:
    """Exact number of distinct hosts; the missing host counts as one value."""
    return parsed.select("host").distinct().agg(F.count(F.lit(1)).alias("unique_hosts"))


def count_status(parsed: DataFrame, code: int = 404, name: str = "n_404") -> DataFrame:
    """Number of requests answered with ``code``."""
    return parsed.agg(F.count_if(F.col("status") == code).alias(name))


def paths_with_status(parsed: DataFrame, code: int = 404, limit: int = 40) -> DataFrame:
    """The first ``limit`` distinct URIs (in URI order) that got ``code``, with counts."""
    counts = counts_by(filter_status(parsed, code), "uri")
    return counts.orderBy(F.col("uri").asc_nulls_last()).limit(limit)


def top_hosts(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most requests."""
    return top_k(counts_by(parsed, "host"), _by_count_desc("host"), k)


def hosts_over_threshold(parsed: DataFrame, more_than: int = 10) -> DataFrame:
    """Every host with more than ``more_than`` requests, most active first, ranked."""
    counts = counts_by(parsed, "host").where(F.col("n") > more_than)
    return rank_all(counts, _by_count_desc("host"))


def top_paths(parsed: DataFrame, code: int, mode: str, k: int) -> DataFrame:
    """The ``k`` URIs with most responses whose status equals/differs from ``code``."""
    counts = counts_by(filter_status(parsed, code, mode), "uri")
    return top_k(counts, _by_count_desc("uri"), k)


def top_error_paths(parsed: DataFrame, k: int = 10) -> DataFrame:
    """URIs with most responses other than 200 (redirects, 304 and status 0 included)."""
    return top_paths(parsed, 200, "differ", k)


def top_404_paths(parsed: DataFrame, k: int = 20) -> DataFrame:
    return top_paths(parsed, 404, "equal", k)


def host_status_matrix(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Request counts by status for the ``k`` most active hosts.

    The (host, status) counts feed both the host ranking and the result; they are
    checkpointed (one row per pair) so the log is parsed once.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    pairs = counts_by(parsed, "host", "status").checkpoint(eager=True)
    hosts = pairs.groupBy("host").agg(F.sum("n").alias("n"))
    best = top_k(hosts, _by_count_desc("host"), k, "host_rank").select(
        F.col("host").alias("_host"), "host_rank")
    # ``best`` holds at most k rows; the null-safe match keeps the missing-host group.
    joined = pairs.join(F.broadcast(best), pairs["host"].eqNullSafe(best["_host"]))
    return joined.select("host", "status", "n", "host_rank")


def error_path_status_counts(parsed: DataFrame) -> DataFrame:
    """Counts of non-200 responses per (URI, status)."""
    return counts_by(filter_status(parsed, 200, "differ"), "uri", "status")


def host_bytes_totals(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Hosts ranked by total bytes served, with request counts and mean size."""
    totals = parsed.groupBy("host").agg(_n(), F.sum("bytes").alias("total_bytes"))
    totals = totals.withColumn("avg_bytes", F.col("total_bytes") / F.col("n"))
    order = [F.col("total_bytes").desc(), F.col("host").asc_nulls_last()]
    return top_k(totals, order, k).select("host", "n", "total_bytes", "avg_bytes", "rank")


def daily_status_counts(parsed: DataFrame) -> DataFrame:
    """Requests per (day of request, status); day is NULL when the time is missing."""
    return counts_by(parsed.withColumn("day", day_of(F.col("time_text"))), "day", "status")


def bad_field_summary(parsed: DataFrame) -> DataFrame:
    """Lines per exact list of defaulted fields, most common first."""
    counts = counts_by(parsed, "bad_fields")
    return rank_all(counts, [F.col("n").desc(), F.col("bad_fields").asc()])


def bad_line_templates(rejected: DataFrame, one_in: int = 5) -> DataFrame:
    """The few forms that lines take: words that many of them share in one place, and '<*>' for the others.

    ``rejected`` has line, line_id and log_file. Words are separated by spaces and tabs. A word is shared if at
    least one in ``one_in`` of the lines with equally many words has it in the same place.
    Columns: template, n, n_files, first_line_id.
    """
    ensure_checkpoint_dir(rejected.sparkSession)
    words = F.filter(F.split("line", r"[ \t]+"), lambda w: w != "")
    lines = rejected.select("line_id", "log_file", words.alias("words")).withColumn(
        "size", F.size("words")).checkpoint()
    sizes = lines.groupBy("size").agg(F.count(F.lit(1)).alias("total"))
    seen = lines.select("size", F.posexplode("words").alias("place", "word")).groupBy("size", "place", "word").agg(
        F.count(F.lit(1)).alias("n"))
    # Lines with as many words as at most ``one_in`` - 1 others share all of them. For any other number of words,
    # at most ``one_in`` are shared in one place. So the table of shared words is small and goes to the lines:
    # most lines have equally many words, and joined by that number they would meet in one task.
    usual = F.collect_set(F.when(F.col("n") * one_in >= F.col("total"), F.col("word")))
    shared = seen.join(F.broadcast(sizes.where(F.col("total") > one_in)), "size").groupBy("size", "place").agg(
        usual.alias("usual")).groupBy("size").agg(
        F.sort_array(F.collect_list(F.struct("place", "usual"))).alias("shared"))
    forms = F.transform("words", lambda w, i: F.when(
        F.col("shared").isNull() | F.array_contains(F.col("shared")[i]["usual"], w), w).otherwise(F.lit("<*>")))
    per_file = lines.join(F.broadcast(shared), "size", "left").groupBy(
        F.array_join(forms, " ").alias("template"), "log_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"))
    return per_file.groupBy("template").agg(
        F.sum("n").alias("n"), F.count("log_file").alias("n_files"), F.min("first_line_id").alias("first_line_id"))


def parse_quality_by_file(parsed: DataFrame) -> DataFrame:
    """Per log file: lines, clean lines, and lines with each kind of bad field."""
    flags = {"host": "bad_host", "time_text": "bad_time", "uri": "bad_uri",
             "status": "bad_status", "bytes": "bad_bytes"}
    aggs = [F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.size("bad_fields") == 0).alias("n_clean")]
    aggs += [F.count_if(F.array_contains("bad_fields", f)).alias(flags[f]) for f in FIELD_NAMES]
    return parsed.groupBy("log_file").agg(*aggs)


def first_request_per_host(parsed: DataFrame) -> DataFrame:
    """Each host's first request (smallest line_id) with its URI and time."""
    first = F.min_by(F.struct("uri", "time_text"), "line_id")
    return (parsed.groupBy("host").agg(F.min("line_id").alias("line_id"), first.alias("_first"))
            .select("host", "line_id", "_first.uri", "_first.time_text"))


def redelivery_dedup(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``; rows sharing a key are identical copies."""
    return lines.distinct()


def status_share_of_sample(sample: DataFrame) -> DataFrame:
    """Rows per status of a sample, and the share of all requests that they estimate."""
    counts = sample.groupBy("status").agg(F.count(F.lit(1)).alias("n_sample"))
    return counts.select("status", "n_sample", _share_of_total(counts, "n_sample").alias("share_est"))


def hourly_requests(parsed: DataFrame) -> DataFrame:
    """Requests, non-200 responses and bytes per UTC hour of request time.

    The hour comes from the time written in the line (shifted by its offset),
    not from when the line was collected; lines without a valid time are left out.
    """
    timed = parsed.withColumn("_ts", instant_of(F.col("time_text"))).where(F.col("_ts").isNotNull())
    # Hours aligned to the epoch (UTC), whatever the session time zone.
    return (timed.groupBy(F.window("_ts", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != 200).alias("n_error"),
                 F.sum("bytes").alias("total_bytes")))


def unusual_hours(parsed: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Every hour's requests and errors against what is usual for that hour of the week.

    ``expected`` is the median of the same UTC hour of the week over the log's whole span, ``spread`` the
    median distance from it. Both stay put when a few hours are far off, unlike a mean. An hour is unusual if it
    is further off than ``tolerance`` times the spread, and than chance explains for such a count.
    Rows that share a line_id count once; hours without any row count as 0.
    Columns: measure ('requests' or 'errors'), hour_start, n, expected, spread, unusual.
    """
    once = parsed.select("line_id", "time_text", "status", "bytes").dropDuplicates(["line_id"])
    ensure_checkpoint_dir(parsed.sparkSession)
    # One row per hour, read twice.
    counted = hourly_requests(once).select(
        (F.unix_seconds("hour_start") / 3600).cast("bigint").alias("hour"), "n", "n_error").checkpoint()
    hours = counted.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("hour"))
    measures = F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.coalesce(n, F.lit(0)).alias("n"))
        for name, n in (("requests", F.col("n")), ("errors", F.col("n_error")))))).alias("m")
    rows = hours.join(counted, "hour", "left").select("hour", measures).select("hour", "m.*")
    alike = Window.partitionBy("measure", F.pmod("hour", F.lit(24 * 7)))
    off = F.abs(F.col("n") - F.col("expected"))
    usual = rows.withColumn("expected", F.median("n").over(alike)).withColumn("spread", F.median(off).over(alike))
    allowed = F.greatest(F.col("spread"), F.sqrt("expected"), F.lit(1.0)) * tolerance
    return usual.select("measure", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "n",
                        "expected", "spread", (off > allowed).alias("unusual"))


def late_lines_by_file(parsed: DataFrame) -> DataFrame:
    """Per daily log file: lines stamped before or after the file's own day.

    The file's day is the ``YYYY-MM-DD`` in its name. Lines delivered late carry
    a request day before it; ``max_days_late`` is the largest gap in days.
    """
    file_day = F.try_to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    dated = parsed.select("log_file", file_day.alias("_file_day"), day_of(F.col("time_text")).alias("_day"))
    gap = F.datediff("_file_day", "_day")
    return dated.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("_day").alias("n_dated"),
        F.count_if(gap > 0).alias("n_early_stamp"),
        F.count_if(gap < 0).alias("n_future_stamp"),
        F.max(F.when(gap > 0, gap)).alias("max_days_late"))


def status_by_hour_of_day(parsed: DataFrame) -> DataFrame:
    """Requests and error share per local hour of day (as written in the line), over all days."""
    hour = F.substring("time_text", 13, 2).cast("int")
    return (parsed.where(F.col("time_text").isNotNull()).groupBy(hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != 200).alias("n_error"))
            .withColumn("error_share", F.col("n_error") / F.col("n")))


def host_sessions(parsed: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per host, sessions of requests separated by more than ``gap_seconds`` without a request.

    Requests are the rows with a host and a valid time, one per line id.
    Columns: host, session_start, session_end (UTC instants), n_requests, total_bytes.
    """
    requests = parsed.where(F.col("host").isNotNull()).select(
        "line_id", "host", "time_text", "bytes").dropDuplicates(["line_id"])
    return join_visits(request_seconds(requests), gap_seconds).withColumnRenamed("n", "n_requests")


def daily_host_sketches(parsed: DataFrame, lg_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the hosts per request day (lines without a day left out).

    Sketches are small (a few KB at ``lg_k`` 14, about 0.8% relative error) and
    mergeable, so the distinct hosts of any set of days come from merging
    stored sketches instead of re-reading the log.
    """
    dated = parsed.select("host", day_of(F.col("time_text")).alias("day")).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"),
                                    F.hll_sketch_agg("host", lg_k).alias("host_sketch"))


def unique_hosts_by_day(sketches: DataFrame) -> DataFrame:
    """Estimated distinct hosts per day and from the first day up to each day.

    The running union is a window over the per-day rows (one per day of the
    log's span), merging sketches rather than hosts.
    """
    to_date = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sketches.select(
        "day", "n_requests", F.hll_sketch_estimate("host_sketch").alias("approx_hosts"),
        F.hll_sketch_estimate(F.hll_union_agg("host_sketch").over(to_date)).alias("approx_hosts_to_date"))


def host_session_summary(sessions: DataFrame) -> DataFrame:
    """Per host: sessions, requests, mean and median session length (s), requests per session.

    The exact median holds one value per session of the host; a host has at
    most one session per ``gap`` of the log's time span, however busy it is.
    """
    length = F.col("session_end").cast("long") - F.col("session_start").cast("long")
    return (sessions.withColumn("_len", length).groupBy("host")
            .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("n_requests").alias("n_requests"),
                 F.avg("_len").alias("mean_session_seconds"), F.median("_len").alias("median_session_seconds"),
                 (F.sum("n_requests") / F.count(F.lit(1))).alias("requests_per_session")))
