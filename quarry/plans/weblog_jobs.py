"""Access-log jobs: ingest, validation, reports and approximate reports over ``access_log``.

Each function reads the raw lines, parses them with ``quarry.operators.weblog.parse_log``
and runs one report. Catalyst prunes the field extractions a report does not use, so a
host report never runs the URI or status patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import weblog as W
from quarry.operators.day_hosts import range_unique_hosts, update_day_hosts
from quarry.operators.ranking import top_k
from quarry.operators.redirects import redirect_map
from quarry.operators.sequences import second_to_last
from quarry.operators.sketches import heavy_hitters
from quarry.operators.visits import page_steps
from quarry.session import ensure_checkpoint_dir, job_dir, last_output, new_run
from quarry.sources.merge import merge_into, next_sequence, read_merged
from quarry.sources.tables import read_access_log, read_track_lines
from quarry.sources.writes import write_table

INGESTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("bad_fields", T.ArrayType(T.StringType())),
    T.StructField("day", T.DateType()),
])


def parsed_log(spark: SparkSession, root: str | DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The parsed log of a folder of tables, or of a table of lines or of parsed rows.

    Every report takes either: a written parsed log (``read_parsed``) is not parsed again, and its
    day partitions are pruned.
    """
    if isinstance(root, DataFrame) and "line" not in root.columns:
        return root
    lines = root if isinstance(root, DataFrame) else read_access_log(spark, root)
    return W.parse_log(lines, keep=[c for c in keep if c in lines.columns])


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    """A parsed log as ``log_ingest`` wrote it."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).select(*INGESTED_SCHEMA.fieldNames())


# ---------------------------------------------------------------- ingest and validation

def ingest_log(lines: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Parse every line leniently, add the request day, and write the parsed table.

    The table is partitioned by day so day-range reports read only their days.
    ``mode="overwrite"`` replaces an existing table at ``out_path`` (a rerun then
    yields the same rows, never doubled). Returns the table as read back.
    """
    parsed = W.with_day(W.parse_log(lines, keep=["line_id", "log_file"])).hint("rebalance", "day")
    write_table(parsed, out_path, partition_by=["day"], mode=mode)
    return read_parsed(lines.sparkSession, out_path)


def ingest_log_strict(lines: DataFrame, out_path: str, on_error: str = "quarantine",
                      mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Keep lines whose five fields all parse; quarantine the rest with their bad fields.

    Both outcomes are written in one pass, as the two partitions of one table
    (``outcome=accepted`` / ``outcome=quarantined``). With ``on_error='raise'``
    the job fails at the first bad line instead. Returns (accepted, quarantined).
    """
    parsed = W.parse_log(lines, keep=["line_id", "log_file", "line"])
    if on_error == "raise":
        parsed = W.fail_on_bad_lines(parsed, "line_id")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    clean = F.size("bad_fields") == 0
    table = parsed.select(
        "line_id", "log_file", "host", "time_text", "uri", "status", "bytes", "bad_fields",
        F.when(~clean, F.col("line")).alias("line"),
        F.when(clean, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("outcome"))
    write_table(table, out_path, partition_by=["outcome"], mode=mode)
    written = lines.sparkSession.read.schema(table.schema).parquet(out_path)
    accepted = written.where(F.col("outcome") == "accepted").select(
        "line_id", "host", "time_text", "uri", "status", "bytes")
    quarantined = written.where(F.col("outcome") == "quarantined").select(
        "line_id", "log_file", "line", "bad_fields")
    return accepted, quarantined


def log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse every log line leniently with its request day and write the day-partitioned table."""
    return ingest_log(read_access_log(spark, root), f"{new_run(spark, 'log_ingest', root)}/parsed")


def log_ingest_strict(spark: SparkSession, root: str) -> DataFrame:
    """Keep fully parsed lines; quarantine the rest with their bad fields."""
    accepted, _ = ingest_log_strict(read_access_log(spark, root),
                                    f"{new_run(spark, 'log_ingest_strict', root)}/strict")
    return accepted


def log_parse_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every log line parsed into host, time, URI, status and size, with its defaulted fields."""
    return parsed_log(spark, root)


def log_parse_strict(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    """Parsed lines with all five fields present; bad lines dropped (or the job fails)."""
    return W.parse_log_strict(read_access_log(spark, root), on_error=on_error, keep=["line_id"])


def log_filter_status(spark: SparkSession, root: str, code: int = 404, mode: str = "equal") -> DataFrame:
    """Parsed requests whose status equals (or differs from) a code."""
    return W.filter_status(parsed_log(spark, root), code, mode)


def log_parse_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines, clean lines and lines with each kind of bad field."""
    return W.parse_quality_by_file(parsed_log(spark, root, ("log_file",)))


def log_bad_field_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines per exact set of failed fields, most common first."""
    return W.bad_field_summary(parsed_log(spark, root, ()))


def log_bad_line_templates(spark: SparkSession, root: str) -> DataFrame:
    """The few forms that rejected log lines take, so that each cause can be found and mended."""
    lines = parsed_log(spark, root, ("line_id", "log_file", "line"))
    return W.bad_line_templates(lines.where(F.size("bad_fields") > 0))


def log_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per line id: redelivered copies collapse."""
    return W.redelivery_dedup(read_access_log(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the two raw line tables, repeats and empty lines included."""
    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
    return count("access_log", read_access_log(spark, root)).unionByName(
        count("track_lines", read_track_lines(spark, root)))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines by line id."""
    lines = read_access_log(spark, root).select("line_id", "line")
    return top_k(lines, [F.col("line_id").asc()], n).select("rank", "line_id", "line")


# ---------------------------------------------------------------- reports

def log_content_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Smallest, largest and mean response size."""
    return W.content_size_stats(parsed_log(spark, root))


def log_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status, most frequent first, at most 100 codes."""
    return W.status_counts(parsed_log(spark, root))


def log_status_counts_sorted(spark: SparkSession, root: str) -> DataFrame:
    """All statuses ranked from least to most frequent."""
    return W.status_counts_sorted(parsed_log(spark, root))


def log_404_redirects(spark: SparkSession, root: str) -> DataFrame:
    """For each path answered with 404 and never served, the existing path it was probably meant to be."""
    return redirect_map(parsed_log(spark, root, ()))


def log_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status and their share of all requests."""
    return W.status_share(parsed_log(spark, root))


def log_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct hosts (the missing host counts once)."""
    return W.unique_hosts(parsed_log(spark, root))


def log_404_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of 404 responses."""
    return W.count_status(parsed_log(spark, root), 404, "n_404")


def log_404_paths(spark: SparkSession, root: str) -> DataFrame:
    """The first 40 URIs (by name) that got a 404, with counts."""
    return W.paths_with_status(parsed_log(spark, root), 404, 40)


def log_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts with most requests."""
    return W.top_hosts(parsed_log(spark, root), 10)


def log_hosts_over_threshold(spark: SparkSession, root: str, more_than: int = 10) -> DataFrame:
    """Every host with more than ``more_than`` requests, ranked."""
    return W.hosts_over_threshold(parsed_log(spark, root), more_than)


def log_top_error_paths(spark: SparkSession, root: str) -> DataFrame:
    """The ten URIs with most non-200 responses."""
    return W.top_error_paths(parsed_log(spark, root), 10)


def log_top_404_paths(spark: SparkSession, root: str) -> DataFrame:
    """The twenty URIs with most 404 responses."""
    return W.top_404_paths(parsed_log(spark, root), 20)


def log_host_status_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Status breakdown of the ten most active hosts."""
    return W.host_status_matrix(parsed_log(spark, root), 10)


def log_error_path_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-200 responses per (URI, status)."""
    return W.error_path_status_counts(parsed_log(spark, root))


def log_host_bytes_totals(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts served the most bytes, with request counts and mean size."""
    return W.host_bytes_totals(parsed_log(spark, root), 10)


def log_daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per (request day, status)."""
    return W.daily_status_counts(parsed_log(spark, root))


def log_first_request_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Each host's first request by line id."""
    return W.first_request_per_host(parsed_log(spark, root))


def log_second_to_last_request_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host (NULL host left out): distinct requests and the second-to-last one by line id."""
    requests = (parsed_log(spark, root).where(F.col("host").isNotNull())
                .select("host", "line_id", "uri").distinct())
    return second_to_last(requests, group="host", order="line_id", values=("uri",),
                          count_col="n_requests", deduplicate=False)


def log_hourly_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests, non-200 responses and bytes per UTC hour of request time."""
    return W.hourly_requests(parsed_log(spark, root, ()))


def log_late_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per daily file: lines stamped before or after the file's day, largest delay."""
    return W.late_lines_by_file(parsed_log(spark, root, ("log_file",)))


def log_status_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests and error share per local hour of day."""
    return W.status_by_hour_of_day(parsed_log(spark, root, ()))


def log_host_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Per host, sessions split by ``gap_seconds`` without a request."""
    return W.host_sessions(parsed_log(spark, root), gap_seconds)


def log_host_session_summary(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Per host: sessions, requests, mean and median session length."""
    return W.host_session_summary(W.host_sessions(parsed_log(spark, root), gap_seconds))


def log_next_pages(spark: SparkSession, root: str) -> DataFrame:
    """Where visitors enter the site, which page they open after each page, and where they leave."""
    return page_steps(parsed_log(spark, root))


def log_unusual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with far more or fewer requests or errors than that hour of the week usually has."""
    return W.unusual_hours(parsed_log(spark, root))


def log_daily_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per-day host sketches written to the shared folder, then estimates merged from them."""
    path = f"{new_run(spark, 'log_daily_unique_hosts', root)}/host_sketches"
    write_table(W.daily_host_sketches(parsed_log(spark, root, ())), path)
    return W.unique_hosts_by_day(spark.read.parquet(path))


def log_sampled_status_share(spark: SparkSession, root: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Status shares estimated from a random sample of the lines.

    A line is taken by a hash of the seed, its file and its place in the file: the same input gives
    the same sample, however it is partitioned.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = read_access_log(spark, root).where(F.pmod(place, F.lit(10**9)) < int(fraction * 10**9))
    return W.status_share_of_sample(W.parse_log(sample, keep=[]))


# ---------------------------------------------------------------- approximate reports

def log_approx_unique_hosts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL hosts (relative std. deviation ``rsd``)."""
    return parsed_log(spark, root).agg(F.approx_count_distinct("host", rsd).alias("approx_hosts"))


def log_approx_size_quantiles(spark: SparkSession, root: str,
                              probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate size quantiles; each value occurs in the data, rank error <= N / accuracy."""
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = F.percentile_approx("bytes", ps, accuracy)
    return (parsed_log(spark, root).agg(F.arrays_zip(ps.alias("p"), q.alias("bytes")).alias("_q"))
            .select(F.explode("_q").alias("_r")).select("_r.p", "_r.bytes"))


def log_approx_top_paths(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """URIs that make about ``share`` of all requests or more, with estimated counts.

    A count is off by less than 0.05% of all requests, and so is the share that decides.
    """
    hitters = heavy_hitters(parsed_log(spark, root, ()), "uri")
    return hitters.where(F.col("n_est") >= F.lit(share * 0.95) * F.col("total")).select(
        F.col("item").alias("uri"), "n_est")


# ---------------------------------------------------------------- the whole report run

def report_counts(parsed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One aggregation feeding every report: counts and size statistics per (*by, kind, item).

    Each row is fanned out to the report keys it belongs to (its status, its host,
    its URI if not 200, its URI if 404), then one map-side-combined aggregation
    counts all of them. The result is sized by distinct keys, not by rows.
    """
    def key(kind: str, item) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), item.cast("string").alias("item"))
    keys = F.array(key("status", F.col("status")), key("host", F.col("host")),
                   F.when(F.col("status") != 200, key("error_path", F.col("uri"))),
                   F.when(F.col("status") == 404, key("path_404", F.col("uri"))))
    fanned = parsed.select(*by, F.explode(keys).alias("k"), "bytes").where(F.col("k").isNotNull())
    return fanned.groupBy(*by, "k.kind", "k.item").agg(
        F.count(F.lit(1)).alias("n"), F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"), F.sum("bytes").alias("sum_bytes"))


def build_report(counts: DataFrame) -> DataFrame:
    """The long report table (report, rank, item, value) from ``report_counts``."""
    def of(kind: str) -> DataFrame:
        return counts.where(F.col("kind") == kind)

    def ranked(kind: str, order, k: int) -> DataFrame:
        return top_k(of(kind), order, k).select(
            F.lit(kind if kind != "path_404" else "top_404_path").alias("report"), "rank",
            "item", F.col("n").cast("double").alias("value"))

    by_count = [F.col("n").desc(), F.col("item").asc_nulls_last()]
    status = of("status")
    sizes = status.agg(F.min("min_bytes").alias("min"), F.max("max_bytes").alias("max"),
                       (F.sum("sum_bytes") / F.sum("n")).alias("avg"))
    size_rows = sizes.select(F.explode(F.array(
        *[F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value"))
          for s in ("min", "max", "avg")])).alias("s")).select(
        F.lit("size").alias("report"), F.lit(None).cast("int").alias("rank"), "s.item", "s.value")
    status_rows = top_k(status, [F.col("n").desc(), F.col("item").cast("int").asc()], 100).select(
        F.lit("status").alias("report"), "rank", "item", F.col("n").cast("double").alias("value"))
    unique = of("host").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("unique_hosts").alias("report"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("item"), "value")
    n404 = of("path_404").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("value")).select(
        F.lit("count_404").alias("report"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("item"), "value")
    paths = top_k(of("path_404"), [F.col("item").asc_nulls_last()], 40).select(
        F.lit("path_404").alias("report"), "rank", "item", F.col("n").cast("double").alias("value"))
    parts = [size_rows, status_rows, ranked("host", by_count, 10).withColumn("report", F.lit("top_host")),
             ranked("error_path", by_count, 10), unique, n404, paths, ranked("path_404", by_count, 20)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_log_report(parsed: DataFrame, out_path: str) -> DataFrame:
    """Aggregate once, write every report as one table; returns it as read back.

    The shared aggregate (one row per distinct report key) is checkpointed to the
    shared folder, so the eight reports read it without re-parsing the log, even
    after an executor is lost.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    counts = report_counts(parsed).checkpoint(eager=True)
    # One folder per report (``report=<name>``), each readable on its own.
    write_table(build_report(counts), out_path, partition_by=["report"])
    return parsed.sparkSession.read.parquet(out_path).select("report", "rank", "item", "value")


def log_report(spark: SparkSession, root: str) -> DataFrame:
    """Every log report in one long table, from one parse and one aggregation."""
    return run_log_report(parsed_log(spark, root, ()), f"{new_run(spark, 'log_report', root)}/report")


# ---------------------------------------------------------------- the report of every day

def build_daily_reports(parsed: DataFrame) -> DataFrame:
    """(day, entries): the rows of ``log_report`` for each request day, at most 185 of them a day.

    The best of each day are found by windows that keep only the first rows of a day before the
    shuffle, so a day with very many hosts or URIs doesn't gather in one task.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    counts = report_counts(parsed, ("day",)).checkpoint()

    def entry(report: str, item: Column, value: Column, rank: Column | None = None) -> Column:
        return F.struct(F.lit(report).alias("report"), (F.lit(None) if rank is None else rank).cast("int").alias("rank"),
                        item.cast("string").alias("item"), value.cast("double").alias("value"))

    def first(report: str, kind: str, order: list[Column], k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("day").orderBy(*order))
        return counts.where(F.col("kind") == kind).withColumn("rank", rank).where(F.col("rank") <= k) \
            .select("day", entry(report, F.col("item"), F.col("n"), F.col("rank")).alias("entry"))

    is_status, none = F.col("kind") == "status", F.lit(None)
    totals = counts.groupBy("day").agg(
        F.min("min_bytes").alias("min"), F.max("max_bytes").alias("max"),
        (F.sum(F.when(is_status, F.col("sum_bytes"))) / F.sum(F.when(is_status, F.col("n")))).alias("avg"),
        F.count_if(F.col("kind") == "host").alias("hosts"), F.sum(F.when(is_status, F.col("n"))).alias("lines"),
        F.sum(F.when(F.col("kind") == "path_404", F.col("n")).otherwise(0)).alias("n_404"))
    by_item = [F.col("item").asc_nulls_last()]
    by_count = [F.col("n").desc(), *by_item]
    rows = totals.select("day", "lines", F.explode(F.array(
        *(entry("size", F.lit(x), F.col(x)) for x in ("min", "max", "avg")),
        entry("unique_hosts", none, F.col("hosts")), entry("count_404", none, F.col("n_404")))).alias("entry"))
    for part in (first("status", "status", [F.col("n").desc(), F.col("item").cast("int").asc()], 100),
                 first("top_host", "host", by_count, 10), first("error_path", "error_path", by_count, 10),
                 first("path_404", "path_404", by_item, 40), first("top_404_path", "path_404", by_count, 20)):
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("day").agg(F.max("lines").alias("lines"), F.collect_list("entry").alias("entries"))


def update_daily_reports(parsed: DataFrame, path: str, added: DataFrame | None = None) -> DataFrame:
    """Bring the daily reports at ``path`` up to date with a parsed log; returns all of them.

    Only days with new rows are read and reported anew, all other reports stay. ``added`` holds the rows
    that are new in ``parsed`` since the last update; without it, days with more rows than were reported count.
    """
    spark = parsed.sparkSession
    if added is None and next_sequence(spark, path):
        reported = read_merged(spark, path, "day").select(F.col("day").alias("known"), "lines")
        added = parsed.groupBy("day").agg(F.count("*").alias("n")).join(
            F.broadcast(reported), F.col("day").eqNullSafe(F.col("known")), "left").where(
            ~F.col("n").eqNullSafe(F.col("lines")))
    if added is not None:
        # As many values as the added rows have request days.
        days = [r.day for r in added.select("day").distinct().collect()]
        if not days:
            return _report_rows(spark, path)
        dated = F.col("day").isin([d for d in days if d is not None])
        parsed = parsed.where(dated | F.col("day").isNull() if None in days else dated)
    merge_into(spark, path, build_daily_reports(parsed), "day")
    return _report_rows(spark, path)


def _report_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_merged(spark, path, "day").select(
        "day", F.explode("entries").alias("entry")).select("day", "entry.*")


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """The parsed log that ``log_ingest`` wrote last, or a new one if the log has grown since."""
    written = last_output(spark, "log_ingest", root, "parsed")
    if written and spark.read.parquet(written).count() == read_access_log(spark, root).count():
        return read_parsed(spark, written)
    return log_ingest(spark, root)


def log_daily_report(spark: SparkSession, root: str | DataFrame) -> DataFrame:
    """The full log report of every request day, from the written parsed log.

    The reports of a folder of tables are kept, and only days with new lines are reported again.
    """
    if isinstance(root, DataFrame):
        parsed = root if "day" in root.columns else log_ingest(spark, root)
        return update_daily_reports(parsed, f"{new_run(spark, 'log_daily_report', root)}/daily")
    return update_daily_reports(ingested(spark, root), f"{job_dir(spark, 'log_daily_report', root)}/daily")


def log_range_unique_hosts(spark: SparkSession, root: str | DataFrame) -> DataFrame:
    """Exact number of different hosts in every range of days, from kept lists of each day's hosts."""
    if isinstance(root, DataFrame):
        parsed = root if "day" in root.columns else log_ingest(spark, root)
        path = new_run(spark, "log_range_unique_hosts", root)
    else:
        parsed, path = ingested(spark, root), job_dir(spark, "log_range_unique_hosts", root)
    return range_unique_hosts(update_day_hosts(parsed, f"{path}/day_hosts"))
