"""Streaming log jobs. Each reads log lines as a stream of appended parquet files,
keeps its progress and state in a checkpoint folder, and can be stopped and
restarted at any point without losing or repeating rows.

``run_available`` processes everything available now and stops; a scheduler can
call it repeatedly, or a long-running job can start the same query with a
processing-time trigger instead.

State notes for large inputs: dedup keeps every line id seen and the per-host
and per-URI totals keep one row per host / URI, so those jobs should run with the
RocksDB state store (see ``quarry.session.STREAMING_CONF``). Hourly counts and
status counts keep one row per hour / status and stay small. Outputs are
append-only: files for ingest and dedup, keyed merge tables for running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.logfields import instant_of
from quarry.operators import weblog as W
from quarry.operators.ranking import top_k
from quarry.operators.visits import GAP_SECONDS, VISIT_COLUMNS, VISIT_SCHEMA, join_visits, request_seconds
from quarry.plans.weblog_jobs import INGESTED_SCHEMA
from quarry.session import job_dir
from quarry.sources.merge import SEQ, merge_into, read_merged
from quarry.sources.tables import ACCESS_LOG_SCHEMA


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines (line_id, log_file, line) from the parquet files that are or will be at ``path``.

    ``path`` is a folder or a glob pattern, which also fits a table written as one file.
    """
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge_by(key: str, out_path: str):
    """foreachBatch writer: merge the batch's changed rows into a keyed table under the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, out_path, batch, key, seq=batch_id)
    return write


def _start_keyed(aggregated: DataFrame, key: str, out_path: str, checkpoint: str) -> StreamingQuery:
    # Update mode emits only the keys whose totals changed in the micro-batch.
    return (aggregated.writeStream.outputMode("update").foreachBatch(_merge_by(key, out_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- append-only jobs

def start_ingest(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Parse each arriving line (as log_ingest) and append it to a day-partitioned table.

    The file sink commits each micro-batch exactly once, so a restart from the
    checkpoint neither loses nor repeats rows.
    """
    parsed = W.with_day(W.parse_log(lines, keep=["line_id", "log_file"]))
    return (parsed.writeStream.format("parquet").outputMode("append").partitionBy("day")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(out_path).select(*INGESTED_SCHEMA.fieldNames())


def start_dedup(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Emit each line id once, whatever the gap between its copies (state: every id seen)."""
    unique = lines.dropDuplicates(["line_id"])
    return (unique.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))


# ---------------------------------------------------------------- stateful aggregations
#
# Running totals live in the streaming state; each micro-batch merges the totals
# that changed into a keyed table (``quarry.sources.merge``), which readers
# resolve to the latest row per key.

def start_status_counts(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running request count per status."""
    counts = W.parse_log(lines, keep=[]).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return _start_keyed(counts, "status", out_path, checkpoint)


def read_status_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return read_merged(spark, out_path, "status")


def start_top_404_paths(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running 404 count per URI; the top list is taken from it when read."""
    counts = (W.filter_status(W.parse_log(lines, keep=[]), 404)
              .groupBy("uri").agg(F.count(F.lit(1)).alias("n")))
    return _start_keyed(counts, "uri", out_path, checkpoint)


def read_top_404_paths(spark: SparkSession, out_path: str, k: int = 20) -> DataFrame:
    counts = read_merged(spark, out_path, "uri")
    return top_k(counts, [F.col("n").desc(), F.col("uri").asc_nulls_last()], k)


def start_unique_hosts(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per host (the missing host is one): first line id and request count."""
    hosts = (W.parse_log(lines, keep=["line_id"]).groupBy("host")
             .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("n")))
    return _start_keyed(hosts, "host", out_path, checkpoint)


def read_unique_hosts(spark: SparkSession, out_path: str) -> DataFrame:
    return read_merged(spark, out_path, "host").select("host", "first_line_id", "n")


def start_hourly_requests(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Requests, non-200 responses and bytes per UTC hour of request time.

    Windows follow the time written in each line, not arrival. No watermark is
    set, so a line that arrives days late still updates its hour; the state is
    one row per hour of the log's time span.
    """
    parsed = W.parse_log(lines, keep=[]).withColumn("ts", instant_of(F.col("time_text")))
    hourly = (parsed.where(F.col("ts").isNotNull())
              .groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != 200).alias("n_error"),
                   F.sum("bytes").alias("total_bytes"))
              .select(F.col("w.start").alias("hour_start"), "n", "n_error", "total_bytes"))
    return _start_keyed(hourly, "hour_start", out_path, checkpoint)


def read_hourly_requests(spark: SparkSession, out_path: str) -> DataFrame:
    return read_merged(spark, out_path, "hour_start")


def start_host_sessions(lines: DataFrame, out_path: str, checkpoint: str,
                        gap_seconds: int = GAP_SECONDS) -> StreamingQuery:
    """Visits of every host, however late a line arrives.

    Each micro-batch appends the visits that its own lines make up. Readers join them with those of other
    batches, so a late line can lengthen an old visit or join two. No state is kept, and no line is too late.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        visits = join_visits(request_seconds(W.parse_log(batch, keep=[])), gap_seconds)
        visits.withColumn(SEQ, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(SEQ).parquet(out_path)
    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_host_sessions(spark: SparkSession, out_path: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All visits so far: host, session_start, session_end, n, total_bytes."""
    parts = spark.read.schema(f"{VISIT_SCHEMA}, {SEQ} bigint").parquet(out_path)
    # A batch that was written twice, because its first try was not recorded, has equal rows.
    return join_visits(parts.dropDuplicates([SEQ, "host", "session_start"]).select(*VISIT_COLUMNS), gap_seconds)


# ---------------------------------------------------------------- jobs over a folder of input tables

def _run(spark: SparkSession, root: str, name: str, starter) -> str:
    """Process what has arrived since the job last ran on this input, and return its output folder."""
    work = job_dir(spark, name, root)
    lines = read_log_stream(spark, f"{root.rstrip('/')}/{{access_log.parquet}}")
    run_available(starter(lines, f"{work}/out", f"{work}/checkpoint"))
    return f"{work}/out"


def log_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest: parsed lines appended as files arrive."""
    return read_ingested(spark, _run(spark, root, "log_stream_ingest", start_ingest))


def log_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming dedup: each line id emitted once."""
    return spark.read.parquet(_run(spark, root, "log_stream_dedup", start_dedup))


def log_stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming running request count per status."""
    return read_status_counts(spark, _run(spark, root, "log_stream_status_counts", start_status_counts))


def log_stream_top_404_paths(spark: SparkSession, root: str) -> DataFrame:
    """Streaming running 404 counts; the top twenty URIs."""
    return read_top_404_paths(spark, _run(spark, root, "log_stream_top_404_paths", start_top_404_paths))


def log_stream_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-host first line id and request count."""
    return read_unique_hosts(spark, _run(spark, root, "log_stream_unique_hosts", start_unique_hosts))


def log_stream_hourly_requests(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly requests, errors and bytes by request time."""
    return read_hourly_requests(spark, _run(spark, root, "log_stream_hourly_requests", start_hourly_requests))


def log_stream_host_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Streaming visits per host, corrected by late lines."""
    return read_host_sessions(spark, _run(spark, root, "log_stream_host_sessions", start_host_sessions))
