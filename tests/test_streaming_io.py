"""Streaming jobs across restarts, keyed merges and text folders, each against batch results."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import weblog as W
from quarry.operators.visits import join_visits
from quarry.plans.weblog_sql import LOG_STREAM_HOST_SESSIONS
from quarry.sources.tables import read_access_log
from quarry.sources.text import read_text_files, write_text_files
from quarry.streaming import log_streams as L
from tests.conftest import data_root
from tests.oracle import assert_same


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def source(tmp_dir):
    """Splits the odd access log into three parquet files; the last one arrives late."""
    table = pq.read_table(os.path.join(data_root("odd"), "access_log.parquet"))
    folder = os.path.join(tmp_dir, "incoming")
    os.makedirs(folder)
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
    return folder, parts[2]


STARTERS = {
    "ingest": L.start_ingest, "dedup": L.start_dedup, "status": L.start_status_counts,
    "top404": L.start_top_404_paths, "hosts": L.start_unique_hosts, "hourly": L.start_hourly_requests,
    "sessions": L.start_host_sessions,
}


@pytest.mark.parametrize("job", sorted(STARTERS))
def test_stream_restart_equals_batch(spark, tmp_dir, source, job):
    folder, late = source
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    stream = L.read_log_stream(spark, folder, max_files_per_trigger=1)
    L.run_available(STARTERS[job](stream, out, ckpt))
    pq.write_table(late, os.path.join(folder, "part-2.parquet"))
    L.run_available(STARTERS[job](L.read_log_stream(spark, folder, max_files_per_trigger=1), out, ckpt))
    L.run_available(STARTERS[job](L.read_log_stream(spark, folder), out, ckpt))
    batch = read_access_log(spark, data_root("odd"))
    parsed = W.parse_log(batch, keep=["line_id", "log_file"])
    if job == "ingest":
        assert rows(L.read_ingested(spark, out)) == rows(W.with_day(parsed))
    elif job == "dedup":
        assert rows(spark.read.parquet(out)) == rows(W.redelivery_dedup(batch))
    elif job == "status":
        assert rows(L.read_status_counts(spark, out)) == rows(W.counts_by(parsed, "status"))
    elif job == "top404":
        assert rows(L.read_top_404_paths(spark, out)) == rows(W.top_404_paths(parsed))
    elif job == "hosts":
        expected = parsed.groupBy("host").agg(F.min("line_id"), F.count(F.lit(1)))
        assert rows(L.read_unique_hosts(spark, out)) == rows(expected)
    elif job == "sessions":
        assert_same(L.read_host_sessions(spark, out), LOG_STREAM_HOST_SESSIONS, data_root("odd"))
    else:
        from quarry.functions.logfields import instant_of
        timed = parsed.withColumn("ts", instant_of(F.col("time_text"))).where(F.col("ts").isNotNull())
        expected = timed.groupBy(F.date_trunc("hour", "ts").alias("h")).agg(
            F.count(F.lit(1)), F.count_if(F.col("status") != 200), F.sum("bytes"))
        assert rows(L.read_hourly_requests(spark, out)) == rows(expected)


def test_text_round_trip(spark, tmp_dir):
    # Made-up log lines, including an empty line, a tab, a NUL and a trailing space.
    lines = [(1, "web00/a.log", "x y"), (2, "web00/a.log", ""), (3, "web01/a.log", "t\tab"),
             (4, "web01/a.log", "nul\x00 "), (5, "web01/a.log", "x y")]
    df = spark.createDataFrame(lines, "line_id bigint, log_file string, line string")
    folder = os.path.join(tmp_dir, "text")
    write_text_files(df, folder)
    back = read_text_files(spark, folder)
    assert rows(back) == rows(df.select("log_file", "line"))


def test_late_parts_join_visits_over_midnight_and_gaps(spark):
    at = "timestamp_seconds(86400 + {})".format
    # Host a: two visits an hour apart, joined by a late request between them; midnight lies within.
    # Host b: exactly 30 minutes apart belong together, one second more does not.
    parts = spark.sql(" UNION ALL ".join(
        f"SELECT '{host}' host, {at(start)} session_start, {at(end)} session_end, 1L n, 5L total_bytes"
        for host, start, end in [("a", 1800, 1900), ("a", -1900, -1800), ("a", 0, 0), ("b", 0, 0),
                                 ("b", 1800, 1800), ("b", 3601, 3601)]))
    found = {(r.host, r.n, int(r.session_end.timestamp() - r.session_start.timestamp()))
             for r in join_visits(parts).collect()}
    assert found == {("a", 3, 3800), ("b", 2, 1800), ("b", 1, 0)}


def test_a_batch_written_twice_counts_once(spark, tmp_dir, source):
    folder, _ = source
    out = f"{tmp_dir}/out"
    for attempt in ("first", "again"):
        L.run_available(L.start_host_sessions(L.read_log_stream(spark, folder), out, f"{tmp_dir}/{attempt}"))
    once = f"{tmp_dir}/once"
    L.run_available(L.start_host_sessions(L.read_log_stream(spark, folder), once, f"{tmp_dir}/once-state"))
    assert rows(L.read_host_sessions(spark, out)) == rows(L.read_host_sessions(spark, once))
