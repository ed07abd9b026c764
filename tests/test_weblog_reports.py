"""Report semantics on hand-made rows (ties, missing hosts and URIs), and every
log job against its reference SQL on the generated tables."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import weblog as W
from quarry.plans import weblog_jobs as J
from quarry.plans import weblog_sql as S
from tests.conftest import data_root
from tests.oracle import assert_same


def line(host, uri, status, size="10"):
    return f'{host} - - [01/Jul/1995:00:00:01 -0400] "GET {uri} HTTP/1.0" {status} {size}'


@pytest.fixture
def parsed(spark):
    raw = [line("b.org", "/x", 404), line("a.org", "/y", 404), line("a.org", "/x", 200),
           line("b.org", "/y", 404), "garbage", "garbage", line("c.org", "/z", 302, "-"),
           line("A.org", "/X", 404), '" 404 7']
    df = spark.createDataFrame(list(enumerate(raw)), "line_id bigint, line string")
    return W.parse_log(df)


def test_top_hosts_ties_by_host_then_null_last(parsed):
    rows = [tuple(r) for r in W.top_hosts(parsed, 10).collect()]
    assert rows[:3] == [("a.org", 2, 1), ("b.org", 2, 2), (None, 2, 3)]
    assert rows[3:] == [('"', 1, 4), ("A.org", 1, 5), ("c.org", 1, 6)]


def test_top_404_paths_case_matters(parsed):
    rows = [tuple(r) for r in W.top_404_paths(parsed, 20).collect()]
    assert rows == [("/y", 2, 1), ("/X", 1, 2), ("/x", 1, 3), (None, 1, 4)]


def test_error_paths_count_redirects_and_defaulted_status(parsed):
    got = {r.uri: r.n for r in W.top_error_paths(parsed, 10).collect()}
    assert got == {"/y": 2, "/x": 1, "/z": 1, "/X": 1, None: 3}


def test_unique_hosts_counts_missing_host_once(parsed):
    assert W.unique_hosts(parsed).first().unique_hosts == 6


def test_hosts_over_threshold_ranks_everything(parsed):
    rows = [tuple(r) for r in W.hosts_over_threshold(parsed, 1).collect()]
    assert sorted(rows, key=lambda r: r[2]) == [("a.org", 2, 1), ("b.org", 2, 2), (None, 2, 3)]


def test_size_stats_and_status_share(parsed):
    s = W.content_size_stats(parsed).first()
    assert (s.min_bytes, s.max_bytes) == (0, 10)
    shares = {r.status: r.share for r in W.status_share(parsed).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-12


def test_paths_with_status_in_uri_order(parsed):
    assert [r.uri for r in W.paths_with_status(parsed, 404, 3).collect()] == ["/X", "/x", "/y"]


def test_report_parts_equal_single_reports(spark, parsed):
    counts = J.report_counts(parsed)
    report = J.build_report(counts).collect()
    top = [(r.item, r.value) for r in sorted(report, key=lambda r: r.rank or 0) if r.report == "top_host"]
    assert top == [(r.host, float(r.n)) for r in W.top_hosts(parsed, 10).collect()]
    uniq = [r.value for r in report if r.report == "unique_hosts"]
    assert uniq == [6.0]


def test_templates_of_rare_and_common_lengths(spark):
    # Lines made up for the test: five of two words, where each word is a fifth of its place, and six of three.
    lines = [f"x{i} y{i}" for i in range(5)] + [f"cut  off\t{i}" for i in range(6)] + [" ", ""]
    rows = spark.createDataFrame([(i, "a.log", x) for i, x in enumerate(lines)],
                                 "line_id long, log_file string, line string")
    got = {r.template: (r.n, r.n_files, r.first_line_id) for r in W.bad_line_templates(rows).collect()}
    assert got == {"cut off <*>": (6, 1, 5), "": (2, 1, 11), **{f"x{i} y{i}": (1, 1, i) for i in range(5)}}


PAIRS = {
    "log_parse_lenient": S.LOG_PARSE_LENIENT, "log_parse_strict": S.LOG_PARSE_STRICT_DROP,
    "log_filter_status": S.LOG_FILTER_404, "log_content_size_stats": S.LOG_CONTENT_SIZE_STATS,
    "log_status_counts": S.LOG_STATUS_COUNTS, "log_status_counts_sorted": S.LOG_STATUS_COUNTS_SORTED,
    "log_status_share": S.LOG_STATUS_SHARE, "log_unique_hosts": S.LOG_UNIQUE_HOSTS,
    "log_404_count": S.LOG_404_COUNT, "log_404_paths": S.LOG_404_PATHS, "log_top_hosts": S.LOG_TOP_HOSTS,
    "log_top_error_paths": S.LOG_TOP_ERROR_PATHS, "log_top_404_paths": S.LOG_TOP_404_PATHS,
    "log_hosts_over_threshold": S.LOG_HOSTS_OVER_THRESHOLD, "log_host_status_matrix": S.LOG_HOST_STATUS_MATRIX,
    "log_error_path_status_counts": S.LOG_ERROR_PATH_STATUS_COUNTS,
    "log_host_bytes_totals": S.LOG_HOST_BYTES_TOTALS, "log_daily_status_counts": S.LOG_DAILY_STATUS_COUNTS,
    "log_bad_field_summary": S.LOG_BAD_FIELD_SUMMARY, "log_parse_quality_by_file": S.LOG_PARSE_QUALITY_BY_FILE,
    "log_first_request_per_host": S.LOG_FIRST_REQUEST_PER_HOST,
    "log_second_to_last_request_per_host": S.LOG_SECOND_TO_LAST_REQUEST_PER_HOST,
    "log_redelivery_dedup": S.LOG_REDELIVERY_DEDUP, "preview_rows": S.PREVIEW_ROWS, "row_count": S.ROW_COUNT,
    "log_ingest": S.LOG_INGEST, "log_ingest_strict": S.LOG_INGEST_STRICT, "log_report": S.LOG_REPORT,
    "log_hourly_requests": S.LOG_HOURLY_REQUESTS, "log_late_lines_by_file": S.LOG_LATE_LINES_BY_FILE,
    "log_status_by_hour_of_day": S.LOG_STATUS_BY_HOUR_OF_DAY, "log_host_sessions": S.LOG_HOST_SESSIONS,
    "log_host_session_summary": S.LOG_HOST_SESSION_SUMMARY, "log_next_pages": S.LOG_NEXT_PAGES,
    "log_unusual_hours": S.LOG_UNUSUAL_HOURS, "log_bad_line_templates": S.LOG_BAD_LINE_TEMPLATES,
    "log_range_unique_hosts": S.LOG_RANGE_UNIQUE_HOSTS,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, sf):
    root = data_root(sf)
    assert_same(getattr(J, name)(spark, root), PAIRS[name], root)


def test_strict_ingest_quarantines_the_rest(spark):
    root = data_root("odd")
    from quarry.session import new_run
    from quarry.sources.tables import read_access_log
    lines = read_access_log(spark, root)
    accepted, quarantined = J.ingest_log_strict(lines, f"{new_run(spark, 'test', 'test')}/strict")
    assert accepted.count() + quarantined.count() == lines.count()
    assert quarantined.where(F.size("bad_fields") == 0).count() == 0
    assert quarantined.where(F.col("line").isNull()).count() == 0


def test_ingest_rerun_replaces(spark):
    root = data_root("sf0.001")
    from quarry.session import new_run
    from quarry.sources.tables import read_access_log
    path = f"{new_run(spark, 'test', 'test')}/parsed"
    lines = read_access_log(spark, root)
    J.ingest_log(lines, path)
    with pytest.raises(Exception):
        J.ingest_log(lines, path)
    again = J.ingest_log(lines, path, mode="overwrite")
    assert again.count() == lines.count()


def test_approximate_reports_within_bounds(spark):
    root = data_root("sf0.01")
    parsed = J.parsed_log(spark, root, ())
    n = parsed.count()
    exact_hosts = parsed.where(F.col("host").isNotNull()).select("host").distinct().count()
    approx = J.log_approx_unique_hosts(spark, root).first().approx_hosts
    assert abs(approx - exact_hosts) <= 0.05 * exact_hosts
    exact = {r.uri: r.n for r in parsed.where(F.col("uri").isNotNull()).groupBy("uri").count()
             .withColumnRenamed("count", "n").collect()}
    got = {r.uri: r.n_est for r in J.log_approx_top_paths(spark, root).collect()}
    for uri, c in exact.items():
        if c >= 0.01 * n:
            assert uri in got
    for uri, est in got.items():
        assert exact[uri] >= 0.009 * n and abs(est - exact[uri]) <= 0.001 * n
    sizes = sorted(r.bytes for r in parsed.select("bytes").collect())
    for r in J.log_approx_size_quantiles(spark, root).collect():
        rank = sum(1 for b in sizes if b <= r.bytes)
        assert r.bytes in sizes and abs(rank - r.p * n) <= 0.01 * n + 1


def test_sampled_share_is_reproducible_and_close(spark):
    root = data_root("sf0.01")
    a = sorted(tuple(r) for r in J.log_sampled_status_share(spark, root).collect())
    b = sorted(tuple(r) for r in J.log_sampled_status_share(spark, root).collect())
    assert a == b
    parsed = J.parsed_log(spark, root, ())
    n = parsed.count()
    true = {r.status: r["count"] / n for r in parsed.groupBy("status").count().collect()}
    m = sum(r[1] for r in a)
    for status, _, est in a:
        s = true[status]
        assert abs(est - s) <= 4 * (s * (1 - s) / m) ** 0.5 + 1 / m


def test_sessions_split_at_the_gap(spark):
    def at(host, stamp, line_id):
        return (line_id, f'{host} - - [{stamp} -0400] "GET /x HTTP/1.0" 200 10')
    rows = [at("a", "01/Jul/1995:10:00:00", 1), at("a", "01/Jul/1995:10:00:00", 2),
            at("a", "01/Jul/1995:10:30:00", 3), at("a", "01/Jul/1995:11:00:01", 4),
            at("b", "01/Jul/1995:09:00:00", 5), at("a", "01/Jul/1995:10:29:59", 6)]
    rows.append(rows[0])  # a copy of line 1
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    got = sorted((r.host, r.session_start.isoformat(), r.n_requests)
                 for r in W.host_sessions(W.parse_log(df)).collect())
    assert got == [("a", "1995-07-01T14:00:00", 4), ("a", "1995-07-01T15:00:01", 1),
                   ("b", "1995-07-01T13:00:00", 1)]


def test_daily_unique_hosts_close_to_exact(spark):
    root = data_root("sf0.01")
    parsed = J.parsed_log(spark, root, ()).withColumn("day", F.try_to_date(F.substring("time_text", 1, 11), "dd/MMM/yyyy"))
    dated = parsed.where(F.col("day").isNotNull() & F.col("host").isNotNull())
    exact = {r.day: r.n for r in dated.groupBy("day").agg(F.countDistinct("host").alias("n")).collect()}
    rows = sorted(J.log_daily_unique_hosts(spark, root).collect(), key=lambda r: r.day)
    assert [r.day for r in rows] == sorted(exact)
    seen = set()
    for r in rows:
        assert abs(r.approx_hosts - exact[r.day]) <= 0.03 * exact[r.day] + 1
        seen |= {x.host for x in dated.where(F.col("day") == r.day).select("host").distinct().collect()}
        assert abs(r.approx_hosts_to_date - len(seen)) <= 0.03 * len(seen) + 1
