"""Empty inputs: reports follow SQL (NULL aggregates or no rows); training raises."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import points as P
from quarry.operators import regression as R
from quarry.operators import weblog as W
from quarry.operators.day_hosts import range_unique_hosts, update_day_hosts
from quarry.operators.visits import page_steps
from quarry.plans import weblog_jobs as J


@pytest.fixture
def no_lines(spark):
    return spark.createDataFrame([], "line_id bigint, log_file string, line string")


def test_log_reports_on_empty_log(no_lines):
    parsed = W.parse_log(no_lines)
    stats = W.content_size_stats(parsed).first()
    assert (stats.min_bytes, stats.max_bytes, stats.avg_bytes) == (None, None, None)
    assert W.status_counts(parsed).count() == 0
    assert W.hosts_over_threshold(parsed, 0).count() == 0
    assert W.unique_hosts(parsed).first().unique_hosts == 0
    assert W.count_status(parsed).first().n_404 == 0
    assert W.status_share(parsed).count() == 0
    report = J.build_report(J.report_counts(parsed)).collect()
    assert {r.report for r in report} == {"size", "unique_hosts", "count_404"}


def test_visits_ranges_and_findings_on_empty_log(spark, no_lines, tmp_dir):
    parsed = W.with_day(W.parse_log(no_lines))
    assert W.host_sessions(parsed).count() == 0
    assert page_steps(parsed).count() == 0
    assert W.unusual_hours(parsed).count() == 0
    assert W.bad_line_templates(no_lines).count() == 0
    assert range_unique_hosts(update_day_hosts(parsed, f"{tmp_dir}/hosts")).count() == 0


def test_training_on_empty_input_raises(spark):
    lines = spark.createDataFrame([(1, "year,a")], "line_no bigint, line string")
    with pytest.raises(ValueError):
        P.prepare_points(lines)
    empty = spark.createDataFrame([], "line_no bigint, label double, features array<double>, split string")
    with pytest.raises(ValueError):
        R.moments(empty, 3)
    with pytest.raises(ValueError):
        R.ridge_cv(empty.withColumn("fold", F.lit(0)), 3)
