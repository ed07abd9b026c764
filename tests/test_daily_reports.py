"""Reports that are broken down by request day or by release decade."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.day_hosts import range_unique_hosts, update_day_hosts
from quarry.plans import song_jobs, weblog_jobs, weblog_sql
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_every_day_has_the_report_of_its_rows(spark, root):
    assert_same(weblog_jobs.log_daily_report(spark, root), weblog_sql.LOG_DAILY_REPORT, root)


def test_late_lines_correct_only_their_own_days(spark, root, tmp_dir):
    parsed = weblog_jobs.log_ingest(spark, root)
    late = (F.col("line_id") % 7 == 0) & F.coalesce(F.dayofmonth("day") % 2 == 0, F.lit(True))
    weblog_jobs.update_daily_reports(parsed.where(~late), f"{tmp_dir}/daily")
    updated = weblog_jobs.update_daily_reports(parsed, f"{tmp_dir}/daily", added=parsed.where(late))
    assert_same(updated, weblog_sql.LOG_DAILY_REPORT, root)
    parts = spark.read.parquet(f"{tmp_dir}/daily")
    touched = {r.day for r in parsed.where(late).select("day").distinct().collect()}
    assert {r.day for r in parts.where("_seq = 1").collect()} == touched
    assert len(touched) < parts.where("_seq = 0").count()


def test_day_hosts_from_late_batches_equal_one_batch(spark, root, tmp_dir):
    parsed = weblog_jobs.log_ingest(spark, root)
    late = (F.col("line_id") % 5 == 0) & (F.dayofmonth("day") % 3 == 0)
    update_day_hosts(parsed.where(~late), f"{tmp_dir}/hosts")
    update_day_hosts(parsed, f"{tmp_dir}/hosts")
    again = update_day_hosts(parsed, f"{tmp_dir}/hosts")
    assert_same(range_unique_hosts(again), weblog_sql.LOG_RANGE_UNIQUE_HOSTS, root)
    parts = spark.read.parquet(f"{tmp_dir}/hosts/days")
    corrected = {r.day for r in parts.where("_seq = 1").collect()}
    assert corrected == {r.day for r in parsed.where(late).select("day").distinct().collect()}
    assert parts.agg(F.max("_seq")).first()[0] == 1


def test_decade_errors_add_up_to_the_test_error(spark, root):
    rows = song_jobs.song_error_by_decade(spark, root).collect()
    whole = {r.model: r.rmse for r in song_jobs.model_comparison(spark, root).where("split = 'test'").collect()}
    points = song_jobs.points_prepare(spark, root).where("split = 'test'").count()
    assert all(r.decade % 10 == 0 and r.decade > 1900 for r in rows)
    for model, rmse in whole.items():
        mine = [r for r in rows if r.model == model]
        assert sum(r.n for r in mine) == points
        assert (sum(r.n * r.rmse ** 2 for r in mine) / points) ** 0.5 == pytest.approx(rmse, rel=1e-6)
