"""Where jobs leave their tables and models, and how later jobs find them."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from quarry.plans import song_jobs, weblog_jobs
from quarry.session import last_output
from quarry.sources.tables import read_access_log
from quarry.sources.text import read_text_files, write_text_files
from quarry.streaming import log_streams
from tests.conftest import data_root


@pytest.fixture
def root(spark, tmp_dir):
    """Tables of this test alone, the log as a folder of several part files."""
    for name in ("access_log", "track_lines"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").repartition(3).write.parquet(
            f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_second_ingest_replaces_the_first(spark, root):
    first = rows(weblog_jobs.log_ingest(spark, root))
    assert rows(weblog_jobs.log_ingest(spark, root)) == first
    path = last_output(spark, "log_ingest", root, "parsed")
    assert rows(weblog_jobs.read_parsed(spark, path)) == first


def test_later_jobs_find_split_model_and_quarantine(spark, root):
    split = song_jobs.random_split(spark, root)
    assert rows(spark.read.parquet(last_output(spark, "random_split", root, "split"))) == rows(split)
    song_jobs.ridge_fit(spark, root)
    model = LinearRegressionModel.load(last_output(spark, "ridge_fit", root, "model"))
    for r in song_jobs.points_batch_score(spark, root).join(split, "line_no").limit(20).collect():
        want = np.dot(model.coefficients, r.features) + model.intercept
        assert abs(r.prediction - want) < 1e-9
    weblog_jobs.log_ingest_strict(spark, root)
    strict = spark.read.parquet(last_output(spark, "log_ingest_strict", root, "strict"))
    assert strict.where("outcome = 'quarantined'").count() > 0


@pytest.mark.parametrize("stream, batch", [
    (log_streams.log_stream_ingest, weblog_jobs.log_ingest),
    (log_streams.log_stream_dedup, weblog_jobs.log_redelivery_dedup),
    (log_streams.log_stream_hourly_requests, weblog_jobs.log_hourly_requests),
    (log_streams.log_stream_top_404_paths, weblog_jobs.log_top_404_paths)])
def test_streams_read_all_part_files_and_then_only_new_ones(spark, root, stream, batch):
    assert rows(stream(spark, root)) == rows(batch(spark, root))
    more = read_access_log(spark, root).limit(50).withColumn("line_id", F.col("line_id") + 10**12)
    more.coalesce(1).write.mode("append").parquet(f"{root}/access_log.parquet")
    assert rows(stream(spark, root)) == rows(batch(spark, root))


def test_reports_agree_on_lines_text_and_the_parsed_table(spark, root, tmp_dir):
    want = rows(weblog_jobs.log_report(spark, root))
    write_text_files(read_access_log(spark, root), f"{tmp_dir}/text")
    assert rows(weblog_jobs.log_report(spark, read_text_files(spark, f"{tmp_dir}/text"))) == want
    assert rows(weblog_jobs.log_report(spark, weblog_jobs.log_ingest(spark, root))) == want


def test_the_sample_does_not_depend_on_partitions(spark, root):
    found = []
    for size in ("16k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(rows(weblog_jobs.log_sampled_status_share(spark, root, 0.2)))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(found[0]) > 1


def test_empty_input_gives_empty_tables(spark, tmp_dir):
    for name in ("access_log", "track_lines"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_dir}/{name}.parquet")
    assert weblog_jobs.log_ingest_strict(spark, tmp_dir).count() == 0
    assert song_jobs.points_parse(spark, tmp_dir).count() == 0


def test_a_very_long_song_line_is_parsed_and_rejected_for_its_width(spark, tmp_dir):
    lines = [(i, f"{1990 + i}," + ",".join(["0.5"] * 12)) for i in range(20)]
    lines.append((99, "2001," + ",".join(["0.25"] * 20_000)))  # made up for the test
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tmp_dir}/track_lines.parquet")
    assert song_jobs.points_parse(spark, tmp_dir).where("line_no = 99").first().n_features == 20_000
    assert song_jobs.points_prepare(spark, tmp_dir).count() == 20
