"""The command-line runner lists jobs and writes a job's result."""

import os

from pyspark.sql import SparkSession

from quarry.__main__ import main
from quarry.plans.catalog import jobs
from tests.conftest import data_root


def test_run_writes_result(spark, tmp_dir, capsys):
    assert main(["list"]) == 0
    assert "log_top_hosts" in capsys.readouterr().out
    out = os.path.join(tmp_dir, "top_hosts")
    assert main(["log_top_hosts", "--root", data_root("sf0.001"), "--out", out]) == 0
    back = SparkSession.getActiveSession().read.parquet(out)
    assert back.columns == ["host", "n", "rank"] and back.count() == 10


def test_existing_output_is_replaced_only_on_request(spark, tmp_dir):
    import pytest
    out = os.path.join(tmp_dir, "status")
    args = ["log_status_counts", "--root", data_root("sf0.001"), "--out", out]
    assert main(args) == 0
    with pytest.raises(Exception):
        main(args)
    assert main(args + ["--overwrite"]) == 0
    assert SparkSession.getActiveSession().read.parquet(out).count() > 0


def test_log_reports_take_text_files_and_parsed_tables(spark, tmp_dir):
    from quarry.plans import weblog_jobs
    from quarry.session import last_output
    from quarry.sources.tables import read_access_log
    from quarry.sources.text import write_text_files
    root = data_root("sf0.001")
    write_text_files(read_access_log(spark, root), f"{tmp_dir}/text")
    weblog_jobs.log_ingest(spark, root)
    for option, source in (("--text", f"{tmp_dir}/text"), ("--parsed", last_output(spark, "log_ingest", root, "parsed"))):
        assert main(["log_top_hosts", option, source, "--out", f"{tmp_dir}/out{option}"]) == 0
        got = spark.read.parquet(f"{tmp_dir}/out{option}").collect()
        assert sorted(got) == sorted(weblog_jobs.log_top_hosts(spark, root).collect())
