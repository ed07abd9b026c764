"""Physical plan shapes the jobs rely on at scale."""

import re

from quarry.llm.filter_audit import audit_filters
from quarry.plans import weblog_jobs
from quarry.operators import weblog as W
from quarry.sources.tables import read_access_log
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_without_global_sort_or_python(spark):
    text = plan(weblog_jobs.log_top_404_paths(spark, data_root("sf0.01")))
    assert "TakeOrderedAndProject" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "rangepartitioning" not in text.lower()


def test_report_counts_read_the_log_once(spark):
    parsed = W.parse_log(read_access_log(spark, data_root("sf0.01")), keep=[])
    text = plan(weblog_jobs.report_counts(parsed))
    assert text.count("FileScan parquet") == 1


def test_host_report_runs_only_the_host_pattern(spark):
    text = plan(W.top_hosts(W.parse_log(read_access_log(spark, data_root("sf0.01"))), 10))
    assert text.count("regexp_extract") == 1 and "^(\\S++)\\s" in text


def test_aggregations_combine_map_side(spark):
    text = plan(W.top_hosts(W.parse_log(read_access_log(spark, data_root("sf0.01"))), 10))
    assert "partial_count" in text


def test_rejected_lines_never_gather_by_their_number_of_words(spark):
    lines = spark.createDataFrame([(1, "a.log", "no stamp")], "line_id long, log_file string, line string")
    text = plan(W.bad_line_templates(lines))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_filter_audit_shuffles_no_texts(spark):
    docs = spark.createDataFrame([(1, "some text", "web")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    text = plan(audit_filters(docs, labels))
    shuffled = re.findall(r"Exchange hashpartitioning\(key.*\n(.*)", text)
    assert shuffled and all("regexp_extract_all" in below for below in shuffled)
