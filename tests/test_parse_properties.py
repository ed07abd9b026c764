"""Random log-like lines: the Spark parser and the reference SQL agree on every field."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import weblog as W
from quarry.plans.weblog_sql import LOG_PARSE_LENIENT
from tests.oracle import assert_same

# Made-up fragments of access-log lines, valid and broken, for building test lines.
HOSTS = ["a.org", "ws1.Dept3.Example.EDU", "10.0.0.7", "", "-", "hé.net"]
STAMPS = ["[01/Jul/1995:00:00:01 -0400]", "[18/Apr/2026:23:59:59 +0200]", "[1/Jul/1995:00:00:01 -0400]",
          "[01/Jul/1995:00:00:01]", "", "[31/Feb/2026:00:00:00 -0400] [01/Jul/1995:00:00:02 +0000]"]
REQUESTS = ['"GET /a HTTP/1.0"', '"GET /café?q=1 HTTP/1.0"', '"GET /a b HTTP/1.0"', '"GET"', '"POST /x"',
            '"GET /x HTTP/1.0', '"" ', '"GET /q?' + "x" * 300 + ' HTTP/1.0"']
STATUSES = ["200", "404", "2OO", "-", "", "abc", "99999999999", "+200", "0304"]
SIZES = ["6245", "-", "0", "3000000000", "99999999999999999999", "", "12 ", '"http://r/" "Mozilla/4.0 (X)"']
SEPS = [" ", "\t", "  ", "\x00"]

line = st.builds(
    lambda h, s1, t, s2, r, s3, c, s4, b: f"{h}{s1}- -{s2}{t}{s2}{r}{s3}{c}{s4}{b}",
    st.sampled_from(HOSTS), st.sampled_from(SEPS), st.sampled_from(STAMPS), st.sampled_from(SEPS),
    st.sampled_from(REQUESTS), st.sampled_from(SEPS), st.sampled_from(STATUSES), st.sampled_from(SEPS),
    st.sampled_from(SIZES))


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_spark_and_sql_agree(spark, tmp_dir, lines):
    root = os.path.join(tmp_dir, f"case-{abs(hash(tuple(lines)))}")
    os.makedirs(root, exist_ok=True)
    table = pa.table({"line_id": pa.array(range(len(lines)), pa.int64()),
                      "log_file": pa.array(["web00/access-1995-07-01.log"] * len(lines)),
                      "line": pa.array(lines)})
    pq.write_table(table, os.path.join(root, "access_log.parquet"))
    df = spark.createDataFrame(table.to_pandas())
    assert_same(W.parse_log(df, keep=["line_id"]), LOG_PARSE_LENIENT, root, tables=("access_log",))


# Made-up fields of song lines: numbers in several spellings, blanks and junk.
FIELDS = ["2001", "2001.0", " 1999 ", "0.5", ".5", "5.", "-3", "+2", "1e-2", "1E+2", "3.5e400", "",
          " ", "NA", "?", "nan", "inf", "1 2", "\t7", "0x10", "1.2.3", "١٢"]

song_line = st.builds(lambda fields, commas: ",".join(fields) + "," * commas,
                      st.lists(st.sampled_from(FIELDS), min_size=0, max_size=6), st.integers(0, 2))


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(song_line, min_size=1, max_size=80))
def test_point_parser_agrees_with_sql(spark, tmp_dir, lines):
    from quarry.operators.points import valid_points
    from quarry.plans.song_sql import POINTS_PARSE
    root = os.path.join(tmp_dir, f"points-{abs(hash(tuple(lines)))}")
    os.makedirs(root, exist_ok=True)
    table = pa.table({"line_no": pa.array(range(len(lines)), pa.int64()), "line": pa.array(lines)})
    pq.write_table(table, os.path.join(root, "track_lines.parquet"))
    df = spark.createDataFrame(table.to_pandas())
    assert_same(valid_points(df, on_error="drop"), POINTS_PARSE, root, tables=("track_lines",))
