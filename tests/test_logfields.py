"""Log line parsing: each field on its own, defaults, bad_fields, strict modes."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import weblog as W

H = "a.org - - [01/Jul/1995:00:00:01 -0400]"

# (line, uri, status, bytes, bad_fields)
CASES = [
    (f'{H} "GET /a HTTP/1.0" 200 6245', "/a", 200, 6245, []),
    (f'{H} "GET /a HTTP/1.0" 404 -', "/a", 404, 0, ["bytes"]),
    (f'{H} "GET /a" 200 10', "/a", 200, 10, []),
    (f'{H} "GET /a b HTTP/1.0" 404 -', "/a", 404, 0, ["bytes"]),
    (f'{H} "GET" 400 -', None, 400, 0, ["uri", "bytes"]),
    (f'{H} "GET /a HTTP/1.0" 200', "/a", 200, 200, []),
    (f'{H} "GET /a HTTP/1.0" 200 10 ', "/a", 200, 0, ["bytes"]),
    (f'{H.replace("-0400", "+0200")} "GET /a HTTP/1.0" 200 10', "/a", 200, 10, []),
    ("garbage", None, 0, 0, ["host", "time_text", "uri", "status", "bytes"]),
    ("", None, 0, 0, ["host", "time_text", "uri", "status", "bytes"]),
    (f'{H} "GET /a HTTP/1.0" abc 10', "/a", 0, 10, ["status"]),
    (f'{H} "GET /a HTTP/1.0" 200 3000000000', "/a", 200, 3000000000, []),
    (f'{H} "GET /a HTTP/1.0" 200 10 "http://r/" "Mozilla/5.0 (X11)"', "/a", 0, 0, ["status", "bytes"]),
    (f'{H} "GET /a HTTP/1.0" 304 0', "/a", 304, 0, []),
    (f'{H} "GET /A?q=x%20y HTTP/1.0" 2OO 5', "/A?q=x%20y", 0, 5, ["status"]),
]


@pytest.fixture
def lines(spark):
    rows = [(i, "web00/access.log", line) for i, (line, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id bigint, log_file string, line string")


def test_lenient_fields(lines):
    got = {r.line_id: r for r in W.parse_log(lines, keep=["line_id"]).collect()}
    assert len(got) == len(CASES)
    for i, (line, uri, status, size, bad) in enumerate(CASES):
        r = got[i]
        assert (r.uri, r.status, r.bytes, list(r.bad_fields)) == (uri, status, size, bad), line
    assert got[0].host == "a.org"
    assert got[0].time_text == "01/Jul/1995:00:00:01 -0400"
    assert got[7].time_text.endswith("+0200")
    assert got[8].host is None and got[8].time_text is None


def test_tab_after_host(spark):
    df = spark.createDataFrame([(1, "f", 'h.org\t- - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 1')],
                               "line_id bigint, log_file string, line string")
    r = W.parse_log(df, keep=["line_id"]).first()
    assert r.host == "h.org" and r.uri == "/x" and list(r.bad_fields) == []


def test_strict_drop_keeps_clean_lines_only(lines):
    got = W.parse_log_strict(lines, on_error="drop", keep=["line_id"])
    clean = {i for i, c in enumerate(CASES) if not c[4]}
    assert {r.line_id for r in got.collect()} == clean
    assert "bad_fields" not in got.columns


def test_strict_raise_fails_even_when_columns_are_pruned(lines):
    with pytest.raises(Exception, match="unparsable log line"):
        W.parse_log_strict(lines, keep=["line_id"]).select("line_id").collect()


def test_strict_raise_passes_clean_input(lines):
    clean = lines.where(F.col("line_id") == 0)
    assert W.parse_log_strict(clean, keep=["line_id"]).count() == 1


def test_day_and_instant(spark):
    from quarry.functions.logfields import day_of, instant_of
    df = spark.createDataFrame([("18/Apr/2026:23:30:00 -0400",), ("31/Feb/2026:00:00:00 -0400",), (None,)], "t string")
    rows = df.select(day_of(F.col("t")).alias("d"), instant_of(F.col("t")).alias("i")).collect()
    assert str(rows[0].d) == "2026-04-18"
    assert rows[0].i.isoformat().startswith("2026-04-19T03:30")
    assert rows[1].d is None and rows[2].d is None and rows[2].i is None


def test_other_line_breaks_are_part_of_the_line(spark):
    # Made up for the test: a carriage return, NEL and U+2028 inside and at the end of lines.
    stamp = "[01/May/2026:00:00:01 -0400]"
    lines = [f'h.example - - {stamp} "GET /a{c}b HTTP/1.0" 200 17' for c in "\x85\u2028"]
    lines += [f'h.example -\r- {stamp} "GET /a HTTP/1.0" 200 17', f'h.example - - {stamp} "GET /a HTTP/1.0" 200 17\r']
    df = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, log_file string, line string")
    got = [(r.time_text, r.uri, r.status, r.bytes) for r in W.parse_log(df, keep=["line_id"]).orderBy("line_id").collect()]
    assert got == [(stamp[1:-1], uri, 200, size) for uri, size in
                   (("/a\x85b", 17), ("/a\u2028b", 17), ("/a", 17), ("/a", 0))]


def test_a_very_long_cut_line_takes_no_time(spark):
    import time
    df = spark.createDataFrame([(1, "f", 'h - - "GET ' + "/a-b" * 250_000)], "line_id long, log_file string, line string")
    start = time.monotonic()
    assert W.parse_log(df, keep=[]).first().uri is None
    assert time.monotonic() - start < 30
