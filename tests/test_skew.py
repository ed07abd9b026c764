"""Heavily skewed input: one host sends a third of all requests and one line is delivered
as a third of all rows. Results must still equal the reference SQL."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans import weblog_jobs as J
from quarry.plans import weblog_sql as S
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def skewed_root():
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids, files, lines = [], [], []
    n = 9000
    for i in range(n):
        # Made-up requests: hosts, URIs and statuses cycle; every third line is the hot proxy.
        host = "proxy.example.edu" if i % 3 == 0 else f"h{i % 401}.example.org"
        status = (200, 404, 304, 500)[i % 4]
        ids.append(i)
        files.append(f"web0{i % 2}/access-2026-04-{18 + i % 3}.log")
        lines.append(f'{host} - - [{18 + i % 3}/Apr/2026:10:{i % 60:02d}:00 -0400] "GET /p/{i % 97} HTTP/1.0" '
                     f'{status} {i % 5000}')
    hot = 'x.org - - [18/Apr/2026:10:00:00 -0400] "GET /again HTTP/1.0" 404 -'
    for _ in range(n // 2):
        ids.append(10**9)
        files.append("web00/access-2026-04-18.log")
        lines.append(hot)
    table = pa.table({"line_id": pa.array(ids, pa.int64()), "log_file": files, "line": lines})
    pq.write_table(table, os.path.join(root, "access_log.parquet"), row_group_size=2000)
    return root


PAIRS = {"log_top_hosts": S.LOG_TOP_HOSTS, "log_second_to_last_request_per_host": S.LOG_SECOND_TO_LAST_REQUEST_PER_HOST,
         "log_first_request_per_host": S.LOG_FIRST_REQUEST_PER_HOST, "log_redelivery_dedup": S.LOG_REDELIVERY_DEDUP,
         "log_top_404_paths": S.LOG_TOP_404_PATHS, "log_host_status_matrix": S.LOG_HOST_STATUS_MATRIX,
         "log_hosts_over_threshold": S.LOG_HOSTS_OVER_THRESHOLD, "log_report": S.LOG_REPORT,
         "log_unique_hosts": S.LOG_UNIQUE_HOSTS, "log_host_sessions": S.LOG_HOST_SESSIONS,
         "log_next_pages": S.LOG_NEXT_PAGES}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_skewed_input(spark, skewed_root, name):
    assert_same(getattr(J, name)(spark, skewed_root), PAIRS[name], skewed_root, tables=("access_log",))


def test_approx_top_paths_on_skewed_input(spark, skewed_root):
    got = {r.uri: r.n_est for r in J.log_approx_top_paths(spark, skewed_root).collect()}
    assert got["/again"] == 4500
