"""Reference SQL (DuckDB dialect) for the access-log jobs, over a table named ``access_log``.

The tests run these statements in DuckDB on the same input and compare their
rows with the Spark jobs. They state what each job returns, independently of
how the Spark job computes it.
"""

PARSED_ACCESS_LOG = r"""
SELECT line_id, log_file, host, time_text, uri,
       COALESCE(status_raw, 0) AS status,
       COALESCE(bytes_raw, 0) AS bytes,
       list_filter([CASE WHEN host IS NULL THEN 'host' END,
                    CASE WHEN time_text IS NULL THEN 'time_text' END,
                    CASE WHEN uri IS NULL THEN 'uri' END,
                    CASE WHEN status_raw IS NULL THEN 'status' END,
                    CASE WHEN bytes_raw IS NULL THEN 'bytes' END], lambda x: x IS NOT NULL) AS bad_fields,
       line
FROM (
  SELECT line_id, log_file, line,
         NULLIF(regexp_extract(line, '^(\S+)\s', 1), '') AS host,
         NULLIF(regexp_extract(line, '^.*\[(\d{2}/\w{3}/\d{4}(?::\d{2}){3} [+-]\d{4})\]', 1), '') AS time_text,
         NULLIF(regexp_extract(line, '^.*"\w+\s+(\S+).*"', 1), '') AS uri,
         CASE WHEN regexp_matches(regexp_extract(line, '^.*"\s+(\S+)', 1), '^[+-]?\d+$')
              THEN TRY_CAST(regexp_extract(line, '^.*"\s+(\S+)', 1) AS INTEGER) END AS status_raw,
         TRY_CAST(regexp_extract(line, '\s(\d+)$', 1) AS BIGINT) AS bytes_raw
  FROM access_log
)
"""

_WITH = "WITH parsed AS (" + PARSED_ACCESS_LOG + ")\n"

LOG_PARSE_LENIENT = _WITH + """
SELECT line_id, host, time_text, uri, status, bytes, bad_fields FROM parsed"""

LOG_TEXT_IMPORT = _WITH + """
SELECT log_file, host, time_text, uri, status, bytes, bad_fields,
       CAST(try_strptime(substr(time_text, 1, 11), '%d/%b/%Y') AS DATE) AS day
FROM parsed"""

LOG_PARSE_STRICT_DROP = _WITH + """
SELECT line_id, host, time_text, uri, status, bytes FROM parsed WHERE len(bad_fields) = 0"""

LOG_INGEST = _WITH + """
SELECT line_id, log_file, host, time_text, uri, status, bytes, bad_fields,
       CAST(try_strptime(substr(time_text, 1, 11), '%d/%b/%Y') AS DATE) AS day
FROM parsed"""

LOG_FILTER_404 = _WITH + """
SELECT line_id, host, time_text, uri, status, bytes, bad_fields FROM parsed WHERE status = 404"""

LOG_CONTENT_SIZE_STATS = _WITH + """
SELECT min(bytes) AS min_bytes, max(bytes) AS max_bytes, CAST(avg(bytes) AS DOUBLE) AS avg_bytes FROM parsed"""

LOG_STATUS_COUNTS = _WITH + """
SELECT status, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT status, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, status) AS rank
  FROM parsed GROUP BY status) WHERE rank <= 100"""

LOG_STATUS_COUNTS_SORTED = _WITH + """
SELECT status, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*), status) AS INTEGER) AS rank
FROM parsed GROUP BY status"""

LOG_STATUS_SHARE = _WITH + """
SELECT status, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM parsed GROUP BY status"""

LOG_UNIQUE_HOSTS = _WITH + """
SELECT CAST(count(*) AS BIGINT) AS unique_hosts FROM (SELECT DISTINCT host FROM parsed)"""

LOG_404_COUNT = _WITH + """
SELECT CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS n_404 FROM parsed"""

LOG_404_PATHS = _WITH + """
SELECT uri, count(*) AS n FROM parsed WHERE status = 404
GROUP BY uri ORDER BY uri ASC NULLS LAST LIMIT 40"""


def _top(where: str, key: str, k: int) -> str:
    return _WITH + f"""
SELECT {key}, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {key}, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, {key} ASC NULLS LAST) AS rank
  FROM parsed {where} GROUP BY {key}) WHERE rank <= {k}"""


LOG_TOP_HOSTS = _top("", "host", 10)
LOG_TOP_ERROR_PATHS = _top("WHERE status <> 200", "uri", 10)
LOG_TOP_404_PATHS = _top("WHERE status = 404", "uri", 20)

LOG_HOSTS_OVER_THRESHOLD = _WITH + """
SELECT host, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, host ASC NULLS LAST) AS INTEGER) AS rank
FROM parsed GROUP BY host HAVING count(*) > 10"""

LOG_HOST_STATUS_MATRIX = _WITH + """
, top AS (
  SELECT host, CAST(row_number() OVER (ORDER BY count(*) DESC, host ASC NULLS LAST) AS INTEGER) AS host_rank
  FROM parsed GROUP BY host ORDER BY host_rank LIMIT 10)
SELECT p.host, p.status, count(*) AS n, t.host_rank
FROM parsed p JOIN top t ON p.host IS NOT DISTINCT FROM t.host
GROUP BY p.host, p.status, t.host_rank"""

LOG_ERROR_PATH_STATUS_COUNTS = _WITH + """
SELECT uri, status, count(*) AS n FROM parsed WHERE status <> 200 GROUP BY uri, status"""

LOG_HOST_BYTES_TOTALS = _WITH + """
SELECT host, n, total_bytes, total_bytes / n AS avg_bytes, CAST(rank AS INTEGER) AS rank FROM (
  SELECT host, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS total_bytes,
         row_number() OVER (ORDER BY sum(bytes) DESC, host ASC NULLS LAST) AS rank
  FROM parsed GROUP BY host) WHERE rank <= 10"""

LOG_DAILY_STATUS_COUNTS = _WITH + """
SELECT CAST(try_strptime(substr(time_text, 1, 11), '%d/%b/%Y') AS DATE) AS day, status, count(*) AS n
FROM parsed GROUP BY ALL"""

LOG_BAD_FIELD_SUMMARY = _WITH + """
SELECT bad_fields, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, bad_fields) AS INTEGER) AS rank
FROM parsed GROUP BY bad_fields"""

LOG_PARSE_QUALITY_BY_FILE = _WITH + """
SELECT log_file, count(*) AS n_lines,
       count(*) FILTER (WHERE len(bad_fields) = 0) AS n_clean,
       count(*) FILTER (WHERE list_contains(bad_fields, 'host')) AS bad_host,
       count(*) FILTER (WHERE list_contains(bad_fields, 'time_text')) AS bad_time,
       count(*) FILTER (WHERE list_contains(bad_fields, 'uri')) AS bad_uri,
       count(*) FILTER (WHERE list_contains(bad_fields, 'status')) AS bad_status,
       count(*) FILTER (WHERE list_contains(bad_fields, 'bytes')) AS bad_bytes
FROM parsed GROUP BY log_file"""

LOG_FIRST_REQUEST_PER_HOST = _WITH + """
SELECT host, line_id, uri, time_text FROM (
  SELECT host, line_id, uri, time_text,
         row_number() OVER (PARTITION BY host ORDER BY line_id) AS r FROM parsed) WHERE r = 1"""

LOG_SECOND_TO_LAST_REQUEST_PER_HOST = _WITH + """
, req AS (SELECT DISTINCT host, line_id, uri FROM parsed WHERE host IS NOT NULL),
ranked AS (SELECT host, line_id, uri, row_number() OVER (PARTITION BY host ORDER BY line_id DESC) AS r,
                  count(*) OVER (PARTITION BY host) AS n_requests FROM req)
SELECT h.host, h.n_requests, s.line_id, s.uri
FROM (SELECT DISTINCT host, n_requests FROM ranked) h
LEFT JOIN (SELECT host, line_id, uri FROM ranked WHERE r = 2) s ON h.host = s.host"""

LOG_REDELIVERY_DEDUP = """
SELECT DISTINCT line_id, log_file, line FROM access_log"""

LOG_INGEST_STRICT = LOG_PARSE_STRICT_DROP

PREVIEW_ROWS = """
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS rank, line_id, line
FROM access_log ORDER BY line_id LIMIT 5"""

ROW_COUNT = """
SELECT 'access_log' AS table_name, count(*) AS n FROM access_log
UNION ALL SELECT 'track_lines', count(*) FROM track_lines"""

LOG_REPORT = _WITH + """
, counts AS (SELECT status, count(*) AS n FROM parsed GROUP BY status),
hosts AS (SELECT host, count(*) AS n FROM parsed GROUP BY host),
errs AS (SELECT uri, count(*) AS n FROM parsed WHERE status <> 200 GROUP BY uri),
nf AS (SELECT uri, count(*) AS n FROM parsed WHERE status = 404 GROUP BY uri)
SELECT 'size' AS report, CAST(NULL AS INTEGER) AS rank, 'min' AS item, CAST(min(bytes) AS DOUBLE) AS value FROM parsed
UNION ALL SELECT 'size', NULL, 'max', CAST(max(bytes) AS DOUBLE) FROM parsed
UNION ALL SELECT 'size', NULL, 'avg', CAST(avg(bytes) AS DOUBLE) FROM parsed
UNION ALL SELECT * FROM (SELECT 'status', CAST(row_number() OVER (ORDER BY n DESC, status) AS INTEGER) AS r,
                         CAST(status AS VARCHAR), CAST(n AS DOUBLE) FROM counts) WHERE r <= 100
UNION ALL SELECT * FROM (SELECT 'top_host', CAST(row_number() OVER (ORDER BY n DESC, host ASC NULLS LAST) AS INTEGER) AS r,
                         host, CAST(n AS DOUBLE) FROM hosts) WHERE r <= 10
UNION ALL SELECT * FROM (SELECT 'error_path', CAST(row_number() OVER (ORDER BY n DESC, uri ASC NULLS LAST) AS INTEGER) AS r,
                         uri, CAST(n AS DOUBLE) FROM errs) WHERE r <= 10
UNION ALL SELECT 'unique_hosts', NULL, NULL, CAST(count(*) AS DOUBLE) FROM hosts
UNION ALL SELECT 'count_404', NULL, NULL, CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) FROM parsed
UNION ALL SELECT * FROM (SELECT 'path_404', CAST(row_number() OVER (ORDER BY uri ASC NULLS LAST) AS INTEGER) AS r,
                         uri, CAST(n AS DOUBLE) FROM nf) WHERE r <= 40
UNION ALL SELECT * FROM (SELECT 'top_404_path', CAST(row_number() OVER (ORDER BY n DESC, uri ASC NULLS LAST) AS INTEGER) AS r,
                         uri, CAST(n AS DOUBLE) FROM nf) WHERE r <= 20"""

LOG_HOURLY_REQUESTS = _WITH + """
, timed AS (SELECT try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AS ts, status, bytes FROM parsed)
SELECT CAST(date_trunc('hour', timezone('UTC', ts)) AS TIMESTAMP) AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE status <> 200) AS n_error, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM timed WHERE ts IS NOT NULL GROUP BY 1"""

LOG_STREAM_STATUS_COUNTS = _WITH + """
SELECT status, count(*) AS n FROM parsed GROUP BY status"""

LOG_STREAM_UNIQUE_HOSTS = _WITH + """
SELECT host, min(line_id) AS first_line_id, count(*) AS n FROM parsed GROUP BY host"""


LOG_LATE_LINES_BY_FILE = _WITH + """
, d AS (SELECT log_file,
               CAST(try_strptime(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d') AS DATE) AS file_day,
               CAST(try_strptime(substr(time_text, 1, 11), '%d/%b/%Y') AS DATE) AS day
        FROM parsed)
SELECT log_file, count(*) AS n_lines, count(day) AS n_dated,
       count(*) FILTER (WHERE file_day - day > 0) AS n_early_stamp,
       count(*) FILTER (WHERE file_day - day < 0) AS n_future_stamp,
       CAST(max(CASE WHEN file_day - day > 0 THEN file_day - day END) AS INTEGER) AS max_days_late
FROM d GROUP BY log_file"""

LOG_STATUS_BY_HOUR_OF_DAY = _WITH + """
SELECT CAST(substr(time_text, 13, 2) AS INTEGER) AS hour, count(*) AS n,
       count(*) FILTER (WHERE status <> 200) AS n_error,
       count(*) FILTER (WHERE status <> 200) / count(*) AS error_share
FROM parsed WHERE time_text IS NOT NULL GROUP BY 1"""

LOG_HOST_SESSIONS = _WITH + """
, req AS (SELECT DISTINCT ON (line_id) line_id, host, bytes,
                 CAST(timezone('UTC', try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS ts
          FROM parsed WHERE host IS NOT NULL),
valid AS (SELECT * FROM req WHERE ts IS NOT NULL),
flagged AS (SELECT host, ts, bytes,
                   CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts, line_id) IS NULL
                          OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts, line_id)) > 1800
                        THEN 1 ELSE 0 END AS start
            FROM valid),
numbered AS (SELECT host, ts, bytes,
                    sum(start) OVER (PARTITION BY host ORDER BY ts, start DESC ROWS UNBOUNDED PRECEDING) AS s
             FROM flagged)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, s"""

LOG_HOST_SESSION_SUMMARY = "WITH sessions AS (" + LOG_HOST_SESSIONS + """)
SELECT host, count(*) AS n_sessions, CAST(sum(n_requests) AS BIGINT) AS n_requests,
       avg(epoch(session_end) - epoch(session_start)) AS mean_session_seconds,
       CAST(median(epoch(session_end) - epoch(session_start)) AS DOUBLE) AS median_session_seconds,
       sum(n_requests) / count(*) AS requests_per_session
FROM sessions GROUP BY host"""

LOG_DAILY_REPORT = _WITH + """
, dated AS (SELECT *, CAST(try_strptime(substr(time_text, 1, 11), '%d/%b/%Y') AS DATE) AS day FROM parsed)
, items AS (
  SELECT day, 'status' AS report, CAST(status AS VARCHAR) AS item, count(*) AS n FROM dated GROUP BY day, status
  UNION ALL SELECT day, 'top_host', host, count(*) FROM dated GROUP BY day, host
  UNION ALL SELECT day, 'error_path', uri, count(*) FROM dated WHERE status <> 200 GROUP BY day, uri
  UNION ALL SELECT day, 'top_404_path', uri, count(*) FROM dated WHERE status = 404 GROUP BY day, uri)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, report ORDER BY n DESC,
    CASE WHEN report = 'status' THEN CAST(item AS INTEGER) END, item ASC NULLS LAST) AS r FROM items)
SELECT day, report, CAST(r AS INTEGER) AS rank, item, CAST(n AS DOUBLE) AS value FROM ranked
WHERE r <= CASE report WHEN 'status' THEN 100 WHEN 'top_404_path' THEN 20 ELSE 10 END
UNION ALL SELECT * FROM (
  SELECT day, 'path_404', CAST(row_number() OVER (PARTITION BY day ORDER BY item ASC NULLS LAST) AS INTEGER) AS r,
         item, CAST(n AS DOUBLE) FROM items WHERE report = 'top_404_path') WHERE r <= 40
UNION ALL SELECT day, 'size', NULL, 'min', CAST(min(bytes) AS DOUBLE) FROM dated GROUP BY day
UNION ALL SELECT day, 'size', NULL, 'max', CAST(max(bytes) AS DOUBLE) FROM dated GROUP BY day
UNION ALL SELECT day, 'size', NULL, 'avg', CAST(avg(bytes) AS DOUBLE) FROM dated GROUP BY day
UNION ALL SELECT day, 'unique_hosts', NULL, NULL, CAST(count(*) AS DOUBLE) FROM items WHERE report = 'top_host' GROUP BY day
UNION ALL SELECT day, 'count_404', NULL, NULL, CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) FROM dated GROUP BY day"""

_TIMED = _WITH + """
, timed AS (SELECT *, CAST(timezone('UTC', try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS ts
            FROM parsed)
, once AS (SELECT DISTINCT ON (line_id) * FROM timed)"""

LOG_STREAM_HOST_SESSIONS = _TIMED + """
, gaps AS (SELECT host, ts, bytes, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts)) AS away
           FROM timed WHERE host IS NOT NULL AND ts IS NOT NULL)
, numbered AS (SELECT *, sum(CASE WHEN away <= 1800 THEN 0 ELSE 1 END)
                           OVER (PARTITION BY host ORDER BY ts RANGE UNBOUNDED PRECEDING) AS s FROM gaps)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, s"""

LOG_RANGE_UNIQUE_HOSTS = _WITH + """
, seen AS (SELECT DISTINCT CAST(try_strptime(substr(time_text, 1, 11), '%d/%b/%Y') AS DATE) AS day,
                  coalesce('host ' || host, 'none') AS host FROM parsed)
, days AS (SELECT DISTINCT day FROM seen WHERE day IS NOT NULL)
SELECT a.day AS from_day, b.day AS to_day, count(DISTINCT host) AS unique_hosts
FROM days a JOIN days b ON a.day <= b.day JOIN seen ON seen.day BETWEEN a.day AND b.day GROUP BY a.day, b.day"""

LOG_UNUSUAL_HOURS = _TIMED + """
, counted AS (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n, count(*) FILTER (WHERE status <> 200) AS n_error
              FROM once WHERE ts IS NOT NULL GROUP BY 1)
, hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counted)
, measured AS (
  SELECT 'requests' AS measure, hour_start, coalesce(n, 0) AS n FROM hours LEFT JOIN counted USING (hour_start)
  UNION ALL SELECT 'errors', hour_start, coalesce(n_error, 0) FROM hours LEFT JOIN counted USING (hour_start))
, usual AS (SELECT *, CAST(median(n) OVER (PARTITION BY measure, dayofweek(hour_start), hour(hour_start)) AS DOUBLE)
                        AS expected FROM measured)
, spreads AS (SELECT *, median(abs(n - expected)) OVER (PARTITION BY measure, dayofweek(hour_start), hour(hour_start))
                          AS spread FROM usual)
SELECT *, abs(n - expected) > 5 * greatest(spread, sqrt(expected), 1) AS unusual FROM spreads"""

LOG_BAD_LINE_TEMPLATES = _WITH + """
, bad AS (SELECT row_number() OVER () AS r, line_id, log_file,
                 list_filter(string_split_regex(line, '[ \\t]+'), lambda w: w <> '') AS words
          FROM parsed WHERE len(bad_fields) > 0)
, placed AS (SELECT r, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM bad)
, shared AS (SELECT size, place, word FROM placed GROUP BY size, place, word
             HAVING count(*) * 5 >= (SELECT count(*) FROM bad WHERE len(words) = placed.size))
, forms AS (SELECT r, string_agg(CASE WHEN s.word IS NULL THEN '<*>' ELSE p.word END, ' ' ORDER BY place) AS template
            FROM placed p LEFT JOIN shared s USING (size, place, word) GROUP BY r)
SELECT coalesce(template, '') AS template, count(*) AS n, count(DISTINCT log_file) AS n_files,
       min(line_id) AS first_line_id
FROM bad LEFT JOIN forms USING (r) GROUP BY 1"""

LOG_NEXT_PAGES = _TIMED + """
, asked AS (SELECT line_id, host, ts, string_split(uri, '?')[1] AS page FROM once
            WHERE host IS NOT NULL AND ts IS NOT NULL AND status IN (200, 304))
, pages AS (SELECT host, page, ts, lag(page) OVER w AS earlier, lag(ts) OVER w AS earlier_ts,
                   lead(ts) OVER w AS later_ts
            FROM asked WHERE regexp_matches(lower(page), '(/|[.]html?)$')
            WINDOW w AS (PARTITION BY host ORDER BY ts, line_id))
, steps AS (
  SELECT CASE WHEN epoch(ts) - epoch(earlier_ts) <= 1800 THEN earlier END AS from_page, page AS to_page FROM pages
  UNION ALL SELECT page, NULL FROM pages WHERE later_ts IS NULL OR epoch(later_ts) - epoch(ts) > 1800)
SELECT from_page, to_page, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY from_page, to_page"""
