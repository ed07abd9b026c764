"""Reference SQL (DuckDB dialect) for the song-year preparation and scoring jobs, over ``track_lines``.

Splits use the same md5 rule as ``quarry.operators.points.unit_hash``, so both
engines put every line in the same split.
"""

VALID_POINTS = r"""
SELECT line_no, nums[1] AS label, nums[2:] AS features, CAST(len(nums) - 1 AS INTEGER) AS n_features
FROM (
  SELECT line_no,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
           lambda f: CASE WHEN regexp_matches(f, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                          THEN TRY_CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS nums
  FROM track_lines)
WHERE len(nums) > 0 AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND isfinite(x)))
"""


def _unit(salt: str) -> str:
    return (f"CAST(CAST(('0x' || substr(md5('{salt}:' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE)"
            " / CAST(4294967296 AS DOUBLE)")


SPLIT_OF = (f"CASE WHEN {_unit('42')} < CAST(0.8 AS DOUBLE) THEN 'train' "
            f"WHEN {_unit('42')} < CAST(0.9 AS DOUBLE) THEN 'val' ELSE 'test' END")

PREPARED_POINTS = """
WITH v AS (""" + VALID_POINTS + """),
first AS (SELECT n_features AS d FROM v ORDER BY line_no LIMIT 1),
kept AS (SELECT v.* FROM v, first WHERE v.n_features = first.d),
off AS (SELECT min(label) AS o FROM kept)
SELECT line_no, label - o AS label, features, """ + SPLIT_OF + """ AS split FROM kept, off
"""

_WITH_V = "WITH v AS (" + VALID_POINTS + ")\n"
_WITH_P = "WITH p AS (" + PREPARED_POINTS + ")\n"

POINTS_PARSE = _WITH_V + "SELECT line_no, label, features, n_features FROM v"

POINTS_INSPECT_FIRST = _WITH_V + "SELECT line_no, label, features, n_features FROM v ORDER BY line_no LIMIT 1"

LABEL_RANGE = _WITH_V + """
SELECT min(label) AS min_label, max(label) AS max_label, min(label) - min(label) AS min_shifted,
       max(label) - min(label) AS max_shifted FROM v"""

LABEL_SHIFT = _WITH_V + """
, off AS (SELECT min(label) AS o FROM v)
SELECT line_no, label - o AS label, features, o AS offset FROM v, off"""

RANDOM_SPLIT = _WITH_V + """
, off AS (SELECT min(label) AS o FROM v)
SELECT line_no, label - o AS label, features, """ + SPLIT_OF + """ AS split FROM v, off"""

SPLIT_AUDIT = "WITH s AS (" + RANDOM_SPLIT + """)
SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'val') AS n_val,
       count(*) FILTER (WHERE split = 'test') AS n_test, count(*) AS n_sum, count(*) AS n_total,
       true AS complete FROM s"""

POINTS_PREPARE = _WITH_P + "SELECT line_no, label, features, split FROM p"

POINTS_FEATURE_STATS = _WITH_P + """
, e AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS idx, unnest(features) AS x FROM p)
SELECT idx, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM e GROUP BY idx"""

QUAD_FEATURES = _WITH_P + """
SELECT line_no, label,
       flatten(list_transform(range(1, len(features) + 1), lambda i:
               list_transform(range(1, len(features) + 1), lambda j: features[i] * features[j]))) AS features,
       split FROM p"""

POLY_EXPAND = _WITH_P + """
SELECT line_no, label,
       flatten(list_transform(range(1, len(features) + 1), lambda j:
               list_concat([features[j]],
                           list_transform(range(1, j), lambda i: features[i] * features[j]),
                           [features[j] * features[j]]))) AS poly_features,
       split FROM p"""

PREVIEW_TEST_LABELS = _WITH_P + """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS rank, line_no, label
FROM p WHERE split = 'test' ORDER BY line_no LIMIT 50"""

BASELINE_MEAN = _WITH_P + "SELECT count(*) AS n_train, avg(label) AS mean_label FROM p WHERE split = 'train'"

BASELINE_RMSE = _WITH_P + """
, m AS (SELECT avg(label) AS m FROM p WHERE split = 'train'),
s AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) t(split))
SELECT s.split, count(p.line_no) AS n, sqrt(avg((m.m - p.label) * (m.m - p.label))) AS rmse
FROM s CROSS JOIN m LEFT JOIN p ON p.split = s.split GROUP BY s.split"""

LINEAR_PREDICT_TENS = _WITH_P + """
SELECT line_no, list_reduce(list_transform(features, lambda x: x * 10.0), lambda a, b: a + b) AS prediction, label
FROM p"""

GRADIENT_SUM_ONES = _WITH_P + """
, r AS (SELECT list_sum(features) - label AS res, features FROM p),
e AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS idx, res * unnest(features) AS t FROM r)
SELECT idx, sum(t) AS g FROM e GROUP BY idx"""

POINTS_REJECTED_SUMMARY = """
WITH v AS (""" + VALID_POINTS + """),
first AS (SELECT n_features AS d FROM v ORDER BY line_no LIMIT 1),
r AS (SELECT t.line_no, CASE WHEN v.line_no IS NULL THEN 'unparsable' ELSE 'width' END AS reason
      FROM track_lines t LEFT JOIN v ON t.line_no = v.line_no, first
      WHERE v.line_no IS NULL OR v.n_features <> first.d)
SELECT reason, count(*) AS n, min(line_no) AS first_line_no FROM r GROUP BY reason"""

POINTS_DRIFT_CHECK = _WITH_P + """
, sided AS (SELECT *, row_number() OVER (ORDER BY line_no) > (SELECT count(*) - count(*) // 2 FROM p) AS is_new FROM p)
, terms AS (SELECT is_new, 'label' AS term, label AS value FROM sided
            UNION ALL SELECT is_new, 'f' || (i - 1), features[i]
            FROM (SELECT is_new, features, unnest(range(1, len(features) + 1)) AS i FROM sided))
, sizes AS (SELECT term, count(*) FILTER (WHERE NOT is_new) AS n_old, count(*) FILTER (WHERE is_new) AS n_new,
                   avg(value) FILTER (WHERE NOT is_new) AS mean_old, avg(value) FILTER (WHERE is_new) AS mean_new
            FROM terms GROUP BY term)
, shares AS (SELECT term,
                    count(*) FILTER (WHERE NOT is_new) OVER (PARTITION BY term ORDER BY value) AS old_so_far,
                    count(*) FILTER (WHERE is_new) OVER (PARTITION BY term ORDER BY value) AS new_so_far FROM terms)
SELECT term, n_old, n_new, mean_old, mean_new,
       max(abs(old_so_far / n_old - CASE WHEN n_new > 0 THEN new_so_far / n_new END)) AS distance
FROM sizes JOIN shares USING (term) GROUP BY ALL"""
