"""Reference SQL (DuckDB dialect) for the ordered-list jobs, over ``number_lists`` and ``word_lists``."""

SECOND_TO_LAST = """
WITH e AS (SELECT DISTINCT list_id, pos, value FROM number_lists),
r AS (SELECT list_id, value, row_number() OVER (PARTITION BY list_id ORDER BY pos DESC) AS rn,
             count(*) OVER (PARTITION BY list_id) AS n FROM e)
SELECT list_id, max(n) AS n_elements, max(CASE WHEN rn = 2 THEN value END) AS value
FROM r GROUP BY list_id"""

DEDUP_KEEP_FIRST = """
SELECT list_id, min(pos) AS pos, word FROM (SELECT DISTINCT list_id, pos, word FROM word_lists)
GROUP BY list_id, word"""

DEDUP_KEEP_FIRST_NUMBERS = """
SELECT list_id, min(pos) AS pos, value FROM (SELECT DISTINCT list_id, pos, value FROM number_lists)
GROUP BY list_id, value"""

LIST_COLLECT_ARRAYS = """
WITH e AS (SELECT DISTINCT list_id, pos, value FROM number_lists),
a AS (SELECT list_id, list(value ORDER BY pos) AS elements FROM e GROUP BY list_id),
f AS (SELECT list_id, value, min(pos) AS first_pos FROM e GROUP BY list_id, value),
d AS (SELECT list_id, list(value ORDER BY first_pos) AS distinct_values FROM f GROUP BY list_id)
SELECT a.list_id, a.elements, CASE WHEN len(a.elements) >= 2 THEN a.elements[-2] END AS second_to_last,
       d.distinct_values
FROM a JOIN d USING (list_id)"""

_GRAMS = """
WITH w AS (SELECT DISTINCT list_id, pos, word FROM word_lists),
g AS (SELECT list_id,
             unnest(CASE WHEN length(word) < 2 THEN [word]
                         ELSE list_transform(range(1, length(word)), lambda i: substring(word, i, 2)) END) AS gram
      FROM w WHERE word IS NOT NULL AND length(word) > 0)
"""

TOP_KGRAM = _GRAMS + """
SELECT gram, count(*) AS n FROM g GROUP BY gram ORDER BY n DESC, gram LIMIT 1"""

TOP_KGRAM_PER_LIST = _GRAMS + """
, c AS (SELECT list_id, gram, count(*) AS n FROM g GROUP BY list_id, gram)
SELECT list_id, gram, n FROM (
  SELECT list_id, gram, n, row_number() OVER (PARTITION BY list_id ORDER BY n DESC, gram) AS r FROM c)
WHERE r = 1"""
