-- Runs of 'q' in each session's literal changes joined in event order, with their statistics.
WITH e AS (
  SELECT DISTINCT id, event_id, text_change FROM keystrokes
  WHERE text_change IS NOT NULL AND NOT contains(text_change, '=>') AND text_change <> 'NoChange'
),
j AS (SELECT id, string_agg(text_change, '' ORDER BY event_id) AS s FROM e GROUP BY id),
r AS (SELECT id, list_transform(regexp_extract_all(s, 'q+'), lambda x: length(x)) AS runs FROM j),
m AS (SELECT id, runs, list_avg(runs) AS mean FROM r),
z AS (
  SELECT id, runs, mean,
    list_avg(list_transform(runs, lambda x: (x - mean) * (x - mean))) AS m2,
    list_avg(list_transform(runs, lambda x: (x - mean) * (x - mean) * (x - mean))) AS m3
  FROM m
)
SELECT id,
  CAST(len(runs) AS BIGINT) AS input_word_count,
  coalesce(mean, 0.0) AS input_word_length_mean,
  CAST(coalesce(list_max(runs), 0) AS BIGINT) AS input_word_length_max,
  coalesce(sqrt(m2), 0.0) AS input_word_length_std,
  coalesce(CAST(list_aggregate(runs, 'median') AS DOUBLE), 0.0) AS input_word_length_median,
  CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS input_word_length_skew
FROM z
