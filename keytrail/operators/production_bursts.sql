-- Statistics of each session's production bursts (runs of Input).
WITH e AS (SELECT DISTINCT * FROM keystrokes),
o AS (
  SELECT *, row_number() OVER w = 1 AS is_first, lag(up_time) OVER w AS prev_up, lag(activity) OVER w AS prev_act,
         CAST(coalesce(up_event = 'Space', false) AS INT) AS f_w,
         CAST(coalesce(up_event = '.', false) AS INT) AS f_s,
         CAST(coalesce(up_event = 'Enter', false) AS INT) AS f_p
  FROM e WINDOW w AS (PARTITION BY id ORDER BY event_id)
),
a AS (
  SELECT *,
    CASE WHEN is_first THEN 0 ELSE abs(down_time - prev_up) END AS gap_ms,
    CAST(CASE WHEN is_first THEN f_w ELSE sum(f_w) OVER b END AS BIGINT) AS word_id,
    CAST(CASE WHEN is_first THEN f_s ELSE sum(f_s) OVER b END AS BIGINT) AS sentence_id,
    CAST(CASE WHEN is_first THEN f_p ELSE sum(f_p) OVER b END AS BIGINT) AS paragraph_id,
    CASE WHEN activity = 'Input' THEN CAST(sum(CAST(activity = 'Input' AND coalesce(prev_act <> 'Input', true) AS INT)) OVER u AS BIGINT) END AS p_run,
    CASE WHEN activity = 'Remove/Cut' THEN CAST(sum(CAST(activity = 'Remove/Cut' AND coalesce(prev_act <> 'Remove/Cut', true) AS INT)) OVER u AS BIGINT) END AS r_run,
    activity IN ('Input', 'Remove/Cut') AS kp
  FROM o
  WINDOW b AS (PARTITION BY id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         u AS (PARTITION BY id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT id, CASE WHEN p_run IS NOT NULL THEN 'p' ELSE 'r' END AS kind, coalesce(p_run, r_run) AS run, action_time, up_time
  FROM a
  WHERE (p_run IS NOT NULL OR r_run IS NOT NULL) AND NOT is_first
    AND id IS NOT NULL AND event_id IS NOT NULL AND down_time IS NOT NULL AND up_time IS NOT NULL
    AND action_time IS NOT NULL AND activity IS NOT NULL AND down_event IS NOT NULL AND up_event IS NOT NULL
    AND text_change IS NOT NULL AND cursor_position IS NOT NULL AND word_count IS NOT NULL
),
bt AS (
  SELECT id, kind, run, CAST(count(*) AS BIGINT) AS keypress_count, sum(action_time) AS timespent_ms,
    sum(action_time) / 1000.0 AS timespent, avg(action_time) / 1000.0 AS keypress_timespent_mean,
    stddev_samp(action_time) / 1000.0 AS keypress_timespent_std,
    min(up_time) / 1000.0 AS timestamp_first, max(up_time) / 1000.0 AS timestamp_last
  FROM r GROUP BY id, kind, run
)
SELECT id,
  CAST(sum(keypress_count) AS BIGINT) AS p_burst_keypress_count_sum, avg(keypress_count) AS p_burst_keypress_count_mean,
  stddev_samp(keypress_count) AS p_burst_keypress_count_std, CAST(max(keypress_count) AS BIGINT) AS p_burst_keypress_count_max,
  sum(timespent_ms) / 1000.0 AS p_burst_timespent_sum, avg(timespent_ms) / 1000.0 AS p_burst_timespent_mean,
  stddev_samp(timespent_ms) / 1000.0 AS p_burst_timespent_std, max(timespent_ms) / 1000.0 AS p_burst_timespent_max,
  avg(keypress_timespent_mean) AS p_burst_keypress_timespent_mean, avg(keypress_timespent_std) AS p_burst_keypress_timespent_std,
  min(timestamp_first) AS p_burst_keypress_timestamp_first, max(timestamp_last) AS p_burst_keypress_timestamp_last
FROM bt WHERE kind = 'p' GROUP BY id
