-- The 40 pause features per session with a keypress.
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
iw AS (SELECT id,
  max(gap_ms) / 1000.0 AS iw_max_pause_time,
  CAST(median(gap_ms) AS DOUBLE) / 1000.0 AS iw_median_pause_time,
  avg(gap_ms) / 1000.0 AS iw_mean_pause_time,
  min(gap_ms) / 1000.0 AS iw_min_pause_time,
  stddev_samp(gap_ms) / 1000.0 AS iw_std_pause_time,
  sum(gap_ms) / 1000.0 AS iw_total_pause_time,
  CAST(count_if(gap_ms > 500 AND gap_ms <= 1000) AS BIGINT) AS iw_pauses_half_sec,
  CAST(count_if(gap_ms > 1000 AND gap_ms <= 2000) AS BIGINT) AS iw_pauses_1_sec,
  CAST(count_if(gap_ms > 2000 AND gap_ms <= 3000) AS BIGINT) AS iw_pauses_2_sec,
  CAST(count_if(gap_ms > 3000) AS BIGINT) AS iw_pauses_3_sec
FROM a WHERE kp GROUP BY id),
s_bww AS (SELECT id, word_id, arg_min(gap_ms, event_id) AS v FROM a WHERE kp GROUP BY id, word_id),
g_bww AS (SELECT id,
  max(v) / 1000.0 AS bww_max_pause_time,
  CAST(median(v) AS DOUBLE) / 1000.0 AS bww_median_pause_time,
  avg(v) / 1000.0 AS bww_mean_pause_time,
  min(v) / 1000.0 AS bww_min_pause_time,
  stddev_samp(v) / 1000.0 AS bww_std_pause_time,
  sum(v) / 1000.0 AS bww_total_pause_time,
  CAST(count_if(v > 500 AND v <= 1000) AS BIGINT) AS bww_pauses_half_sec,
  CAST(count_if(v > 1000 AND v <= 2000) AS BIGINT) AS bww_pauses_1_sec,
  CAST(count_if(v > 2000 AND v <= 3000) AS BIGINT) AS bww_pauses_2_sec,
  CAST(count_if(v > 3000) AS BIGINT) AS bww_pauses_3_sec
FROM s_bww GROUP BY id),
s_bws AS (SELECT id, sentence_id, arg_min(gap_ms, event_id) AS v FROM a WHERE kp GROUP BY id, sentence_id),
g_bws AS (SELECT id,
  max(v) / 1000.0 AS bws_max_pause_time,
  CAST(median(v) AS DOUBLE) / 1000.0 AS bws_median_pause_time,
  avg(v) / 1000.0 AS bws_mean_pause_time,
  min(v) / 1000.0 AS bws_min_pause_time,
  stddev_samp(v) / 1000.0 AS bws_std_pause_time,
  sum(v) / 1000.0 AS bws_total_pause_time,
  CAST(count_if(v > 500 AND v <= 1000) AS BIGINT) AS bws_pauses_half_sec,
  CAST(count_if(v > 1000 AND v <= 2000) AS BIGINT) AS bws_pauses_1_sec,
  CAST(count_if(v > 2000 AND v <= 3000) AS BIGINT) AS bws_pauses_2_sec,
  CAST(count_if(v > 3000) AS BIGINT) AS bws_pauses_3_sec
FROM s_bws GROUP BY id),
s_bwp AS (SELECT id, paragraph_id, arg_min(gap_ms, event_id) AS v FROM a WHERE kp GROUP BY id, paragraph_id),
g_bwp AS (SELECT id,
  max(v) / 1000.0 AS bwp_max_pause_time,
  CAST(median(v) AS DOUBLE) / 1000.0 AS bwp_median_pause_time,
  avg(v) / 1000.0 AS bwp_mean_pause_time,
  min(v) / 1000.0 AS bwp_min_pause_time,
  stddev_samp(v) / 1000.0 AS bwp_std_pause_time,
  sum(v) / 1000.0 AS bwp_total_pause_time,
  CAST(count_if(v > 500 AND v <= 1000) AS BIGINT) AS bwp_pauses_half_sec,
  CAST(count_if(v > 1000 AND v <= 2000) AS BIGINT) AS bwp_pauses_1_sec,
  CAST(count_if(v > 2000 AND v <= 3000) AS BIGINT) AS bwp_pauses_2_sec,
  CAST(count_if(v > 3000) AS BIGINT) AS bwp_pauses_3_sec
FROM s_bwp GROUP BY id)
SELECT * FROM iw JOIN g_bww USING (id) JOIN g_bws USING (id) JOIN g_bwp USING (id)
