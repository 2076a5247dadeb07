-- Shares and rates per second of session time of every session with a keypress.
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
m AS (SELECT id,
  CASE WHEN max(up_time) - min(down_time) <> 0 THEN count_if(kp) / ((max(up_time) - min(down_time)) / 1000.0) END AS keys_per_second,
  CAST(count_if(activity = 'Input') AS BIGINT) AS activity_0_cnt,
  CAST(count_if(activity = 'Remove/Cut') AS BIGINT) AS activity_1_cnt,
  CAST(count_if(activity = 'Nonproduction') AS BIGINT) AS activity_2_cnt,
  CAST(count_if(activity = 'Replace') AS BIGINT) AS activity_3_cnt,
  CAST(count_if(activity = 'Paste') AS BIGINT) AS activity_4_cnt,
  CAST(count_if(text_change = 'q') AS BIGINT) AS text_change_0_cnt,
  CAST(count_if(text_change = ' ') AS BIGINT) AS text_change_1_cnt,
  CAST(count_if(text_change = '.') AS BIGINT) AS text_change_2_cnt,
  CAST(count_if(text_change = ',') AS BIGINT) AS text_change_3_cnt,
  CAST(count_if(text_change = chr(10)) AS BIGINT) AS text_change_4_cnt,
  CAST(count_if(text_change = '''') AS BIGINT) AS text_change_5_cnt,
  CAST(count_if(text_change = '"') AS BIGINT) AS text_change_6_cnt,
  CAST(count_if(text_change = '-') AS BIGINT) AS text_change_7_cnt,
  CAST(count_if(text_change = '?') AS BIGINT) AS text_change_8_cnt,
  CAST(count_if(text_change = ';') AS BIGINT) AS text_change_9_cnt,
  CAST(count_if(text_change = '=') AS BIGINT) AS text_change_10_cnt,
  CAST(count_if(text_change = '/') AS BIGINT) AS text_change_11_cnt,
  CAST(count_if(text_change = '\') AS BIGINT) AS text_change_12_cnt,
  CAST(count_if(text_change = ':') AS BIGINT) AS text_change_13_cnt,
  CAST(count_if(down_event = 'q') AS BIGINT) AS down_event_0_cnt,
  CAST(count_if(down_event = 'Space') AS BIGINT) AS down_event_1_cnt,
  CAST(count_if(down_event = 'Backspace') AS BIGINT) AS down_event_2_cnt,
  CAST(count_if(down_event = 'Shift') AS BIGINT) AS down_event_3_cnt,
  CAST(count_if(down_event = 'ArrowRight') AS BIGINT) AS down_event_4_cnt,
  CAST(count_if(down_event = 'Leftclick') AS BIGINT) AS down_event_5_cnt,
  CAST(count_if(down_event = 'ArrowLeft') AS BIGINT) AS down_event_6_cnt,
  CAST(count_if(down_event = '.') AS BIGINT) AS down_event_7_cnt,
  CAST(count_if(down_event = ',') AS BIGINT) AS down_event_8_cnt,
  CAST(count_if(down_event = 'ArrowDown') AS BIGINT) AS down_event_9_cnt,
  CAST(count_if(down_event = 'ArrowUp') AS BIGINT) AS down_event_10_cnt,
  CAST(count_if(down_event = 'Enter') AS BIGINT) AS down_event_11_cnt,
  CAST(count_if(down_event = 'CapsLock') AS BIGINT) AS down_event_12_cnt,
  CAST(count_if(down_event = '''') AS BIGINT) AS down_event_13_cnt,
  CAST(count_if(down_event = 'Delete') AS BIGINT) AS down_event_14_cnt,
  CAST(count_if(down_event = 'Unidentified') AS BIGINT) AS down_event_15_cnt,
  CAST(sum(action_time) AS BIGINT) AS action_time_sum,
  stddev_samp(down_time) AS down_time_std,
  stddev_samp(up_time) AS up_time_std,
  stddev_samp(action_time) AS action_time_std,
  stddev_samp(cursor_position) AS cursor_position_std,
  stddev_samp(word_count) AS word_count_std,
  stddev_samp(event_id) AS event_id_std,
  CAST(median(down_time) AS DOUBLE) AS down_time_median,
  CAST(median(up_time) AS DOUBLE) AS up_time_median,
  CAST(median(action_time) AS DOUBLE) AS action_time_median,
  CAST(median(cursor_position) AS DOUBLE) AS cursor_position_median,
  CAST(median(word_count) AS DOUBLE) AS word_count_median,
  CAST(median(event_id) AS DOUBLE) AS event_id_median,
  min(down_time) AS down_time_min,
  min(up_time) AS up_time_min,
  min(action_time) AS action_time_min,
  min(cursor_position) AS cursor_position_min,
  min(word_count) AS word_count_min,
  min(event_id) AS event_id_min,
  max(down_time) AS down_time_max,
  max(up_time) AS up_time_max,
  max(action_time) AS action_time_max,
  max(cursor_position) AS cursor_position_max,
  max(word_count) AS word_count_max,
  max(event_id) AS event_id_max,
  max(CASE WHEN kp THEN gap_ms END) / 1000.0 AS iw_max_pause_time,
  CAST(median(CASE WHEN kp THEN gap_ms END) AS DOUBLE) / 1000.0 AS iw_median_pause_time,
  avg(CASE WHEN kp THEN gap_ms END) / 1000.0 AS iw_mean_pause_time,
  min(CASE WHEN kp THEN gap_ms END) / 1000.0 AS iw_min_pause_time,
  stddev_samp(CASE WHEN kp THEN gap_ms END) / 1000.0 AS iw_std_pause_time,
  sum(CASE WHEN kp THEN gap_ms END) / 1000.0 AS iw_total_pause_time,
  CAST(count_if(CASE WHEN kp THEN gap_ms END > 500 AND CASE WHEN kp THEN gap_ms END <= 1000) AS BIGINT) AS iw_pauses_half_sec,
  CAST(count_if(CASE WHEN kp THEN gap_ms END > 1000 AND CASE WHEN kp THEN gap_ms END <= 2000) AS BIGINT) AS iw_pauses_1_sec,
  CAST(count_if(CASE WHEN kp THEN gap_ms END > 2000 AND CASE WHEN kp THEN gap_ms END <= 3000) AS BIGINT) AS iw_pauses_2_sec,
  CAST(count_if(CASE WHEN kp THEN gap_ms END > 3000) AS BIGINT) AS iw_pauses_3_sec
FROM a GROUP BY id HAVING count_if(kp) > 0),
dc AS (SELECT id,
  CAST(count(DISTINCT activity) + max(CAST(activity IS NULL AS INT)) AS BIGINT) AS activity,
  CAST(count(DISTINCT down_event) + max(CAST(down_event IS NULL AS INT)) AS BIGINT) AS down_event,
  CAST(count(DISTINCT up_event) + max(CAST(up_event IS NULL AS INT)) AS BIGINT) AS up_event,
  CAST(count(DISTINCT text_change) + max(CAST(text_change IS NULL AS INT)) AS BIGINT) AS text_change
FROM a GROUP BY id),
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
FROM s_bwp GROUP BY id),
r AS (
  SELECT id, CASE WHEN p_run IS NOT NULL THEN 'p' ELSE 'r' END AS kind, coalesce(p_run, r_run) AS run, action_time, up_time
  FROM a
  WHERE (p_run IS NOT NULL OR r_run IS NOT NULL) AND NOT is_first
    AND id IS NOT NULL AND event_id IS NOT NULL AND down_time IS NOT NULL AND up_time IS NOT NULL
    AND action_time IS NOT NULL AND activity IS NOT NULL AND down_event IS NOT NULL AND up_event IS NOT NULL
    AND text_change IS NOT NULL AND cursor_position IS NOT NULL AND word_count IS NOT NULL
),
bt AS (
  SELECT id, kind, run, count(*) AS keypress_count, sum(action_time) AS timespent_ms,
    avg(action_time) / 1000.0 AS keypress_timespent_mean, stddev_samp(action_time) / 1000.0 AS keypress_timespent_std,
    min(up_time) / 1000.0 AS timestamp_first, max(up_time) / 1000.0 AS timestamp_last
  FROM r GROUP BY id, kind, run
),
b_p AS (SELECT id,
  CAST(sum(keypress_count) AS BIGINT) AS p_burst_keypress_count_sum,
  avg(keypress_count) AS p_burst_keypress_count_mean,
  stddev_samp(keypress_count) AS p_burst_keypress_count_std,
  CAST(max(keypress_count) AS BIGINT) AS p_burst_keypress_count_max,
  sum(timespent_ms) / 1000.0 AS p_burst_timespent_sum,
  avg(timespent_ms) / 1000.0 AS p_burst_timespent_mean,
  stddev_samp(timespent_ms) / 1000.0 AS p_burst_timespent_std,
  max(timespent_ms) / 1000.0 AS p_burst_timespent_max,
  avg(keypress_timespent_mean) AS p_burst_keypress_timespent_mean,
  avg(keypress_timespent_std) AS p_burst_keypress_timespent_std,
  min(timestamp_first) AS p_burst_keypress_timestamp_first,
  max(timestamp_last) AS p_burst_keypress_timestamp_last
FROM bt WHERE kind = 'p' GROUP BY id),
b_r AS (SELECT id,
  CAST(sum(keypress_count) AS BIGINT) AS r_burst_keypress_count_sum,
  avg(keypress_count) AS r_burst_keypress_count_mean,
  stddev_samp(keypress_count) AS r_burst_keypress_count_std,
  CAST(max(keypress_count) AS BIGINT) AS r_burst_keypress_count_max,
  sum(timespent_ms) / 1000.0 AS r_burst_timespent_sum,
  avg(timespent_ms) / 1000.0 AS r_burst_timespent_mean,
  stddev_samp(timespent_ms) / 1000.0 AS r_burst_timespent_std,
  max(timespent_ms) / 1000.0 AS r_burst_timespent_max,
  avg(keypress_timespent_mean) AS r_burst_keypress_timespent_mean,
  avg(keypress_timespent_std) AS r_burst_keypress_timespent_std,
  min(timestamp_first) AS r_burst_keypress_timestamp_first,
  max(timestamp_last) AS r_burst_keypress_timestamp_last
FROM bt WHERE kind = 'r' GROUP BY id),
w AS (
  SELECT *,
    CASE WHEN up_time_max <> 0 THEN p_burst_timespent_sum / (up_time_max / 1000.0) END AS p_bursts_timeratio,
    CASE WHEN up_time_max <> 0 THEN r_burst_timespent_sum / (up_time_max / 1000.0) END AS r_bursts_timeratio,
    CASE WHEN up_time_max <> 0 THEN CAST(action_time_sum AS DOUBLE) / CAST(up_time_max AS DOUBLE) END AS action_timeratio,
    CASE WHEN up_time_max <> 0 THEN iw_total_pause_time / (up_time_max / 1000.0) END AS pause_timeratio,
    CASE WHEN up_time_max <> 0 THEN iw_pauses_2_sec / (up_time_max / 1000.0) END AS pausecount_timeratio,
    CASE WHEN up_time_max <> 0 THEN word_count_max / (up_time_max / 1000.0) END AS word_time_ratio,
    CASE WHEN up_time_max <> 0 THEN word_count_max / (up_time_max / 1000.0) END AS word_event_ratio,
    CASE WHEN up_time_max <> 0 THEN event_id_max / (up_time_max / 1000.0) END AS event_time_ratio
  FROM m LEFT JOIN dc USING (id) LEFT JOIN g_bww USING (id) LEFT JOIN g_bws USING (id) LEFT JOIN g_bwp USING (id)
    LEFT JOIN b_p USING (id) LEFT JOIN b_r USING (id)
)
SELECT id, p_bursts_timeratio, r_bursts_timeratio, action_timeratio, pause_timeratio, pausecount_timeratio, word_time_ratio, word_event_ratio, event_time_ratio FROM w
