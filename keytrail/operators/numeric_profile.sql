-- Per session: sum of action time; sample std, exact median, min and max of six columns.
WITH e AS (SELECT DISTINCT * FROM keystrokes)
SELECT id,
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
  max(event_id) AS event_id_max
FROM e GROUP BY id
