-- Production and revision run ordinals of every distinct event.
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
)
SELECT id, event_id, p_run, r_run FROM a
