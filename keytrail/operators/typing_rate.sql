-- Keypresses per second over each session's span from first press to last release.
WITH e AS (SELECT DISTINCT * FROM keystrokes)
SELECT id,
  CASE WHEN max(up_time) - min(down_time) <> 0
       THEN count_if(activity IN ('Input', 'Remove/Cut')) / ((max(up_time) - min(down_time)) / 1000.0) END AS keys_per_second
FROM e GROUP BY id HAVING count_if(activity IN ('Input', 'Remove/Cut')) > 0
