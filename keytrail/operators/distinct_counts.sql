-- Per session, distinct values of four columns; NULL counts as one value.
SELECT id,
  CAST(count(DISTINCT activity) + max(CAST(activity IS NULL AS INT)) AS BIGINT) AS activity,
  CAST(count(DISTINCT down_event) + max(CAST(down_event IS NULL AS INT)) AS BIGINT) AS down_event,
  CAST(count(DISTINCT up_event) + max(CAST(up_event IS NULL AS INT)) AS BIGINT) AS up_event,
  CAST(count(DISTINCT text_change) + max(CAST(text_change IS NULL AS INT)) AS BIGINT) AS text_change
FROM keystrokes GROUP BY id
