-- Sessions with their number of distinct events.
SELECT id, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events
FROM keystrokes GROUP BY id
