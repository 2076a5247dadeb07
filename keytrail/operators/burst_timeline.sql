-- Characters produced and removed per session and minute, with running totals.
WITH events AS (
    SELECT DISTINCT * FROM keystrokes WHERE activity <> 'Nonproduction'
),
edits AS (
    SELECT
        id,
        down_time // 60000 AS minute,
        CASE
            WHEN activity = 'Remove/Cut' OR regexp_full_match(activity, 'Move From \[\d+, \d+\] To \[\d+, \d+\]') THEN 0
            WHEN activity <> 'Replace' THEN length(text_change)
            WHEN contains(text_change, ' => ') THEN length(split_part(text_change, ' => ', 2))
        END AS produced,
        CASE
            WHEN activity = 'Remove/Cut' THEN length(text_change)
            WHEN activity = 'Replace' AND contains(text_change, ' => ') THEN length(split_part(text_change, ' => ', 1))
        END AS removed
    FROM events
),
minutes AS (
    SELECT id, minute, sum(coalesce(produced, 0)) AS produced, sum(coalesce(removed, 0)) AS removed
    FROM edits
    GROUP BY id, minute
)
SELECT
    id,
    minute,
    produced::BIGINT AS produced,
    removed::BIGINT AS removed,
    sum(produced) OVER w::BIGINT AS produced_total,
    sum(removed) OVER w::BIGINT AS removed_total
FROM minutes
WINDOW w AS (PARTITION BY id ORDER BY minute)
