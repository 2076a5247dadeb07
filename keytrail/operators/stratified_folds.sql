-- Ten folds dealt round-robin within each score in the order of md5('1111111:' || id),
-- continuing from the count of rows with lower scores.
WITH s AS (SELECT id, max(score) AS score FROM essay_scores WHERE score IS NOT NULL GROUP BY id)
SELECT id, score, CAST((row_number() OVER (ORDER BY score, md5('1111111:' || id)) - 1) % 10 AS INT) AS fold
FROM s
