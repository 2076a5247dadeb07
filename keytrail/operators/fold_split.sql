-- Roles of every scored essay for fold 0 of the stratified folds.
WITH s AS (SELECT id, max(score) AS score FROM essay_scores WHERE score IS NOT NULL GROUP BY id),
f AS (SELECT id, CAST((row_number() OVER (ORDER BY score, md5('1111111:' || id)) - 1) % 10 AS INT) AS fold FROM s)
SELECT id, fold, CASE WHEN fold = 0 THEN 'valid' ELSE 'train' END AS role FROM f
