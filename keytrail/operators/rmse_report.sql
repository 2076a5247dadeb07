-- RMSE of stored predictions per (model, fold) and pooled per model.
WITH s AS (SELECT id, max(score) AS score FROM essay_scores WHERE score IS NOT NULL GROUP BY id),
p AS (SELECT DISTINCT id, model, fold, prediction FROM fold_predictions WHERE prediction IS NOT NULL),
j AS (SELECT p.model, p.fold, (s.score - p.prediction) * (s.score - p.prediction) AS e FROM p JOIN s USING (id))
SELECT model, fold, CAST(count(*) AS BIGINT) AS n, sqrt(avg(e)) AS rmse FROM j GROUP BY model, fold
UNION ALL
SELECT model, CAST(NULL AS INT), CAST(count(*) AS BIGINT), sqrt(avg(e)) FROM j GROUP BY model
