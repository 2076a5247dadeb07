-- Stored out-of-fold predictions side by side with the score.
WITH s AS (SELECT id, max(score) AS score FROM essay_scores WHERE score IS NOT NULL GROUP BY id),
p AS (
  SELECT id, max(fold) AS fold,
    max(CASE WHEN model = 'lgbm' THEN prediction END) AS lgbm_preds,
    max(CASE WHEN model = 'xgboost' THEN prediction END) AS xgboost_preds,
    max(CASE WHEN model = 'catboost' THEN prediction END) AS catboost_preds
  FROM fold_predictions GROUP BY id
)
SELECT p.id, s.score, p.fold, p.lgbm_preds, p.xgboost_preds, p.catboost_preds FROM p LEFT JOIN s USING (id)
