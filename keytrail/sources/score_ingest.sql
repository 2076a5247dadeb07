-- One non-NULL score per essay id; repeated rows repeat their score.
SELECT id, max(score) AS score FROM essay_scores WHERE score IS NOT NULL GROUP BY id
