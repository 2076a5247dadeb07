-- Exported essays with blank guard and white-space normalization.
WITH e AS (SELECT DISTINCT id, revealed_text FROM essay_texts WHERE revealed_text IS NOT NULL),
g AS (SELECT id, CASE WHEN regexp_full_match(revealed_text, ' *') THEN 'q' ELSE revealed_text END AS t FROM e),
n AS (
  SELECT id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    t, '\t', '', 'g'), '\n +', chr(10), 'g'), ' +\n', chr(10), 'g'), '\n{2,}', chr(10), 'g'), ' {2,}', ' ', 'g'),
    '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS text
  FROM g
)
SELECT id, text FROM n
