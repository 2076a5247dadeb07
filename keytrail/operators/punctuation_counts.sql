-- Quotes, question and exclamation marks, commas, dots, colons plus semicolons.
WITH e AS (SELECT DISTINCT id, revealed_text FROM essay_texts WHERE revealed_text IS NOT NULL),
g AS (SELECT id, CASE WHEN regexp_full_match(revealed_text, ' *') THEN 'q' ELSE revealed_text END AS t FROM e),
n AS (
  SELECT id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    t, '\t', '', 'g'), '\n +', chr(10), 'g'), ' +\n', chr(10), 'g'), '\n{2,}', chr(10), 'g'), ' {2,}', ' ', 'g'),
    '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g') AS text
  FROM g
),
u AS (
  SELECT id, text,
    list_transform(list_filter(string_split_regex(text, '[ \n.?!]'), lambda x: x <> ''), lambda x: length(x)) AS word_len,
    list_filter(list_transform(string_split_regex(text, '[.?!]'),
      lambda x: regexp_replace(replace(x, chr(10), ''), '^[\p{Z}\t-\r\x1c-\x1f\x{85}]+|[\p{Z}\t-\r\x1c-\x1f\x{85}]+$', '', 'g')), lambda x: x <> '') AS sents,
    list_filter(string_split(text, chr(10)), lambda x: length(x) > 2) AS paras
  FROM n
),
v AS (
  SELECT id, text, word_len,
    list_transform(sents, lambda x: length(x)) AS sent_len,
    list_transform(sents, lambda x: len(string_split(x, ' '))) AS sent_word_count,
    list_transform(paras, lambda x: length(x)) AS paragraph_len,
    list_transform(paras, lambda x: len(string_split(x, ' '))) AS paragraph_word_count,
    list_transform(paras, lambda x: len(string_split_regex(x, '[.?!]'))) AS paragraph_sent_count
  FROM u
)
SELECT id,
  CAST(length(text) - length(replace(text, '''', '')) AS BIGINT) AS num_s_quotations,
  CAST(length(text) - length(replace(text, '"', '')) AS BIGINT) AS num_d_quotations,
  CAST(length(text) - length(replace(text, '?', '')) AS BIGINT) AS qm_count,
  CAST(length(text) - length(replace(text, '!', '')) AS BIGINT) AS excm_count,
  CAST(length(text) - length(replace(text, ',', '')) AS BIGINT) AS comma_count,
  CAST(length(text) - length(replace(text, '.', '')) AS BIGINT) AS dot_count,
  CAST(length(text) - length(replace(text, ':', '')) AS BIGINT) + CAST(length(text) - length(replace(text, ';', '')) AS BIGINT) AS num_prelist_count
FROM v
