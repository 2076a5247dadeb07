-- Paragraph length, word and sentence count statistics of essays with a paragraph.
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
  CASE WHEN len(paragraph_len) > 0 THEN CAST(len(paragraph_len) AS BIGINT) END AS paragraph_count,
  CAST(list_min(paragraph_len) AS BIGINT) AS paragraph_len_min,
  CAST(list_max(paragraph_len) AS BIGINT) AS paragraph_len_max,
  CAST(paragraph_len[1] AS BIGINT) AS paragraph_len_first,
  CAST(paragraph_len[-1] AS BIGINT) AS paragraph_len_last,
  CAST(list_aggregate(paragraph_len, 'median') AS DOUBLE) AS paragraph_len_median,
  CAST(list_sum(paragraph_len) AS BIGINT) AS paragraph_len_sum,
  CASE WHEN len(paragraph_len) > 1 THEN list_aggregate(paragraph_len, 'stddev_samp') END AS paragraph_len_std,
  CAST(list_min(paragraph_word_count) AS BIGINT) AS paragraph_word_count_min,
  CAST(list_max(paragraph_word_count) AS BIGINT) AS paragraph_word_count_max,
  CAST(paragraph_word_count[1] AS BIGINT) AS paragraph_word_count_first,
  CAST(paragraph_word_count[-1] AS BIGINT) AS paragraph_word_count_last,
  CAST(list_aggregate(paragraph_word_count, 'median') AS DOUBLE) AS paragraph_word_count_median,
  CAST(list_sum(paragraph_word_count) AS BIGINT) AS paragraph_word_count_sum,
  CASE WHEN len(paragraph_word_count) > 1 THEN list_aggregate(paragraph_word_count, 'stddev_samp') END AS paragraph_word_count_std,
  CAST(list_min(paragraph_sent_count) AS BIGINT) AS paragraph_sent_count_min,
  CAST(list_max(paragraph_sent_count) AS BIGINT) AS paragraph_sent_count_max,
  CAST(paragraph_sent_count[1] AS BIGINT) AS paragraph_sent_count_first,
  CAST(paragraph_sent_count[-1] AS BIGINT) AS paragraph_sent_count_last,
  CAST(list_aggregate(paragraph_sent_count, 'median') AS DOUBLE) AS paragraph_sent_count_median,
  CAST(list_sum(paragraph_sent_count) AS BIGINT) AS paragraph_sent_count_sum,
  CASE WHEN len(paragraph_sent_count) > 1 THEN list_aggregate(paragraph_sent_count, 'stddev_samp') END AS paragraph_sent_count_std
FROM v WHERE len(paragraph_len) > 0
