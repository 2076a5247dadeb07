-- Sentence length and word count statistics of essays with a sentence.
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
  CASE WHEN len(sent_len) > 0 THEN CAST(len(sent_len) AS BIGINT) END AS sent_count,
  CAST(list_min(sent_len) AS BIGINT) AS sent_len_min,
  CAST(list_max(sent_len) AS BIGINT) AS sent_len_max,
  CAST(sent_len[1] AS BIGINT) AS sent_len_first,
  CAST(sent_len[-1] AS BIGINT) AS sent_len_last,
  CAST(list_aggregate(sent_len, 'median') AS DOUBLE) AS sent_len_median,
  CAST(list_sum(sent_len) AS BIGINT) AS sent_len_sum,
  CASE WHEN len(sent_len) > 1 THEN list_aggregate(sent_len, 'stddev_samp') END AS sent_len_std,
  CAST(list_min(sent_word_count) AS BIGINT) AS sent_word_count_min,
  CAST(list_max(sent_word_count) AS BIGINT) AS sent_word_count_max,
  CAST(sent_word_count[1] AS BIGINT) AS sent_word_count_first,
  CAST(sent_word_count[-1] AS BIGINT) AS sent_word_count_last,
  CAST(list_aggregate(sent_word_count, 'median') AS DOUBLE) AS sent_word_count_median,
  CAST(list_sum(sent_word_count) AS BIGINT) AS sent_word_count_sum,
  CASE WHEN len(sent_word_count) > 1 THEN list_aggregate(sent_word_count, 'stddev_samp') END AS sent_word_count_std
FROM v WHERE len(sent_len) > 0
