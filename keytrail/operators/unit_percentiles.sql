-- 20th and 80th percentiles and means of word, sentence and paragraph measures.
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
  CASE WHEN len(word_len) > 0 THEN list_aggregate(word_len, 'quantile_cont', 0.2) END AS word_len_p20,
  CASE WHEN len(word_len) > 0 THEN list_aggregate(word_len, 'quantile_cont', 0.8) END AS word_len_p80,
  CASE WHEN len(word_len) > 0 THEN list_avg(word_len) END AS word_len_mean,
  CASE WHEN len(sent_len) > 0 THEN list_aggregate(sent_len, 'quantile_cont', 0.2) END AS sent_len_p20,
  CASE WHEN len(sent_len) > 0 THEN list_aggregate(sent_len, 'quantile_cont', 0.8) END AS sent_len_p80,
  CASE WHEN len(sent_len) > 0 THEN list_avg(sent_len) END AS sent_len_mean,
  CASE WHEN len(sent_word_count) > 0 THEN list_aggregate(sent_word_count, 'quantile_cont', 0.2) END AS sent_word_count_p20,
  CASE WHEN len(sent_word_count) > 0 THEN list_aggregate(sent_word_count, 'quantile_cont', 0.8) END AS sent_word_count_p80,
  CASE WHEN len(sent_word_count) > 0 THEN list_avg(sent_word_count) END AS sent_word_count_mean,
  CASE WHEN len(paragraph_len) > 0 THEN list_aggregate(paragraph_len, 'quantile_cont', 0.2) END AS paragraph_len_p20,
  CASE WHEN len(paragraph_len) > 0 THEN list_aggregate(paragraph_len, 'quantile_cont', 0.8) END AS paragraph_len_p80,
  CASE WHEN len(paragraph_len) > 0 THEN list_avg(paragraph_len) END AS paragraph_len_mean,
  CASE WHEN len(paragraph_word_count) > 0 THEN list_aggregate(paragraph_word_count, 'quantile_cont', 0.2) END AS paragraph_word_count_p20,
  CASE WHEN len(paragraph_word_count) > 0 THEN list_aggregate(paragraph_word_count, 'quantile_cont', 0.8) END AS paragraph_word_count_p80,
  CASE WHEN len(paragraph_word_count) > 0 THEN list_avg(paragraph_word_count) END AS paragraph_word_count_mean,
  CASE WHEN len(paragraph_sent_count) > 0 THEN list_aggregate(paragraph_sent_count, 'quantile_cont', 0.2) END AS paragraph_sent_count_p20,
  CASE WHEN len(paragraph_sent_count) > 0 THEN list_aggregate(paragraph_sent_count, 'quantile_cont', 0.8) END AS paragraph_sent_count_p80,
  CASE WHEN len(paragraph_sent_count) > 0 THEN list_avg(paragraph_sent_count) END AS paragraph_sent_count_mean
FROM v
