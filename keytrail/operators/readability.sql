-- ARI, McAlpine EFLAW and Coleman-Liau by their published formulas, unrounded.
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
  CASE WHEN len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) > 0 THEN 4.71 * list_sum(list_transform(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')), lambda x: length(regexp_replace(x, '[^\p{L}\p{N}_]', '', 'g')))) / len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) + 0.5 * len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) / greatest(len(sent_len), 1) - 21.43 END AS automated_readability_index,
  CASE WHEN len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) > 0 THEN (len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) + len(list_filter(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')), lambda x: length(regexp_replace(x, '[^\p{L}\p{N}_]', '', 'g')) <= 3))) / greatest(len(sent_len), 1) END AS mcalpine_eflaw,
  CASE WHEN len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) > 0 THEN 0.0588 * (100.0 * list_sum(list_transform(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')), lambda x: length(regexp_replace(x, '[^\p{L}\p{N}_]', '', 'g')))) / len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')))) - 0.296 * (100.0 * greatest(len(sent_len), 1) / len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')))) - 15.8 END AS coleman_liau
FROM v
