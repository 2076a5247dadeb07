-- The 69 text features of each exported essay, one row per (essay, feature).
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
),
w AS (SELECT id,
  CAST(length(text) AS BIGINT) AS text_length,
  CAST(length(text) - length(replace(text, chr(10), '')) AS BIGINT) AS num_newlines,
  CAST(length(text) - length(replace(text, 'q', '')) AS BIGINT) / greatest(length(text), 1) AS repetitiveness,
  CASE WHEN len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) > 0 THEN 4.71 * list_sum(list_transform(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')), lambda x: length(regexp_replace(x, '[^\p{L}\p{N}_]', '', 'g')))) / len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) + 0.5 * len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) / greatest(len(sent_len), 1) - 21.43 END AS automated_readability_index,
  CASE WHEN len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) > 0 THEN (len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) + len(list_filter(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')), lambda x: length(regexp_replace(x, '[^\p{L}\p{N}_]', '', 'g')) <= 3))) / greatest(len(sent_len), 1) END AS mcalpine_eflaw,
  CASE WHEN len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]'))) > 0 THEN 0.0588 * (100.0 * list_sum(list_transform(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')), lambda x: length(regexp_replace(x, '[^\p{L}\p{N}_]', '', 'g')))) / len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')))) - 0.296 * (100.0 * greatest(len(sent_len), 1) / len(list_filter(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'), lambda x: regexp_matches(x, '[\p{L}\p{N}_]')))) - 15.8 END AS coleman_liau,
  length(regexp_replace(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}]', '', 'g')) / greatest(len(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+')), 1) AS avg_word_length,
  CAST(len(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+')) AS BIGINT) AS word_count,
  CASE WHEN len(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+')) > 0 THEN len(list_distinct(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+'))) / len(regexp_extract_all(text, '[^\p{Z}\t-\r\x1c-\x1f\x{85}]+')) END AS word_lexical_diversity,
  CAST(length(text) - length(replace(text, '''', '')) AS BIGINT) AS num_s_quotations,
  CAST(length(text) - length(replace(text, '"', '')) AS BIGINT) AS num_d_quotations,
  CAST(length(text) - length(replace(text, '?', '')) AS BIGINT) AS qm_count,
  CAST(length(text) - length(replace(text, '!', '')) AS BIGINT) AS excm_count,
  CAST(length(text) - length(replace(text, ',', '')) AS BIGINT) AS comma_count,
  CAST(length(text) - length(replace(text, '.', '')) AS BIGINT) AS dot_count,
  CAST(length(text) - length(replace(text, ':', '')) AS BIGINT) + CAST(length(text) - length(replace(text, ';', '')) AS BIGINT) AS num_prelist_count,
  CAST(len(regexp_extract_all(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}]\.')) AS BIGINT) AS space_n_dot_mistake,
  CAST(len(regexp_extract_all(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}],')) AS BIGINT) AS space_n_comma_mistake,
  CAST(len(regexp_extract_all(text, ',[^\p{Z}\t-\r\x1c-\x1f\x{85}]')) AS BIGINT) AS comma_n_nonspace_mistake,
  CAST(len(regexp_extract_all(text, '\.[^\p{Z}\t-\r\x1c-\x1f\x{85}]')) AS BIGINT) AS dot_n_nonspace_mistake,
  CAST(len(regexp_extract_all(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}]\.')) AS BIGINT) + CAST(len(regexp_extract_all(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}],')) AS BIGINT) + CAST(len(regexp_extract_all(text, ',[^\p{Z}\t-\r\x1c-\x1f\x{85}]')) AS BIGINT) + CAST(len(regexp_extract_all(text, '\.[^\p{Z}\t-\r\x1c-\x1f\x{85}]')) AS BIGINT) AS total_punc_mistake,
  CASE WHEN (CAST(length(text) - length(replace(text, '?', '')) AS BIGINT) + CAST(length(text) - length(replace(text, '!', '')) AS BIGINT) + CAST(length(text) - length(replace(text, ',', '')) AS BIGINT) + CAST(length(text) - length(replace(text, '.', '')) AS BIGINT)) > 0 THEN (CAST(len(regexp_extract_all(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}]\.')) AS BIGINT) + CAST(len(regexp_extract_all(text, '[\p{Z}\t-\r\x1c-\x1f\x{85}],')) AS BIGINT) + CAST(len(regexp_extract_all(text, ',[^\p{Z}\t-\r\x1c-\x1f\x{85}]')) AS BIGINT) + CAST(len(regexp_extract_all(text, '\.[^\p{Z}\t-\r\x1c-\x1f\x{85}]')) AS BIGINT)) / (CAST(length(text) - length(replace(text, '?', '')) AS BIGINT) + CAST(length(text) - length(replace(text, '!', '')) AS BIGINT) + CAST(length(text) - length(replace(text, ',', '')) AS BIGINT) + CAST(length(text) - length(replace(text, '.', '')) AS BIGINT)) END AS punc_mistake_ratio,
  CAST(len(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'))) AS BIGINT) AS unique_word_count,
  CAST(length(text) - length(regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g')) AS BIGINT) AS punctuation_count,
  CASE WHEN len(word_len) > 0 THEN CAST(len(word_len) AS BIGINT) END AS word_len_count,
  CAST(list_min(word_len) AS BIGINT) AS word_len_min,
  CAST(list_max(word_len) AS BIGINT) AS word_len_max,
  CAST(word_len[1] AS BIGINT) AS word_len_first,
  CAST(word_len[-1] AS BIGINT) AS word_len_last,
  CAST(list_aggregate(word_len, 'median') AS DOUBLE) AS word_len_median,
  CAST(list_sum(word_len) AS BIGINT) AS word_len_sum,
  CASE WHEN len(word_len) > 1 THEN list_aggregate(word_len, 'stddev_samp') END AS word_len_std,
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
  CASE WHEN len(sent_word_count) > 1 THEN list_aggregate(sent_word_count, 'stddev_samp') END AS sent_word_count_std,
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
FROM v)
SELECT w.id, CAST(f.pos AS INT) AS pos, f.feature, f.value FROM w, LATERAL (VALUES
  (0, 'text_length', CAST(text_length AS DOUBLE)),
  (1, 'num_newlines', CAST(num_newlines AS DOUBLE)),
  (2, 'automated_readability_index', CAST(automated_readability_index AS DOUBLE)),
  (3, 'mcalpine_eflaw', CAST(mcalpine_eflaw AS DOUBLE)),
  (4, 'coleman_liau', CAST(coleman_liau AS DOUBLE)),
  (5, 'repetitiveness', CAST(repetitiveness AS DOUBLE)),
  (6, 'avg_word_length', CAST(avg_word_length AS DOUBLE)),
  (7, 'word_count', CAST(word_count AS DOUBLE)),
  (8, 'word_lexical_diversity', CAST(word_lexical_diversity AS DOUBLE)),
  (9, 'num_s_quotations', CAST(num_s_quotations AS DOUBLE)),
  (10, 'num_d_quotations', CAST(num_d_quotations AS DOUBLE)),
  (11, 'qm_count', CAST(qm_count AS DOUBLE)),
  (12, 'excm_count', CAST(excm_count AS DOUBLE)),
  (13, 'comma_count', CAST(comma_count AS DOUBLE)),
  (14, 'dot_count', CAST(dot_count AS DOUBLE)),
  (15, 'num_prelist_count', CAST(num_prelist_count AS DOUBLE)),
  (16, 'space_n_dot_mistake', CAST(space_n_dot_mistake AS DOUBLE)),
  (17, 'space_n_comma_mistake', CAST(space_n_comma_mistake AS DOUBLE)),
  (18, 'comma_n_nonspace_mistake', CAST(comma_n_nonspace_mistake AS DOUBLE)),
  (19, 'dot_n_nonspace_mistake', CAST(dot_n_nonspace_mistake AS DOUBLE)),
  (20, 'total_punc_mistake', CAST(total_punc_mistake AS DOUBLE)),
  (21, 'punc_mistake_ratio', CAST(punc_mistake_ratio AS DOUBLE)),
  (22, 'unique_word_count', CAST(unique_word_count AS DOUBLE)),
  (23, 'punctuation_count', CAST(punctuation_count AS DOUBLE)),
  (24, 'word_len_count', CAST(word_len_count AS DOUBLE)),
  (25, 'word_len_min', CAST(word_len_min AS DOUBLE)),
  (26, 'word_len_max', CAST(word_len_max AS DOUBLE)),
  (27, 'word_len_first', CAST(word_len_first AS DOUBLE)),
  (28, 'word_len_last', CAST(word_len_last AS DOUBLE)),
  (29, 'word_len_median', CAST(word_len_median AS DOUBLE)),
  (30, 'word_len_sum', CAST(word_len_sum AS DOUBLE)),
  (31, 'word_len_std', CAST(word_len_std AS DOUBLE)),
  (32, 'sent_count', CAST(sent_count AS DOUBLE)),
  (33, 'sent_len_min', CAST(sent_len_min AS DOUBLE)),
  (34, 'sent_len_max', CAST(sent_len_max AS DOUBLE)),
  (35, 'sent_len_first', CAST(sent_len_first AS DOUBLE)),
  (36, 'sent_len_last', CAST(sent_len_last AS DOUBLE)),
  (37, 'sent_len_median', CAST(sent_len_median AS DOUBLE)),
  (38, 'sent_len_sum', CAST(sent_len_sum AS DOUBLE)),
  (39, 'sent_len_std', CAST(sent_len_std AS DOUBLE)),
  (40, 'sent_word_count_min', CAST(sent_word_count_min AS DOUBLE)),
  (41, 'sent_word_count_max', CAST(sent_word_count_max AS DOUBLE)),
  (42, 'sent_word_count_first', CAST(sent_word_count_first AS DOUBLE)),
  (43, 'sent_word_count_last', CAST(sent_word_count_last AS DOUBLE)),
  (44, 'sent_word_count_median', CAST(sent_word_count_median AS DOUBLE)),
  (45, 'sent_word_count_sum', CAST(sent_word_count_sum AS DOUBLE)),
  (46, 'sent_word_count_std', CAST(sent_word_count_std AS DOUBLE)),
  (47, 'paragraph_count', CAST(paragraph_count AS DOUBLE)),
  (48, 'paragraph_len_min', CAST(paragraph_len_min AS DOUBLE)),
  (49, 'paragraph_len_max', CAST(paragraph_len_max AS DOUBLE)),
  (50, 'paragraph_len_first', CAST(paragraph_len_first AS DOUBLE)),
  (51, 'paragraph_len_last', CAST(paragraph_len_last AS DOUBLE)),
  (52, 'paragraph_len_median', CAST(paragraph_len_median AS DOUBLE)),
  (53, 'paragraph_len_sum', CAST(paragraph_len_sum AS DOUBLE)),
  (54, 'paragraph_len_std', CAST(paragraph_len_std AS DOUBLE)),
  (55, 'paragraph_word_count_min', CAST(paragraph_word_count_min AS DOUBLE)),
  (56, 'paragraph_word_count_max', CAST(paragraph_word_count_max AS DOUBLE)),
  (57, 'paragraph_word_count_first', CAST(paragraph_word_count_first AS DOUBLE)),
  (58, 'paragraph_word_count_last', CAST(paragraph_word_count_last AS DOUBLE)),
  (59, 'paragraph_word_count_median', CAST(paragraph_word_count_median AS DOUBLE)),
  (60, 'paragraph_word_count_sum', CAST(paragraph_word_count_sum AS DOUBLE)),
  (61, 'paragraph_word_count_std', CAST(paragraph_word_count_std AS DOUBLE)),
  (62, 'paragraph_sent_count_min', CAST(paragraph_sent_count_min AS DOUBLE)),
  (63, 'paragraph_sent_count_max', CAST(paragraph_sent_count_max AS DOUBLE)),
  (64, 'paragraph_sent_count_first', CAST(paragraph_sent_count_first AS DOUBLE)),
  (65, 'paragraph_sent_count_last', CAST(paragraph_sent_count_last AS DOUBLE)),
  (66, 'paragraph_sent_count_median', CAST(paragraph_sent_count_median AS DOUBLE)),
  (67, 'paragraph_sent_count_sum', CAST(paragraph_sent_count_sum AS DOUBLE)),
  (68, 'paragraph_sent_count_std', CAST(paragraph_sent_count_std AS DOUBLE))
) AS f(pos, feature, value)
