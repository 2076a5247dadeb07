-- Per session, the number of distinct events equal to each vocabulary entry.
WITH e AS (SELECT DISTINCT * FROM keystrokes)
SELECT id,
  CAST(count_if(activity = 'Input') AS BIGINT) AS activity_0_cnt,
  CAST(count_if(activity = 'Remove/Cut') AS BIGINT) AS activity_1_cnt,
  CAST(count_if(activity = 'Nonproduction') AS BIGINT) AS activity_2_cnt,
  CAST(count_if(activity = 'Replace') AS BIGINT) AS activity_3_cnt,
  CAST(count_if(activity = 'Paste') AS BIGINT) AS activity_4_cnt,
  CAST(count_if(text_change = 'q') AS BIGINT) AS text_change_0_cnt,
  CAST(count_if(text_change = ' ') AS BIGINT) AS text_change_1_cnt,
  CAST(count_if(text_change = '.') AS BIGINT) AS text_change_2_cnt,
  CAST(count_if(text_change = ',') AS BIGINT) AS text_change_3_cnt,
  CAST(count_if(text_change = chr(10)) AS BIGINT) AS text_change_4_cnt,
  CAST(count_if(text_change = '''') AS BIGINT) AS text_change_5_cnt,
  CAST(count_if(text_change = '"') AS BIGINT) AS text_change_6_cnt,
  CAST(count_if(text_change = '-') AS BIGINT) AS text_change_7_cnt,
  CAST(count_if(text_change = '?') AS BIGINT) AS text_change_8_cnt,
  CAST(count_if(text_change = ';') AS BIGINT) AS text_change_9_cnt,
  CAST(count_if(text_change = '=') AS BIGINT) AS text_change_10_cnt,
  CAST(count_if(text_change = '/') AS BIGINT) AS text_change_11_cnt,
  CAST(count_if(text_change = '\') AS BIGINT) AS text_change_12_cnt,
  CAST(count_if(text_change = ':') AS BIGINT) AS text_change_13_cnt,
  CAST(count_if(down_event = 'q') AS BIGINT) AS down_event_0_cnt,
  CAST(count_if(down_event = 'Space') AS BIGINT) AS down_event_1_cnt,
  CAST(count_if(down_event = 'Backspace') AS BIGINT) AS down_event_2_cnt,
  CAST(count_if(down_event = 'Shift') AS BIGINT) AS down_event_3_cnt,
  CAST(count_if(down_event = 'ArrowRight') AS BIGINT) AS down_event_4_cnt,
  CAST(count_if(down_event = 'Leftclick') AS BIGINT) AS down_event_5_cnt,
  CAST(count_if(down_event = 'ArrowLeft') AS BIGINT) AS down_event_6_cnt,
  CAST(count_if(down_event = '.') AS BIGINT) AS down_event_7_cnt,
  CAST(count_if(down_event = ',') AS BIGINT) AS down_event_8_cnt,
  CAST(count_if(down_event = 'ArrowDown') AS BIGINT) AS down_event_9_cnt,
  CAST(count_if(down_event = 'ArrowUp') AS BIGINT) AS down_event_10_cnt,
  CAST(count_if(down_event = 'Enter') AS BIGINT) AS down_event_11_cnt,
  CAST(count_if(down_event = 'CapsLock') AS BIGINT) AS down_event_12_cnt,
  CAST(count_if(down_event = '''') AS BIGINT) AS down_event_13_cnt,
  CAST(count_if(down_event = 'Delete') AS BIGINT) AS down_event_14_cnt,
  CAST(count_if(down_event = 'Unidentified') AS BIGINT) AS down_event_15_cnt
FROM e GROUP BY id
