-- Per (session, column, vocabulary entry), the number of distinct events equal to the entry.
WITH e AS (SELECT DISTINCT * FROM keystrokes)
  SELECT id, 'activity' AS column_name, 0 AS value_index, 'Input' AS value, CAST(count_if(activity = 'Input') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'activity' AS column_name, 1 AS value_index, 'Remove/Cut' AS value, CAST(count_if(activity = 'Remove/Cut') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'activity' AS column_name, 2 AS value_index, 'Nonproduction' AS value, CAST(count_if(activity = 'Nonproduction') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'activity' AS column_name, 3 AS value_index, 'Replace' AS value, CAST(count_if(activity = 'Replace') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'activity' AS column_name, 4 AS value_index, 'Paste' AS value, CAST(count_if(activity = 'Paste') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 0 AS value_index, 'q' AS value, CAST(count_if(text_change = 'q') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 1 AS value_index, ' ' AS value, CAST(count_if(text_change = ' ') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 2 AS value_index, '.' AS value, CAST(count_if(text_change = '.') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 3 AS value_index, ',' AS value, CAST(count_if(text_change = ',') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 4 AS value_index, chr(10) AS value, CAST(count_if(text_change = chr(10)) AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 5 AS value_index, '''' AS value, CAST(count_if(text_change = '''') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 6 AS value_index, '"' AS value, CAST(count_if(text_change = '"') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 7 AS value_index, '-' AS value, CAST(count_if(text_change = '-') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 8 AS value_index, '?' AS value, CAST(count_if(text_change = '?') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 9 AS value_index, ';' AS value, CAST(count_if(text_change = ';') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 10 AS value_index, '=' AS value, CAST(count_if(text_change = '=') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 11 AS value_index, '/' AS value, CAST(count_if(text_change = '/') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 12 AS value_index, '\' AS value, CAST(count_if(text_change = '\') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'text_change' AS column_name, 13 AS value_index, ':' AS value, CAST(count_if(text_change = ':') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 0 AS value_index, 'q' AS value, CAST(count_if(down_event = 'q') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 1 AS value_index, 'Space' AS value, CAST(count_if(down_event = 'Space') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 2 AS value_index, 'Backspace' AS value, CAST(count_if(down_event = 'Backspace') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 3 AS value_index, 'Shift' AS value, CAST(count_if(down_event = 'Shift') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 4 AS value_index, 'ArrowRight' AS value, CAST(count_if(down_event = 'ArrowRight') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 5 AS value_index, 'Leftclick' AS value, CAST(count_if(down_event = 'Leftclick') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 6 AS value_index, 'ArrowLeft' AS value, CAST(count_if(down_event = 'ArrowLeft') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 7 AS value_index, '.' AS value, CAST(count_if(down_event = '.') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 8 AS value_index, ',' AS value, CAST(count_if(down_event = ',') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 9 AS value_index, 'ArrowDown' AS value, CAST(count_if(down_event = 'ArrowDown') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 10 AS value_index, 'ArrowUp' AS value, CAST(count_if(down_event = 'ArrowUp') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 11 AS value_index, 'Enter' AS value, CAST(count_if(down_event = 'Enter') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 12 AS value_index, 'CapsLock' AS value, CAST(count_if(down_event = 'CapsLock') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 13 AS value_index, '''' AS value, CAST(count_if(down_event = '''') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 14 AS value_index, 'Delete' AS value, CAST(count_if(down_event = 'Delete') AS BIGINT) AS n FROM e GROUP BY id
UNION ALL
  SELECT id, 'down_event' AS column_name, 15 AS value_index, 'Unidentified' AS value, CAST(count_if(down_event = 'Unidentified') AS BIGINT) AS n FROM e GROUP BY id
