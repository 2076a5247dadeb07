-- Distinct events whose text change is literal text.
SELECT DISTINCT id, event_id, activity, text_change FROM keystrokes
WHERE text_change IS NOT NULL AND NOT contains(text_change, '=>') AND text_change <> 'NoChange'
