-- Distinct events whose activity is not Nonproduction.
SELECT DISTINCT * FROM keystrokes WHERE activity <> 'Nonproduction'
