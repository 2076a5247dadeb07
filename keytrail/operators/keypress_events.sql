-- Distinct Input and Remove/Cut events.
SELECT DISTINCT * FROM keystrokes WHERE activity IN ('Input', 'Remove/Cut')
