"""Fixed vocabularies whose 0-based positions name the count features.

The feature `{column}_{i}_cnt` counts events equal to entry i, so both the
values and their order are part of the output contract.
"""

# Activities counted per session, in feature order.
ACTIVITIES = ["Input", "Remove/Cut", "Nonproduction", "Replace", "Paste"]

# Key names (down_event) counted per session, in feature order.
DOWN_EVENTS = [
    "q", "Space", "Backspace", "Shift", "ArrowRight", "Leftclick", "ArrowLeft",
    ".", ",", "ArrowDown", "ArrowUp", "Enter", "CapsLock", "'", "Delete",
    "Unidentified",
]

# Literal text changes counted per session, in feature order.
TEXT_CHANGES = ["q", " ", ".", ",", "\n", "'", '"', "-", "?", ";", "=", "/", "\\", ":"]

# (column, vocabulary) in the order the count blocks appear.
COUNTED = [
    ("activity", ACTIVITIES),
    ("text_change", TEXT_CHANGES),
    ("down_event", DOWN_EVENTS),
]

# Activities that are keypresses; the rest are edits by mouse or other means.
KEYPRESS_ACTIVITIES = ["Input", "Remove/Cut"]

# Activities accepted as-is by the validator; moves are matched by pattern.
KNOWN_ACTIVITIES = ["Input", "Remove/Cut", "Nonproduction", "Replace", "Paste"]

# Whole-string pattern of a move activity with its four offsets.
MOVE_PATTERN = r"^Move From \[(\d+), (\d+)\] To \[(\d+), (\d+)\]\z"

# Numeric event columns profiled per session, in feature order.
NUMERIC_COLUMNS = ["down_time", "up_time", "action_time", "cursor_position", "word_count", "event_id"]

# Categorical event columns whose distinct values are counted, in feature order.
CATEGORICAL_COLUMNS = ["activity", "down_event", "up_event", "text_change"]

# Keys that close a word, a sentence and a paragraph segment.
SEGMENT_DELIMITERS = [("word_id", "Space"), ("sentence_id", "."), ("paragraph_id", "Enter")]

# Pause bands in milliseconds: (suffix, lower bound exclusive, upper bound inclusive).
PAUSE_BANDS = [("half_sec", 500, 1000), ("1_sec", 1000, 2000), ("2_sec", 2000, 3000), ("3_sec", 3000, None)]
