"""Growth of texts, history of sentences and masking, against plain computations."""

import re
from statistics import mean, median

import pandas as pd
import pytest

from keytrail import schemas
from keytrail.operators.masking import mask_keystrokes


def test_masking(spark):
    # Made-up log entries with letters, digits and marks of several scripts.
    texts = ["NoChange", "NoChange ", "Ab9 é٣漢𐐷!", "old => new", "é ½ _", "", None]
    keys = ["a", "Space", "F5", "é", "5", ".", None]
    rows = [("s", k, 0, 0, 0, "Input", key, key, text, 0, 0) for k, (text, key) in enumerate(zip(texts, keys))]
    masked = mask_keystrokes(spark.createDataFrame(rows + rows[:1], schemas.KEYSTROKES))
    found = masked.orderBy("event_id").collect()[1:]
    plain = lambda t: t if t in ("NoChange", None) else re.sub(".", lambda m: "q" if m[0].isalpha() or m[0].isdecimal() else m[0], t)
    assert [r.text_change for r in found] == [plain(t) for t in texts]
    assert [r.down_event for r in found] == [r.up_event for r in found] == ["q", "Space", "F5", "q", "q", ".", None]
    assert mask_keystrokes(masked).exceptAll(masked).isEmpty()
