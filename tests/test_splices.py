"""Edits applied to unknown texts, against Python's own slices on random edits."""

import random

import pytest
from keytrail.functions.edits import with_edits
from keytrail.functions.splices import LengthAfter, Move, Pieces, Splice, written
from keytrail.operators.replay import begun_texts, edit_chunks, replay


def apply(text: str, edit: Splice | Move) -> str:
    return edit.new.join("".join(text[s] for s in part) for part in (edit.slices()[:1], edit.slices()[1:]))


def random_edits(source: random.Random, n: int) -> list[Splice | Move]:
    """Made-up edits, many of which reach beyond the text or start before it."""
    out = []
    for _ in range(n):
        if source.random() < 0.2:
            out.append(Move(*(source.randrange(12) for _ in range(4))))
        else:
            start = source.randrange(-5, 14)
            out.append(Splice(start, start + source.choice([0, 0, 1, 4]), "xyz"[: source.randrange(4)]))
    return out


def test_parts_of_a_replay_fit_together():
    source = random.Random(1)
    for _ in range(2000):
        start = "abcdefghijklmn"[: source.randrange(15)]
        text, whole, length = start, Pieces([range(len(start))]), LengthAfter()
        for _ in range(3):
            part, function = Pieces([range(len(text))]), LengthAfter()
            for edit in random_edits(source, 4):
                text = apply(text, edit)
                part.apply(edit)
                function.apply(edit)
            whole = whole.then(part.merged())
            length.then(function.x, function)
        assert "".join(p if isinstance(p, str) else start[p.start : p.stop] for p in whole.merged()) == text
        assert length(len(start)) == len(text)


def test_edits_of_an_empty_text():
    source = random.Random(3)
    for _ in range(200):
        edits, text = random_edits(source, 30), ""
        for edit in edits:
            text = apply(text, edit)
        moves = {k: e for k, e in enumerate(edits) if isinstance(e, Move)}
        columns = zip(*[(0, 0, "") if k in moves else e for k, e in enumerate(edits)])
        assert written(*columns, moves) == text


def test_only_later_chunks_keep_their_edits(spark):
    columns = "id string, event_id long, activity string, text_change string, cursor_position long"
    events = spark.createDataFrame([("a", 1, "Input", "x", 1), ("a", 2, "Input", "yz", 3), ("a", 5, "Input", "w", 4)], columns)
    chunks = begun_texts(edit_chunks(with_edits(events), chunk_size=4))
    assert sorted((r.node, r.text, r.inserted, r.edits is None) for r in chunks.collect()) == [(0, "xyz", 3, True), (1, None, 1, False)]
