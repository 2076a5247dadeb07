"""Texts as lists of pieces, and lengths of texts after edits, for replay in parts.

A part of a session's edits is applied before the text in front of it is known: the text
then consists of pieces that are either new (a `str`) or a stretch of the unknown text (a
`range` of its positions). Both can be measured and cut alike.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

Piece = str | range


class Splice(NamedTuple):
    """`t[:start] + new + t[end:]`, with the slices of Python."""

    start: int
    end: int
    new: str

    def slices(self) -> list[slice]:
        return [slice(0, self.start), slice(self.end, None)]


class Move(NamedTuple):
    """Put `t[a:b]` at another place, which ends at d when moved on and starts at c when moved back."""

    a: int
    b: int
    c: int
    d: int
    new: str = ""

    def slices(self) -> list[slice]:
        if self.a < self.c:
            cuts = [(0, self.a), (self.b, self.d), (self.a, self.b), (self.d, None)]
        elif self.a > self.c:
            cuts = [(0, self.c), (self.a, self.b), (self.c, self.a), (self.b, None)]
        else:
            cuts = [(0, None)]
        return [slice(*cut) for cut in cuts]


def written(starts: Iterable[int], ends: Iterable[int], news: Iterable[str], moves: dict[int, Move]) -> str:
    """The text that splices make of an empty one, where those numbered in `moves` are moves instead.

    Each edit shifts the characters behind it, which is fast unless the text is very long.
    """
    text: list[str] = []
    for k, (start, end, new) in enumerate(zip(starts, ends, news)):
        if k in moves:
            text = [c for cut in moves[k].slices() for c in text[cut]]
        elif 0 <= start <= end:
            text[start:end] = new
        else:
            text = [*text[:start], *new, *text[end:]]
    return "".join(text)


class Pieces:
    """A text of pieces. It remembers the place of the last change, as the next one is mostly near."""

    def __init__(self, parts: Iterable[Piece]):
        self.parts = [p for p in parts if len(p)]
        self.length = sum(map(len, self.parts))
        self._at, self._before = 0, 0

    def _part_from(self, offset: int) -> int:
        """Number of the piece that starts at `offset`; a piece that spans it is cut there."""
        parts, at, before = self.parts, self._at, self._before
        while before > offset:
            at -= 1
            before -= len(parts[at])
        while before < offset:
            size = len(parts[at])
            if before + size > offset:
                cut = offset - before
                parts[at : at + 1] = [parts[at][:cut], parts[at][cut:]]
                size = cut
            before += size
            at += 1
        self._at, self._before = at, before
        return at

    def between(self, start: int, end: int) -> list[Piece]:
        if end <= start:
            return []
        first = self._part_from(start)
        return self.parts[first : self._part_from(end)]

    def apply(self, edit: Splice | Move) -> None:
        bounds = [s.indices(self.length)[:2] for s in edit.slices()]
        if isinstance(edit, Move) or bounds[0][1] > bounds[1][0]:
            kept = [self.between(*b) for b in bounds]
            self.__init__([*kept[0], edit.new, *(p for more in kept[1:] for p in more)])
            return
        start, end = bounds[0][1], bounds[1][0]
        first = self._part_from(start)
        if end > start:
            del self.parts[first : self._part_from(end)]
        if edit.new:
            if first and isinstance(self.parts[first - 1], str):
                self.parts[first - 1] += edit.new
            else:
                self.parts.insert(first, edit.new)
                first += 1
        self._at, self._before = first, start + len(edit.new)
        self.length += len(edit.new) - (end - start)

    def then(self, later: Iterable[Piece]) -> Pieces:
        """The text of `later` pieces, whose ranges are positions in this one."""
        out: list[Piece] = []
        for piece in later:
            out += [piece] if isinstance(piece, str) else self.between(piece.start, piece.stop)
        return Pieces(out)

    def merged(self) -> list[Piece]:
        """The pieces, with neighbours made one where they can be."""
        out: list[Piece] = []
        texts: list[str] = []
        for piece in self.parts:
            if isinstance(piece, str):
                texts.append(piece)
                continue
            if texts:
                out.append("".join(texts))
                texts = []
            if out and isinstance(out[-1], range) and out[-1].stop == piece.start:
                out[-1] = range(out[-1].start, piece.stop)
            else:
                out.append(piece)
        return [*out, "".join(texts)] if texts else out


class CountedText:
    """A text that keeps count of its words (runs without white space) as it is edited."""

    def __init__(self, text: str):
        self.text = text
        self.words = len(text.split())

    def apply(self, edit: Splice | Move) -> None:
        text, slices = self.text, edit.slices()
        bounds = [s.indices(len(text))[:2] for s in slices]
        start, end = bounds[0][1], bounds[-1][0]
        if isinstance(edit, Move) or start > end:
            first, *rest = (text[s] for s in slices)
            self.__init__("".join([first, edit.new, *rest]))
            return
        self.text = text[:start] + edit.new + text[end:]
        # Words change only within the splice and the characters beside it.
        left = max(start - 1, 0)
        self.words += len(self.text[left : start + len(edit.new) + 1].split()) - len(text[left : end + 1].split())


@dataclass
class LengthAfter:
    """Length of a text after edits, as a function of its length before.

    The function never falls and is linear between the lengths `x`, where its values are
    `y`; after the last of them it grows by `slope`.
    """

    x: list[int] = field(default_factory=lambda: [0])
    y: list[int] = field(default_factory=lambda: [0])
    slope: int = 1

    def __call__(self, length: int) -> int:
        k = bisect_right(self.x, length) - 1
        return self.y[k] + self._slope(k) * (length - self.x[k])

    def _slope(self, k: int) -> int:
        return (self.y[k + 1] - self.y[k]) // (self.x[k + 1] - self.x[k]) if k + 1 < len(self.x) else self.slope

    def then(self, bends: Iterable[int], after: Callable[[int], int]) -> None:
        """Follow up with a function that is linear between the lengths `bends`."""
        for bend in bends:
            k = bisect_right(self.y, bend) - 1
            slope = self._slope(k) if k >= 0 else 0
            if slope:
                at = self.x[k] + (bend - self.y[k]) // slope
                # Where a function grows by more than 1, the bend may lie between two lengths.
                for x in (at, at + 1) if slope > 1 else (at,):
                    place = bisect_right(self.x, x)
                    if self.x[place - 1] != x:
                        value = self(x)
                        self.x.insert(place, x)
                        self.y.insert(place, value)
        last = after(self.y[-1])
        self.slope = after(self.y[-1] + self.slope) - last
        self.y = [after(y) for y in self.y]
        self._drop_straight()

    def _drop_straight(self) -> None:
        """Forget lengths at which the function doesn't bend."""
        slopes = [self._slope(k) for k in range(len(self.x))]
        kept = [k for k in range(len(self.x)) if k == 0 or slopes[k] != slopes[k - 1]]
        if len(kept) < len(self.x):
            self.x, self.y = [self.x[k] for k in kept], [self.y[k] for k in kept]

    def apply(self, edit: Splice | Move) -> None:
        if isinstance(edit, Splice) and edit.start == edit.end:
            self.y = [y + len(edit.new) for y in self.y]
            return
        slices = edit.slices()
        bends = {abs(i) for s in slices for i in (s.start, s.stop) if i}
        self.then(sorted(bends), lambda n: len(edit.new) + sum(len(range(*s.indices(n))) for s in slices))
