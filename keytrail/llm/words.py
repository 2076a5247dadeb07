"""Words of many texts as arrays: 64-bit hashes instead of Python strings.

The texts of one Arrow batch are laid end to end in one byte array. ASCII capitals
are lower-cased; the bytes that separate words are given as a set, so a word is any
run of other bytes (every byte of a non-ASCII character belongs to a word).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
#: Every ASCII character except digits and letters.
NOT_ALPHANUMERIC = frozenset(b for b in range(0x80) if not chr(b).isalnum())

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_POWER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """1, p, p**2, ... modulo 2**64."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    out[1:] = _POWER
    return np.cumprod(out, dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    `hashes` has one value per word, `starts` and `ends` its byte range in `data`.
    The words of text i are those from `first[i]` up to `first[i + 1]`.
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]

    def stems(self, size: int) -> np.ndarray:
        """A hash of the first `size` bytes of each word; shorter words stand as they are."""
        out = np.zeros(len(self.starts), dtype=np.uint64)
        for k, power in enumerate(_powers(size)):
            at = self.starts + k
            inside = at < self.ends
            out[inside] += (self.data[at[inside]].astype(np.uint64) + np.uint64(1)) * power
        return mix(out + np.uint64(size))


def words(texts: list[str | None], separators: frozenset[int] = WHITE_SPACE) -> Words:
    """Words of `texts`; a null text has none."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    split = np.zeros(256, dtype=bool)
    split[list(separators)] = True
    data = _LOWER[np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)]
    bounds = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=bounds[1:])
    inside = ~split[data]
    inside[bounds[1:] - 1] = False  # the byte that parts two texts
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(data, np.zeros(0, dtype=np.uint64), starts, ends, first)
    # A word's hash is the sum of its bytes, each times a power given by its place.
    lengths = ends - starts
    within = np.flatnonzero(inside)
    place = np.arange(len(within)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = (data[within].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))
    return Words(data, hashes, starts, ends, first)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` words; fewer words are one run, none give none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.zeros(n, dtype=np.uint64)
    for k, power in enumerate(_powers(size)):
        out += hashes[k : k + n] * power
    return mix(out + np.uint64(size))
