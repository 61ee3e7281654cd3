"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random value for each byte; a word's hash is a polynomial with those of its bytes as coefficients.
_VALUES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 64, 256, np.uint64)
#: Bytes hashed at a time; a text is cut at the next white space after them.
PIECE = 1 << 17


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Shingler:
    """Turns texts into sorted arrays of the distinct hashes of `size` successive words.

    A-Z are lower-cased and words end at ASCII white space. Shorter texts are one shingle, texts
    without a word have none.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self._reach(1 << 14)

    def _reach(self, length: int) -> None:
        """Prepare the factors for pieces of up to `length` bytes."""
        self.up, self.down = _powers(int(_FACTOR), length), _powers(pow(int(_FACTOR), -1, 1 << 64), length)

    def _words(self, piece: bytes) -> np.ndarray:
        """The hash of each word, from sums over the whole piece up to its start and its end."""
        letters = np.frombuffer(piece, np.uint8)
        space = np.ones(len(letters) + 2, bool)
        space[1:-1] = _IS_SPACE[letters]
        edges = np.flatnonzero(space[1:] != space[:-1])
        if len(letters) > len(self.up):
            self._reach(2 * len(letters))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_VALUES[letters] * self.up[:len(letters)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        return (sums[ends] - sums[starts]) * self.down[starts]

    def __call__(self, body: bytes | None) -> np.ndarray:
        text, at, parts = (body or b"").lower(), 0, []
        while at < len(text):
            cut = _SPACE.search(text, at + PIECE)
            end = cut.start() if cut else len(text)
            parts.append(self._words(text[at:end]))
            at = end
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        size = min(self.size, len(hashes))
        if not size:
            return hashes
        hashes ^= hashes >> _SHIFT
        places = len(hashes) - size + 1
        mixed = np.full(places, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[k:k + places]) * _FACTOR
            mixed ^= mixed >> _SHIFT
        mixed.sort()
        first = np.ones(places, bool)
        np.not_equal(mixed[1:], mixed[:-1], out=first[1:])
        return mixed[first]
