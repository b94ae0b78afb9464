"""Word-shingle sets of whole texts as 64-bit hashes, computed on UTF-8 bytes with numpy."""

from __future__ import annotations

import numpy as np

# Odd multipliers: the base of the polynomial word hash and the mixing constants of a 64-bit finaliser.
BASE = 0x9E3779B97F4A7C15
MIX_1 = 0xFF51AFD7ED558CCD
MIX_2 = 0xC4CEB9FE1A85EC53


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(MIX_1)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(MIX_2)
    return values ^ (values >> np.uint64(33))


class Shingler:
    """Turns a text into the sorted set of its distinct ``width``-word shingle hashes.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words gives one shingle of all its words; a text without
    words gives an empty set. Word hashes come from prefix sums of byte values
    times powers of an odd base, so a text costs a few passes over its bytes.
    """

    def __init__(self, width: int):
        self.width = width
        self.places = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        inverse = pow(BASE, -1, 1 << 64)
        for name, factor in (("up", BASE), ("down", inverse)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def words(self, raw: bytes) -> np.ndarray:
        """One hash per word, in text order."""
        chars = np.frombuffer(raw.lower(), dtype=np.uint8)
        if len(chars) >= len(self.up):
            self._grow(2 * len(chars))
        inside = np.zeros(len(chars) + 2, dtype=np.int8)
        inside[1:-1] = (chars != 32) & ((chars < 9) | (chars > 13))
        steps = np.diff(inside)
        starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        sums = np.zeros(len(chars) + 1, dtype=np.uint64)
        np.cumsum(self.up[: len(chars)] * chars, out=sums[1:])
        lengths = (ends - starts).astype(np.uint64)
        return mix64((sums[ends] - sums[starts]) * self.down[starts] + lengths)

    def __call__(self, raw: bytes | None) -> np.ndarray:
        words = self.words(raw) if raw else np.zeros(0, dtype=np.uint64)
        count = min(len(words), self.width)
        if not count:
            return words
        last = len(words) - count + 1
        rolled = np.full(last, count, dtype=np.uint64)
        for i in range(count):
            rolled += words[i : i + last] * self.places[i]
        return np.unique(mix64(rolled))
