"""64-bit hashes of ranges of text, and sets of word shingles."""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a one-to-one map)."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _powers_of(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, as far as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = _powers_of(1, 1)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = _powers_of(BASE, size), _powers_of(BASE_INVERSE, size)


_powers = _Powers()


class RangeHashes:
    """Hashes of any ranges of a sequence of 64-bit symbols, from running sums of a polynomial modulo 2**64."""

    def __init__(self, symbols: np.ndarray) -> None:
        _powers.reach(len(symbols) + 1)
        self.sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(symbols * _powers.up[:len(symbols)])))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Equal ranges have equal hashes, wherever they start."""
        return mixed((self.sums[ends] - self.sums[starts]) * _powers.down[:len(self.sums)][starts])


def _block_words(data: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[data], [True]))))
    return RangeHashes(LOWER[data]).of(edges[::2], edges[1::2])


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word in order; words stand between ASCII white space, and A-Z count as a-z."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    parts, start = [], 0
    while len(data) - start > BLOCK_BYTES:
        spaces = np.flatnonzero(IS_SPACE[data[start + BLOCK_BYTES:]])
        if not len(spaces):
            break
        end = start + BLOCK_BYTES + int(spaces[0])
        parts.append(_block_words(data[start:end]))
        start = end
    return np.concatenate([*parts, _block_words(data[start:])])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    hashes = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        hashes = mixed(hashes * np.uint64(3) + words[place:len(words) - width + 1 + place])
    return np.unique(hashes)
