"""Elias-Fano coding of ascending integers, searched many values at a time.

Each value is split: its low bits are packed side by side, its high bits are
written in unary, a one per value after as many zeros as the high part has grown.
A value takes about two bits more than the logarithm of the mean gap.  Running
counts of ones and zeros, one pair per 64 bits, make both kinds of bits selectable.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """The arrays that hold ``values`` (unsigned, ascending, repeats allowed), each key starting with ``name``."""
    values = values.astype(_U)
    n = len(values)
    bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
    index = np.arange(n, dtype=_U)
    low = values & _U((1 << bits) - 1)
    packed = np.zeros(n * bits // 64 + 2, _U)
    at, shift = index * _U(bits) >> _U(6), index * _U(bits) & _U(63)
    np.add.at(packed, at.astype(np.int64), low << shift)
    over = np.flatnonzero(shift + _U(bits) > _U(64))
    np.add.at(packed, at[over].astype(np.int64) + 1, low[over] >> (_U(64) - shift[over]))
    spot = (values >> _U(bits)) + index
    high = np.zeros((int(spot[-1]) // 64 if n else 0) + 2, _U)
    np.add.at(high, (spot >> _U(6)).astype(np.int64), _U(1) << (spot & _U(63)))
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
    zeros = 64 * np.arange(len(ones)) - ones
    return {f"{name}.low": packed, f"{name}.high": high, f"{name}.ones": ones.astype(np.uint32), f"{name}.zeros": zeros.astype(np.uint32),
            f"{name}.shape": np.array([n, bits, int(values[-1]) if n else 0], _U)}


def _select(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the one bit that has ``k`` ones before it, per 64-bit word."""
    position = np.zeros(len(words), _U)
    k = k.astype(_U)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & _U((1 << width) - 1)).astype(_U)
        skip = k >= below
        k = k - below * skip
        step = _U(width) * skip
        words = words >> step
        position += step
    return position.astype(np.int64)


class EliasFano:
    """Reads what :func:`encode` has made."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.packed, self.high = arrays[f"{name}.low"], arrays[f"{name}.high"]
        self.ones, self.zeros = arrays[f"{name}.ones"], arrays[f"{name}.zeros"]
        n, bits, last = arrays[f"{name}.shape"].tolist()
        self.n, self.bits, self.last = n, bits, last

    def __len__(self) -> int:
        return self.n

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(i), _U)
        at = i.astype(_U) * _U(self.bits)
        word, shift = (at >> _U(6)).astype(np.int64), at & _U(63)
        after = np.where(shift > 0, self.packed[word + 1] << (_U(64) - np.maximum(shift, _U(1))), _U(0))
        return (self.packed[word] >> shift | after) & _U((1 << self.bits) - 1)

    def values(self, i: np.ndarray) -> np.ndarray:
        """The values at indices ``i``."""
        word = np.searchsorted(self.ones, i.astype(np.uint32), side="right") - 1
        place = 64 * word + _select(self.high[word], i - self.ones[word])
        return (place - i).astype(_U) << _U(self.bits) | self._low(i)

    def _bucket_end(self, high: np.ndarray) -> np.ndarray:
        """How many values have at most this high part."""
        word = np.searchsorted(self.zeros, high.astype(np.uint32), side="right") - 1
        return 64 * word + _select(~self.high[word], high - self.zeros[word]) - high

    def _search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first value not below ``x``, and of the first one with a larger high part."""
        high = (x >> _U(self.bits)).astype(np.int64)
        low = x & _U((1 << self.bits) - 1)
        bucket_end = self._bucket_end(high)
        end = bucket_end.copy()
        begin = np.where(high > 0, self._bucket_end(np.maximum(high - 1, 0)), 0)
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            less = self._low(middle) < low[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[begin[open_] < end[open_]]
        return begin, bucket_end

    def successor(self, x: np.ndarray) -> np.ndarray:
        """Index of the first value not below ``x``, which may not exceed the last value."""
        return self._search(x)[0]

    def find(self, x: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        out = np.full(len(x), -1, np.int64)
        inside = np.flatnonzero(x <= _U(self.last)) if self.n else np.zeros(0, np.int64)
        at, end = self._search(x[inside])
        near = np.flatnonzero(at < end)
        same = near[self._low(at[near]) == (x[inside[near]] & _U((1 << self.bits) - 1))]
        out[inside[same]] = at[same]
        return out
