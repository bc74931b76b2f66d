"""Blockwise suffix sorting with a difference cover, to find equal windows of a text.

Positions whose remainder modulo 7 is 0, 1 or 3 are the cover.  Their ranks by up to
112 bytes are computed once, by doubling.  For any two positions a common shift below
7 leads both into the cover, so after seven equal bytes two cover ranks decide.
Suffixes are sorted one bucket of first bytes at a time; only the cover ranks are
held for the whole text.
"""

from __future__ import annotations

import numpy as np

WINDOW = 100
PERIOD = 7
COVER = (0, 1, 3)
BUCKET = 1 << 20

_PLACE = np.full(PERIOD, -1)
_PLACE[list(COVER)] = range(len(COVER))
#: The smallest shift that leads two remainders into the cover.
SHIFT = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                   for b in range(PERIOD)] for a in range(PERIOD)])
_U = np.uint64


def _first_seven(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The seven bytes from each position as one number, in text order."""
    out = np.zeros(len(at), _U)
    for k in range(PERIOD):
        out = out << _U(8) | text[at + k].astype(_U)
    return out


def _dense(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, keys[order][1:] != keys[order][:-1]))
    return ranks


def _cover_index(at: np.ndarray) -> np.ndarray:
    return at // PERIOD * len(COVER) + _PLACE[at % PERIOD]


def cover_ranks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the cover positions by their next 56 and their next 112 bytes."""
    periods = len(text) // PERIOD - 1
    at = (PERIOD * np.arange(periods)[:, None] + np.array(COVER)).ravel()
    ranks, reach, half = _dense(_first_seven(text, at)), PERIOD, None
    while reach < WINDOW:
        half = ranks
        ahead = np.append(ranks[len(COVER) * reach // PERIOD:], np.full(min(len(ranks), len(COVER) * reach // PERIOD), -1))
        ranks = _dense(((ranks + 1) << 32) | (ahead + 1))
        reach *= 2
    return half, ranks


def _sorted_bucket(text: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``at`` in the order of the suffixes, exact for the first hundred bytes."""
    start, kind = _dense(_first_seven(text, at)) << 32, at % PERIOD
    members = [np.flatnonzero(kind == a) for a in range(PERIOD)]
    before = np.zeros(len(at), np.int64)
    for b, other in enumerate(members):
        other = other[np.argsort(start[other] | ranks[_cover_index(at[other] + SHIFT[b, b])])]
        for a, own in enumerate(members):
            shift = SHIFT[a, b]
            keys = start[other] | ranks[_cover_index(at[other] + shift)]
            before[own] += np.searchsorted(keys, start[own] | ranks[_cover_index(at[own] + shift)], "left" if a <= b else "right")
    return at[np.argsort(before, kind="stable")]


def repeated_windows(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the ascending positions ``at`` start a window that also starts at an earlier one of them."""
    text = np.append(text, np.zeros(4 * PERIOD + WINDOW, np.uint8))
    half, ranks = cover_ranks(text)
    heads = text[at].astype(np.int64) << 8 | text[at + 1]
    sizes = np.bincount(heads, minlength=1 << 16)
    bucket = ((np.cumsum(sizes) - sizes) // BUCKET)[heads]
    repeated = np.zeros(len(at), bool)
    by_bucket = np.argsort(bucket, kind="stable")
    for some in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
        if len(some) < 2:
            continue
        order = _sorted_bucket(text, at[some], ranks)
        a, b = order[:-1], order[1:]
        # Equal for seven bytes, for 56 from a common cover position, for 56 up to the end, and for the last seven.
        shift = SHIFT[a % PERIOD, b % PERIOD]
        late = shift + (WINDOW - 56 - shift) // PERIOD * PERIOD
        same = _first_seven(text, a) == _first_seven(text, b)
        for step in (shift, late):
            same &= half[_cover_index(a + step)] == half[_cover_index(b + step)]
        same &= _first_seven(text, a + WINDOW - PERIOD) == _first_seven(text, b + WINDOW - PERIOD)
        first = np.flatnonzero(np.append(True, ~same))
        earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
        repeated[np.searchsorted(at, order[order != earliest])] = True
    return repeated
