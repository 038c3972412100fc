"""Suffix arrays by induced sorting, and common prefixes in text order, on whole NumPy arrays."""

from __future__ import annotations

import numpy as np


def _leftmost_smaller(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are smaller than their successor, and which of those follow a larger one."""
    n = len(text)
    step = np.ones(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1])
    following = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    smaller = step[following] > 0
    first = smaller.copy()
    first[0] = False
    first[1:] &= ~smaller[:-1]
    return smaller, np.flatnonzero(first)


def _deal(places: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append places to the buckets of their characters, in order."""
    if len(places):
        characters = text[places]
        order = np.argsort(characters, kind="stable")
        places, characters = places[order], characters[order]
        cuts = np.flatnonzero(np.diff(characters)) + 1
        for at, part in zip(characters[np.r_[0, cuts]].tolist(), np.split(places, cuts)):
            buckets[at].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the order of the seeds.

    Bucket by bucket, each sorted suffix sends the one that begins before it to the
    next free place of its bucket: larger ones in a rising pass, smaller ones in a
    falling pass. A bucket is sent at once; only runs of one character take more turns.
    """
    size = int(text.max()) + 1
    empty = np.empty(0, np.int64)

    def before(places: np.ndarray, kind: bool) -> np.ndarray:
        places = places[places > 0] - 1
        return places[smaller[places] == kind]

    def settle(arrived: list[np.ndarray], character: int, kind: bool, buckets: list) -> np.ndarray:
        settled, turn = [], np.concatenate(arrived) if arrived else empty
        while len(turn):
            settled.append(turn)
            sent = before(turn, kind)
            same = text[sent] == character
            _deal(sent[~same], text, buckets)
            turn = sent[same]
        return np.concatenate(settled) if settled else empty

    seeded: list = [[] for _ in range(size)]
    _deal(seeds, text, seeded)
    rising: list = [[] for _ in range(size)]
    larger = []
    for character in range(size):
        larger.append(settle(rising[character], character, False, rising))
        for part in seeded[character]:
            _deal(before(part, False), text, rising)
    falling: list = [[] for _ in range(size)]
    falling[0].append(np.array([len(text) - 1]))
    out = []
    for character in reversed(range(size)):
        out.append(settle(falling[character], character, True, falling)[::-1])
        out.append(larger[character])
        _deal(before(larger[character][::-1], True), text, falling)
    return np.concatenate(out[::-1])


def _names(text: np.ndarray, marks: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the substring from each mark to the next, equal ones alike, in text order."""
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(len(text) + 1, base), dtype=np.uint64)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    sums = np.r_[np.uint64(0), np.cumsum((text + np.uint64(1)) * powers[:-1], dtype=np.uint64)]
    shifts = np.cumprod(np.full(len(text) + 1, inverse), dtype=np.uint64)
    ends = np.r_[marks[1:], len(text) - 1] + 1
    hashes = (sums[ends] - sums[marks]) * shifts[marks]
    where = np.searchsorted(marks, ordered)
    lengths = (ends - marks)[where]
    new = np.r_[False, (hashes[where][1:] != hashes[where][:-1]) | (lengths[1:] != lengths[:-1])]
    names = np.empty(len(marks), np.int64)
    names[where] = np.cumsum(new)
    return names


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of the reduced text, by names of twice the length in each turn."""
    width, n = 1, len(names)
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = names[width:] + 1
        keys = names * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        ranks = np.cumsum(np.r_[0, np.diff(keys[order]) != 0])
        names = np.empty(n, np.int64)
        names[order] = ranks
        width *= 2
        if ranks[-1] == n - 1 or width >= n:
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes of a text of small numbers whose last one is zero and occurs once."""
    smaller, marks = _leftmost_smaller(text)
    if not len(marks):
        return _induce(text, smaller, marks)
    marked = np.zeros(len(text), bool)
    marked[marks] = True
    roughly = _induce(text, smaller, marks)
    names = _names(text, marks, roughly[marked[roughly]])
    return _induce(text, smaller, marks[_order_of_names(names)])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each place in the text, characters shared with the suffix sorted before it.

    Neighbouring places whose predecessors are neighbours too end at the same
    mismatch, so characters are compared only where such a chain ends, and no
    further than ``most``.
    """
    n = len(text)
    other = np.full(n + 1, -2, np.int64)
    other[suffixes[1:]] = suffixes[:-1]
    same = text == text[other[:-1]]
    same[suffixes[0]] = False
    chained = same & (other[1:] == other[:-1] + 1)
    stop = np.arange(n)
    left, length = np.flatnonzero(same & ~chained), 0
    while len(left) and length < most:
        length += 1
        stop[left] += 1
        left = left[text[left + length] == text[other[left] + length]] if length < most else left
    return stop[np.minimum.accumulate(np.where(chained, n - 1, np.arange(n))[::-1])[::-1]] - np.arange(n)
