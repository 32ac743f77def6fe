"""Suffix arrays by induced sorting, with whole buckets moved at a time."""

from __future__ import annotations

import numpy as np


def _order(rank: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Indices in order of rank, then key. Sorting single numbers is many times faster than sorting pairs."""
    width = int(max(rank.max(initial=0), len(rank))).bit_length()
    if 3 * width > 63:
        return np.lexsort((key, rank))
    key = key - key.min(initial=0)
    if key.max(initial=0) >> width:
        by_key = np.argsort(key)
        dense = np.empty(len(key), np.int64)
        dense[by_key] = np.cumsum(np.append(False, np.diff(key[by_key]) != 0)[:len(key)])
        key = dense
    return np.sort(rank << 2 * width | key << width | np.arange(len(key))) & ((1 << width) - 1)


def _refine(rank: np.ndarray, key: np.ndarray, chosen: np.ndarray) -> None:
    """Split groups of equal rank by key. A rank is the place where its group begins."""
    order = _order(rank[chosen], key)
    keys, order = key[order], chosen[order]
    own = rank[order]
    new_group = np.append(True, own[1:] != own[:-1])
    new_part = new_group | np.append(True, keys[1:] != keys[:-1])
    place = np.arange(len(order))
    starts = np.maximum.accumulate(np.where(new_group, place, 0))
    rank[order] = own + np.maximum.accumulate(np.where(new_part, place, 0)) - starts


def _crowded(rank: np.ndarray) -> np.ndarray:
    """Members of groups that still have more than one."""
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)


def _sorted_marks(text: np.ndarray, marks: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller positions in the order of their suffixes.

    First the substrings between neighbouring marks get names in order, seven
    symbols at a time; then the names are the symbols of a shorter text, whose
    suffixes are ordered by doubling.
    """
    ends = np.append(marks[1:] + 1, len(text))
    padded = np.append(text, np.zeros(8, text.dtype)).astype(np.int64)
    rank, chosen = np.zeros(len(marks), np.int64), np.arange(len(marks))
    offset = 0
    while len(chosen):
        key = np.zeros(len(chosen), np.int64)
        for k in range(offset, offset + 7):
            at = marks[chosen] + k
            # A substring that has ended comes after longer ones that begin with it; the end of the text comes before all.
            ended = np.where(chosen == len(marks) - 1, 0, 511)
            key = key << 9 | np.where(at < ends[chosen], padded[np.minimum(at, len(text))] + 1, ended)
        _refine(rank, key, chosen)
        offset += 7
        longer = np.zeros(len(marks), bool)
        longer[rank[ends - marks > offset]] = True
        chosen = np.flatnonzero(longer[rank])
    step = 1
    while step * 2 <= 2 * max(depth, 1):
        chosen = _crowded(rank)
        if not len(chosen):
            break
        after = chosen + step
        _refine(rank, np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], -1), chosen)
        step *= 2
    return marks[np.argsort(rank, kind="stable")]


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], letters: range,
            first: np.ndarray | None = None) -> list[list[np.ndarray]]:
    """Sort all suffixes of one type from sorted ones of the other, bucket by bucket.

    Each suffix that is in place puts the one before it next into its bucket;
    whole buckets are handed on at once, and what lands in the bucket at hand
    is its next wave. ``first`` is in place before all others.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in seeds]
    if first is not None:
        buckets[text[first[0]]].append(first)
    for letter in letters:
        waves, done = buckets[letter], 0
        while done <= len(waves):
            last = done == len(waves)
            entries = seeds[letter] if last else waves[done]
            before = entries[entries > 0] - 1
            before = before[wanted[before]]
            if len(before):
                order = np.argsort(text[before], kind="stable")
                before = before[order]
                for group in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
                    buckets[text[group[0]]].append(group)
            if last:
                break
            done += 1
    return buckets


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (symbols below 510) in order.

    With ``depth``, suffixes equal in that many symbols may come in any order.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    text = text.astype(np.uint16)
    # A suffix is of the smaller type if the next different symbol is larger; the end counts as smallest.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[change[:-1] + 1] > text[change[:-1]], False)
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(marks):
        marks = _sorted_marks(text, marks, n if depth is None else depth)
    letters = int(text.max()) + 1
    by_letter = lambda values: np.split(values, np.searchsorted(text[values], np.arange(1, letters)))
    seeds = by_letter(marks)
    # The empty suffix comes first, and what precedes it, the last symbol, is of the larger type.
    larger = _induce(text, ~smaller, seeds, range(letters), np.array([n - 1]))
    reverse = [np.concatenate(b)[::-1] if b else np.zeros(0, np.int64) for b in larger]
    lesser = _induce(text, smaller, reverse, range(letters - 1, -1, -1))
    out = []
    for big, small in zip(larger, lesser):
        out += big
        out += [part[::-1] for part in reversed(small)]
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place in the suffix array, the common prefix with the suffix before it, up to ``limit`` symbols.

    The lengths are found in text order: where a suffix and its predecessor are
    both preceded by the same symbol, the length is one less than at the
    position before and needs no comparison.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    inherited = np.zeros(n, bool)
    inherited[1:] = (before[1:] > 0) & (before[:-1] == before[1:] - 1) & (text[:-1] == text[before[1:] - 1])
    length = np.zeros(n, np.int64)
    active = np.flatnonzero(~inherited & (before >= 0))
    # Chains of inherited lengths fall by one each, so their heads are compared as far as the chain needs.
    heads = np.flatnonzero(~inherited)
    need = np.zeros(n, np.int64)
    need[heads] = limit + np.diff(np.append(heads, n)) - 1
    # Four symbols at a time, then one at a time where these differ.
    padded = np.append(text, np.zeros(4, text.dtype)).astype(np.uint64)
    fours = padded[:-3] | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(32) | padded[3:] << np.uint64(48)
    for symbols, width in ((fours, 4), (padded, 1)):
        going = active
        while len(going):
            a, b = going + length[going], before[going] + length[going]
            going = going[(np.maximum(a, b) + width <= n) & (length[going] < need[going]) & (symbols[np.minimum(a, n)] == symbols[np.minimum(b, n)])]
            length[going] += width
    head = np.maximum.accumulate(np.where(inherited, 0, np.arange(n)))
    length = np.maximum(length[head] - (np.arange(n) - head), 0)
    return np.minimum(length[order], limit)
