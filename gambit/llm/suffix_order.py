"""Suffix arrays in linear time by grouping, after U. Baier, "Linear-time Suffix Sorting" (2016).

The first phase sorts suffixes into groups by their Lyndon prefixes: groups are taken from the highest down, and
each one moves the suffixes that its members point to, their previous smaller ones, up within their own groups. The second
phase reads the order off: each placed suffix tells where the one before it comes in its group. Nothing is renamed or
sorted again in between.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """Starts of all suffixes in ascending order. The last number of `text` must be smaller than all others."""
    order = np.argsort(text, kind="stable")
    begins = np.flatnonzero(np.diff(text[order], prepend=-1))
    sizes = np.diff(np.append(begins, len(text)))
    starts = np.empty(len(text), np.int64)
    starts[order] = np.repeat(begins, sizes)
    group, size = starts.tolist(), dict(zip(begins.tolist(), sizes.tolist(), strict=True))
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    previous = _group(order.tolist(), place.tolist(), group, size)
    return _order(group, previous)


def _group(order: list[int], place: list[int], group: list[int], size: dict[int, int]) -> list[int]:
    """Refine the groups, given by their first place in `order`; return each suffix's previous smaller one, or -1."""
    previous = [-1] * len(order)
    end = len(order)
    while end:
        start = group[order[end - 1]]
        pointed: list[int] = []
        for suffix in sorted(order[start:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                pointed.append(before)
        by_count = defaultdict(lambda: defaultdict(list))
        for suffix, count in Counter(pointed).items():
            by_count[count][group[suffix]].append(suffix)
        for count in sorted(by_count, reverse=True):
            for old, moved in by_count[count].items():
                last = old + size[old]
                for suffix in moved:
                    last -= 1
                    here, other = place[suffix], order[last]
                    order[here], order[last] = other, suffix
                    place[other], place[suffix] = here, last
                size[old] -= len(moved)
                size[last] = len(moved)
                for suffix in moved:
                    group[suffix] = last
        end = start
    return previous


def _order(group: list[int], previous: list[int]) -> list[int]:
    """Place the suffixes of each group in their final order."""
    free = list(range(len(group)))
    found, placed = [-1] * len(group), bytearray(len(group))
    found[0] = len(group) - 1
    placed[-1] = 1
    for at in range(len(group)):
        suffix = found[at] - 1
        while suffix >= 0 and not placed[suffix]:
            start = group[suffix]
            found[free[start]] = suffix
            free[start] += 1
            placed[suffix] = 1
            suffix = previous[suffix]
    return found
