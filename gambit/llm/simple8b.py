"""Word-aligned packing of integers: each 64-bit word holds as many as fit at one width.

The upper 4 bits of a word are its selector, which names how many values of how many bits follow from the lowest bit up.
Values are cut into blocks of BLOCK; each begins a new word, and the words before it are stored, so that any block
can be decoded alone and all of them at once. Values of more than 60 bits are escapes: a zero in
the words, and position and value at the end.

Layout, little-endian: three 64-bit counts (values, words, escapes), one 32-bit offset for each block, the words, the
escapes' positions, the escapes' values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values in a word, and bits of each, by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each position of each block, the selector that takes up most values from there."""
    blocks = len(values) // BLOCK
    place = np.arange(BLOCK, dtype=np.int16)
    best = np.full((blocks, BLOCK), len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        wide = (values >= np.uint64(1 << int(BITS[selector]))).reshape(blocks, BLOCK)
        if wide.all():
            break
        next_wide = np.minimum.accumulate(np.where(wide, place, np.int16(BLOCK))[:, ::-1], axis=1)[:, ::-1]
        best[next_wide >= np.minimum(place + COUNTS[selector], BLOCK)] = selector
    return best


def pack(numbers: np.ndarray) -> bytes:
    """Encode unsigned integers."""
    values = np.zeros(-(-len(numbers) // BLOCK) * BLOCK, np.uint64)
    values[: len(numbers)] = numbers
    escapes = np.flatnonzero(values >> np.uint64(60))
    escaped = values[escapes]
    values[escapes] = 0
    best = _selectors(values)
    blocks = len(best)
    rows, at, found = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(rows):
        chosen = best[rows, at]
        found.append((rows * BLOCK + at, chosen))
        at = at + COUNTS[chosen]
        rows, at = rows[at < BLOCK], at[at < BLOCK]
    starts, chosen = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2
    order = np.argsort(starts)
    starts, chosen = starts[order], chosen[order]
    # What a word takes up beyond its block counts as zeros there, and is dropped when decoding.
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        which = np.flatnonzero(chosen == selector)
        begin, end = starts[which], (starts[which] // BLOCK + 1) * BLOCK
        for place in range(COUNTS[selector] if BITS[selector] else 0):
            inside = begin + place < end
            words[which[inside]] |= values[begin[inside] + place] << np.uint64(place * BITS[selector])
    offsets = np.searchsorted(starts, np.arange(blocks) * BLOCK)
    head = np.array([len(numbers), len(words), len(escapes)], "<u8")
    parts = (head, offsets.astype("<u4"), words.astype("<u8"), escapes.astype("<u8"), escaped.astype("<u8"))
    return b"".join(p.tobytes() for p in parts)


def unpack(data: bytes) -> np.ndarray:
    """Decode what `pack` wrote, as uint64."""
    count, n_words, n_escapes = (int(n) for n in np.frombuffer(data, "<u8", 3))
    blocks = -(-count // BLOCK)
    offsets = np.frombuffer(data, "<u4", blocks, 24).astype(np.int64)
    words = np.frombuffer(data, "<u8", n_words, 24 + 4 * blocks)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), np.diff(np.append(offsets, n_words)))
    starts = block * BLOCK + before - before[offsets][block] if n_words else before
    values = np.zeros(blocks * BLOCK, np.uint64)
    for selector in np.unique(selectors):
        which = np.flatnonzero(selectors == selector)
        begin, end, bits = starts[which], (block[which] + 1) * BLOCK, BITS[selector]
        for place in range(COUNTS[selector] if bits else 0):
            inside = begin + place < end
            part = words[which[inside]] >> np.uint64(place * bits)
            values[begin[inside] + place] = part & np.uint64((1 << int(bits)) - 1)
    if n_escapes:
        at, escaped = np.frombuffer(data, "<u8", 2 * n_escapes, 24 + 4 * blocks + 8 * n_words).reshape(2, -1)
        values[at.astype(np.int64)] = escaped
    return values[:count]
