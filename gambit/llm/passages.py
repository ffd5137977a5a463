"""Removal of word passages that repeat across documents, with a count-min sketch as a prefilter.

Tasks count, in a sketch of saturating counters, a guard of each window of consecutive words: a hash that equal windows
share. The merged sketch tells which windows may occur in two documents: it can be too high, never too low. Only
those windows are then grouped exactly, to find the smallest document key that each one occurs in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.texts import blobs, covered, unused_name, with_own_key

#: Guards or windows that a task gathers before it sketches or packs them; bounds its memory.
WINDOWS_AT_ONCE = 1 << 19
SEGMENTS = 64
_WORD_WITH_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


@cache
def _multipliers(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _rolled(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A 64-bit hash of each `size` neighbouring word hashes, the same wherever they stand."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for shift, factor in enumerate(_multipliers(size, seed)):
        total += words[shift : shift + count] * factor
    return (total ^ (total >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def guards(words: np.ndarray, size: int) -> np.ndarray:
    """For each window, the least hash of the shorter runs of words in it.

    Equal windows have equal guards, so a window occurs in no more documents than its guard. Neighbouring windows mostly share
    one, so there are about a quarter as many to count.
    """
    count = max(0, len(words) - size + 1)
    short = size // 2 + 1
    hashes = _rolled(words, short, 0)
    least = hashes[:count].copy()
    for shift in range(1, size - short + 1):
        np.minimum(least, hashes[shift : shift + count], out=least)
    return least


def _cells(found: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each guard in both rows of the sketch, which share 2**bits counters."""
    mixed = [found * np.uint64(factor) for factor in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    first, second = [(m ^ (m >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - bits) for m in mixed]
    return first, second + np.uint64(1 << (bits - 1))


def _gathered(batches: Iterator[pa.RecordBatch], find: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[list, list]]:
    """Keys of documents and what `find` returns for their words, for about WINDOWS_AT_ONCE finds at a time."""
    keys, finds, count = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), blobs(batch.column(1)), strict=True):
            found = find(word_hashes(text))
            if len(found):
                keys.append(key)
                finds.append(found)
                count += len(found)
            if count >= WINDOWS_AT_ONCE:
                yield keys, finds
                keys, finds, count = [], [], 0
    if count:
        yield keys, finds


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Counters of 0, 1 and many for the guards of a task, as two compressed bitmaps for each segment that has any."""
    width = (1 << bits) // SEGMENTS
    packer = zstandard.ZstdCompressor(level=1)

    def distinct(words: np.ndarray) -> np.ndarray:
        return np.unique(guards(words, size))

    for _, finds in _gathered(batches, distinct):
        cells = np.sort(np.concatenate(_cells(np.concatenate(finds), bits)).astype(np.uint32))
        again = np.unique(cells[1:][cells[1:] == cells[:-1]])
        cuts = (np.arange(SEGMENTS) * width).astype(np.uint32)
        rows = []
        for segment, (lo, hi, lo2, hi2) in enumerate(zip(*_ranges(cells, cuts), *_ranges(again, cuts), strict=True)):
            if hi > lo:
                maps = [_bitmap(part - cuts[segment], width) for part in (cells[lo:hi], again[lo2:hi2])]
                rows.append((segment, *(packer.compress(m.tobytes()) for m in maps)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["segment", "once", "again"])


def _ranges(cells: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.append(np.searchsorted(cells, cuts), len(cells))
    return at[:-1], at[1:]


def _bitmap(cells: np.ndarray, width: int) -> np.ndarray:
    marks = np.zeros(width, bool)
    marks[cells] = True
    return np.packbits(marks)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counters of all tasks for the segments of a partition; return where they come to two or more."""
    opener = zstandard.ZstdDecompressor()
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            segment = batch.column(0)[row].as_py()
            once, again = (np.frombuffer(opener.decompress(batch.column(c)[row].as_py()), np.uint8) for c in (1, 2))
            if segment in sums:
                total = sums[segment]
                total[1] |= again | (total[0] & once)
                total[0] |= once
            else:
                sums[segment] = [once.copy(), again.copy()]
    if sums:
        arrays = [pa.array(list(sums), pa.int64()), pa.array([t[1].tobytes() for t in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["segment", "again"])


def repeated_cells(texts: DataFrame, size: int, most_bits: int) -> tuple[np.ndarray, int, int]:
    """The merged sketch as a bitmap over 2**bits cells, bits, and about how many windows there are. `texts`: key and text.

    There are about four cells for each guard, up to 2**most_bits: beyond that the bitmap keeps its size and
    more windows that occur once pass it.
    """
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(most_bits, max(16, (characters // 6).bit_length()))
    parts = (
        texts.mapInArrow(partial(_sketch, size=size, bits=bits), "segment bigint, once binary, again binary")
        .repartition(SEGMENTS // 4, "segment")
        .mapInArrow(_merge, "segment bigint, again binary")
    )
    cells = np.zeros((SEGMENTS, (1 << bits) // SEGMENTS // 8), np.uint8)
    for row in parts.toLocalIterator():
        cells[row.segment] = np.frombuffer(row.again, np.uint8)
    return cells.reshape(-1), bits, characters // 6


_PACKED = np.dtype([("hash", "<u8"), ("check", "<u2"), ("key", "<i8"), ("place", "<u4")])


def _packed(rows: np.ndarray) -> bytes:
    """Rows sorted by hash, column by column, with differences of the hashes: about half the bytes of plain rows."""
    rows["hash"][1:] -= rows["hash"][:-1].copy()
    return zstandard.compress(b"".join(rows[name].tobytes() for name in _PACKED.names), 1)


def _unpacked(data: bytes) -> np.ndarray:
    raw = zstandard.decompress(data)
    rows, at = np.empty(len(raw) // _PACKED.itemsize, _PACKED), 0
    for name in _PACKED.names:
        rows[name] = np.frombuffer(raw, _PACKED[name], len(rows), at)
        at += len(rows) * _PACKED[name].itemsize
    rows["hash"] = np.cumsum(rows["hash"], dtype=np.uint64)
    return rows


def _runs(keys: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """Join windows that follow each other in a document; they come in the order of their documents and places."""
    begins = np.append(True, (np.diff(places) != 1) | (np.diff(keys) != 0))[: len(keys)]
    heads = np.flatnonzero(begins)
    return {"key": keys[heads], "first": places[heads], "last": places[np.append(heads[1:], len(keys)) - 1] if len(heads) else heads}


def _candidates(
    batches: Iterator[pa.RecordBatch], size: int, bits: int, buckets: int, sketch: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Windows that the sketch estimates as repeated, packed for each bucket of hashes.

    Where a task itself sees a window in several documents, only the first of them is left open for the
    grouping. The others repeat for certain; runs of their windows become rows of their own, without a bucket.
    """
    cells = sketch.value
    schema = pa.schema([("bucket", pa.int64()), ("windows", pa.binary()), *((n, pa.int64()) for n in ("key", "first", "last"))])

    def maybe_repeated(words: np.ndarray) -> np.ndarray:
        at = np.arange(max(0, len(words) - size + 1))
        for cell in _cells(guards(words, size), bits):  # the least of both counters counts
            marked = cells[cell[at] >> np.uint64(3)] & (np.uint8(128) >> (cell[at] & np.uint64(7)).astype(np.uint8))
            at = at[marked > 0]
        rows = np.empty(len(at), _PACKED)
        if len(at):
            rows["hash"], rows["check"] = _rolled(words, size, 1)[at], _rolled(words, size, 2)[at] >> np.uint64(48)
            rows["place"] = at
        return rows

    for keys, finds in _gathered(batches, maybe_repeated):
        rows = np.concatenate(finds)
        rows["key"] = np.repeat(np.array(keys, np.int64), [len(f) for f in finds])
        order = np.lexsort((rows["key"], rows["check"], rows["hash"]))
        opened = np.zeros(len(rows), bool)
        opened[order] = _is_first(rows[order])
        sure = _runs(rows["key"][~opened], rows["place"][~opened].astype(np.int64))
        count = len(sure["key"])
        yield pa.RecordBatch.from_arrays([pa.nulls(count, pa.int64()), pa.nulls(count, pa.binary()), *map(pa.array, sure.values())], schema=schema)
        rows = rows[order][opened[order]]
        # Buckets are ranges of hashes, so each one is a slice of the sorted rows.
        bucket = ((rows["hash"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        heads = np.flatnonzero(np.diff(bucket, prepend=-1))
        packed = [_packed(part) for part in np.split(rows, heads[1:])] if len(rows) else []
        nothing = [pa.nulls(len(heads), pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([pa.array(bucket[heads]), pa.array(packed, pa.binary()), *nothing], schema=schema)


def _is_first(rows: np.ndarray) -> np.ndarray:
    """For rows sorted by hash, check and key: whether the row's document is the first with its window."""
    new = np.append(True, (np.diff(rows["hash"]) != 0) | (np.diff(rows["check"]) != 0))[: len(rows)]
    return rows["key"] == rows["key"][new][np.cumsum(new) - 1]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the open windows of each bucket exactly, and return those that an earlier document has; buckets come sorted."""
    bucket, parts = None, []
    rows = ((row["bucket"], row["windows"]) for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
    for number, windows in chain(rows, [(None, None)]):
        if number != bucket and parts:
            found = np.concatenate(parts)
            found = found[np.lexsort((found["key"], found["check"], found["hash"]))]
            found = found[~_is_first(found)]
            found = found[np.lexsort((found["place"], found["key"]))]
            runs = _runs(found["key"], found["place"].astype(np.int64))
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in runs.items()})
            parts = []
        bucket = number
        if windows is not None:
            parts.append(_unpacked(windows))


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows: those that came as such, and those found by grouping the open windows."""
    waiting: list[pa.RecordBatch] = []

    def open_rows() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sure = batch.column(0).is_null()
            waiting.append(batch.select(["key", "first", "last"]).filter(sure))
            yield batch.select(["bucket", "windows"]).filter(pc.invert(sure))

    for found in _grouped(open_rows()):
        yield from waiting
        waiting.clear()
        yield found
    yield from waiting


def _cut(texts: pa.Array, runs: pa.Array, size: int) -> pa.Array:
    rows = []
    for text, found in zip(blobs(texts), (r for i in range(len(runs)) for r in [runs[i].values]), strict=True):
        if found is None or not len(found):
            rows.append((len(text.split()), 0, text))
            continue
        words = _WORD_WITH_SPACE.findall(text)
        first, last = (found.field(i).to_numpy() for i in (0, 1))
        starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)]))
        removed = covered(starts, size, len(words))
        lead = text[: len(text) - sum(map(len, words))]
        rows.append((len(words), int(removed.sum()), lead + b"".join(w for w, gone in zip(words, removed, strict=True) if not gone)))
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()).cast(pa.string())]
    return pa.StructArray.from_arrays(arrays, names=["n_words", "n_removed", "text"])


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13, into: str = "passages", most_bits: int = 29
) -> DataFrame:
    """Add a struct column (n_words, n_removed, text) with each text after removal of repeated passages.

    A word goes if it lies in a window of `size` words that also starts in a document with a smaller key. Windows are
    judged on the input, so the first document keeps its passages. The white space after a removed word goes with it;
    a text without repeats stays as it is. NULL and empty texts have no words, give an empty text, and texts shorter
    than a window lose nothing. Keys are integers. A row without a key, or with one that another row has too, neither
    causes removals nor has any.
    `most_bits` bounds the sketch: 2**most_bits bits in the driver and each Python worker.
    """
    spark = docs.sparkSession
    texts = with_own_key(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")), "key")
    cells, bits, windows = repeated_cells(texts, size, most_bits)
    sketch = spark.sparkContext.broadcast(cells)
    # About half a million windows to a bucket, whatever the size of the corpus.
    buckets = max(64, windows >> 19)
    found = texts.mapInArrow(
        partial(_candidates, size=size, bits=bits, buckets=buckets, sketch=sketch),
        "bucket bigint, windows binary, key bigint, first bigint, last bigint",
    )
    # Rows that need no grouping are spread by their document.
    dealt = found.repartition(F.coalesce("bucket", F.hash("key"))).sortWithinPartitions("bucket")
    repeats = dealt.mapInArrow(_settled, "key bigint, first bigint, last bigint")
    runs = repeats.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    names = [unused_name(docs, n) for n in ("key", "runs")]
    cut: Callable = F.arrow_udf(
        lambda t, r: _cut(t, r, size), "struct<n_words:bigint,n_removed:bigint,text:string>"
    ).asNondeterministic()
    joined = docs.join(runs.toDF(*names), F.col(key) == F.col(names[0]), "left")
    return joined.withColumn(into, cut(F.col(text), F.col(names[1]))).drop(*names)
