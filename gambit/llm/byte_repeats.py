"""Removal of long byte strings that occur more than once, decided by suffix arrays over the places where copies may part.

Every string of `length` bytes has an anchor: the place in it where the hash of the next `gram` bytes is smallest. Equal
strings have equal anchors, so only texts around equal anchors need comparing. Strings with the same anchor place form a
stretch of text; where whole stretches are equal, all their strings repeat. Stretches that share an anchor but differ
are put into one suffix array, in which repeated strings are neighbours. Where too many differ for one array, such as
around a passage that much of a corpus quotes, Spark counts hashes of their strings instead, in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.suffix_order import suffix_array
from gambit.llm.texts import blobs, covered, unused_name, with_own_key
from gambit.sources import fs

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that are hashed at once.
BYTES_AT_ONCE = 1 << 20
#: Different stretches with one anchor that one suffix array takes; it needs some 200 bytes of memory per byte of text.
MOST_COMPARED = 1000


def _gram_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each `gram` bytes, from differences of one running sum."""
    powers = np.full(len(text), _FACTOR, np.uint64)
    back = np.full(len(text), _INVERSE, np.uint64)
    powers[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[text] * np.cumprod(powers))])
    mixed = (sums[gram:] - sums[:-gram]) * np.cumprod(back)[: len(text) - gram + 1]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def stretches(text: bytes, length: int, gram: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor hash, stretch hash, first, last) for the starts of `length`-byte strings, those with one anchor together."""
    for offset in range(0, len(text) - length + 1, BYTES_AT_ONCE):
        piece = text[offset : offset + BYTES_AT_ONCE + length - 1]
        hashes, window = _gram_hashes(np.frombuffer(piece, np.uint8), gram), length - gram + 1
        # The upper bits compare hashes; the place below them lets the leftmost of equal ones win.
        least, reach = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * reach <= window:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < window:
            least = np.minimum(least[: reach - window], least[window - reach :])
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(place, prepend=-1))
        lasts = np.append(firsts[1:], len(place)) - 1
        anchors = hashes[place[firsts]].view(np.int64)
        for anchor, first, last, at in zip(anchors.tolist(), firsts.tolist(), lasts.tolist(), place[firsts].tolist(), strict=True):
            whole = xxhash.xxh3_64_intdigest(piece[first : last + length], at - first) - (1 << 63)
            yield anchor, whole, offset + first, offset + last


def _stretches(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "stretch", "first", "last", "key"]
    rows: list[tuple] = []
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), blobs(batch.column(1)), strict=True):
            rows += [(*s, key) for s in stretches(text, length, gram)]
            if len(rows) > 1 << 15:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)


def _pieces(texts: pa.Array, firsts: pa.Array, lasts: pa.Array, length: int) -> pa.Array:
    cut = zip(blobs(texts), firsts.to_pylist(), lasts.to_pylist(), strict=True)
    return pa.array([text[first : last + length] for text, first, last in cut], pa.binary())


def repeated_starts(pieces: list[bytes], length: int, gram: int) -> list[np.ndarray]:
    """For each piece, where strings of `length` bytes start that also start elsewhere in the pieces.

    Each piece is a stretch's text, so all its strings hold its anchor. None starts behind it: what follows from there on
    becomes one letter, numbered in ascending order, and the suffix array has only the bytes before to sort.
    """
    anchors = [int(np.argmin(_gram_hashes(np.frombuffer(p, np.uint8), gram) >> np.uint64(24))) for p in pieces]
    rests = [p[a:] for p, a in zip(pieces, anchors, strict=True)]
    letters = {rest: 257 + i for i, rest in enumerate(sorted(set(rests)))}
    parts = [np.append(np.frombuffer(p, np.uint8, a).astype(np.int64) + 1, letters[r]) for p, a, r in zip(pieces, anchors, rests, strict=True)]
    heads = np.cumsum([0, *map(len, parts)])
    order = np.array(suffix_array(np.append(np.concatenate(parts), 0)))[1:]
    owner = np.searchsorted(heads, order, side="right") - 1
    start = order - heads[owner]
    # Strings that would reach beyond their piece are no strings of the text.
    whole = start + length <= np.array([*map(len, pieces)])[owner]
    owner, start = owner[whole], start[whole]
    strings = [pieces[o][s : s + length] for o, s in zip(owner.tolist(), start.tolist(), strict=True)]
    equal = np.array([a == b for a, b in pairwise(strings)], bool)
    repeated = np.append(equal, False) | np.append(False, equal)
    return [np.sort(start[repeated & (owner == i)]) for i in range(len(pieces))]


def _starts(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["anchor", "stretch", "start", "string"])


def _compare(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Find the repeated starts of all stretches with the same anchor; the rows come sorted by anchor.

    Stretches marked as crowded give all their starts, each with the hash of its string.
    """
    anchor, rows = None, []
    for row in chain((r for b in batches for r in b.to_pylist()), [None]):
        if row and row["crowded"]:
            piece = row["piece"]
            strings = (xxhash.xxh3_64_intdigest(piece[s : s + length]) - (1 << 63) for s in range(len(piece) - length + 1))
            yield _starts([(row["anchor"], row["stretch"], s, string) for s, string in enumerate(strings)])
            continue
        if row is None or row["anchor"] != anchor:
            if len(rows) > 1:
                starts = repeated_starts([r["piece"] for r in rows], length, gram)
                found = [(anchor, r["stretch"], s, None) for r, some in zip(rows, starts, strict=True) for s in some.tolist()]
                if found:
                    yield _starts(found)
            anchor, rows = row and row["anchor"], []
        rows.append(row)


def _cut(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    rows = []
    for text, found in zip(blobs(texts), (runs[i].values for i in range(len(runs))), strict=True):
        if found is None or not len(found):
            rows.append((len(text), 0, 0, text))
            continue
        first, last = (found.field(i).to_numpy() for i in (0, 1))
        starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last, strict=True)]))
        removed = covered(starts, length, len(text))
        spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
        rows.append((len(text), int(removed.sum()), spans, np.frombuffer(text, np.uint8)[~removed].tobytes()))
    kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=[*kinds])


def _merged(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """A join of two tables that both grow with the corpus, so that neither is ever gathered on the driver for a broadcast."""
    return left.join(right.hint("merge"), on, how)


def _with_keys(rows: DataFrame, keys: DataFrame, on: list[str], copies: str) -> DataFrame:
    """The rows whose key is among `keys`, which say how many rows each key has.

    Only keys that hold over a thousandth of all rows are broadcast, of which there are fewer than a thousand. Their rows stay
    where they are, so that no task of the merge join gets them all.
    """
    most = rows.count() / 1000
    common, rare = (F.broadcast(keys.where(F.col(copies) > most).select(*on)), keys.where(F.col(copies) <= most).select(*on))
    rest = _merged(rows.join(common, on, "left_anti"), rare, on, "left_semi")
    return rows.join(common, on, "left_semi").unionByName(rest)


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 400,
    gram: int = 200,
    into: str = "repeats",
    most_compared: int = MOST_COMPARED,
) -> DataFrame:
    """Add a struct column (n_bytes, n_removed, n_spans, kept) with what is left of each text's UTF-8 bytes.

    A byte goes if it lies in a string of `length` bytes that also starts anywhere else, in the same document or another.
    All copies go, the first one too; strings never reach beyond a document. NULL counts as an empty text.
    The cut may fall inside a character, so the rest is binary. Keys are integers. A row without one, or
    with one that another row has too, stays whole and causes no removals.
    """
    texts = with_own_key(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")), "key")
    found = texts.mapInArrow(
        partial(_stretches, length=length, gram=gram), "anchor bigint, stretch bigint, first bigint, last bigint, key bigint"
    )
    found, _ = fs.materialize(found, "stretches")
    shared, _ = fs.materialize(found.groupBy("anchor").count().where("count > 1"), "anchors")
    found, _ = fs.materialize(_with_keys(found, shared, ["anchor"], "count"), "stretches")
    # Counts and least rows combine within each task, so many copies of one stretch are no burden to any.
    groups = found.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "last")).alias("row"))
    groups, _ = fs.materialize(groups.select("anchor", "stretch", "copies", "row.*"), "stretches")
    several = groups.groupBy("anchor").agg(F.min("stretch").alias("least"), F.max("stretch").alias("most")).where("least <> most")
    different = _merged(groups, several.select("anchor"), "anchor", "left_semi")
    crowded, _ = fs.materialize(different.groupBy("anchor").count().where(F.col("count") > most_compared), "crowded")
    crowds = not crowded.isEmpty()
    if crowds:
        different = _merged(different, crowded.select("anchor", F.lit(True).alias("crowded")), "anchor", "left")
    else:
        different = different.withColumn("crowded", F.lit(False))
    pieces = _merged(different, texts, "key")
    cut_out = F.arrow_udf(lambda t, a, b: _pieces(t, a, b, length), "binary")
    pieces = pieces.select("anchor", "stretch", "crowded", cut_out("text", "first", "last").alias("piece"))
    together = ["anchor", F.when(F.col("crowded"), F.col("stretch"))] if crowds else ["anchor"]
    compared = pieces.repartition(*together).sortWithinPartitions("anchor", "stretch")
    starts = compared.mapInArrow(partial(_compare, length=length, gram=gram), "anchor bigint, stretch bigint, start bigint, string bigint")
    if crowds:
        starts, _ = fs.materialize(starts, "starts")
        counted = starts.where("string is not null")
        several = counted.groupBy("anchor", "string").count().where("count > 1").drop("count")
        starts = starts.where("string is null").unionByName(_merged(counted, several, ["anchor", "string"]))
    starts = starts.drop("string")
    single = _merged(groups.where("copies = 1"), starts, ["anchor", "stretch"]).withColumn("first", F.expr("first + start"))
    copied = _with_keys(found, groups.where("copies > 1"), ["anchor", "stretch"], "copies")
    runs = copied.select("key", "first", "last").union(single.select("key", "first", F.col("first").alias("last")))
    runs = runs.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    names = [unused_name(docs, n) for n in ("key", "runs")]
    cut = F.arrow_udf(lambda t, r: _cut(t, r, length), "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    joined = _merged(docs, runs.toDF(*names), F.col(key) == F.col(names[0]), "left")
    return joined.withColumn(into, cut.asNondeterministic()(F.col(text), F.col(names[1]))).drop(*names)
