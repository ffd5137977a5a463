"""Hard negatives: for an anchor and a row of its own label, the rows of other labels that score nearly as high.

Scores are exact inner products of whole-number vectors. Candidates are packed Kronecker's way: their components, raised
to be non-negative, become fields of one wide number, so that one multiplication with a component of the anchor serves
several candidates. The fields are wide enough for whole sums, so each score is read off its own field.

Anchors go to the tasks in blocks of bounded size, and each task keeps only the best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.sources import fs

#: Anchors that are broadcast at once. Each block reads the table twice.
ANCHORS_AT_ONCE = 1 << 16
#: Anchors and candidates that are multiplied at once.
TILE = 512, 4096
#: Rows that a task scores at least, if there are so many.
ROWS_IN_TASK = 1 << 14
#: Whole numbers up to this many bits are exact in a float64, which is multiplied fastest.
EXACT_BITS = 53


def pack(candidates: np.ndarray, width: int, fields: int) -> np.ndarray:
    """Put each `fields` neighbouring rows of non-negative numbers into one row, as fields of `width` bits."""
    padded = np.zeros((-(-len(candidates) // fields) * fields, candidates.shape[1]), candidates.dtype)
    padded[: len(candidates)] = candidates
    packed = padded[fields - 1 :: fields]
    for place in range(fields - 2, -1, -1):
        packed = packed * 2**width + padded[place::fields]
    return packed


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of two sets of int64 vectors, by packed multiplication. Those beyond 64 bits become its limits."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    # As Python's own numbers, since sums and differences can leave 64 bits.
    low, top = [min(0, int(v.min())) for v in (anchors, candidates)], [int(v.max()) for v in (anchors, candidates)]
    spans = [max(1, t - b) for b, t in zip(low, top, strict=True)]
    width = (anchors.shape[1] * spans[0] * spans[1]).bit_length()
    # Numbers that don't fit a float64 are multiplied as Python's integers, which can be as wide as need be.
    kind, fields = (np.float64, EXACT_BITS // width) if width <= EXACT_BITS else (object, 8)
    a, c = [v.astype(kind) - b for v, b in zip((anchors, candidates), low, strict=True)]
    rest, found = a @ pack(c, width, fields).T, np.empty((len(a), -(-len(c) // fields) * fields), kind)
    for place in range(fields):
        above = rest // 2**width if kind is object else np.floor(rest * 2.0**-width)
        found[:, place::fields] = rest - above * 2**width
        rest = above
    # (x - low_a) * (y - low_c), summed, exceeds x * y by terms of each side alone.
    found = found[:, : len(c)] + low[1] * a.sum(1)[:, None] + low[0] * c.sum(1)[None, :] + len(a[0]) * low[0] * low[1]
    limits = np.iinfo(np.int64)
    return (np.clip(found, limits.min, limits.max) if kind is object else found).astype(np.int64)


@dataclass
class Best:
    """The `size` best (score, candidate) of each owner so far: higher scores first, equal ones by smaller id."""

    owners: int
    size: int
    rows: np.ndarray = field(default_factory=lambda: np.empty((3, 0), np.int64))  # owner, score, id
    floor: np.ndarray = field(init=False)  # score that a later candidate must exceed

    def __post_init__(self):
        self.floor = np.full(self.owners, np.iinfo(np.int64).min)
        self.full = np.zeros(self.owners, bool)

    def add(self, owner: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        touched = np.zeros(self.owners, bool)
        touched[owner] = True
        again = touched[self.rows[0]]
        rows = np.concatenate([self.rows[:, again], np.stack([owner, score, ident])], 1)
        rows = rows[:, np.lexsort((rows[2], ~rows[1], rows[0]))]  # ~x is -x - 1, which never overflows
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.size - 1]
        self.floor[last[0]], self.full[last[0]] = last[1], True
        self.rows = np.concatenate([self.rows[:, ~again], rows[:, place < self.size]], 1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Integer lists as the rows of a matrix; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    found = np.zeros((len(vectors), max(lengths, default=0)), np.int64)
    found[np.arange(found.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (a, b))


def _search(batches: Iterator[pa.RecordBatch], anchors: pd.DataFrame, size: int, within: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Best candidates of each owner: (owner, score, id).

    Owners are the anchors, or with `within` each anchor's positives, whose score bounds those of their negatives.
    """
    matrix = _matrix(pa.array(anchors["vector"], pa.list_(pa.int64())))
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    slots = 1 if within is None else max(map(len, anchors["positives"]), default=0)
    tops = np.full((len(anchors), slots), np.iinfo(np.int64).max)
    lows = np.full((len(anchors), slots), np.iinfo(np.int64).min)
    if within is not None:
        lows[:] = np.iinfo(np.int64).max  # an empty slot takes no candidate
        for row, found in enumerate(anchors["positives"]):
            for slot, score in enumerate(found):
                tops[row, slot], lows[row, slot] = score, -(-within[0] * int(score) // within[1])
    best = Best(len(anchors) * slots, size)
    floor, full = best.floor.reshape(-1, slots), best.full.reshape(-1, slots)
    for batch in batches:
        for start in range(0, batch.num_rows, TILE[1]):
            part = batch.slice(start, TILE[1])
            other_ids, other_labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            candidates = _matrix(part.column("vector"))
            for first in range(0, len(anchors), TILE[0]):
                block = slice(first, first + TILE[0])
                found = scores(*_same_width(matrix[block], candidates))
                same = labels[block, None] == other_labels
                fits = same & (ids[block, None] != other_ids) if within is None else ~same
                for slot in range(slots):
                    # Candidates ascend by id, so later ones must exceed the last of a full list.
                    least = np.maximum(lows[block, slot], np.where(full[block, slot], floor[block, slot] + 1, lows[block, slot]))
                    row, column = np.nonzero(fits & (found >= least[:, None]) & (found <= tops[block, slot, None]))
                    if len(row):
                        best.add((row + first) * slots + slot, found[row, column], other_ids[column])
    yield pa.RecordBatch.from_arrays([pa.array(r) for r in best.rows], names=["owner", "score", "id"])


def _best(candidates: DataFrame, anchors: pd.DataFrame, size: int, within: tuple[int, int] | None = None) -> DataFrame:
    """The best of all tasks' finds: (owner, rank, score, id)."""
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)
    found = candidates.mapInArrow(lambda batches: _search(batches, shared.value, size, within), "owner bigint, score bigint, id bigint")
    rank = F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def whole_vectors(rows: DataFrame, key: str, label: Column, vector: str, scale: int) -> DataFrame:
    """(id, label, vector) with each component x as floor(scale * x).

    Rows with a NULL key or label, a NULL vector, or a NULL or non-finite component are left out. Components beyond 64 bits become its limits.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    known = rows.select(F.col(key).cast("bigint").alias("id"), label.cast("bigint").alias("label"), whole.alias("vector"), finite.alias("finite"))
    return known.where("id IS NOT NULL AND label IS NOT NULL AND finite").drop("finite")


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, within: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the hard negatives, rank from 1.

    `vectors` are rows of `whole_vectors`; those that meet `anchors` are the anchors. An anchor's positives are its best rows of the same label
    and another id; a positive's negatives are the best rows of other labels that score at most as high and at least within[0] / within[1] of it.
    Higher scores come first, equal ones by smaller id. Shorter vectors count as filled up with zeros. A repeated row
    counts each time. Without anchors, positives or negatives there are no rows.
    """
    spark = vectors.sparkSession
    vectors, _ = fs.materialize(vectors, "whole_vectors")
    tasks = max(1, vectors.count() // ROWS_IN_TASK)
    candidates = vectors.coalesce(tasks).sortWithinPartitions("id")
    chosen = vectors.where(anchors)
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    # A hash of the row's place deals the anchors evenly; the written table keeps the result.
    dealt = chosen.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(blocks, 1))))
    dealt, _ = fs.materialize(dealt, "anchors")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        few = dealt.where(F.col("block") == block).select("id", "label", "vector").toPandas()
        near = _best(candidates, few, positives).toPandas().sort_values(["owner", "rank"])
        grouped = near.groupby("owner")["score"].apply(list)
        few["positives"] = [grouped.get(owner, []) for owner in range(len(few))]
        slots = max(map(len, few["positives"]), default=0)
        if not slots:
            continue
        pairs = pd.DataFrame({
            "owner": near["owner"] * slots + near["rank"] - 1,
            "anchor_id": few["id"].to_numpy()[near["owner"]],
            "positive_id": near["id"],
            "positive_score": near["score"],
        })
        found = _best(candidates, few, negatives, within).join(F.broadcast(spark.createDataFrame(pairs)), "owner")
        found = found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result = result.unionByName(fs.materialize(found, "hard_negatives")[0])
    return result
