"""Near-duplicate documents by SimHash, found with a self-join of binary tries.

A fingerprint has 64 bits; two documents link if theirs differ in at most `max_bits`. The 64 bits are cut
into blocks. Two fingerprints with few differing bits agree in all but that many blocks, so each
choice of agreeing blocks is a key under which every link is found by at least one task. Under a key, the
fingerprints form a binary trie over the other bits. The join walks pairs of trie nodes downwards
together, adds a bit to the pair's cost where the branches part, and drops the pair once it costs too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.texts import blobs
from gambit.plans.analytics import connected_components
from gambit.sources import fs

#: Node pairs that are walked down at once; the rest wait, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20
#: Fingerprints that are joined at once, if they don't share a key.
ROWS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over all word shingles, repeats included, as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str, shingle: int, into: str) -> DataFrame:
    """Add each text's fingerprint as a bigint column; NULL counts as a text without words."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in blobs(texts)], pa.int64())

    return docs.withColumn(into, F.arrow_udf(of, "bigint").asNondeterministic()(F.col(text)))


class Forest:
    """Disjoint sets over range(n): `root` gives the smallest member of each element's set."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            if np.array_equal(a, b):
                return
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def join_trie(values: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Link sorted distinct uint64 `values` that share their first `depth` bits and differ in at most `max_bits` others.

    Returns for each value the index of the smallest one that it is linked with, through others or directly.
    A trie node is a range of `values`. Pairs of nodes whose members are all linked already are skipped, so that
    a dense group of near copies doesn't take time by the square of its size.
    """
    forest = Forest(len(values))
    heads = np.flatnonzero(np.diff(values >> np.uint64(64 - depth), prepend=~values[:1])) if depth else np.array([0])
    tails = np.append(heads[1:], len(values))
    keep = tails - heads > 1
    heads, tails = heads[keep], tails[keep]
    waiting = [(depth, np.stack([heads, tails, heads, tails, np.zeros_like(heads)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        parted = np.concatenate([[0], np.cumsum(forest.root[1:] != forest.root[:-1])])
        a, a_end, b, b_end, _ = pairs
        done = (forest.root[a] == forest.root[b]) & (parted[a] == parted[a_end - 1]) & (parted[b] == parted[b_end - 1])
        pairs = pairs[:, ~done]
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[leaves], b[leaves]
        close = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        forest.link(left[close], right[close])
        pairs = pairs[:, ~leaves]
        if pairs.shape[1]:
            waiting.append((depth + 1, _children(values, pairs, depth, max_bits)))
    return forest.root


def _children(values: np.ndarray, pairs: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """The pairs one bit further down: equal branches at the same cost, different branches at one bit more."""
    bit = np.uint64(1 << (63 - depth))
    above = ~np.uint64((1 << (64 - depth)) - 1) if depth else np.uint64(0)
    a, a_end, b, b_end, cost = pairs

    def middle(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return np.clip(np.searchsorted(values, (values[lo] & above) | bit), lo, hi)

    a_mid, b_mid = middle(a, a_end), middle(b, b_end)
    same = a == b
    crossed = ~same
    found = np.concatenate(
        [
            np.stack([a, a_mid, b, b_mid, cost]),
            np.stack([a_mid, a_end, b_mid, b_end, cost]),
            np.stack([a, a_mid, b_mid, b_end, cost + 1]),
            np.stack([a_mid, a_end, b, b_mid, cost + 1])[:, crossed],
        ],
        axis=1,
    )
    a, a_end, b, b_end, cost = found
    return found[:, (a_end > a) & (b_end > b) & (cost <= max_bits) & ((a != b) | (a_end - a > 1))]


def _orders(blocks: int, max_bits: int) -> list[tuple[list[int], int]]:
    """For each choice of blocks that may agree: the bit positions with those blocks first, and how many bits these have."""
    cuts = np.linspace(0, 64, blocks + 1).astype(int)
    found = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        order = [*chosen, *(b for b in range(blocks) if b not in chosen)]
        found.append(([*order], int(sum(cuts[c + 1] - cuts[c] for c in chosen))))
    return found


def _arrange(values: np.ndarray, order: list[int], blocks: int, back: bool = False) -> np.ndarray:
    """Move the blocks of each value into the given order, or back from it."""
    cuts = np.linspace(0, 64, blocks + 1).astype(int)
    out, at = np.zeros_like(values), 64
    for block in order:
        width = int(cuts[block + 1] - cuts[block])
        at -= width
        shifts = (at, 64 - int(cuts[block + 1])) if back else (64 - int(cuts[block + 1]), at)
        out |= ((values >> np.uint64(shifts[0])) & np.uint64((1 << width) - 1)) << np.uint64(shifts[1])
    return out


def _keyed(batches: Iterator[pa.RecordBatch], blocks: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy().view(np.uint64)
        for number, (order, bits) in enumerate(_orders(blocks, max_bits)):
            arranged = _arrange(values, order, blocks)
            keys = (arranged >> np.uint64(64 - bits)).view(np.int64)
            columns = [pa.array(np.full(len(values), number, np.int32)), pa.array(keys), pa.array(arranged.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["choice", "key", "value"])


def _joined(batches: Iterator[pa.RecordBatch], blocks: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Join the fingerprints of a partition, sorted by choice and key; whole keys at a time."""
    orders = _orders(blocks, max_bits)
    rest = np.empty((3, 0), np.int64)
    for batch in chain(batches, [None]):
        last = batch is None
        if not last:
            rest = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if rest.shape[1] < ROWS_AT_ONCE:
                continue
        changes = np.flatnonzero((np.diff(rest[0]) != 0) | (np.diff(rest[1]) != 0)) + 1
        end = rest.shape[1] if last else (changes[-1] if len(changes) else 0)
        ready, rest = rest[:, :end], rest[:, end:]
        for number in np.unique(ready[0]):
            order, bits = orders[number]
            values = np.sort(ready[2][ready[0] == number].view(np.uint64))
            root = join_trie(values, bits, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ends = [_arrange(values[i], order, blocks, back=True).view(np.int64) for i in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])


def links(prints: DataFrame, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Edges (a, b) between distinct fingerprints, enough to connect all that are linked.

    `prints` has one bigint column of distinct values. More `blocks` make more, smaller tries.
    A group of linked fingerprints gives each task's members one edge each, never all its pairs.
    """
    if not max_bits < blocks <= 64:
        raise ValueError("blocks must be more than max_bits, and at most 64")
    keyed = prints.mapInArrow(partial(_keyed, blocks=blocks, max_bits=max_bits), "choice int, key bigint, value bigint")
    dealt = keyed.repartition("choice", "key").sortWithinPartitions("choice", "key")
    return dealt.mapInArrow(partial(_joined, blocks=blocks, max_bits=max_bits), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4, blocks: int = 6
) -> DataFrame:
    """One row per document: its key, fingerprint (bigint) and component_id, the smallest key of its group.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and groups are all that links reach.
    Equal fingerprints are one node, so copies add no links. NULL, empty and blank texts have fingerprint 0 and are
    linked like any other; a document without near copies is its own group. Rows with a NULL key keep a NULL
    component_id unless a document with a key is in their group.
    """
    found = fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle, "fingerprint")
    found, _ = fs.materialize(found.drop("text"), "fingerprints")
    nodes, _ = fs.materialize(found.groupBy("fingerprint").agg(F.min("key").alias("node")), "fingerprints")
    edges = links(nodes.select("fingerprint"), max_bits, blocks)
    for end in ("a", "b"):
        edges = edges.join(nodes.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")), end)
    edges = edges.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    groups = nodes.join(connected_components(nodes.select("node"), edges), "node", "left")
    # As a table, it lets adaptive execution split a fingerprint that very many documents share.
    groups, _ = fs.materialize(groups.select("fingerprint", "component"), "fingerprints")
    return found.join(groups, "fingerprint", "left").select(
        F.col("key").alias(key), "fingerprint", F.col("component").alias("component_id")
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """The documents that are the first of their group of near duplicates, with their own columns only.

    Documents without a key all stay, as do those that share the key of a first one.
    """
    found = near_duplicates(docs, key, text, **limits)
    first = found.where((F.col(key) == F.col("component_id")) | F.col(key).isNull()).select(F.col(key).alias("first_")).distinct()
    return docs.join(first, F.col(key).eqNullSafe(F.col("first_")), "left_semi")
