"""Small helpers shared by the text operators."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The separators between words; bytes.split() without arguments splits at exactly these.
WHITESPACE = b" \t\n\r\x0b\x0c"


def blobs(column: pa.Array, rows: int = 256) -> Iterator[bytes]:
    """Each text of an Arrow string column as UTF-8 bytes, NULL as no bytes.

    Texts become Python objects a few hundred at a time, so that a batch is not held twice.
    """
    column = column.cast(pa.large_binary())
    for start in range(0, len(column), rows):
        for value in column.slice(start, rows).to_pylist():
            yield value or b""


def in_parts(values: Iterable, kind: pa.DataType, rows: int = 256) -> Iterator[pa.Array]:
    """The values as Arrow arrays of a few hundred each, so that results for a whole batch are never held at once."""
    for part in batched(values, rows):
        yield pa.array(part, kind)


class Remembered(dict):
    """Results of `make` for keys asked for lately: up to `size` of them, and as many older ones that are asked for again."""

    def __init__(self, size: int, make: Callable):
        super().__init__()
        self.size, self.make, self.older = size, make, {}

    def __missing__(self, key: Hashable) -> object:
        found = self.older.get(key)
        return self.keep(key, self.make(key) if found is None else found)

    def keep(self, key: Hashable, found: object) -> object:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def window_keys(ids: np.ndarray, distinct: int, size: int) -> np.ndarray:
    """Number the windows of `size` consecutive ids so that equal windows, and only those, get equal numbers.

    `ids` are int64 in range(distinct). Windows are packed as digits in base `distinct`;
    when the next digit would not fit into 63 bits, the numbers so far are ranked anew.
    """
    count = len(ids) - size + 1
    if count <= 0:
        return np.empty(0, np.int64)
    keys, span = ids[:count], distinct
    for shift in range(1, size):
        if span * distinct >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
            span = int(keys.max()) + 1
        keys = keys * distinct + ids[shift : shift + count]
        span *= distinct
    return keys


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Mark the positions of range(length) that lie in a window of `size` beginning at one of the distinct `starts`."""
    steps = np.zeros(length + 1, np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def word_list(text: Column) -> Column:
    """The words of a text column as an array; NULL and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def with_own_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows without those that have no key or share it with another row."""
    shared = rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    known = rows.where(F.col(key).isNotNull())
    return known if shared.where(F.col(key).isNotNull()).isEmpty() else known.join(shared, key, "left_anti")


def unused_name(frame: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of the frame has that name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(b" ".join(t.split())).hexdigest() for t in blobs(texts)], pa.string())


def word_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by one space, in lower-case hex."""
    return F.arrow_udf(_digests, "string")(text)
