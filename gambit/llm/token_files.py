"""Token ids of a corpus as compact binary segments in document order, and their way back.

Segments are written as rows of a Parquet table, so that any shared store works and a lost executor leaves no half
file: each row holds the keys and lengths of its documents and their ids, packed by gambit.llm.simple8b.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gambit.llm.simple8b import pack, unpack
from gambit.llm.texts import Remembered, blobs

#: Ids after which a segment is closed; a longer document still stays whole.
SEGMENT_IDS = 1 << 20
#: Segments whose starts are broadcast at most, at 24 bytes each.
BROADCAST_SEGMENTS = 1 << 20
#: Words whose ids a worker remembers at once, and as many older ones.
REMEMBERED = 1 << 19
#: Letters whose lower case is one letter, whatever stands beside them.
LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_SEGMENT = "part bigint, segment bigint, keys array<bigint>, lengths array<bigint>, ids binary"


class WordIds:
    """Ids of words by a tokenizer that drops white space, remembered for words seen lately.

    Many words are letters with signs after them. Where the tokenizer parts these and only lower-cases the letters, its model
    gets the lower-case letters directly, once for all spellings, and the signs are looked up by themselves.
    """

    def __init__(self, content: str, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.kind, self.code = kind, np.dtype(kind).char
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.signs, self.forms = self._parted()
        self.known = Remembered(REMEMBERED, self._ids)

    def _parted(self) -> tuple[str, dict[int, str]]:
        """Signs that are parted from letters before them, and what the model gets for each letter; no letters if words are treated in another way."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if not (normalizer and cutter) or any(a.isalnum() for a in added):
            return "", {}
        # An apostrophe may belong to the letters after it, and a sign of an added token to that token.
        signs = [s for s in string.punctuation + string.digits if s not in "'".join(["", *added, ""])]
        cut = lambda text: [p for p, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text))]
        forms = {c: "".join(cut(c)) for c in LETTERS}
        expected = [p for s in signs for p in ("".join(forms.values()), s)]
        if not signs or cut("".join(LETTERS + s for s in signs)) != expected or any(forms[c] != forms[c.lower()] for c in LETTERS):
            return "", {}
        return "".join(signs), str.maketrans(forms)

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(self.signs) if self.forms else ""
        if not letters or letters.strip(LETTERS):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif (lower := letters.lower()) != text:
            return self.known[lower.encode()] + (self.known[text[len(letters) :].encode()] if len(letters) < len(text) else b"")
        else:
            ids = [t.id for t in self.model.tokenize(text.translate(self.forms))]
        return array(self.code, ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.known.__getitem__, text.split()))


_loaded: dict[tuple[int, str], WordIds] = {}


def _load(content: str, kind: str) -> WordIds:
    """The tokenizer with the words it remembers, which a Python worker keeps for its next partitions."""
    key = hash(content), kind
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordIds(content, kind)
    return _loaded[key]


def _segments(batches: Iterator[pa.RecordBatch], words: WordIds, end: bytes) -> Iterator[pa.RecordBatch]:
    part, segment = TaskContext.get().partitionId(), 0
    keys, found, count = [], [], 0

    def close() -> pa.RecordBatch:
        row = {"part": part, "segment": segment, "keys": keys, "lengths": [len(f) for f in found], "ids": pack(np.concatenate(found))}
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), blobs(batch.column(1)), strict=True):
            keys.append(key)
            found.append(np.frombuffer(words.encode(text) + end, words.kind))
            count += len(found[-1])
            if count >= SEGMENT_IDS:
                yield close()
                keys, found, count, segment = [], [], 0, segment + 1
    if keys:
        yield close()


def write(docs: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write each whole text's ids and then `end_id` into a new folder, in ascending order of the documents' keys.

    `tokenizer` is the path, on the driver, of a tokenizers file that drops white space, so that words
    between white space can be encoded one by one. NULL and empty texts have `end_id` only; NULL keys come first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    largest = max(end_id, *Tokenizer.from_str(content).get_vocab().values())
    kind = "<u2" if largest < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(content)
    end = np.array([end_id], kind).tobytes()

    # Texts are put in order before they are encoded: the range partitioning reads its input twice.
    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    lists = [pa.field(name, pa.list_(pa.int64())) for name in ("keys", "lengths")]
    schema = pa.schema([("part", pa.int64()), ("segment", pa.int64()), *lists, ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _segments(batches, _load(shared.value, kind), end):
            yield segment.cast(schema)

    ordered.mapInArrow(encode, _SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, keys, lengths = (batch.column(c)[row] for c in (0, 1, 2))
            ids, cuts = unpack(batch.column(3)[row].as_py()).astype("<u4"), np.cumsum(lengths.values.to_numpy())
            checks = [zlib.crc32(part) for part in np.split(ids, cuts[:-1])]
            columns = [keys.values, pa.array(start.as_py() + cuts - lengths.values.to_numpy()), lengths.values, pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "n_tokens", "ids_crc32"])


def read(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of each document, from its segment.

    start: the ids of all documents before it; ids_crc32: of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    sizes = segments.select("part", "segment", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))  # one row for each written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("in_part", F.coalesce(F.sum("size").over(before), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("start"))
    # Where the starts are few enough, they go to the packed ids, so that these are not shuffled.
    few = segments.count() <= BROADCAST_SEGMENTS
    placed = segments.join(F.broadcast(starts) if few else starts, ["part", "segment"])
    return placed.select("start", "keys", "lengths", "ids").mapInArrow(
        _documents, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
