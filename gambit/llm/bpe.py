"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A greedy merge of byte pairs gives every prefix of a word exactly one last token. It is the vocabulary token that
ends the prefix and that fits the last token of what stands before it: two neighbouring tokens fit if merging their
bytes would not join them across their border. An automaton over the vocabulary with suffix links names
all tokens that end at each byte, longest first; the tokens of the whole word follow from the back pointers.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.texts import Remembered, blobs, in_parts

#: The pieces that byte-level vocabularies of this kind merge within: contractions, letters, digits, other signs, space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two signs that are no white space always begins a new piece.
_WORD_START = re.compile(r" (?=\S)(?<=\S )")
#: Words and token pairs that a worker remembers at once, and as many older ones.
REMEMBERED = 1 << 17


def byte_alphabet() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files: itself, or else the next free sign from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """The bytes of each token in a byte-level BPE vocabulary file (JSON with model.vocab and added_tokens)."""

    def __init__(self, content: str):
        data, signs = json.loads(content), byte_alphabet()
        self.bytes = {i: bytes(signs[c] for c in token) for token, i in data["model"]["vocab"].items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in data.get("added_tokens", [])}

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Vocabulary(TokenBytes):
    """A byte-level BPE vocabulary file with its model.merges."""

    def __init__(self, content: str):
        super().__init__(content)
        data = json.loads(content)
        ids = data["model"]["vocab"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in data["model"]["merges"]]
        self.merge_rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self._edges: tuple[dict, dict] = ({}, {})
        self.forget()
        self.tokens = {self.bytes[i].decode("latin-1"): i for i in ids.values() if self._is_own_encoding(i)}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        either = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self._cut = regex.compile(f"({either})") if either else None

    def forget(self) -> None:
        """Start to remember words and token pairs anew."""
        self._fits = Remembered(REMEMBERED, lambda pair: self.fit((pair >> 32, pair & 0xFFFFFFFF)))
        self._words = Remembered(REMEMBERED, self._encode_word)

    def _is_own_encoding(self, token: int) -> bool:
        """Whether the token's bytes encode to the token itself: its two halves must not fit as separate tokens."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self._first_join(left, right) == rank

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at the token's border (side 0: its start, 1: its end) while its bytes are merged.

        With each comes the rank of the merge that takes it up into the next larger one.
        """
        known = self._edges[side].get(token)
        if known is None:
            known = self._edges[side][token] = [(token, float("inf"))]
            while token in self.parts:
                *halves, rank = self.parts[token]
                token = halves[side]
                known.append((token, rank))
        return known

    def _first_join(self, left: int, right: int) -> float:
        """The rank of the first merge across the border of two neighbouring tokens; infinite if there is none.

        Equal ranks merge from left to right: a token at the border is still free for a merge
        of the rank that takes it up to its right, but not for one of the rank that takes it up to its left.
        """
        first = float("inf")
        for a, a_taken in self._edge(left, 1):
            for b, b_taken in self._edge(right, 0):
                rank = self.merge_rank.get((a, b))
                if rank is not None and rank < a_taken and rank <= b_taken:
                    first = min(first, rank)
        return first

    def fit(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are encoded together."""
        return self._first_join(*pair) == float("inf")

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, from the unique last token of each of its prefixes."""
        signs = piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if signs in self.tokens:
            return [self.tokens[signs]]
        last, fits = [-1] * len(signs), self._fits
        for end, (length, token) in self.automaton.iter(signs):
            if last[end] < 0 and (end < length or fits[last[end - length] << 32 | token]):
                last[end] = token
        found, at = [], len(signs) - 1
        while at >= 0:
            found.append(last[at])
            at -= len(self.bytes[last[at]])
        return found[::-1]

    def _encode_word(self, word: str) -> bytes:
        # ASCII letters, with or without a space before them, are one piece.
        if not (word.isascii() and word.removeprefix(" ").isalpha()):
            pieces = PIECES.findall(word)
            if len(pieces) > 1:
                return b"".join(map(self._words.__getitem__, pieces))
        return array("I", self.encode_piece(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; the strings of special tokens become their ids."""
        found: list[bytes] = []
        known = self._words
        for part in self._cut.split(text) if self._cut else [text]:
            if part in self.special:
                found.append(self.special[part].to_bytes(4, "little"))
            elif part:
                first, *others = _WORD_START.split(part)
                found.append(known[first])
                found += [known[" " + w] for w in others]
        return b"".join(found)


_loaded: dict[tuple[type, int], TokenBytes] = {}


def _load(kind: type[TokenBytes], content: Broadcast) -> TokenBytes:
    """The vocabulary, built once in each Python worker."""
    key = kind, hash(content.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = kind(content.value)
    return _loaded[key]


def _broadcast(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add each whole text's ids as binary: little-endian unsigned 32-bit integers.

    `vocabulary` is the path of a byte-level BPE file on the driver. NULL and empty texts have no ids. Other columns
    pass through unchanged.
    """
    content = _broadcast(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _load(Vocabulary, content)
        for texts in batches:
            yield from in_parts((words.encode(t.decode()) for t in blobs(texts)), pa.binary())
        words.forget()  # the worker may serve other steps next

    return docs.withColumn(into, F.arrow_udf(run, "binary").asNondeterministic()(F.col(text)))


def decode(frame: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of binary ids as `encode` writes them; NULL ids give an empty text."""
    content = _broadcast(frame.sparkSession, vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _load(TokenBytes, content)
        for column in batches:
            yield from in_parts((tokens.decode(np.frombuffer(i, "<u4")) for i in blobs(column)), pa.string())

    return frame.withColumn(into, F.arrow_udf(run, "string").asNondeterministic()(F.col(ids)))
