"""Quality rules on compression ratios, beside the usual counts of words, symbols and repetition.

Prose compresses by a factor that depends mostly on its length. Text far above that factor repeats
itself; text far below it is noise, such as encoded data. Each document is compressed as a whole and
in fixed chunks, which finds a repetitive or random stretch inside an otherwise normal text.

Letters and digits that stand for arbitrary bytes compress by their small alphabet alone, hexadecimal as well as prose
does. So hexadecimal and base64 runs are compressed as the bytes they stand for, which shows them as noise.
"""

from __future__ import annotations

import re
from binascii import a2b_base64, unhexlify
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.texts import WHITESPACE, blobs, covered, unused_name, window_keys

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
CHUNK_BYTES = 4096
REPEAT_WINDOW = 5
#: At least 24 bytes in hexadecimal, in one piece or in groups.
HEX_RUN = re.compile(rb"(?:[0-9A-Fa-f]{2}[\s:]?){24,}")
#: At least 18 bytes in base64, of either alphabet.
BASE64_RUN = re.compile(rb"[0-9A-Za-z+/_-]{24,}")


class Band(NamedTuple):
    """Allowed ratios of raw to compressed bytes for texts of at least `from_bytes`."""

    from_bytes: int
    lowest: float
    highest: float


#: Prose reaches 1.2 to 2 in short texts, where the frame header weighs more, and up to 3 in long ones.
DOCUMENT_BANDS = (
    Band(0, 0.0, 2.2),
    Band(256, 1.05, 2.6),
    Band(1024, 1.2, 2.8),
    Band(4096, 1.4, 3.2),
    Band(32768, 1.5, 4.0),
)
#: For every full chunk of CHUNK_BYTES, and for the rest of a longer text if it has at least half of that.
#: Random text in base64 reaches 1.32 as it stands, the densest prose (Chinese) 1.4 in half a chunk and 1.6 in a full one.
CHUNK_BAND = Band(CHUNK_BYTES // 2, 1.36, 4.0)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")
RATIOS = ("ratio", "lowest_chunk_ratio", "highest_chunk_ratio")
_TYPE = "struct<" + ",".join([f"{c}:bigint" for c in STATISTICS] + [f"{c}:double" for c in RATIOS]) + ">"


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Count the words inside windows of `size` words that occur at least twice, first occurrences included."""
    if len(words) <= size:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    keys = window_keys(ids, len(number), size)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    return int(covered(starts, size, len(words)).sum())


def _from_hex(run: re.Match) -> bytes:
    digits = run[0].translate(None, WHITESPACE + b":")
    # Without letters it is a list of numbers.
    return run[0] if digits.isdigit() else unhexlify(digits)


def _from_base64(run: re.Match) -> bytes:
    signs = run[0]
    # Long words, names and addresses rarely mix capitals, small letters and digits.
    if not (re.search(rb"[0-9]", signs) and re.search(rb"[a-z]", signs) and re.search(rb"[A-Z]", signs)):
        return signs
    whole = len(signs) // 4 * 4
    return a2b_base64(signs[:whole].replace(b"-", b"+").replace(b"_", b"/")) + signs[whole:]


def decoded(text: bytes, longest_word: int) -> bytes:
    """The text with its hexadecimal and base64 runs as the bytes they stand for."""
    text = HEX_RUN.sub(_from_hex, text)
    return BASE64_RUN.sub(_from_base64, text) if longest_word >= 24 else text


def _measure(text: bytes, packer: zstandard.ZstdCompressor) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    plain = decoded(text, max(map(len, words), default=0))
    ratio = len(plain) / len(packer.compress(plain)) if plain else 0.0
    chunks = [plain[i : i + CHUNK_BYTES] for i in range(0, len(plain), CHUNK_BYTES)] if len(plain) > CHUNK_BYTES else []
    ratios = [len(c) / len(packer.compress(c)) for c in chunks if len(c) >= CHUNK_BAND.from_bytes] or [ratio]
    return (
        len(words),
        len(text.translate(None, WHITESPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text),
        ratio,
        min(ratios),
        max(ratios),
    )


def text_statistics(texts: pa.Array) -> pa.Array:
    """STATISTICS and RATIOS of each text; NULL counts as an empty text."""
    packer = zstandard.ZstdCompressor(level=3)
    columns = zip(*(_measure(text, packer) for text in blobs(texts)), strict=True)
    kinds = [pa.int64()] * len(STATISTICS) + [pa.float64()] * len(RATIOS)
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
    return pa.StructArray.from_arrays(arrays or [pa.array([], k) for k in kinds], names=[*STATISTICS, *RATIOS])


def within_bands(stats: Column, bands: tuple[Band, ...] = DOCUMENT_BANDS, chunk_band: Band = CHUNK_BAND) -> Column:
    """Whether the ratios of a statistics struct lie in the band of the text's length, and those of its chunks in theirs."""
    fits = F.lit(True)
    for band in sorted(bands):
        fits = F.when(stats["n_bytes"] >= band.from_bytes, stats["ratio"].between(band.lowest, band.highest)).otherwise(fits)
    chunked = stats["n_bytes"] > CHUNK_BYTES
    chunks_fit = (stats["lowest_chunk_ratio"] >= chunk_band.lowest) & (stats["highest_chunk_ratio"] <= chunk_band.highest)
    return fits & (~chunked | chunks_fit)


def judge(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column with each document's statistics, base_failed and kept.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated five-word windows.
    kept: not base_failed, and all compression ratios within their bands. NULL, empty and blank texts
    have no words and are not kept. Every row stays; other columns pass through unchanged.
    """
    stats = unused_name(docs, "stats")
    measured = docs.withColumn(stats, F.arrow_udf(text_statistics, _TYPE).asNondeterministic()(F.col(text)))
    s = F.col(stats)
    failed = (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])
    return measured.withColumn(
        into,
        F.struct(*[s[c].alias(c) for c in (*STATISTICS, *RATIOS)], failed.alias("base_failed"), (~failed & within_bands(s)).alias("kept")),
    ).drop(stats)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that `judge` keeps, with their own columns only."""
    verdict = unused_name(docs, "verdict")
    return judge(docs, text, verdict).where(F.col(verdict)["kept"]).drop(verdict)
