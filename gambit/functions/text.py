"""Text patterns and tag-line helpers, all as JVM-side Column expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, TAB, LF, CR and
# form feed; vertical tab and Unicode spaces stay inside words.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Characters that the Java-style trim removes: every code point up to U+0020.
TRIM_EDGES_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_array(text: Column | str) -> Column:
    """All whitespace-separated words of ``text`` in order (empty for blank text)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def delimited_pieces(text: Column | str, delims: str) -> Column:
    """Split ``text`` on a set of single characters, keeping each delimiter as a piece.

    ``delims`` is a set of characters, not a separator string: ``"/n"`` splits on
    both '/' and 'n'. No piece is empty.
    """
    cls = "".join(re.escape(ch) for ch in delims)
    pattern = f"[{cls}]|[^{cls}]+"
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


# Delimiter set of the outcome-count job's tokenizer: '/' and 'n'.
DELIMITED_PIECE_PATTERN = r"[/n]|[^/n]+"


def java_trim(text: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends, as Java's String.trim does."""
    return F.regexp_replace(_col(text), TRIM_EDGES_PATTERN, "")


def content_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the values of several columns, in hex; NULL differs from every text, and values can't run into each other."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _tag_regex(tag: str) -> str:
    return r'(?s)\A\[' + re.escape(tag) + r' "(.*)"\]'


def tag_value(line: Column | str, tag: str) -> Column:
    """Value of a ``[Tag "value"]`` line: text up to the last '"]'; NULL on other lines."""
    line = _col(line)
    return F.when(line.rlike(_tag_regex(tag)), F.regexp_extract(line, _tag_regex(tag), 1))


def digits_to_int(text: Column | str, max_digits: int = 9) -> Column:
    """The value as INT when it is 1 to ``max_digits`` ASCII digits ('007' gives 7), else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"\A[0-9]{1,%d}\z" % max_digits), text.cast("int"))


def digits_to_long(text: Column | str, max_digits: int = 18) -> Column:
    """The value as BIGINT when it is 1 to ``max_digits`` ASCII digits, else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"\A[0-9]{1,%d}\z" % max_digits), text.cast("bigint"))
