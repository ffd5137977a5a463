"""Row generators: words, delimiter-kept tokens, and the lines of a record."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.text import delimited_pieces, word_array
from gambit.operators.carry import sum_before


def tokenize_words(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: (keys..., pos, word), pos 1-based within the text."""
    exploded = df.select(*keys, F.posexplode(word_array(col)).alias("pos", "word"))
    return exploded.withColumn("pos", (F.col("pos") + 1).cast("int")).select(*keys, "pos", "word")


def tokenize_delimited(df: DataFrame, col: str, delims: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per token, splitting on a set of characters and keeping each as a token."""
    exploded = df.select(*keys, F.posexplode(delimited_pieces(col, delims)).alias("pos", "token"))
    return exploded.withColumn("pos", (F.col("pos") + 1).cast("int")).select(*keys, "pos", "token")


def cut_records(lines: DataFrame, sep: str = "}") -> DataFrame:
    """(file_id, rec_no, value): each file's text cut at every ``sep``, which is dropped.

    The text is the file's values in line_no order, each followed by LF; what follows the last ``sep`` is a
    record too. Each line learns how many records end before it, so a file is never read in one task, only a record.
    """
    pieces = F.split(F.concat("value", F.lit("\n")), re.escape(sep), -1)
    counted = sum_before(lines.select("file_id", "line_no", "value"), ["file_id"], "line_no", F.size(pieces) - 1, "before")
    cut = counted.select("file_id", "line_no", "before", F.posexplode(pieces).alias("pos", "piece"))
    records = cut.groupBy("file_id", (F.col("before") + F.col("pos") + 1).alias("rec_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "piece"))).alias("parts"))
    return records.select("file_id", "rec_no", F.array_join("parts.piece", "").alias("value"))


def record_lines(records: DataFrame, col: str = "value", keys: Sequence[str] = ()) -> DataFrame:
    """One row per LF-separated line of a record: (keys..., pos, line).

    Trailing empty lines are dropped (a record of only LFs has none); leading and
    inner empty lines stay.
    """
    body = F.regexp_replace(F.col(col), r"\n+\z", "")
    pieces = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    exploded = records.select(*keys, F.posexplode(pieces).alias("pos", "line"))
    return exploded.withColumn("pos", (F.col("pos") + 1).cast("int")).select(*keys, "pos", "line")


def filter_tokens(tokens: DataFrame, allowed: Sequence[str], col: str = "token") -> DataFrame:
    """Keep tokens exactly equal to one of ``allowed`` (no trimming, case-sensitive)."""
    return tokens.where(F.col(col).isin(*allowed))


def extract_tag(lines: DataFrame, pattern: str, col: str = "value", name: str = "tag_value",
                keys: Sequence[str] = ()) -> DataFrame:
    """Lines that contain ``pattern`` anywhere, with its first match's group 1 as ``name``.

    The match is unanchored and case-sensitive; an empty group counts.
    """
    v = F.col(col)
    return lines.where(v.rlike(pattern)).select(*keys, F.regexp_extract(v, pattern, 1).alias(name))
