"""Mix sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, up to a most multiple of what it has. Within a source, the
documents' expected numbers of copies are added up in order of size; with one random offset added, a document is taken once for
each whole number that its stretch of the sum crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.slices import SLICE, before_row, before_slice, in_slices

#: Expected copies are whole numbers of 2**-FRACTION, so that sums of any length are exact.
FRACTION = 20


def n_words(text: Column) -> Column:
    """Number of words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add `target` to (source_, source_size), one row for each source.

    The sources, in ascending order, have the repeating `weights`, and divide `share` of all sizes among themselves. None gets more
    than `most` times its own size; the rest is divided among the others by weight again, until none is above.
    """
    ranked = in_slices(sizes, "source_")
    starts = ranked.groupBy(SLICE).agg(F.count(F.lit(1)).alias("n")).select(SLICE, before_slice(F.col("n")).alias("start"))
    rank = F.col("start") + before_row(F.lit(1), (), "source_")
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    weighed = ranked.join(starts, SLICE).select("source_", "source_size", weight.alias("weight"))
    # Sources reach their limits in the order of limit to weight. While earlier ones are at theirs, `level` is what the others get
    # per unit of weight. It rises up to the first source that stays below its limit, and falls after it.
    filled = in_slices(weighed.withColumn("ratio", F.col("source_size") / F.col("weight")), "ratio", "source_")
    parts = filled.groupBy(SLICE).agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weights"))
    starts = parts.select(SLICE, before_slice(F.col("size")).alias("size_start"), before_slice(F.col("weights")).alias("weight_start"))
    totals = F.broadcast(parts.agg(F.sum("size").alias("all_sizes"), F.sum("weights").alias("all_weights")))
    size_before = F.col("size_start") + before_row(F.col("source_size"), (), "ratio", "source_")
    weight_before = F.col("weight_start") + before_row(F.col("weight"), (), "ratio", "source_")
    left = F.col("all_sizes") * share - size_before * most
    levels = filled.join(starts, SLICE).crossJoin(totals).select((left / (F.col("all_weights") - weight_before)).alias("level"))
    target = F.least(F.col("source_size") * F.lit(most), F.col("weight") * F.col("level"))
    return filled.crossJoin(F.broadcast(levels.agg(F.max("level").alias("level")))).select("source_", "source_size", target.alias("target"))


def mix(
    docs: DataFrame, size: str, key: str, source: str, weights: tuple[int, ...], share: float = 1.0, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target` and `copies`, how often the mix takes each document, to rows with a whole-number `size`.

    Sources ascend by code point, NULL last. A document is taken at most `most` times, rounded up. What a source gives differs from its target by the
    size of its largest document at most. The same rows, seed and settings give the same copies; documents without words count
    as any other. Other columns pass through, so give only those that are needed; rows of that many copies come from `repeated`.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("~"))  # '=' sorts before '~'
    rows = in_slices(docs.select(named.alias("source_"), F.col(size).alias("size_"), F.col(key).alias("key_"), F.struct(*docs.columns).alias("row")), "source_", "size_", "key_")
    parts = rows.groupBy("source_", SLICE).agg(F.count(F.lit(1)).alias("n"), F.sum("size_").alias("size"))
    targets = source_targets(parts.groupBy("source_").agg(F.sum("size").alias("source_size")), weights, share, most)
    expected = F.coalesce(F.floor(F.try_divide("target", "source_size") * (1 << FRACTION)), F.lit(0))
    parts = parts.join(targets.withColumn("expected", expected), "source_")
    starts = parts.select("source_", SLICE, "source_size", "target", "expected", before_slice(F.col("n") * F.col("expected"), "source_").alias("start"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_"), F.lit(1 << FRACTION))
    begin = F.col("start") + offset + before_row(F.col("expected"), ("source_",), "size_", "key_")
    placed = rows.join(starts, ["source_", SLICE]).withColumn("begin", begin)
    copies = F.shiftright(F.col("begin") + F.col("expected"), FRACTION) - F.shiftright("begin", FRACTION)
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "copies": copies}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.select(*kept, *[c.alias(n) for n, c in added.items()])


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each copy that `mix` takes."""
    return mixed.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy_")).drop("copy_", "copies")
