"""Benchmark items inside training documents, by containment search over minimum hashes.

An item counts as leaked if a document holds at least `containment` of its distinct word shingles. The document may be
thousands of times longer, so their Jaccard similarity says nothing; the item's own minimum hashes do. Items
are partitioned by size, and each partition gets a sketch length: so many of an item's smallest shingle hashes
that a document which lacks all of them lacks too many shingles to contain it. No leak is lost that way. Documents that
share a minimum hash with an item are candidates, and only for these are all shingles compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.texts import word_list
from gambit.sources import fs

#: Rows of hashes or of candidates up to which they are broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 1_000_000


def shingled(texts: DataFrame, size: int) -> DataFrame:
    """Replace the column `text` by `shingle`, with a row for each run of `size` lower-case words, joined by a space.

    A shorter text is one shingle; a text without words has none.
    """
    split = texts.withColumn("words", word_list(F.lower("text"))).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(size - 1), F.lit(1)))
    parts = F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))
    return split.withColumn("shingle", F.explode(parts)).drop("words", "text")


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcasting if it has few enough rows."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """(item, hash): the smallest hashes of each item's shingles. `items`: item and shingle.

    Size partitions double in width: 1, 2-3, 4-7, ... shingles. The sketch length of a partition follows from its
    largest size n: a document with the item lacks at most n * (1 - containment) shingles, so one hash more suffices.
    """
    hashed = items.groupBy("item").agg(F.sort_array(F.collect_set(F.xxhash64("shingle"))).alias("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes") + F.lit(1)))) - 1
    length = (F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1).cast("int")
    return hashed.select("item", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    size: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """(key, item_key, containment) for each document and item of which it holds enough shingles of `size` words.

    Upper and lower case count as equal. Items without words, NULL texts among them, are in no document. Items with
    equal texts are reported each. An item of fewer than `size` words is found only in documents of exactly these words, not
    inside longer ones. Rows with a NULL key take no part; extra columns are ignored.
    """
    wanted = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    items, _ = fs.materialize(shingled(wanted, size).distinct(), "benchmark_shingles")
    minima, _ = fs.materialize(sketches(items, containment), "benchmark_sketches")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    hashed = shingled(texts, size).select("key", F.xxhash64("shingle").alias("hash"))
    candidates, _ = fs.materialize(hashed.join(_small(minima), "hash").select("key", "item").distinct(), "leak_candidates")
    suspects = texts.join(_small(candidates.select("key").distinct()), "key", "left_semi")
    shared = shingled(suspects, size).join(_small(items), "shingle").distinct()
    shared = shared.groupBy("key", "item").agg(F.count(F.lit(1)).alias("shared"))
    totals = items.groupBy("item").agg(F.count(F.lit(1)).alias("total"))
    share = F.col("shared") / F.col("total")
    found = shared.join(candidates, ["key", "item"], "left_semi").join(_small(totals), "item").where(share >= containment)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), share.alias("containment"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns only; a row without a key stays."""
    leaked = find_leaks(docs, benchmark, key, **how).select(key).distinct()
    return docs.join(_small(fs.materialize(leaked, "leaked")[0]), key, "left_anti")
