"""Labelled documents to fit classifiers on: all of them, or a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Known labels that are broadcast at most, at some 50 bytes each.
BROADCAST_LABELS = 1 << 22


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its key as text is divisible by 5. A NULL key isn't."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _known(labels: DataFrame, label: str, key: str) -> DataFrame:
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    return known.select(F.col(key), F.col(label).cast("int").alias("label_"))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], key: str = "doc_id") -> DataFrame:
    """All labelled documents outside the held-out fifth: their `columns`, and `label` as 0 or 1. NULL labels are left out."""
    known = _known(labels, label, key)
    # Where the labels are few enough, they go to the documents, so that the texts are not shuffled.
    few = known.count() <= BROADCAST_LABELS
    return docs.select(key, *columns).join(F.broadcast(known) if few else known, key).select(*columns, F.col("label_").alias(label))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], rows: int, key: str = "doc_id") -> DataFrame:
    """At most `rows` labelled documents outside the held-out fifth: their `columns`, and `label` as 0 or 1.

    They are those with the smallest hashes of their keys, so the same at each run. NULL labels are left out.
    """
    picked = _known(labels, label, key).orderBy(F.xxhash64(key), "label_").limit(rows)
    return docs.select(key, *columns).join(F.broadcast(picked), key).select(*columns, F.col("label_").alias(label))
