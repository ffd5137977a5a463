"""From raw documents to token ids: a corpus is filtered, deduplicated, cleared of benchmark items and encoded.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all but the last return the columns of
`docs`. A stage's result is written as a table, which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm import bpe, compression_bands, contamination, passages, simhash
from gambit.llm.queries import tokenizer_file
from gambit.sources import fs
from gambit.sources.archive import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, NULL and empty texts among them."""
    return compression_bands.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: 4-word shingles, at most 4 differing bits."""
    return simhash.keep_first(docs, shingle=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has too. Every document stays, if with less text."""
    found = passages.remove_repeats(docs, into="passages_")
    cut = F.col("passages_")["n_removed"] > 0
    text = F.when(cut, F.col("passages_")["text"]).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.when(cut, F.length(text)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    types = dict(docs.dtypes)
    return found.select(*[changed[c].cast(types[c]).alias(c) if c in changed else F.col(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold at least 0.8 of a benchmark item's five-word shingles."""
    return contamination.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document as little-endian 32-bit integers, their number, and whether they decode to its text.

    The ids are written before they are decoded. In one step, each task would keep two Python workers with their batches.
    """
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded, _ = fs.materialize(bpe.encode(docs.select("doc_id", "text"), vocabulary), "encoded")
    found = bpe.decode(encoded, vocabulary)
    return found.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = fs.materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
