"""Table-level jobs of the text operators: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm import bpe, byte_repeats, compression_bands, contamination, hard_negatives, labels, merkle, mixing, passages
from gambit.llm import quality_rules, simhash, token_files, toxicity, url_filter
from gambit.llm.texts import word_digest
from gambit.llm.url_filter import Rule
from gambit.sources import fs
from gambit.sources.archive import read_table

#: Labelled documents that the quality rules are fitted on at most; all others only take part in the scoring.
QUALITY_SAMPLE = 8000

#: Exceptions from the learned verdict on page addresses.
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from all labelled ones outside the held-out fifth.

    `flagged` applies the threshold of the document's language; `predicted` the fixed one of 0.5.
    """
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.train(labels.training_rows(docs, read_table(spark, base_dir, "labels"), "toxic", ["text", "lang"]))
    return toxicity.score(docs, model).select(
        "doc_id",
        labels.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.threshold(model, F.col("lang"))).alias("flagged"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document by weighted rules, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    sample = labels.training_sample(docs, read_table(spark, base_dir, "labels"), "quality", ["text"], QUALITY_SAMPLE)
    return quality_rules.score(docs.select("doc_id", "text"), quality_rules.fit(sample)).select(
        "doc_id",
        labels.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def written_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token ids as packed segments, and read each document's place, length and checksum from them."""
    path = f"{fs.checkpoint_root(spark)}/outputs/token_files-{uuid.uuid4().hex}"
    token_files.write(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, path)
    return token_files.read(spark, path).withColumnRenamed("key", "doc_id")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses as repeats of earlier documents, and the digest of what it keeps."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = passages.remove_repeats(docs).select("doc_id", "passages.*")
    return found.select("doc_id", "n_words", "n_removed", word_digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level token ids, and the digest of the text they decode to."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    found = bpe.decode(bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether its text compresses as prose does."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return compression_bands.judge(docs).select("doc_id", *[F.col("quality")[c].alias(c) for c in columns])


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the share of its shingles that they hold."""
    return contamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict for each page's address."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.examples(spark))
    return url_filter.judge(pages, URL_RULES, model).select("page_id", "address.*")


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that each document loses because they lie in 400-byte strings that occur elsewhere, and the digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = byte_repeats.remove_repeats(docs).select("doc_id", "repeats.*")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether a later copy of the table still matches it.

    In that copy, `n_chars` of about every seventh document is one too high, and its proof must fail.
    """
    docs = read_table(spark, base_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    later = [c + F.when(altered, 1).otherwise(0) if i == 3 else c for i, c in enumerate(columns)]
    # Only an altered row is digested twice.
    rows = docs.select("doc_id", "lang", merkle.row_digest(*columns).alias("leaf"), F.when(altered, merkle.row_digest(*later)).alias("later"))
    proved = merkle.prove(rows, "leaf", "lang", "doc_id").select("row.*", "subroot", "root", "proof")
    found = proved.withColumn("found", merkle.folded(F.coalesce("later", "leaf"), F.col("proof")))
    digests = {"leaf": "leaf", "subroot": "subroot", "root": "root", "proof_sha256": "found.siblings", "folded_root": "found.root"}
    return found.select("doc_id", *[F.lower(F.hex(c)).alias(n) for n, c in digests.items()], (F.col("found.root") == F.col("root")).alias("verified"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix takes of each document: half as many again as there are, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, "size", "doc_id", "source", weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where the labels of every seventh are wrong by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.whole_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", label, "embedding", 256)
    return hard_negatives.mine(vectors, F.col("id") % 100 == 0)
