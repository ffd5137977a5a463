"""The corpus pipeline and the token files on the shared test tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from gambit.llm import queries, token_files


@pytest.fixture()
def tables(data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{data_dir}/sf0.001"


def test_each_stage_works_on_what_the_last_one_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables).cache()
        assert found.columns == docs.columns or name == "token ids"
        ids = {r.doc_id for r in found.select("doc_id").collect()}
        assert ids and ids <= kept and found.count() == len(ids)
        docs, kept = found, ids
    assert docs.where("not restored").count() == 0


def test_encoding_and_decoding_hold_no_workers_at_the_same_time(spark, tables, capsys):
    docs = spark.createDataFrame([(1, "A short text."), (2, None)], "doc_id bigint, text string")
    found = corpus_pipeline.encode_documents(spark, docs, tables)
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id: (r.n_tokens > 0, r.restored) for r in found.collect()} == {1: (True, True), 2: (False, True)}


def test_token_files_hold_the_library_ids_in_document_order(spark, tables):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")), 0
    found = {r.doc_id: r for r in queries.written_token_files(spark, tables).collect()}
    for row in spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_write_each_id_once(spark, tables, scratch, monkeypatch):
    from tokenizers import Tokenizer

    path, name, written, write = f"{scratch}/ids", queries.tokenizer_file("word_bpe_49k.json"), [], DataFrameWriter.parquet
    library = Tokenizer.from_file(name)
    # Made up: words with signs, digits, apostrophes and the names of added tokens in them.
    words = ["The,", "don't", "it's.", "a1b", "Ab12!?", "<|endoftext|>", "x<|endoftext|>y", "É,", "--", "ab'", "'ve", "A_b", "end</w>"]
    docs = spark.createDataFrame([(i, f"{w} x {w}") for i, w in enumerate(words)], "doc_id bigint, text string")
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *more: written.append(to) or write(self, to, *more))
    token_files.write(docs, name, 1, path)
    assert written == [path]
    found = {r.key: r.ids_crc32 for r in token_files.read(spark, path).collect()}
    for i, w in enumerate(words):
        assert found[i] == zlib.crc32(np.array([*library.encode(f"{w} x {w}", add_special_tokens=False).ids, 1], "<u4").tobytes())


COLUMNS = {
    "toxicity_scores": ["doc_id", "held_out", "score", "predicted", "flagged"],
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "repeated_passages": ["doc_id", "n_words", "n_removed", "kept_sha256"],
    "near_duplicate_groups": ["doc_id", "fingerprint", "component_id"],
    "token_ids": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "quality_verdicts": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "repeated_bytes": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "manifest_audit": ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
    "mixed_sources": ["doc_id", "size", "source_size", "target", "taken"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_each_job_returns_a_row_per_document(spark, tables, name):
    found = getattr(queries, name)(spark, tables)
    assert found.columns == COLUMNS[name]
    assert found.select("doc_id").distinct().count() == found.count() == spark.read.parquet(f"{tables}/documents.parquet").count()


def test_token_ids_equal_those_of_the_tokenizers_library(spark, tables):
    import hashlib

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in queries.token_ids(spark, tables).collect()}
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert tuple(found[row.doc_id]) == (row.doc_id, len(ids), *digests)


def test_spellings_of_a_word_are_encoded_once(tables):
    from tokenizers import Tokenizer

    name, draw = queries.tokenizer_file("word_bpe_49k.json"), random.Random(2)
    library, content = Tokenizer.from_file(name), open(name, encoding="utf-8").read()
    # Random words, made up for the test.
    signs = [*".,;:!?-_()%&*#$/0123456789'", "..", "´", "×", "́", ""]
    parts = ["".join(draw.choices(token_files.LETTERS, k=draw.randint(1, 9))) for _ in range(4000)]
    text = " ".join(f"{p}{draw.choice(signs)}{draw.choice(['', '', p])}{draw.choice(signs)}" for p in parts)
    words = token_files.WordIds(content, "<u2")
    assert np.frombuffer(words.encode(text.encode()), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids
    words.encode(b", .")
    words.tokenizer = None  # only the model is left, and only for words in lower case
    assert words.encode("Éclair, ÉCLAIR. éclair".encode()) == words.encode("éclair , éclair . éclair".encode())
    words.model = None
    assert words.encode("écLAIR.".encode()) == words.encode("éclair .".encode())
