"""The text operators against brute-force versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gambit.llm import bpe, byte_repeats, compression_bands, contamination, labels, passages, quality_rules, simhash, toxicity, url_filter
from gambit.llm.simple8b import pack, unpack
from gambit.llm.suffix_order import suffix_array
from gambit.llm.texts import Remembered, in_parts
from gambit.llm.url_filter import Rule

SCHEMA = "doc_id bigint, text string, runs string, key string"


def texts(seed: int = 5, rows: int = 60) -> list[str | None]:
    """Invented word salad: shared passages, copies, near copies, NULL, empty, blank, short and long texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "ß", "日本"]
    make = lambda n: " ".join(draw.choices(words, k=n))
    shared = [make(30), make(13), make(12), make(140)]
    found: list[str | None] = [None, "", " \n\t", "one", None, "one", make(4000)]
    for _ in range(rows):
        found.append(f"{make(draw.randint(0, 80))}\n{draw.choice([*shared, ''])}  {make(draw.randint(0, 60))}")
    near = found[-1].split(" ")
    near[3] = "changed"
    return [*found, found[-1], found[-2], " ".join(near), found[6]]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns bear names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_passages_match_a_plain_search(docs, nothing):
    owner: dict[tuple, int] = {}
    split = {i: (t or "").encode().split() for i, t in enumerate(texts())}
    for i, words in split.items():
        for at in range(len(words) - 12):
            owner.setdefault(tuple(words[at : at + 13]), i)
    found = by_id(passages.remove_repeats(docs))
    assert len(found) == len(split)
    for i, words in split.items():
        gone = {at + k for at in range(len(words) - 12) if owner[tuple(words[at : at + 13])] < i for k in range(13)}
        kept = [w for at, w in enumerate(words) if at not in gone]
        assert (found[i].passages.n_words, found[i].passages.n_removed) == (len(words), len(gone))
        assert found[i].passages.text.encode().split() == kept
        assert gone or found[i].passages.text == (found[i].text or "")
    assert passages.remove_repeats(nothing).count() == 0


def test_passages_stay_right_when_the_sketch_is_far_too_small(docs):
    full, small = by_id(passages.remove_repeats(docs)), by_id(passages.remove_repeats(docs, most_bits=10))
    assert full == small


def test_most_windows_that_occur_once_stay_out_of_the_grouping(spark):
    draw = random.Random(3)  # invented words, all texts different
    rows = [(i, " ".join(f"v{draw.randrange(10**6)}" for _ in range(400))) for i in range(300)]
    texts_ = spark.createDataFrame(rows, "key bigint, text string")
    cells, bits, _ = passages.repeated_cells(texts_, 13, 29)
    windows = [passages.guards(passages.word_hashes(t.encode()), 13) for _, t in rows]
    first, second = passages._cells(np.concatenate(windows), bits)
    marked = [cells[c >> np.uint64(3)] & (np.uint8(128) >> (c & np.uint64(7)).astype(np.uint8)) > 0 for c in (first, second)]
    assert (marked[0] & marked[1]).mean() < 0.1


def test_rows_that_share_a_key_or_have_none_are_left_alone(spark):
    text = " ".join(f"w{i}" for i in range(120))
    rows = [(1, text), (2, text), (3, text + " more"), (3, "short"), (None, text), (None, text + " other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.passages.n_removed) for r in passages.remove_repeats(docs).collect())
    assert found == [(0, 0), (0, 0), (1, 0), (2, 120), (3, 0), (3, 0)]
    found = sorted((r.doc_id or 0, r.repeats.n_removed) for r in byte_repeats.remove_repeats(docs).collect())
    assert found == [(0, 0), (0, 0), (1, len(text)), (2, len(text)), (3, 0), (3, 0)]
    assert sorted(r.doc_id or 0 for r in simhash.keep_first(docs).collect())[:3] == [0, 0, 1]


def test_byte_repeats_match_a_plain_search(docs, nothing):
    raw = {i: (t or "").encode() for i, t in enumerate(texts())}
    starts: dict[bytes, int] = {}
    for text in raw.values():
        for at in range(len(text) - 99):
            starts[text[at : at + 100]] = starts.get(text[at : at + 100], 0) + 1
    found = by_id(byte_repeats.remove_repeats(docs, length=100, gram=40))
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 99):
            if starts[text[at : at + 100]] > 1:
                gone[at : at + 100] = True
        spans = int((gone[1:] > gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert tuple(found[i].repeats) == (len(text), gone.sum(), spans, kept)
    assert byte_repeats.remove_repeats(nothing).count() == 0


def test_byte_repeats_broadcast_no_table_that_grows_with_the_corpus(spark, monkeypatch):
    draw, sent, send = random.Random(4), [], byte_repeats.F.broadcast
    long, often = ("".join(draw.choices("abcdefghij", k=n)) for n in (60_000, 150))  # random letters, made up for the test
    rows = spark.createDataFrame([(i, long if i < 2 else often) for i in range(40)], "doc_id bigint, text string")
    monkeypatch.setattr(byte_repeats.F, "broadcast", lambda frame: sent.append(frame.count()) or send(frame))
    found = byte_repeats.remove_repeats(rows, length=100, gram=40)
    assert all(r.repeats.n_removed == len(r.text) for r in found.collect())
    assert sent and max(sent) < 1000


def test_byte_repeats_around_a_passage_that_many_texts_hold(spark, docs):
    assert by_id(byte_repeats.remove_repeats(docs, length=100, gram=40, most_compared=1)) == by_id(byte_repeats.remove_repeats(docs, length=100, gram=40))
    draw = random.Random(8)
    make = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    # Random letters, made up for the test: one passage in 300 different surroundings.
    passage, around = make(110), [(make(150) + "<", ">" + make(150)) for _ in range(300)]
    rows = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(around)], "doc_id bigint, text string")
    found = by_id(byte_repeats.remove_repeats(rows, length=100, gram=40, most_compared=50))
    longest = max(map(len, (found[i].repeats.kept for i in found)))
    assert longest <= 302 and all(found[i].repeats.n_removed >= 110 and found[i].repeats.n_spans == 1 for i in found)


def test_repeated_starts_sort_only_what_precedes_the_anchor(monkeypatch):
    sorted_letters, order = [], byte_repeats.suffix_array
    monkeypatch.setattr(byte_repeats, "suffix_array", lambda text: sorted_letters.append(len(text)) or order(text))
    draw = random.Random(6)
    make = lambda n: bytes(draw.choices(b"abcdefgh", k=n))
    texts = [make(300)]  # random letters, made up for the test, with changes near both ends
    texts += [make(20) + texts[0][20:], texts[0][:-30] + make(30), make(20) + texts[0][20:-30] + make(30)]
    groups: dict[int, list[bytes]] = {}
    for text in texts:
        for anchor, _, first, last in byte_repeats.stretches(text, 100, 40):
            groups.setdefault(anchor, []).append(text[first : last + 100])
    compared = [pieces for pieces in groups.values() if len(pieces) > 1]
    for pieces in compared:
        strings = [[p[s : s + 100] for s in range(len(p) - 99)] for p in pieces]
        every = [s for some in strings for s in some]
        expected = [[i for i, s in enumerate(some) if every.count(s) > 1] for some in strings]
        assert [found.tolist() for found in byte_repeats.repeated_starts(pieces, 100, 40)] == expected
    assert compared and sum(sorted_letters) < 0.7 * sum(len(p) for pieces in compared for p in pieces)


def test_suffix_array_matches_sorting():
    draw = np.random.default_rng(0)
    for _ in range(500):
        text = [*draw.integers(1, draw.integers(2, 6), draw.integers(0, 30)).tolist(), 0]
        assert suffix_array(np.array(text)) == sorted(range(len(text)), key=lambda i: text[i:])


def test_simhash_groups_match_all_pairs(docs, nothing):
    def fingerprint(text: str | None) -> int:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts()]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in found.items()} == dict(enumerate(zip(prints, group)))
    assert simhash.near_duplicates(nothing).count() == 0
    assert sorted(r.doc_id for r in simhash.keep_first(docs).collect()) == sorted(set(group))


def test_trie_join_links_dense_groups():
    draw = np.random.default_rng(2)
    values = [int(v) for v in draw.integers(0, 2**63, 20)]
    for _ in range(600):
        values.append(values[draw.integers(len(values))] ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 7), replace=False)))
    values = np.unique(np.array(values, np.uint64))
    expected = simhash.Forest(len(values))
    expected.link(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4))
    assert (simhash.join_trie(values, 0, 4) == expected.root).all()


def test_remembered_results_stay_right_when_memory_fills_up():
    made = []
    known = Remembered(2, lambda key: made.append(key) or key % 2 == 0)
    assert [known[k] for k in (1, 2, 3, 1, 4, 5, 6, 1)] == [False, True, False, False, True, False, True, False]
    assert made == [1, 2, 3, 4, 5, 6, 1]  # the second 1 was still known, the last no longer
    assert len(known) <= 2 and len(known.older) <= 2


def test_simple8b_round_trip():
    draw = np.random.default_rng(1)
    for size in (0, 1, 255, 256, 257, 3000):
        for high in (1, 2, 50_000, 2**40, 2**63):
            values = draw.integers(0, high, size, dtype=np.uint64)
            values[size // 3 : size // 2] = 0
            assert (unpack(pack(values)) == values).all()


def test_leaks_match_plain_containment(spark, docs, nothing):
    split = {i: (t or "").lower().split() for i, t in enumerate(texts())}
    rows = [(1, " ".join(split[10][2:30])), (2, " ".join(split[11][:9]).upper()), (3, None), (4, ""), (5, "one"), (5, "one"), (6, "not there")]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    cut = lambda words: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    wanted = {(i, k) for i, w in split.items() for k, t in rows if (s := cut((t or "").lower().split())) and len(s & cut(w)) >= 0.8 * len(s)}
    found = contamination.find_leaks(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(wanted)
    assert contamination.find_leaks(nothing, items).count() == contamination.find_leaks(docs, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert {r.doc_id for r in contamination.drop_leaked(docs, items).collect()} == split.keys() - {i for i, _ in wanted}


def test_compression_bands(spark, docs, nothing):
    assert compression_bands.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert compression_bands.repeated_words(b"a a a a a a a".split()) == 7
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(200))  # stands for encoded data
    rows = [(1, "a#b |\n\na#b |\n x"), (2, noise), (3, None), (4, texts()[6])]
    found = by_id(compression_bands.judge(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [found[1].quality[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [5, 9, 4, 1]
    assert [found[i].quality.kept for i in (1, 2, 3, 4)] == [False, False, False, True]
    assert compression_bands.judge(docs).count() == docs.count() and compression_bands.judge(nothing).count() == 0
    assert compression_bands.keep_good(docs).columns == docs.columns


def test_encoded_data_is_no_prose(spark):
    draw = random.Random(4)
    cut = lambda signs, size: " ".join(signs[i : i + size] for i in range(0, len(signs), size))
    # Random bytes, made up to stand for encoded files.
    codes = [(base64.b64encode, 60), (base64.urlsafe_b64encode, 40), (base64.b16encode, 64), (bytes.hex, 2), (bytes.hex, 4)]
    noise = [cut(s if isinstance(s := code(draw.randbytes(n)), str) else s.decode(), size) for code, size in codes for n in (450, 900, 3000, 9000)]
    prose = texts()[6]
    mixed = [prose[:6000] + " " + n[:9000] for n in noise[3::4]]
    numbers = " ".join(str(draw.randint(1000, 9999)) for _ in range(150))
    good = [prose, f"{prose[:3000]} {hashlib.sha256(b'').hexdigest()} {prose[3000:6000]}", f"{prose[:900]} {numbers}"]
    rows = list(enumerate([*noise, *mixed, *good]))
    found = by_id(compression_bands.judge(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert not any(found[i].quality.base_failed for i, _ in rows)
    assert [found[i].quality.kept for i, _ in rows] == [False] * len(noise + mixed) + [True] * len(good)


def test_url_rules_and_model(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]
    urls = ["http://A.Example.NET/en/1?q#f", "https://other.net/x", "http://b.net", "http://notexample.org/en/", None, "no address", "http://big-casino.example.com/win"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    model = url_filter.fit(url_filter.examples(spark))
    found = {r.page_id: r.address for r in url_filter.judge(pages, rules, model).collect()}
    assert tuple(found[0])[:4] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (found[1].rule, found[1].verdict) == ("net/", "block")
    assert (found[2].host, found[2].path, found[2].rule) == ("b.net", "", None)
    assert (found[4].host, found[5].host) == ("", "") and found[6].verdict == "block" and found[3].verdict == "allow"


def labelled(spark, good: str, bad: str, rows: int = 400):
    draw = random.Random(9)
    plain = lambda: " ".join(draw.choices([f"word{i}" for i in range(300)], k=draw.randint(5, 60)))
    made = [(i, f"{plain()} {(good, bad)[i % 2]} {plain()}", i % 2, "en") for i in range(rows)]
    return spark.createDataFrame([*made, (-1, None, 0, None)], "doc_id bigint, text string, label int, lang string")


def test_toxicity_learns_a_word(spark, nothing):
    rows = labelled(spark, "lovely", "dreadful")  # invented stand-ins for ordinary and toxic words
    model = toxicity.train(rows.where("doc_id < 300"), label="label")
    found = toxicity.score(rows.where("doc_id >= 300 or doc_id < 0"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.95
    empty = toxicity.train(nothing.selectExpr("text", "1 as toxic", "'en' as lang"))
    assert toxicity.score(nothing, empty).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    # Invented stand-ins for toxic words: the second one occurs in few of many texts.
    texts_ = [(i, f"word{i % 300} " + ("dreadful" if i % 2 else "lovely")) for i in range(9000)]
    texts_ += [(9000 + i, f"word{i} beastly") for i in range(60)]
    docs = spark.createDataFrame(texts_, "doc_id bigint, text string").selectExpr("*", "'en' as lang")
    known = docs.selectExpr("doc_id", "int(text like '%dreadful' or text like '%beastly') as toxic")
    rows = labels.training_rows(docs, known, "toxic", ["text", "lang"])
    assert rows.count() == known.where(~labels.held_out(known.doc_id)).count()
    model = toxicity.train(rows)
    new = spark.createDataFrame([("some beastly thing",), ("some lovely thing",), ("some dreadful thing",)], "text string")
    assert [r.score >= 0.5 for r in toxicity.score(new, model).collect()] == [True, False, True]


def test_quality_rules_learn_a_statistic(spark, nothing):
    rows = labelled(spark, "### $$$ ||| " * 9, "quiet")  # label 0 has symbols
    model = quality_rules.fit(rows.where("doc_id < 300"), label="label")
    found = quality_rules.score(rows.where("doc_id >= 300"), model).collect()
    assert model.rules and np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.95
    assert not quality_rules.fit(nothing.selectExpr("text", "1 as quality")).rules


def test_bpe_on_a_small_vocabulary(spark, docs, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    signs, merges = list(bpe.byte_alphabet()), [("w", "1"), ("Ġ", "w"), ("Ġ", "w1"), ("Ġw", "2"), ("1", "1"), ("w1", "1"), ("2", "2"), ("Ã", "©")]
    vocab = {s: i for i, s in enumerate([*signs, *dict.fromkeys(a + b for a, b in merges)])}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    stop = {"id": len(vocab), "content": "<|stop|>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    data = {"version": "1.0", "added_tokens": [stop], "pre_tokenizer": level, "decoder": level, "model": {"type": "BPE", "vocab": vocab, "merges": [list(m) for m in merges]}}
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps(data))
    library = tokenizers.Tokenizer.from_file(str(path))
    for row in bpe.decode(bpe.encode(docs, str(path)), str(path)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    own = bpe.Vocabulary(path.read_text())
    assert np.frombuffer(own.encode("w1<|stop|> w1111  w22 "), "<u4").tolist() == library.encode("w1<|stop|> w1111  w22 ").ids


def test_results_for_a_batch_are_passed_on_in_small_parts(monkeypatch):
    longest, plain = [], pa.array
    monkeypatch.setattr(pa, "array", lambda values, kind: longest.append(len(values)) or plain(values, kind))
    parts = list(in_parts((bytes([i % 256]) for i in range(1000)), pa.binary()))
    assert max(longest) <= 256 and b"".join(v for p in parts for v in p.to_pylist()) == bytes(i % 256 for i in range(1000))


def test_texts_are_not_shuffled_to_join_few_labels(spark):
    # With automatic broadcasts off, as for tables whose estimated size is above the limit.
    docs, marks = spark.range(50).selectExpr("id AS doc_id", "'made up' AS text"), spark.range(0, 50, 2).selectExpr("id AS doc_id", "1 AS toxic")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = labels.training_rows(docs, marks, "toxic", ["text"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert found.count() == marks.where(~labels.held_out(marks.doc_id)).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
