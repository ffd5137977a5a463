"""The Merkle manifest, the source mix and hard-negative mining against plain versions, on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.llm import hard_negatives, merkle, mixing

#: Column names that the operators use themselves are among them.
ROWS = "doc_id bigint, lang string, text string, size bigint, copies string, root string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reduce_tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def made_up(counts: dict[str | None, int]) -> list[tuple]:
    draw, rows = random.Random(1), []
    for lang, count in counts.items():
        for _ in range(count):
            text = draw.choice([None, "", "é ü", "a b c " * draw.randrange(40)])
            rows.append((len(rows), lang, text, len((text or "").split()), "x", None))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("counts", [{"en": 1}, {None: 2, "en": 3}, {None: 1, "": 1, "de": 17, "en": 300, "fr": 16, "é": 33}])
def test_every_proof_leads_to_the_root_of_a_plain_tree(spark, counts):
    rows = made_up(counts)
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    columns = ("doc_id", "lang", "text")
    leaves = docs.withColumn("leaf", merkle.row_digest(*[F.col(c) for c in columns]))
    proved = merkle.prove(leaves, "leaf", "lang", "doc_id")
    assert proved.columns == ["row", "subroot", "root", "proof"]

    def leaf(row) -> str:
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])

    subroots = {lang: reduce_tree([leaf(r) for r in sorted(rows) if r[1] == lang]) for lang in counts}
    root = reduce_tree([subroots[lang] for lang in sorted(counts, key=lambda v: (v is not None, (v or "").encode()))])
    found = proved.withColumn("own", merkle.folded(F.col("row.leaf"), F.col("proof"))).withColumn(
        "other", merkle.folded(merkle.row_digest(F.lit("altered")), F.col("proof"))
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.row.leaf.hex() == leaf((r.row.doc_id, r.row.lang, r.row.text))
        assert (r.subroot.hex(), r.root.hex(), r.own.root.hex()) == (subroots[r.row.lang], root, root)
        assert r.other.root != r.root


def test_a_manifest_has_repeated_rows_and_may_be_empty(spark):
    rows = [(1, "en", "same", 1, None, None)] * 3 + [(None, "en", None, 0, None, None)] * 2
    for some in (rows, []):
        leaves = spark.createDataFrame(some, ROWS).withColumn("leaf", merkle.row_digest(F.col("text")))
        found = merkle.prove(leaves, "leaf", "lang", "doc_id").withColumn("own", merkle.folded(F.col("row.leaf"), F.col("proof"))).collect()
        assert len(found) == len(some) and all(r.own.root == r.root for r in found)


def plain_targets(sizes: dict, weights: tuple, share: float, most: float) -> dict:
    names = sorted(sizes, key=lambda v: (v is None, (v or "").encode()))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    targets, left = {}, share * sum(sizes.values())
    while names:
        level = left / sum(weight[n] for n in names)
        above = [n for n in names if weight[n] * level > most * sizes[n]]
        if not above:
            return targets | {n: weight[n] * level for n in names}
        for n in above:
            targets[n] = most * sizes[n]
            left -= targets[n]
        names = [n for n in names if n not in above]
    return targets


def test_a_mix_comes_within_one_document_of_its_targets(spark):
    rows = made_up({"a": 400, "b": 90, "c": 7, "é": 1, "z": 30, None: 55})
    docs = spark.createDataFrame(rows, ROWS).repartition(4)
    counted = docs.withColumn("size", mixing.n_words(F.col("text")))
    assert {(r.doc_id, r["size"]) for r in counted.collect()} == {(r[0], r[3]) for r in rows}
    mixed = mixing.mix(counted, "size", "doc_id", "lang", (3, 1, 2), 1.5, 2.0)
    found = mixed.collect()
    assert sorted(found, key=lambda r: r.doc_id) == sorted(mixing.mix(counted.repartition(2), "size", "doc_id", "lang", (3, 1, 2), 1.5, 2.0).collect(), key=lambda r: r.doc_id)
    sizes: dict = {}
    for r in rows:
        sizes[r[1]] = sizes.get(r[1], 0) + r[3]
    wanted = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    assert len(found) == len(rows) and {r.copies for r in found} <= {0, 1, 2}
    for source, target in wanted.items():
        own = [r for r in found if r.lang == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= max(r["size"] for r in own) + 1
    assert mixing.repeated(mixed).count() == sum(r.copies for r in found)


def test_a_mix_of_nothing(spark):
    nothing = spark.createDataFrame([], ROWS)
    assert mixing.mix(nothing, "size", "doc_id", "lang", (1,)).count() == 0
    blank = spark.createDataFrame([(1, "a", None, 0, "", ""), (2, None, "", 0, "", "")], ROWS)
    assert [(r.target, r.copies) for r in mixing.mix(blank, "size", "doc_id", "lang", (1,)).collect()] == [(0.0, 0)] * 2


@pytest.mark.parametrize("largest", [3, 200, 10**6, 2**40, 2**62])
def test_packed_scores_equal_plain_products(largest):
    draw = random.Random(largest)
    a, b = [[[draw.randint(-largest, largest) for _ in range(9)] for _ in range(n)] for n in (5, 11)]
    found = hard_negatives.scores(np.array(a), np.array(b))
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            plain = sum(p * q for p, q in zip(x, y, strict=True))
            assert found[i, j] == min(max(plain, -(2**63)), 2**63 - 1)


def test_hard_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)  # so that several blocks take part
    draw = random.Random(8)
    rows = [(i, draw.choice([None, 0, 1, 1, 2]), [draw.randint(-4, 9) / 8 for _ in range(6)]) for i in range(260)]
    rows += [(i, i % 3, [0.5] * 6) for i in range(260, 330)]  # many ties
    rows += [(900, 1, None), (910, 1, [0.5, None]), (920, 1, [float("nan")] * 6), (930, 2, [float("inf")] * 6), (940, 1, []), (950, 0, [1.0])]
    frame = spark.createDataFrame(rows, "n bigint, kind int, v array<float>").repartition(3)
    vectors = hard_negatives.whole_vectors(frame, "n", F.col("kind"), "v", 8)
    found = hard_negatives.mine(vectors, F.col("id") % 10 == 0, positives=3, negatives=4, within=(70, 100)).collect()
    known = {i: (k, np.pad(np.floor(8 * np.array(v, float)), (0, 6 - len(v))).astype(int)) for i, k, v in rows if k is not None and v is not None and None not in v and np.isfinite(v).all()}
    wanted = []
    for a, (kind, x) in known.items():
        if a % 10 == 0:
            score = {i: int(x @ y) for i, (_, y) in known.items()}
            order = sorted(known, key=lambda i: (-score[i], i))
            for p in [i for i in order if i != a and known[i][0] == kind][:3]:
                near = [i for i in order if known[i][0] != kind and 70 * score[p] <= 100 * score[i] <= 100 * score[p]]
                wanted += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert hard_negatives.mine(vectors.where("id < 0"), F.lit(True)).count() == 0
