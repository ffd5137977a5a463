"""A convolutional text classifier for toxicity, trained by several learners whose weights are averaged.

A word's vector is the sum of hashed embeddings of the word itself and of its beginnings, since insults are inflected
and compounded. Filters over one, two and three neighbouring words give their strongest
response anywhere in the text, and a logistic layer weighs these responses. Filters see the text only.
Thresholds for flagging are then set for each language on examples that the training didn't use.

Every labelled text takes part: Spark counts which words go with which label, deals the texts to the learners,
and averages what these have changed. The driver holds one model, whose size is fixed.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.texts import blobs
from gambit.sources import fs

BUCKETS = 1 << 17
#: Bytes of a word that are hashed: beginnings, which stand for its stem, and the whole word.
BEGINNINGS = (6, 8, None)
WIDTHS = (1, 2, 3)
#: Words that are scored at once.
WORDS_AT_ONCE = 1 << 15
#: Texts that one learner gets at least, and learners at most; more texts make each learner's share longer.
LEARNER_TEXTS = 4000
MOST_LEARNERS = 64
#: A learner goes over this many words again and again before it takes the next ones.
WORDS_IN_BLOCK = 1 << 20
_PUNCTUATION = bytes(range(0x21, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + b"{|}~"
_SPACED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def word_buckets(text: bytes) -> np.ndarray:
    """Buckets of each word (word, beginning), without case and ASCII punctuation.

    Around the words are places with bucket 0 only, the empty one, so that every filter fits.
    """
    edge = max(WIDTHS) - 1
    words = text.lower().translate(_SPACED).split()
    found = np.zeros((len(words) + 2 * edge, len(BEGINNINGS)), np.int32)
    for column, length in enumerate(BEGINNINGS):
        hashes = np.array([zlib.crc32(w[:length], column) for w in words], np.uint32)
        found[edge : edge + len(words), column] = hashes % (BUCKETS - 1) + 1
    return found


@dataclass
class Classifier:
    """Weights: embeddings (bucket, size), for each width filters (width, size, filter), and the logistic layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, size: int = 16, filters: int = 12, seed: int = 7) -> Classifier:
        draw = np.random.default_rng(seed)
        table = draw.normal(0, 0.02, (BUCKETS, size)).astype(np.float32)
        table[0] = 0
        shapes = [(width, size, filters) for width in WIDTHS]
        made = [draw.normal(0, (2 / (s[0] * size)) ** 0.5, s).astype(np.float32) for s in shapes]
        return cls(table, made, np.full(filters * len(WIDTHS), 0.1, np.float32), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.weights, self.bias]

    def rows(self) -> np.ndarray:
        """All weights as rows of the embeddings' size, the embeddings first; the last row is filled up with zeros."""
        rest, size = np.concatenate([p.ravel() for p in self.parts()[1:]]), self.embeddings.shape[1]
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % size)).reshape(-1, size)])

    def take(self, rows: np.ndarray) -> None:
        """Set all weights from such rows."""
        self.embeddings[:], rest = rows[:BUCKETS], rows[BUCKETS:].ravel()
        for part in self.parts()[1:]:
            part[...], rest = rest[: part.size].reshape(part.shape), rest[part.size :]

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """Response of each filter at each place (place, filter), without the last places, where wide filters don't fit."""
        vectors = sum(self.embeddings[column] for column in buckets.T)
        places = len(buckets) - max(WIDTHS) + 1
        return np.concatenate([sum(vectors[i : i + places] @ f[i] for i in range(len(f))) for f in self.filters], axis=1)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text, given by its buckets."""
        lengths = np.array([len(t) for t in texts])
        strongest = np.full((len(texts), len(self.weights)), -np.inf, np.float32)
        owner, joined = np.repeat(np.arange(len(texts)), lengths), np.concatenate(texts)
        extra = max(WIDTHS) - 1
        for start in range(0, len(joined) - extra, WORDS_AT_ONCE):
            part = self.responses(joined[start : start + WORDS_AT_ONCE + extra])
            whose = owner[start : start + len(part)]
            heads = np.flatnonzero(np.diff(whose, prepend=-1))
            strongest[whose[heads]] = np.maximum(strongest[whose[heads]], np.maximum.reduceat(part, heads))
        return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ self.weights + self.bias)))

    def start_from(self, counts: np.ndarray, totals: np.ndarray, least: float = 3.0) -> None:
        """Give the first dimension of each bucket its association with label 1, and let one filter pass it on.

        `counts` says how many texts of each label have the bucket, of `totals` texts. The association is how many standard
        deviations apart these shares are, less `least`. From random values, a filter would seldom respond most to the word that matters.
        """
        if not totals.all():
            return
        share = np.clip(counts.sum(0) / totals.sum(), 1e-9, 1 - 1e-9)
        apart = (counts[1] / totals[1] - counts[0] / totals[0]) / np.sqrt(share * (1 - share) * (1 / totals).sum())
        self.embeddings[:, 0] = np.clip((np.abs(apart) - least) / 5, 0, 1) * np.sign(apart)
        self.embeddings[0] = 0
        self.filters[0][0, :, 0] = 0
        self.filters[0][0, 0, 0] = self.weights[0] = 1

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, squares: list[np.ndarray], epochs: int = 8, rate: float = 0.05, seed: int = 7) -> None:
        """Train by stochastic gradient descent with a step size for each weight (Adagrad).

        Only the place of a filter's strongest response has a gradient, so a long text costs no more than its forward pass.
        `squares` are the sums of squared gradients so far, which go on with the next texts.
        """
        parts = self.parts()
        per_width, draw = self.filters[0].shape[2], np.random.default_rng(seed)

        def step(which: int, at: tuple | slice, gradient: np.ndarray) -> None:
            squares[which][at] += gradient**2
            parts[which][at] -= rate * gradient / np.sqrt(squares[which][at])

        for _ in range(epochs):
            for i in draw.permutation(len(texts)):
                part = self.responses(texts[i])
                places = part.argmax(0)
                pooled = np.maximum(part[places, np.arange(part.shape[1])], 0)
                error = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias[0]))) - labels[i]
                if abs(error) < 0.02:
                    continue
                back = error * self.weights * (pooled > 0)
                changes: dict[int, np.ndarray] = {}
                for number, filters in enumerate(self.filters):
                    own = slice(number * per_width, (number + 1) * per_width)
                    gradient = np.empty_like(filters)
                    for shift in range(len(filters)):
                        buckets = texts[i][places[own] + shift]
                        gradient[shift] = self.embeddings[buckets].sum(1).T * back[own]
                        for row, change in zip(buckets.tolist(), (filters[shift] * back[own]).T, strict=True):
                            for bucket in row if row[0] else ():
                                changes[bucket] = changes.get(bucket, 0) + change
                    step(1 + number, slice(None), gradient)
                step(-2, slice(None), error * pooled + 1e-4 * self.weights)
                step(-1, slice(None), np.array([error], np.float32))
                step(0, np.array([*changes], np.int64), np.array([*changes.values()], np.float32).reshape(-1, self.embeddings.shape[1]))


def best_threshold(scores: np.ndarray, hits: np.ndarray, texts: np.ndarray) -> float:
    """The middle of the gap between scores at which the F1 measure of flagging is highest.

    For each different score, `texts` is the number of texts that have it, and `hits` that of the toxic ones among them.
    """
    order = np.argsort(-scores, kind="stable")
    measure = 2 * np.cumsum(hits[order]) / (np.cumsum(texts[order]) + hits.sum())
    at = int(measure.argmax())
    below = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((scores[order[at]] + below) / 2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label have each bucket; bucket -1 counts all texts."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        for text, label in zip(blobs(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            counts[int(label > 0), np.unique(word_buckets(text))] += 1
            counts[int(label > 0), -1] += 1
    labels, buckets = np.nonzero(counts)
    numbers = [labels, np.where(buckets == BUCKETS, -1, buckets), counts[labels, buckets]]
    yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64()) for n in numbers], names=["label", "bucket", "n"])


def _learn(batches: Iterator[pa.RecordBatch], start: Classifier) -> Iterator[pa.RecordBatch]:
    """Train on the texts of one task, block by block, and give the rows of weights that have changed."""
    model, texts, labels, words = copy.deepcopy(start), [], [], 0
    squares = [np.full_like(p, 0.01) for p in model.parts()]
    for batch in batches:
        for text, label in zip(blobs(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            texts.append(word_buckets(text))
            labels.append(label)
            words += len(texts[-1])
            if words > WORDS_IN_BLOCK:
                model.fit(texts, np.array(labels, np.float32), squares)
                texts, labels, words = [], [], 0
    if texts:
        model.fit(texts, np.array(labels, np.float32), squares)
    rows = model.rows()
    changed = np.flatnonzero((rows != start.rows()).any(1))
    columns = [pa.array(changed, pa.int64()), *[pa.array(c) for c in rows[changed].T]]
    yield pa.RecordBatch.from_arrays(columns, names=["row", *[f"w{i}" for i in range(rows.shape[1])]])


def train(examples: DataFrame, text: str = "text", label: str = "toxic", lang: str = "lang", least_positive: int = 20) -> Classifier:
    """Fit a classifier on all labelled texts, and calibrate a threshold for each language.

    About every fifth text, by its hash, is left for the thresholds, which are set on scores of four digits. Languages with fewer than
    `least_positive` toxic examples among these, and unknown ones, share the threshold of all languages, or 0.5 without any toxic
    example. Without examples, the model stays untrained. A weight that several learners have changed becomes the mean of theirs.
    """
    model = Classifier.new()
    examples, own = fs.materialize(examples.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.col(lang).alias("lang")), "examples")
    apart = F.pmod(F.xxhash64("text"), F.lit(5)) == 4
    used = examples.where(~apart).select("text", "label")
    counted = used.mapInArrow(_count, "label bigint, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    labels, buckets, n = (c.to_numpy() for c in counted.columns)
    counts = np.zeros((2, BUCKETS + 1))
    counts[labels, buckets] = n
    totals = counts[:, -1]
    if not totals.any():
        return model
    model.start_from(counts[:, :-1], totals)
    learners = int(min(max(totals.sum() // LEARNER_TEXTS, 1), MOST_LEARNERS))
    rows, shared = model.rows(), examples.sparkSession.sparkContext.broadcast(model)
    names = [f"w{i}" for i in range(rows.shape[1])]
    learned = used.repartition(learners).mapInArrow(lambda b: _learn(b, shared.value), "row bigint, " + ", ".join(f"{w} float" for w in names))
    means = learned.groupBy("row").agg(*[F.avg(w).cast("float").alias(w) for w in names]).toArrow()
    rows[means.column(0).to_numpy()] = np.column_stack([c.to_numpy() for c in means.columns[1:]])
    model.take(rows)
    scored = score(examples.where(apart), model).groupBy("lang", F.round("score", 4).alias("score"))
    found = scored.agg(F.sum("label").alias("hits"), F.count("label").alias("texts")).toArrow()
    fs.delete_own(examples.sparkSession, own)
    spoken, (scores, hits, texts) = np.array(found.column(0).to_pylist(), object), (c.to_numpy() for c in found.columns[1:])
    if hits.sum():
        model.thresholds[""] = best_threshold(scores, hits, texts)
        for one in {x for x in spoken if x}:
            own = spoken == one
            if hits[own].sum() >= least_positive:
                model.thresholds[one] = best_threshold(scores[own], hits[own], texts[own])
    return model


def score(docs: DataFrame, model: Classifier, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic. NULL and empty texts get that of a text without any response."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, waiting, words = [np.empty(0)], [], 0
            for one in blobs(texts):
                waiting.append(word_buckets(one))
                words += len(waiting[-1])
                if words > 4 * WORDS_AT_ONCE:
                    found.append(shared.value.scores(waiting))
                    waiting, words = [], 0
            if waiting:
                found.append(shared.value.scores(waiting))
            yield pa.array(np.concatenate(found), pa.float64())

    return docs.withColumn(into, F.arrow_udf(run, "double").asNondeterministic()(F.col(text)))


def threshold(model: Classifier, lang: Column) -> Column:
    """The score from which texts of a language are flagged."""
    found = F.lit(model.thresholds.get("", 0.5))
    for one, value in model.thresholds.items():
        found = F.when(lang == one, F.lit(value)).otherwise(found) if one else found
    return found
