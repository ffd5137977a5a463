"""A quality classifier made of few readable rules over text statistics.

Small trees are grown on the statistics of labelled documents. Each path from a root becomes a rule, a conjunction of limits,
and a logistic regression with an L1 penalty keeps the rules that matter. The result is a Spark column expression.
"""

from __future__ import annotations

import functools
import operator
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.texts import WHITESPACE, blobs, unused_name

STATISTICS = (
    "n_words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "same_as_last",
    "upper",
    "digits",
    "symbols",
    "bangs",
    "stops",
    "repeated_lines",
    "words_a_line",
)
_TYPE = "struct<" + ",".join(f"{s}:double" for s in STATISTICS) + ">"
_UPPER, _DIGITS, _SYMBOLS = bytes(range(0x41, 0x5B)), b"0123456789", b"#$%&*+/<=>@\\^_`{|}~"


def _statistics(text: bytes) -> tuple[float, ...]:
    """STATISTICS of a text: shares of its words, of its bytes without white space, or of its lines; 0 without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, lines = len(words), [line for line in text.split(b"\n") if line.strip()]
    size = len(text.translate(None, WHITESPACE))
    counts = Counter(words)

    def share(signs: bytes) -> float:
        return (len(text) - len(text.translate(None, signs))) / size

    return (
        float(n),
        size / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        share(_UPPER),
        share(_DIGITS),
        share(_SYMBOLS),
        share(b"!?"),
        share(b".,;:"),
        1 - len(set(lines)) / len(lines),
        n / len(lines),
    )


def text_statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([_statistics(t) for t in blobs(texts)]).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=STATISTICS)


def with_statistics(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add a struct column with the STATISTICS of each whole text; NULL counts as empty."""
    return docs.withColumn(into, F.arrow_udf(text_statistics, _TYPE).asNondeterministic()(F.col(text)))


class Limit(NamedTuple):
    """One condition of a rule: the statistic is above the value, or else at most it."""

    statistic: str
    above: bool
    value: float


class Rules(NamedTuple):
    """Weighted rules; a document's log-odds are the bias and the weights of all rules whose limits it keeps."""

    rules: tuple[tuple[tuple[Limit, ...], float], ...]
    bias: float


def _best_split(x: np.ndarray, residual: np.ndarray, least: int) -> tuple[float, int, float] | None:
    """The split that explains most of the residual: gain, column, value."""
    best = None
    for column in range(x.shape[1]):
        order = np.argsort(x[:, column], kind="stable")
        values, total = x[order, column], np.cumsum(residual[order])
        left = np.arange(1, len(order))
        gain = total[:-1] ** 2 / left + (total[-1] - total[:-1]) ** 2 / (len(order) - left)
        gain[(values[1:] == values[:-1]) | (left < least) | (len(order) - left < least)] = -1
        at = int(gain.argmax()) if len(gain) else 0
        if len(gain) and gain[at] > 0 and (best is None or gain[at] > best[0]):
            best = (float(gain[at]), column, float((values[at] + values[at + 1]) / 2))
    return best


def _grow(x: np.ndarray, residual: np.ndarray, rows: np.ndarray, path: tuple, depth: int, least: int, found: dict, step: np.ndarray) -> None:
    """Grow a tree below `path`, note each node's path in `found`, and each row's mean residual in its leaf in `step`."""
    if path:
        found[path] = None
    split = _best_split(x[rows], residual[rows], least) if depth else None
    if split is None:
        step[rows] = residual[rows].mean()
        return
    _, column, value = split
    above = x[rows, column] > value
    for side in (True, False):
        limit = Limit(STATISTICS[column], side, value)
        _grow(x, residual, rows[above == side], (*path, limit), depth - 1, least, found, step)


def _keeps(x: np.ndarray, rule: tuple[Limit, ...]) -> np.ndarray:
    return np.logical_and.reduce([(x[:, STATISTICS.index(c.statistic)] > c.value) == c.above for c in rule])


def _lasso(rules: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient steps. The bias has no penalty."""
    design = np.column_stack([rules, np.ones(len(rules))])
    rate = 4 * len(design) / np.linalg.norm(design, 2) ** 2
    weights = ahead = np.zeros(design.shape[1])
    for i in range(steps):
        gradient = design.T @ (1 / (1 + np.exp(-design @ ahead)) - labels) / len(design)
        moved = ahead - rate * gradient
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        ahead, weights = moved + i / (i + 3) * (moved - weights), moved
    return weights[:-1], float(weights[-1])


def fit(sample: DataFrame, text: str = "text", label: str = "quality", trees: int = 30, depth: int = 3, penalty: float = 5e-4) -> Rules:
    """Fit rules on the driver on a bounded sample of labelled texts.

    The statistics are computed by the tasks. Without examples of both labels there are no rules, and the
    bias gives the smoothed share of label 1.
    """
    stats = with_statistics(sample.select(text, label), text, "stats").select("stats.*", F.col(label).alias("label_"))
    table = np.array([tuple(r) for r in stats.orderBy(*STATISTICS, "label_").toLocalIterator()], float).reshape(-1, len(STATISTICS) + 1)
    x, y = table[:, :-1], table[:, -1]
    odds = (y.sum() + 1) / (len(y) - y.sum() + 1)
    if len(np.unique(y)) < 2:
        return Rules((), float(np.log(odds)))
    margin, found = np.full(len(y), np.log(odds)), {}
    for _ in range(trees):
        step = np.zeros(len(y))
        _grow(x, y - 1 / (1 + np.exp(-margin)), np.arange(len(y)), (), depth, max(5, len(y) // 500), found, step)
        margin += 2 * step
    rules = [*found]
    weights, bias = _lasso(np.column_stack([_keeps(x, r) for r in rules]).astype(float), y, penalty)
    return Rules(tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w), bias)


def probability(stats: Column, model: Rules) -> Column:
    """The probability of label 1 as an expression over a statistics struct."""
    total = F.lit(model.bias)
    for rule, weight in model.rules:
        limits = [(stats[c.statistic] > c.value) if c.above else (stats[c.statistic] <= c.value) for c in rule]
        total = total + F.when(functools.reduce(operator.and_, limits), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, model: Rules, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each whole text is good. NULL, empty and blank texts have the statistics 0."""
    stats = unused_name(docs, "stats")
    return with_statistics(docs, text, stats).withColumn(into, probability(F.col(stats), model)).drop(stats)
