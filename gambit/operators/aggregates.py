"""Grouped tallies, totals, shares and rates.

All aggregates here are built from Spark's declarative aggregate functions, so
they run as partial (map-side) plus final hash aggregation: a hot key such as a
prolific player is pre-aggregated inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Grouped row count; keys that never occur get no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_total(df: DataFrame, name: str = "total") -> DataFrame:
    """One-row count of all rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def attach_total(counts: DataFrame, n: str = "n", within: Sequence[str] = (), name: str = "total") -> DataFrame:
    """Put the sum of ``n`` (over all rows, or per ``within`` group) on every row.

    Meant for already aggregated counts (one row per label), so the window holds
    one row per group key, not per input row.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.withColumn(name, F.sum(n).over(w))


def share_of_total(counts: DataFrame, n: str = "n", scale: float = 1.0, within: Sequence[str] = (),
                   name: str = "share") -> DataFrame:
    """``n * scale / total`` as a double (multiply first, then divide)."""
    with_total = attach_total(counts, n, within, "_total")
    share = F.try_divide(F.col(n).cast("double") * F.lit(float(scale)), F.col("_total").cast("double"))
    return with_total.withColumn(name, share).drop("_total")


def tally_outcomes(rows: DataFrame, keys: Sequence[str] = ("player", "colour")) -> DataFrame:
    """Per key: games (all rows), wins, losses and draws (rows with that outcome)."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("outcome") == "win").alias("wins"),
        F.count_if(F.col("outcome") == "loss").alias("losses"),
        F.count_if(F.col("outcome") == "draw").alias("draws"),
    )


def sum_vectors(df: DataFrame, keys: Sequence[str], col: str, width: int = 3, name: str = "sums") -> DataFrame:
    """Element-wise sum of fixed-width numeric arrays per key."""
    return df.groupBy(*keys).agg(
        F.array(*[F.sum(F.col(col)[i]) for i in range(width)]).alias(name)
    )


def outcome_rates(tally: DataFrame, over: str = "finished") -> DataFrame:
    """Win, loss and draw rates per key, as doubles.

    ``over='finished'``: each count over wins + losses + draws.
    ``over='all'``: each count over ``games``.
    Keys with no win, loss or draw get no row.
    """
    finished = F.col("wins") + F.col("losses") + F.col("draws")
    denom = finished if over == "finished" else F.col("games")
    if over not in ("finished", "all"):
        raise ValueError(f"unknown denominator: {over!r}")
    keyed = tally.where(finished > 0)
    rates = [F.try_divide(F.col(c).cast("double"), denom.cast("double")).alias(r)
             for c, r in (("wins", "win_rate"), ("losses", "loss_rate"), ("draws", "draw_rate"))]
    keys = [c for c in tally.columns if c not in ("games", "wins", "losses", "draws")]
    return keyed.select(*keys, *rates)
