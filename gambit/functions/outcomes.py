"""Outcome labels and encodings for game results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result tag values of a decided or drawn game, and the unfinished marker.
WHITE_WINS = "1-0"
BLACK_WINS = "0-1"
DRAWN = "1/2-1/2"
UNFINISHED = "*"
FINISHED_RESULTS = (WHITE_WINS, BLACK_WINS, DRAWN)
# The four results that the outcome-count job recognises.
JOB_RESULTS = (WHITE_WINS, BLACK_WINS, DRAWN, UNFINISHED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unlettered_result(result: Column | str) -> Column:
    """Non-NULL result without any ASCII letter a-z: the results the share jobs count."""
    result = _col(result)
    return result.isNotNull() & ~result.rlike("[a-z]")


def label_outcome(result: Column | str, other: str = "keep") -> Column:
    """Label a raw result: '1-0' White, '0-1' Black, '1/2-1/2' Draw.

    ``other='keep'``: any other value is its own label (share job).
    ``other='star_is_draw'``: '*' is a Draw as well, anything else is NULL (count job).
    """
    result = _col(result)
    base = (F.when(result == WHITE_WINS, F.lit("White"))
            .when(result == BLACK_WINS, F.lit("Black"))
            .when(result == DRAWN, F.lit("Draw")))
    if other == "keep":
        return base.otherwise(result)
    if other == "star_is_draw":
        return base.when(result == UNFINISHED, F.lit("Draw"))
    raise ValueError(f"unknown mode for other results: {other!r}")


def side_outcome(result: Column | str, colour: str) -> Column:
    """'win', 'loss' or 'draw' of a finished game seen from ``colour``; NULL otherwise."""
    result = _col(result)
    won, lost = (WHITE_WINS, BLACK_WINS) if colour == "white" else (BLACK_WINS, WHITE_WINS)
    return (F.when(result == won, F.lit("win"))
            .when(result == lost, F.lit("loss"))
            .when(result == DRAWN, F.lit("draw")))


def player_key(player: Column | str, colour: Column | str) -> Column:
    """Single text key 'name colour', so one player's two colours are separate groups."""
    colour = F.lit(colour) if isinstance(colour, str) and colour in ("white", "black", "Black") else _col(colour)
    return F.concat(_col(player), F.lit(" "), colour)


def encode_outcome(outcome: Column | str, kind: str = "score") -> Column:
    """Encode a 'win'/'loss'/'draw' outcome.

    ``kind='score'``: 1.0 / 0.0 / 0.5 tournament points.
    ``kind='vector'``: one-hot array [win, loss, draw] of BIGINT flags.
    """
    outcome = _col(outcome)
    if kind == "score":
        return (F.when(outcome == "win", F.lit(1.0))
                .when(outcome == "loss", F.lit(0.0))
                .when(outcome == "draw", F.lit(0.5)))
    if kind == "vector":
        return F.array(*[(outcome == o).cast("bigint") for o in ("win", "loss", "draw")])
    raise ValueError(f"unknown encoding: {kind!r}")
