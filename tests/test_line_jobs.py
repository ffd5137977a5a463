"""Line-level jobs against plain sequential Python versions of the same rules."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pytest

from gambit.plans import line_jobs as LJ
from tests.fixtures import EDGE_GAMES, as_rows, render

LINES = "file_id long, line_no long, value string"


def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def _loose_name(piece: str, word: str) -> str:
    name = _java_trim(piece).replace(word + " ", "")
    return name.replace('"', "").replace("[", "").replace("]", "")


def _half_up(x: float) -> float:
    return math.floor(x * 100.0 + 0.5) / 100.0


def brute_rates_finished_as_written(rows):
    """Walk each file's text cut at '}' and LF, keeping the two current keys, as one sequential pass."""
    by_file = defaultdict(list)
    for fid, line_no, value in rows:
        by_file[fid].append((line_no, value))
    tally = defaultdict(lambda: [0, 0, 0])
    for fid, lines in by_file.items():
        text = "".join(v + "\n" for _, v in sorted(lines))
        white = black = ""
        for record in text.split("}"):
            for piece in record.split("\n"):
                if "White " in piece:
                    white = _loose_name(piece, "White") + " white"
                elif "Black " in piece:
                    black = _loose_name(piece, "Black") + " Black"
                if "Result" in piece:
                    if "0-1" in piece:
                        tally[white][1] += 1
                        tally[black][0] += 1
                    elif "1-0" in piece:
                        tally[white][0] += 1
                        tally[black][1] += 1
                    elif "1/2-1/2" in piece:
                        tally[white][2] += 2
    out = {}
    for key, (w, l, d) in tally.items():
        win = _half_up(w / (w + l + d))
        loss = _half_up(l / (win + l + d))
        draw = _half_up(d / (win + loss + d))
        out[key] = (win, loss, draw)
    return out


def _check(spark, rows):
    df = spark.createDataFrame(rows, LINES)
    got = {r.player_key: (r.win_rate, r.loss_rate, r.draw_rate)
           for r in LJ.player_rates_finished_as_written(df).collect()}
    assert got == brute_rates_finished_as_written(rows)


def test_rates_as_written_on_built_games(spark):
    # Invented games, plus a comment that mentions a colour and a name with a digit.
    games = EDGE_GAMES + [("White Knight", "zed", "5", "1-0", "White resigns"), ("q9", "ann", "3", "0-1", "ok")]
    _check(spark, as_rows(1, render(games)) + as_rows(2, render(EDGE_GAMES[:3])))


def test_rates_as_written_on_archive_tables(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "pgn_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no tables")
    rows = duckdb.sql(f"SELECT file_id, line_no, value FROM read_parquet('{path}')").fetchall()
    _check(spark, rows)
