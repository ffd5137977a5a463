"""Streaks, handles and the opening book against plain sequential versions, on invented games."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from gambit.plans import openings, players

GAMES = ("file_id bigint, line_no bigint, white string, black string, result string, game_date date, game_time string, movetext string")


def made_up_games(count: int = 400) -> list[tuple]:
    """Invented games; `bot` plays in a third of them, many within one minute."""
    draw, rows = random.Random(4), []
    for i in range(count):
        white, black = draw.choice(["bot", "ann", "bob"]), draw.choice(["bob", "cy", None, "ann", "bot"])
        result = draw.choice(["1-0", "1-0", "1-0", "0-1", "1/2-1/2", "*", None, "1-0 "])
        day = draw.choice([None, *[datetime.date(2025, 1, d) for d in (1, 1, 2, 3, 9)]])
        time = draw.choice([None, "10:00:00", "10:00:30", "10:00:59", "10:01:00", "23:59:59", ""])
        moves = draw.choice(["1. e4 e5 2. Nf3", "1. e4 {a {note} e5 2. d4 d5", "1.e4 1... e5", "{only a comment", "1. " + "a b " * 14, None])
        rows.append((i % 3, i, white, black, result, day, time, moves and f"{moves} {result}"))
    return rows


def test_winning_streaks_match_a_sequential_walk(spark):
    rows = made_up_games()
    finished = [r for r in rows if r[4] in ("1-0", "0-1", "1/2-1/2") and r[5] and r[2] != r[3]]
    finished.sort(key=lambda r: (r[5], r[6] is not None, r[6] or "", r[0], r[1]))
    wanted = {}
    for player in {p for r in finished for p in r[2:4] if p}:
        games, longest, run = 0, (0, None, None), []
        for r in finished:
            if player in r[2:4]:
                games += 1
                run = [*run, r[5]] if r[4] == ("1-0" if r[2] == player else "0-1") else []
                if len(run) > longest[0]:
                    longest = (len(run), run[0], run[-1])
        wanted[player] = (games, *longest)
    found = players.winning_streaks(spark.createDataFrame(rows, GAMES).repartition(3)).collect()
    assert {r.player: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)


def test_a_player_without_a_win_has_no_streak(spark):
    day = datetime.date(2025, 5, 1)
    games = spark.createDataFrame([(1, 1, "ann", "bob", "1/2-1/2", day, None, None)], GAMES)
    assert {tuple(r) for r in players.winning_streaks(games).collect()} == {("ann", 1, 0, None, None), ("bob", 1, 0, None, None)}


def test_spellings_of_a_handle_get_its_most_frequent_one(spark):
    pairs = [("Ann", "ann "), ("ANN", "ann "), ("Élan", "élan"), ("a nn", None), ("Ann", " ")]
    other = [("ÉLAN", "élan"), ("x\t", "X")]
    frames = [spark.createDataFrame(p, "white string, black string") for p in (pairs, other)]
    found = {r.handle: (r.games, r.player) for r in players.resolve_handles(*frames).collect()}
    assert found == {
        "Ann": (2, "Ann"), "ann ": (2, "Ann"), "ANN": (1, "Ann"), "Élan": (1, "élan"), "élan": (2, "élan"), "ÉLAN": (1, "élan"),
        "a nn": (1, "a nn"), " ": (1, " "), "x\t": (1, "x\t"), "X": (1, "X")}


def test_the_opening_book_counts_every_prefix_of_every_game(spark):
    rows, wanted = made_up_games(), Counter()
    for r in rows:
        if r[7] and r[4] in ("1-0", "0-1", "1/2-1/2"):
            text, at = "", 0
            while at < len(r[7]):  # drop comments
                if r[7][at] == "{":
                    end = r[7].find("}", at)
                    at, text = (len(r[7]) if end < 0 else end + 1), text + " "
                else:
                    text, at = text + r[7][at], at + 1
            moves = [t for t in text.split(" ") if t and t not in ("1-0", "0-1", "1/2-1/2", "*") and not (t.rstrip(".").isdigit() and t[-1] == ".")]
            for k in range(1, min(20, len(moves)) + 1):
                wanted[" ".join(moves[:k]), k, r[4]] += 1
    found = openings.opening_book(spark.createDataFrame(rows, GAMES)).collect()
    assert len({r.moves for r in found}) == len(found)
    split = Counter()
    for r in found:
        assert r.games == r.white_wins + r.black_wins + r.draws
        split.update({(r.moves, r.ply, "1-0"): r.white_wins, (r.moves, r.ply, "0-1"): r.black_wins, (r.moves, r.ply, "1/2-1/2"): r.draws})
    assert +split == wanted
    after: Counter = Counter()
    for r in found:
        after[r.moves.rpartition(" ")[0]] += r.games
    assert all(after[r.moves] <= r.games for r in found)
