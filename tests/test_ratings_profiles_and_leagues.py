"""Profiles, filled ratings, league tables and corrected scores against plain sequential versions, on invented games."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from gambit.plans import league, players
from gambit.sources import commits, fs
from gambit.streaming import corrected_scores

GAMES = ("file_id bigint, line_no bigint, white string, black string, result string, white_elo int, black_elo int, "
         "game_date date, game_time string, eco string, event string")
RESULTS = ("1-0", "0-1", "1/2-1/2", "*", None, " 1-0")
EXPORTS = "game_no bigint, white string, black string, result string, ply string, exported_at timestamp_ntz"


def made_up_games(count: int = 500) -> list[tuple]:
    """Invented games; `bot` plays in about half of them, often several times a minute."""
    draw, rows = random.Random(8), []
    names, days = ["bot", "bot", "ann", "Ann ", "bob", "cy", None], [None, *[datetime.date(2025, 1, d) for d in (1, 1, 2, 9)]]
    for i in range(count):
        rows.append((
            i % 3, i, draw.choice(names), draw.choice(names), draw.choice(RESULTS), draw.choice([None, None, 1500 + i]),
            draw.choice([None, None, 1400 + i]), draw.choice(days), draw.choice([None, "", "10:00:00", "10:00:30", "10:01:00", "9:00"]),
            draw.choice([None, "A00", "B12", "C41"]), draw.choice(["Cup - Round 1", "Cup - Round 2 - Round 3", "Open", None])))
    return rows


def test_missing_ratings_come_from_the_latest_earlier_game(spark):
    rows = made_up_games()
    known, wanted = {}, {(r[0], r[1]): [r[2], r[3], r[5], r[6], False, False] for r in rows}
    counted = [r for r in rows if r[7] and r[2] != r[3]]
    for r in sorted(counted, key=lambda r: (r[7], r[8] is not None, r[8] or "", r[0], r[1])):
        for side in (0, 1):
            player, elo = r[2 + side], r[5 + side]
            if player and elo is None and player in known:
                wanted[r[0], r[1]][2 + side], wanted[r[0], r[1]][4 + side] = known[player], True
            elif player and elo is not None:
                known[player] = elo
    found = players.fill_missing_ratings(spark.createDataFrame(rows, GAMES).repartition(4)).collect()
    assert {(r.file_id, r.line_no): list(r)[2:] for r in found} == wanted and len(found) == len(rows)
    assert sum(r.white_filled for r in found) > 50
    assert players.fill_missing_ratings(spark.createDataFrame([], GAMES)).collect() == []


def test_profiles_match_a_plain_count(spark):
    rows = [r for r in made_up_games() if r[2] and r[3]]
    name = {"bot": "bot", "ann": "ann", "Ann ": "ann", "bob": "bob", "cy": "cy"}
    mine = defaultdict(list)
    for r in rows:
        white, black = name[r[2]], name[r[3]]
        if white != black:
            score = {"1-0": 1, "0-1": -1, "1/2-1/2": 0}.get(r[4])
            mine[white].append((black, "white", score, r[6], r[7], r[9]))
            mine[black].append((white, "black", score and -score, r[5], r[7], r[9]))

    def favourite(values):
        counts = Counter(v for v in values if v)
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    wanted = {}
    for player, games in mine.items():
        days = [g[4] for g in games if g[4]]
        wanted[player] = (
            len(games), *[sum(g[2] == s for g in games) for s in (1, -1, 0)], min(days), max(days),
            favourite(g[5] for g in games if g[1] == "white"), favourite(g[5] for g in games if g[1] == "black"),
            favourite(g[0] for g in games), max((g[3] for g in games if g[2] == 1 and g[3]), default=None))
    names = spark.createDataFrame(list(name.items()), "handle string, player string")
    found = players.profiles(spark.createDataFrame(rows, GAMES).repartition(4), names)
    assert {r.player: tuple(r)[1:] for r in found.collect()} == wanted
    lone = [(1, 1, "ann", "bob", "*", None, None, None, None, None, None), (1, 2, "ann", "Ann ", "1-0", None, 9, None, None, "A00", None)]
    assert {tuple(r) for r in players.profiles(spark.createDataFrame(lone, GAMES), names).collect()} == {
        ("ann", 1, 0, 0, 0, None, None, None, None, "bob", None), ("bob", 1, 0, 0, 0, None, None, None, None, "ann", None)}


def test_season_tables_match_a_plain_count(spark):
    rows = made_up_games()
    score = {"1-0": (1.0, 0.0), "0-1": (0.0, 1.0), "1/2-1/2": (0.5, 0.5)}
    played = [(r[10] and r[10].split(" - Round ")[0], r[2], r[3], *score[r[4]]) for r in rows if r[2] and r[3] and r[2] != r[3] and r[4] in score]
    games, points, tiebreak = Counter(), Counter(), Counter()
    for season, white, black, w, b in played:
        games.update([(season, white), (season, black)])
        points[season, white] += w
        points[season, black] += b
    for season, white, black, w, b in played:
        tiebreak[season, white] += w * points[season, black]
        tiebreak[season, black] += b * points[season, white]
    rank = {k: (points[k], tiebreak[k]) for k in games}
    wanted = {k: (games[k], *rank[k], 1 + sum(rank[o] > rank[k] for o in rank if o[0] == k[0])) for k in games}
    found = league.season_tables(spark.createDataFrame(rows, GAMES)).collect()
    assert {(r.season, r.player): tuple(r)[2:] for r in found} == wanted and len(found) == len(wanted)
    assert {r.season for r in found} == {"Cup", "Open", None}


def test_equal_players_share_a_place(spark):
    # An invented round in which a and b each beat one of two players who win nothing else.
    rows = [(1, i, w, b, "1-0", None, None, None, None, None, "S - Round 1") for i, (w, b) in enumerate([("a", "c"), ("b", "d")])]
    found = league.season_tables(spark.createDataFrame(rows, GAMES)).collect()
    assert {r.player: r.place for r in found} == {"a": 1, "b": 1, "c": 3, "d": 3}


def made_up_exports(count: int = 400) -> list[tuple]:
    """Invented exports of few games, with corrections, repeats and disagreeing versions of one time."""
    draw, day = random.Random(3), datetime.datetime(2025, 1, 1)
    rows = [(draw.choice([None, *range(60)]), draw.choice(["ann", "bot", "bot", None]), draw.choice(["bot", "cy", "dee"]), draw.choice(RESULTS),
             draw.choice(["1", "2"]), day + datetime.timedelta(hours=draw.randrange(12))) for _ in range(count)]
    return rows + rows[:40]


def records_of(rows: list[tuple]) -> dict:
    latest = {}
    for game, *content, _, at in rows:
        if game is not None:
            latest.setdefault(game, {}).setdefault(at, set()).add(tuple(content))
    found = defaultdict(lambda: [0, 0, 0, 0])
    for versions in latest.values():
        last = versions[max(versions)]
        if len(last) == 1:
            [(white, black, result)] = last
            for player, won in ((white, "1-0"), (black, "0-1")):
                if player:
                    place = 3 if result == "1/2-1/2" else 0 if result not in ("1-0", "0-1") else 1 if result == won else 2
                    found[player][0] += 1
                    if place:
                        found[player][place] += 1
    return dict(found)


def current(spark, root) -> dict:
    return {r.player: list(r)[1:] for r in corrected_scores.current_records(spark, root).collect()}


@pytest.mark.parametrize("backwards", [False, True])
def test_corrections_replace_what_a_game_counted_for(spark, scratch, monkeypatch, backwards):
    monkeypatch.setattr(corrected_scores, "COMPACT_EVERY", 3)
    rows = made_up_exports()
    if backwards:
        rows.reverse()
    assert current(spark, scratch) == {}
    for end in range(88, len(rows) + 1, 88):
        corrected_scores.update(spark, scratch, spark.createDataFrame(rows[end - 88:end], EXPORTS).repartition(3))
        assert current(spark, scratch) == records_of(rows[:end])
    assert end == len(rows)
    before = commits.folders(spark, scratch)
    assert not corrected_scores.update(spark, scratch, spark.createDataFrame(rows[:200], EXPORTS))
    assert commits.folders(spark, scratch) == before


def test_the_stream_resumes_after_a_stop_without_double_counting(spark, scratch, monkeypatch):
    rows = made_up_exports(120)
    table, root = f"{scratch}/exports", f"{scratch}/records"
    spark.createDataFrame(rows, EXPORTS).repartition(4).write.parquet(table)
    write, calls = commits.commit, []

    def stop_at_second(*args, **more):
        calls.append(args)
        return 1 / 0 if len(calls) == 2 else write(*args, **more)

    with monkeypatch.context() as stopped:
        stopped.setattr(commits, "commit", stop_at_second)
        with pytest.raises(Exception, match="division by zero"):
            corrected_scores.start(spark, table, root, files_at_once=1).awaitTermination()
    assert len(commits.folders(spark, root)) == 1
    corrected_scores.start(spark, table, root, files_at_once=1).awaitTermination()
    assert current(spark, root) == records_of(rows)
    more = [(game, "eve", "cy", "0-1", "3", datetime.datetime(2026, 1, 1)) for game in range(60)]
    spark.createDataFrame(more, EXPORTS).coalesce(1).write.mode("append").parquet(table)
    corrected_scores.start(spark, table, root).awaitTermination()
    assert current(spark, root) == records_of(rows + more) == {"eve": [60, 0, 60, 0], "cy": [60, 60, 0, 0]}
    data = fs.list_names(spark, f"{root}/data")
    corrected_scores.start(spark, table, root).awaitTermination()
    assert fs.list_names(spark, f"{root}/data") == data
