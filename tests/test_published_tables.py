"""Published tables and incremental loads: whole, exactly once, and unchanged when nothing is new."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from gambit.operators.games import archive_game_tags, archive_games, archive_games_with_tags
from gambit.operators.tokens import cut_records, record_lines
from gambit.plans import games_warehouse, jobs
from gambit.plans.quality import CONTENT_COLUMNS
from gambit.sources import commits, fs
from gambit.streaming import archive_loads as loads
from tests.fixtures import EDGE_GAMES, as_rows, render, rtf_wrap

LINES = "file_id bigint, line_no bigint, value string"
EXPORTS = (
    "game_no bigint, event string, site string, white string, black string, white_elo int, black_elo int, white_is_comp boolean, "
    "black_is_comp boolean, time_control string, game_date date, game_time string, eco string, ply string, result string, "
    "movetext string, exported_at timestamp_ntz")


def rows(frame) -> Counter:
    return Counter(tuple(r) for r in frame.collect())


@pytest.fixture(scope="module")
def archive(spark):
    """Seven invented files, uploaded in another order than their ids; one is RTF, one has no game."""
    texts = [render(EDGE_GAMES[i:], f"e{i}") for i in range(5)] + [rtf_wrap(render(EDGE_GAMES[:2])), ["; nothing"]]
    lines = spark.createDataFrame([r for i, t in enumerate(texts) for r in as_rows(i, t)], LINES).repartition(3)
    noon = datetime.datetime(2025, 1, 1, 12)
    files = [(i, "rtf" if i == 5 else "pgn", noon - datetime.timedelta(hours=i // 2)) for i in range(7)]
    return lines, spark.createDataFrame(files, "file_id bigint, wrapper string, uploaded_at timestamp_ntz")


def export(game_no, result, hour, white="eve"):
    day = datetime.datetime(2025, 3, 1, hour)
    return (game_no, None, "s", white, "dan", None, None, None, None, "-", day.date(), "10:00:00", None, "", result, f"1. e4 {result}", day)


def test_games_and_quarantine_are_published_together_and_once(spark, archive, scratch, monkeypatch):
    lines, files = archive
    records = [export(1, "*", 1), export(1, "1-0", 2), export(1, "1-0", 2), export(2, "1-0", 1), export(2, "0-1", 1), export(2, "*", 0),
               export(None, "1-0", 1), export(3, "?", 1), export(4, "1-0", 1, white=None)]
    exports = spark.createDataFrame(records, EXPORTS)
    tagged = archive_games_with_tags(lines, files)

    def run() -> bool:
        return games_warehouse.publish(spark, scratch, [lines, files, exports], lambda: games_warehouse.all_games(tagged, exports))

    with monkeypatch.context() as stopped:  # the job stops after its tables are written, but before the commit
        stopped.setattr(commits, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert commits.folders(spark, scratch) == []
    assert run()
    games, aside = games_warehouse.games(spark, scratch), games_warehouse.quarantine(spark, scratch)
    first = rows(games), rows(aside)
    assert not run() and (rows(games_warehouse.games(spark, scratch)), rows(games_warehouse.quarantine(spark, scratch))) == first
    exported = games.where("source = 'export'").collect()
    assert [(r.game_no, r.result, r.month, r.file_id) for r in exported] == [(1, "1-0", "2025-03", None)]
    assert sorted((r.game_no or 0, r.reason) for r in aside.where("source = 'export'").collect()) == [
        (0, "no_game_no"), (2, "conflict"), (2, "conflict"), (3, "bad_result"), (4, "missing_player")]
    # Every archived game is somewhere, and once.
    content = tagged.select(*CONTENT_COLUMNS).distinct().count()
    assert games.where("source = 'archive'").count() + aside.where("source = 'archive'").count() == content
    more = exports.union(spark.createDataFrame([export(9, "0-1", 1)], EXPORTS))
    assert games_warehouse.publish(spark, scratch, [lines, files, more], lambda: games_warehouse.all_games(tagged, more))
    assert games_warehouse.games(spark, scratch).where("game_no = 9").count() == 1


def test_archive_files_load_in_upload_order_exactly_once(spark, archive, scratch, monkeypatch):
    monkeypatch.setattr(loads, "COMPACT_EVERY", 2)
    lines, files = archive
    early = files.where("file_id > 3")
    write, done = commits.commit, []

    def stop_at_third(*args, **more):
        done.append(more["files"])
        return 1 / 0 if len(done) == 3 else write(*args, **more)

    with monkeypatch.context() as stopped:
        stopped.setattr(commits, "commit", stop_at_third)
        with pytest.raises(ZeroDivisionError):
            loads.load_arrived(spark, scratch, early, lines, loads.OUTCOME_COUNTS, files_at_once=1)
    assert done == [[6], [4], [5]]  # latest hour last, equal ones by id
    assert loads.load_arrived(spark, scratch, files, lines, loads.OUTCOME_COUNTS, files_at_once=2) == 3
    before = fs.list_names(spark, f"{scratch}/data")
    assert loads.load_arrived(spark, scratch, files, lines, loads.OUTCOME_COUNTS) == 0
    assert fs.list_names(spark, f"{scratch}/data") == before
    games = archive_games(lines, files)
    assert rows(loads.loaded_games(spark, scratch)) == rows(games)
    assert rows(loads.current_result(spark, scratch, loads.OUTCOME_COUNTS)) == rows(jobs.outcome_counts(games))


def test_files_that_wait_are_parsed_in_one_pass_and_committed_in_turn(spark, archive, scratch):
    lines, files = archive
    passes = []
    load = loads.Load(lambda new, known: passes.append(1) or archive_games(new, known), loads.outcome_tally, ("outcome",))
    assert loads.load_arrived(spark, scratch, files, lines, load, files_at_once=1) == 7 and len(passes) == 1
    assert [r.files for r in commits.log(spark, scratch).orderBy("number").collect()] == [[6], [4], [5], [2], [3], [0], [1]]
    assert rows(loads.current_result(spark, scratch, load)) == rows(jobs.outcome_counts(archive_games(lines, files)))


def test_late_games_count_for_their_own_day(spark, scratch):
    # Invented games; the second file arrives later with games of an earlier day.
    days = {1: ["2025.03.02", "2025.03.02"], 2: ["2025.01.05", "2025.03.02"]}
    texts = {f: [v for d in found for v in ('[Event "e"]', f'[Date "{d}"]', '[Result "1-0"]', "")] for f, found in days.items()}
    lines = spark.createDataFrame([r for f, text in texts.items() for r in as_rows(f, text)], LINES)
    noon = datetime.datetime(2025, 4, 1, 12)
    files = spark.createDataFrame([(f, "pgn", noon + datetime.timedelta(f)) for f in days], "file_id bigint, wrapper string, uploaded_at timestamp_ntz")
    passes = []
    load = loads.Load(lambda *tables: passes.append(1) or loads.DAILY_COUNTS.games(*tables), loads.daily_tally, ("day", "outcome"))
    assert loads.load_arrived(spark, scratch, files, lines, load, files_at_once=1) == 2 and len(passes) == 1
    assert rows(loads.current_result(spark, scratch, load)) == Counter(
        {(datetime.date(2025, 1, 5), "White", 1): 1, (datetime.date(2025, 3, 2), "White", 3): 1})


def test_tags_can_be_read_without_the_rest_of_the_games(spark, archive):
    lines, files = archive
    found = archive_game_tags(lines, ["white", "result", "game_date"], files)
    assert rows(found) == rows(archive_games_with_tags(lines, files).select("file_id", "line_no", "white", "result", "game_date"))


def test_tag_reports_scan_the_lines_once_and_shuffle_only_tag_lines(spark, archive, scratch):
    lines, files = archive
    lines.write.parquet(f"{scratch}/lines")
    found = archive_game_tags(spark.read.parquet(f"{scratch}/lines"), ["result"], files.hint("merge"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    scan = plan[: plan.index("FileScan")]
    assert "RLIKE" in scan[scan.rindex("Exchange"):]  # other lines are dropped before the first shuffle


def test_records_are_cut_at_every_brace_of_a_whole_file(spark):
    files = {
        1: [(1, "﻿[A]"), (2, "{x} y}"), (70_000, ""), (70_001, "}{"), (200_000, "end"), (200_001, "")],
        2: [(5, "no brace"), (9, "")],
        3: [(1, "}"), (2, "}}")],
    }
    lines = spark.createDataFrame([(f, n, v) for f, found in files.items() for n, v in found], LINES).repartition(4)
    wanted = {}
    for f, found in files.items():
        parts = "".join(v + "\n" for _, v in found).split("}")
        wanted |= {(f, i): v for i, v in enumerate(parts, 1) if v or i < len(parts)}
    records = cut_records(lines)
    assert {(r.file_id, r.rec_no): r.value for r in records.collect()} == wanted
    cut = Counter((r.file_id, r.rec_no) for r in record_lines(records, "value", ["file_id", "rec_no"]).collect())
    assert cut == Counter({k: len(v.rstrip("\n").split("\n")) for k, v in wanted.items() if v.strip("\n")})
