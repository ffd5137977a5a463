
from gambit.operators.games import games_with_tags, read_games
from gambit.plans import jobs
from gambit.sources.archive import normalize_archives
from tests.fixtures import EDGE_GAMES, as_rows, render, rtf_wrap

LINES = "file_id long, line_no long, value string"


def _games(spark, rows, wrappers=None):
    lines = spark.createDataFrame(rows, LINES)
    files = spark.createDataFrame(wrappers, "file_id long, wrapper string") if wrappers else None
    return read_games(normalize_archives(lines, files))


def _edge(spark):
    return _games(spark, as_rows(1, render(EDGE_GAMES)))


def test_read_games_keeps_tags_raw(spark):
    rows = sorted(tuple(r[2:]) for r in _edge(spark).collect())
    assert len(rows) == 8
    assert ("cy7", "bob", "0-1", "", None) in rows
    assert ("dee", "eve", "?", None, None) in rows
    assert ("ann", "bob", "*", "007", 7) in rows


def test_outcome_counts_star_is_draw(spark):
    got = dict(jobs.outcome_counts(_edge(spark)).collect())
    assert got == {"Black": 2, "Draw": 3, "White": 2}


def test_outcome_share(spark):
    got = {r.outcome: (r.n, r.share) for r in jobs.outcome_share(_edge(spark)).collect()}
    assert got == {"*": (2, "0.25"), "?": (1, "0.12"), "Black": (2, "0.25"), "Draw": (1, "0.12"), "White": (2, "0.25")}


def test_player_rates_finished(spark):
    got = {(r.player, r.colour): (r.win_rate, r.loss_rate, r.draw_rate)
           for r in jobs.player_rates_finished(_edge(spark)).collect()}
    assert got[("ann", "white")] == (0.5, 0.25, 0.25)
    assert got[("bob", "black")] == (0.4, 0.4, 0.2)
    assert got[("cy7", "white")] == (0.0, 1.0, 0.0)
    assert ("dee", "white") not in got


def test_ply_distribution_text_order(spark):
    rows = jobs.ply_distribution(_edge(spark)).orderBy("pos").collect()
    assert [r.ply for r in rows] == ["", "007", "10", "100", "7", "9"]
    assert {r.ply: r.pct for r in rows}["10"] == "28.5714%"
    assert all(r.pct == "14.2857%" for r in rows if r.ply != "10")
    numeric = jobs.ply_distribution_numeric(_edge(spark)).orderBy("pos").collect()
    assert [r.ply for r in numeric] == ["100", "10", "9", "007", "7", ""]


def test_player_rates_all(spark):
    got = {(r.player, r.colour): (r.win_rate, r.loss_rate, r.draw_rate)
           for r in jobs.player_rates_all(_edge(spark)).collect()}
    assert got[("ann", "white")] == ("0.4", "0.2", "0.2")
    assert got[("bob", "black")] == ("0.33", "0.33", "0.17")
    assert got[("cy7", "white")] == ("0", "1", "0")
    assert ("dee", "white") not in got


def test_wrappers_give_the_same_games(spark):
    plain = render(EDGE_GAMES)
    want = sorted(tuple(r[2:]) for r in _edge(spark).collect())
    crlf = [v + "\r" for v in plain]
    crlf[0] = "﻿" + crlf[0]
    junk = ["; preamble comment", "1. e4 stray movetext", ""] + plain
    rtf = rtf_wrap(plain)
    rows = as_rows(2, crlf) + as_rows(3, junk) + as_rows(4, rtf)
    got = _games(spark, rows, [(2, "pgn_crlf"), (3, "pgn"), (4, "rtf")]).collect()
    for fid in (2, 3, 4):
        assert sorted(tuple(r[2:]) for r in got if r.file_id == fid) == want, fid


def test_rtf_normalization_drops_wrapper_lines(spark):
    rtf = rtf_wrap(render(EDGE_GAMES[:1]))
    lines = spark.createDataFrame(as_rows(9, rtf), LINES)
    norm = [r.value for r in normalize_archives(lines, spark.createDataFrame([(9, "rtf")], "file_id long, wrapper string"))
            .orderBy("line_no").collect()]
    assert norm == render(EDGE_GAMES[:1])


def test_games_with_tags_movetext_and_cut_off_game(spark):
    lines = render(EDGE_GAMES[:2]) + ['[Event "t"]', '[White "zed"]', '[Date "2025.02.30"]', '[WhiteIsComp "Yes"]']
    tagged = games_with_tags(normalize_archives(spark.createDataFrame(as_rows(5, lines), LINES)))
    rows = {r.line_no: r for r in tagged.collect()}
    assert rows[1].movetext == "1. e4 {Black resigns} 1-0"
    cut = rows[max(rows)]
    assert cut.movetext is None and cut.game_date is None and cut.white_is_comp is True
    assert cut.black_is_comp is False


def test_repeated_result_tag_last_wins_and_copies_repeat(spark):
    block = ['[Event "x"]', '[White "a b"]', '[Result "1-0"]', '[Result "0-1"]  ', "", "0-1", ""]
    games = _games(spark, as_rows(6, block + block)).collect()
    assert [(g.white, g.result) for g in games] == [("a b", "0-1"), ("a b", "0-1")]


def test_fused_archive_parse_matches_the_generic_parse_across_small_blocks(spark):
    from gambit.operators.games import archive_games, archive_games_with_tags, games_with_tags

    plain = render(EDGE_GAMES) * 3
    crlf = ["﻿" + plain[0] + "\r"] + [v + "\r" for v in plain[1:]]
    junk = ["; preamble comment", "1. e4 stray movetext", ""] + plain
    rows = as_rows(1, plain) + as_rows(2, crlf) + as_rows(3, junk) + as_rows(4, rtf_wrap(plain))
    lines = spark.createDataFrame(rows, LINES)
    files = spark.createDataFrame([(1, "pgn"), (2, "pgn_crlf"), (3, "pgn"), (4, "rtf")], "file_id long, wrapper string")
    generic = read_games(normalize_archives(lines, files))
    generic_tagged = games_with_tags(normalize_archives(lines, files))
    for block in (4, 9, 1 << 16):
        assert sorted(map(tuple, archive_games(lines, files, block).collect())) == sorted(map(tuple, generic.collect()))
        assert (sorted(map(tuple, archive_games_with_tags(lines, files, block).collect()))
                == sorted(map(tuple, generic_tagged.collect())))
    assert archive_games(lines, files).where("file_id = 4").count() == 24
