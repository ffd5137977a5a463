import os

import pytest

from gambit.cli import run_named_job
from gambit.operators.games import read_games
from gambit.operators.tokens import record_lines
from gambit.plans import jobs
from gambit.sources import kv_text
from gambit.sources.archive import normalize_archives
from tests.fixtures import EDGE_GAMES, render


def _write_archive(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(v + end for v in lines))


def _games_tuples(df):
    return sorted((r.game_pos, r.white, r.black, r.result, r.ply) for r in df.collect())


def _brute_records(text):
    pieces = text.split("}")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return pieces


def test_rates_text_round_trip(spark, scratch):
    rows = [("White Rook", "white", 0.5, 0.25, 0.25), ("ann", "black", 1.0, 0.0, 0.0), ("x y z", "black", 0.33, 0.67, 0.0)]
    rates = spark.createDataFrame(rows, "player string, colour string, win_rate double, loss_rate double, draw_rate double")
    out = os.path.join(scratch, "rates")
    kv_text.write_lines(jobs.player_rates_finished_lines(rates), out)
    back = kv_text.read_rates_text(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_command_line_job_refuses_existing_output_and_unknown_names(spark, scratch):
    _write_archive(os.path.join(scratch, "in"), "a.pgn", render(EDGE_GAMES))
    out = os.path.join(scratch, "out")
    run_named_job(spark, "outcome_counts", os.path.join(scratch, "in"), out)
    lines = sorted(r.line for r in kv_text.read_lines(spark, out).collect())
    assert lines == ["Black\t2", "Draw\t3", "White\t2"]
    with pytest.raises(kv_text.OutputExistsError):
        run_named_job(spark, "outcome_counts", os.path.join(scratch, "in"), out)
    with pytest.raises(ValueError):
        run_named_job(spark, "no_such_job", os.path.join(scratch, "in"), os.path.join(scratch, "out2"))
    assert not os.path.exists(os.path.join(scratch, "out2"))
    run_named_job(spark, "ply_distribution", os.path.join(scratch, "in"), os.path.join(scratch, "ply"))
    ordered = [r.line for r in kv_text.read_lines(spark, os.path.join(scratch, "ply")).collect()]
    assert [ln.split("\t")[0] for ln in ordered] == ["", "007", "10", "100", "7", "9"]


def test_export_upserts_keep_the_latest_export_and_are_idempotent(spark, scratch):
    from gambit.sources import exports

    cols = ", ".join(f"{c} {t}" for c, t in [
        ("game_no", "bigint"), ("event", "string"), ("site", "string"), ("white", "string"), ("black", "string"),
        ("white_elo", "int"), ("black_elo", "int"), ("white_is_comp", "boolean"), ("black_is_comp", "boolean"),
        ("time_control", "string"), ("game_date", "date"), ("game_time", "string"), ("eco", "string"),
        ("ply", "string"), ("result", "string"), ("movetext", "string"), ("exported_at", "timestamp_ntz")])

    def row(no, result, day):
        import datetime
        # Invented export records.
        return (no, "e", "s", "a", "b", 1500, 1500, False, False, "60+1", datetime.date(2025, 1, 1), "00:00:00",
                "A00", "10", result, "1. e4 *", datetime.datetime(2025, 1, day))

    first = spark.createDataFrame([row(1, "*", 1), row(2, "1-0", 1), row(None, "0-1", 1)], cols)
    second = spark.createDataFrame([row(1, "0-1", 5), row(1, "0-1", 5)], cols)
    table = os.path.join(scratch, "current")
    exports.upsert_current_games(spark, first, table)
    exports.upsert_current_games(spark, second, table)
    p = exports.upsert_current_games(spark, second, table)
    got = {r.game_no: r.result for r in spark.read.parquet(p).collect()}
    assert got == {1: "0-1", 2: "1-0"}
    assert exports.current_version(spark, table) == p
    assert spark.read.parquet(p + "_unkeyed").count() == 0


def test_job_text_from_tables(spark, data_dir, scratch):
    from gambit.plans import warehouse as W

    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "share")
    W.write_job_text(spark, base, "outcome_share", out)
    written = sorted(r.line for r in kv_text.read_lines(spark, out).collect())
    want = sorted(r.line for r in jobs.outcome_share_lines(W.outcome_share(spark, base)).collect())
    assert written == want
    with pytest.raises(kv_text.OutputExistsError):
        W.write_job_text(spark, base, "outcome_share", out)
    W.write_job_text(spark, base, "ply_distribution", os.path.join(scratch, "ply"))
    ply = [r.line.split("\t")[0] for r in kv_text.read_lines(spark, os.path.join(scratch, "ply")).collect()]
    assert ply == sorted(ply)
    for job in W.TEXT_JOBS:
        if job not in ("outcome_share", "ply_distribution"):
            W.write_job_text(spark, base, job, os.path.join(scratch, job))
            assert kv_text.read_lines(spark, os.path.join(scratch, job)).count() > 0, job


def test_broken_rate_lines_stay_as_rows(spark, scratch):
    lines = ["ann White\t0.5\t0.25\t0.25", "bob Black\t0.5\tx", "nothing", ""]  # made up, three of them damaged
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{scratch}/rates")
    found = [tuple(r) for r in kv_text.read_rates_text(spark, f"{scratch}/rates").collect()]
    none = (None,) * 5
    assert found == [("ann", "White", 0.5, 0.25, 0.25), ("bob", "Black", 0.5, None, None), none, none]
