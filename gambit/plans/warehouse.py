"""Table-level entry points: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder of Parquet tables (``pgn_lines``, ``archive_files``,
``game_exports``, ``annotation_lines``, ``documents``). The functions wire the
readers to the plans; all work happens in the plans they call.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.format import format_decimal
from gambit.operators import games as G
from gambit.operators import tokens as T
from gambit.operators.aggregates import outcome_rates, tally_outcomes
from gambit.plans import analytics as A
from gambit.plans import games_warehouse, jobs, league, openings, players
from gambit.plans import line_jobs as LJ
from gambit.plans import quality as Q
from gambit.plans import reports as R
from gambit.sources import exports as X
from gambit.sources import fs
from gambit.sources import kv_text, pgn_export, text_files
from gambit.sources.archive import archive_lines, read_table, table_path
from gambit.streaming import archive_loads as loads
from gambit.streaming import corrected_scores


# ---------------------------------------------------------------- inputs

def _archive(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "pgn_lines"), read_table(spark, base_dir, "archive_files")


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The games table as a lazy plan, for the jobs built on it."""
    return G.archive_games(*_archive(spark, base_dir))


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tagged games table as a lazy plan, for the reports built on it."""
    return G.archive_games_with_tags(*_archive(spark, base_dir))


def _tags(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named columns of the tagged games table, from their tags alone."""
    lines, files = _archive(spark, base_dir)
    return G.archive_game_tags(lines, columns, files)


def _written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared checkpoint folder and return the table."""
    path = new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def normalize_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned archive lines as a table."""
    return _written(spark, archive_lines(spark, base_dir), "normalized_lines")


def read_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the games table (four raw tags per game)."""
    return _written(spark, _games(spark, base_dir), "games")


def games_with_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the tagged games table."""
    return _written(spark, _tagged(spark, base_dir), "tagged_games")


def annotation_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "annotation_lines")


# ---------------------------------------------------------------- jobs

@dataclass(frozen=True)
class TextJob:
    """A job with a text output: its result over the tables of a folder, its lines, and whether they form one ordered file."""

    result: Callable[[SparkSession, str], DataFrame]
    lines: Callable[[DataFrame], DataFrame]
    ordered: bool = False


TEXT_JOBS = {
    "word_count": TextJob(lambda s, d: jobs.word_count(annotation_text(s, d), "value"), jobs.word_count_lines),
    "word_count_archive_text": TextJob(lambda s, d: jobs.word_count(raw_lines(s, d), "value"), jobs.word_count_lines),
    "word_count_documents": TextJob(lambda s, d: jobs.word_count(read_table(s, d, "documents"), "text"), jobs.word_count_lines),
    "outcome_counts": TextJob(lambda s, d: jobs.outcome_counts(_games(s, d)), jobs.outcome_counts_lines),
    "outcome_counts_as_written": TextJob(lambda s, d: LJ.outcome_counts_as_written(raw_lines(s, d)), jobs.outcome_counts_lines),
    "outcome_share": TextJob(lambda s, d: jobs.outcome_share(_games(s, d)), jobs.outcome_share_lines),
    "outcome_share_tag_lines": TextJob(lambda s, d: LJ.outcome_share_tag_lines(raw_lines(s, d)), jobs.outcome_share_lines),
    "player_rates_finished": TextJob(lambda s, d: jobs.player_rates_finished(_games(s, d)), jobs.player_rates_finished_lines),
    "player_rates_finished_as_written": TextJob(lambda s, d: LJ.player_rates_finished_as_written(raw_lines(s, d)), LJ.rates_tabbed_lines),
    "ply_distribution": TextJob(lambda s, d: jobs.ply_distribution(_games(s, d)), jobs.ply_distribution_lines, True),
    "ply_distribution_tag_lines": TextJob(lambda s, d: LJ.ply_distribution_tag_lines(raw_lines(s, d)), jobs.ply_distribution_lines, True),
    "player_rates_all": TextJob(lambda s, d: jobs.player_rates_all(_games(s, d)), jobs.player_rates_all_lines),
    "player_rates_all_as_written": TextJob(lambda s, d: LJ.player_rates_all_as_written(raw_lines(s, d)), LJ.rates_spaced_lines),
}


def write_job_text(spark: SparkSession, base_dir: str, job: str, out: str) -> DataFrame:
    """Run ``job`` over the tables in ``base_dir``, write its text lines into the new folder ``out`` and return its typed result.

    The result is computed once and written as a table, which the lines are read from. Fails before writing if
    the job is unknown or ``out`` exists.
    """
    if job not in TEXT_JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(sorted(TEXT_JOBS))}")
    if fs.exists(spark, out):
        raise kv_text.OutputExistsError(out)
    plan = TEXT_JOBS[job]
    result = _written(spark, plan.result(spark, base_dir), job)
    kv_text.write_lines(plan.lines(result), out, single_file=plan.ordered)
    return result


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "word_count", new_output_dir(spark, "word_count_text"))


def word_count_archive_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "word_count_archive_text", new_output_dir(spark, "word_count_archive_text_text"))


def word_count_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "word_count_documents", new_output_dir(spark, "word_count_documents_text"))


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "outcome_counts", new_output_dir(spark, "outcome_counts_text"))


def outcome_counts_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "outcome_counts_as_written", new_output_dir(spark, "outcome_counts_as_written_text"))


def outcome_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "outcome_share", new_output_dir(spark, "outcome_share_text"))


def outcome_share_tag_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "outcome_share_tag_lines", new_output_dir(spark, "outcome_share_tag_lines_text"))


def player_rates_finished(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "player_rates_finished", new_output_dir(spark, "player_rates_finished_text"))


def player_rates_finished_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "player_rates_finished_as_written", new_output_dir(spark, "player_rates_finished_as_written_text"))


def ply_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "ply_distribution", new_output_dir(spark, "ply_distribution_text"))


def ply_distribution_tag_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "ply_distribution_tag_lines", new_output_dir(spark, "ply_distribution_tag_lines_text"))


def player_rates_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "player_rates_all", new_output_dir(spark, "player_rates_all_text"))


def player_rates_all_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_job_text(spark, base_dir, "player_rates_all_as_written", new_output_dir(spark, "player_rates_all_as_written_text"))


def ply_distribution_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.ply_distribution_numeric(_games(spark, base_dir))


def player_game_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.player_game_rows(_games(spark, base_dir))


def player_outcome_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = G.player_game_rows(_games(spark, base_dir)).where(F.col("player").isNotNull())
    return tally_outcomes(rows)


# ---------------------------------------------------------------- reports



def outcome_share_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.outcome_share_by_site(_tags(spark, base_dir, "site", "result"))


def outcome_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.outcome_share_by_month(_tags(spark, base_dir, "game_date", "result"))


def player_rates_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.player_rates_overall(_games(spark, base_dir))


def player_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.player_points(_games(spark, base_dir))


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.head_to_head(_games(spark, base_dir))


def termination_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.termination_reason_counts(_tagged(spark, base_dir))


def game_length_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.game_length_by_outcome(_games(spark, base_dir))


def eco_outcome_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.eco_outcome_share(_tags(spark, base_dir, "eco", "result"))


def time_control_outcome_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.time_control_outcome_share(_tags(spark, base_dir, "time_control", "result"))


def rating_gap_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rating_gap_outcomes(_tags(spark, base_dir, "white_elo", "black_elo", "result"))


def computer_vs_human_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.computer_vs_human_outcomes(_tags(spark, base_dir, "white_is_comp", "black_is_comp", "result"))


def opening_trend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.opening_trend_by_month(_tags(spark, base_dir, "eco", "game_date", "result"))


def player_rates_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.player_rates_by_event(_tags(spark, base_dir, "event", "white", "black", "result"))


def event_outcome_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.event_outcome_share(_tags(spark, base_dir, "event", "result"))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_words(TEXT_JOBS["word_count"].result(spark, base_dir))


def top_players_by_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_players_by_games(_games(spark, base_dir))


def player_activity_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.player_activity_by_month(_tags(spark, base_dir, "white", "black", "game_date"))


def first_move_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.first_move_counts(_tagged(spark, base_dir))


def rate_invariant_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rate_invariant_check(read_games(spark, base_dir))


def validate_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write valid games and the quarantine (one pass, partitioned by validity); return the verdicts."""
    path = new_output_dir(spark, "validated_games")
    Q.write_validated(_tagged(spark, base_dir), path)
    table = spark.read.parquet(path)
    return table.select("file_id", "line_no", F.col("valid").cast("boolean").alias("valid"), "reason")


def dedupe_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the de-duplicated games table."""
    return _written(spark, Q.dedupe_games(_tagged(spark, base_dir)), "deduplicated_games")


def file_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, games and damage of each archive file. The games are parsed once, and only whether they have moves is kept."""
    has_moves = F.when(F.col("movetext").isNotNull(), F.lit("")).alias("movetext")
    games = _written(spark, _tagged(spark, base_dir).select("file_id", "line_no", has_moves), "whole_games")
    return Q.file_ingest_summary(
        read_table(spark, base_dir, "archive_files"), read_table(spark, base_dir, "pgn_lines"), archive_lines(spark, base_dir), games, games)


def late_games_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.late_games_report(read_table(spark, base_dir, "archive_files"), _tags(spark, base_dir, "game_date"))


# ---------------------------------------------------------------- exports

def merge_game_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the exports into a new current-games table and return its current version."""
    table = new_output_dir(spark, "current_games")
    return spark.read.parquet(X.upsert_current_games(spark, read_table(spark, base_dir, "game_exports"), table))


def exports_as_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.exports_as_games(X.merge_exports(None, read_table(spark, base_dir, "game_exports")))


def outcome_counts_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.outcome_counts(exports_as_games(spark, base_dir))


def outcome_share_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.outcome_share(exports_as_games(spark, base_dir))


def ply_distribution_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.ply_distribution(exports_as_games(spark, base_dir))


def player_rates_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.player_rates_all(exports_as_games(spark, base_dir))


# ---------------------------------------------------------------- line jobs and text output




def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pgn_lines")


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.tokenize_words(annotation_text(spark, base_dir), "value", keys=["doc_id", "line_no"])


def tokenize_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.tokenize_delimited(raw_lines(spark, base_dir), "value", "/n", keys=["file_id", "line_no"])


def scan_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each archive file's text cut at every closing brace."""
    return T.cut_records(raw_lines(spark, base_dir))


def record_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.record_lines(scan_records(spark, base_dir), "value", keys=["file_id", "rec_no"])


def extract_loose_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    return LJ.extract_loose_tag(raw_lines(spark, base_dir))


def line_context_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return LJ.line_context_fill(archive_lines(spark, base_dir))


def tag_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return LJ.tag_value_counts(archive_lines(spark, base_dir))


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{fs.checkpoint_root(spark)}/outputs/{label}-{uuid.uuid4().hex}"


def write_kv_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the outcome-share lines to a new folder and return the lines read back."""
    out = new_output_dir(spark, "outcome_share")
    write_job_text(spark, base_dir, "outcome_share", out)
    return kv_text.read_lines(spark, out)


def write_games_pgn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the games as PGN into a new folder and return the games parsed back from it."""
    out = new_output_dir(spark, "games_pgn")
    pgn_export.write_games_pgn(_games(spark, base_dir), out)
    return text_files.read_games_files(spark, out).select("white", "black", "result", "ply")


# ---------------------------------------------------------------- analytics

def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct(jobs.words(annotation_text(spark, base_dir)), "word", "distinct_words")


def approx_distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct(A.player_handles(_games(spark, base_dir)), "player", "distinct_players")


def approx_ply_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_quantiles(_games(spark, base_dir), "ply_count")


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.heavy_hitters(TEXT_JOBS["word_count"].result(spark, base_dir))


def sample_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sample_rows(_games(spark, base_dir), 0.01)


def player_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.player_components(_games(spark, base_dir))


def player_strength_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.player_strength_ratings(_games(spark, base_dir))


def elo_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.elo_replay(_tags(spark, base_dir, "white", "black", "result", "game_date", "game_time"))


def outcome_predictor(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.outcome_predictor(_tags(
        spark, base_dir, "result", "white_elo", "black_elo", "time_control", "eco", "white_is_comp", "black_is_comp"))


# ---------------------------------------------------------------- players and openings

def _first_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.first_copies(_tagged(spark, base_dir))


def opening_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return openings.opening_book(_tagged(spark, base_dir))


def player_winning_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's longest winning streak, copies of a game counting once."""
    return players.winning_streaks(_first_copies(spark, base_dir))


def resolve_player_handles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One name for all spellings of a player's handle in the archive and the exports."""
    return players.resolve_handles(_tags(spark, base_dir, "white", "black"), read_table(spark, base_dir, "game_exports"))


def fill_missing_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive games with missing ratings filled from the player's earlier games. The tags read are written once, as they are used twice."""
    tags = _tags(spark, base_dir, "white", "black", "white_elo", "black_elo", "game_date", "game_time")
    return players.fill_missing_ratings(_written(spark, tags, "stated_ratings"))


def player_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """A profile of each player over the published games, all spellings of a handle together."""
    names = _written(spark, resolve_player_handles(spark, base_dir), "player_names")
    return players.profiles(build_games_warehouse(spark, base_dir), names)


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final table of each season in the league's results files, copies of a game counting once."""
    # No file is listed as wrapped, so all are read as plain PGN.
    plain = spark.createDataFrame([], "file_id bigint, wrapper string")
    tagged = G.archive_games_with_tags(read_table(spark, base_dir, "league_lines"), plain)
    return league.season_tables(Q.first_copies(tagged))


# ---------------------------------------------------------------- published tables and running results

def build_games_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the published games table of this folder up to date, with its quarantine, and return it."""
    root = f"{fs.checkpoint_root(spark)}/games_warehouse/{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"
    sources = [read_table(spark, base_dir, t) for t in ("pgn_lines", "archive_files", "game_exports")]
    games_warehouse.publish(spark, root, sources, lambda: games_warehouse.all_games(_tagged(spark, base_dir), sources[2]))
    return games_warehouse.games(spark, root)


def _load_archives(spark: SparkSession, base_dir: str, load: loads.Load) -> str:
    """Load all archive files that have arrived into a new games table; return its folder."""
    root = new_output_dir(spark, "loaded_archives")
    loads.start(spark, table_path(base_dir, "archive_files"), table_path(base_dir, "pgn_lines"), root, load).awaitTermination()
    return root


def ingest_archives_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.loaded_games(spark, _load_archives(spark, base_dir, loads.GAMES))


def stream_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.current_result(spark, _load_archives(spark, base_dir, loads.OUTCOME_COUNTS), loads.OUTCOME_COUNTS)


def stream_player_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    tallies = loads.current_result(spark, _load_archives(spark, base_dir, loads.PLAYER_TALLIES), loads.PLAYER_TALLIES)
    rates = outcome_rates(tallies, over="all")
    return rates.select("player", "colour", *[format_decimal(c, 2).alias(c) for c in ("win_rate", "loss_rate", "draw_rate")])


def stream_daily_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.current_result(spark, _load_archives(spark, base_dir, loads.DAILY_COUNTS), loads.DAILY_COUNTS)


def stream_corrected_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every player's record after all exports have arrived, a game counting as its latest export says."""
    root = new_output_dir(spark, "corrected_scores")
    corrected_scores.start(spark, table_path(base_dir, "game_exports"), root).awaitTermination()
    return corrected_scores.current_records(spark, root)
