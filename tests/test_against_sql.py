"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from gambit.operators import games as G
from gambit.plans import jobs as J
from gambit.plans import line_jobs as LJ
from gambit.plans import league, players
from gambit.plans import quality as Q
from gambit.plans import reports as R
from gambit.plans import warehouse as W
from gambit.sources import exports as X
from gambit.streaming import archive_loads as S
from gambit.streaming import corrected_scores
from tests.compare import assert_same, duck

CTE = G.GAMES_REFERENCE_CTE
SHARE_LINES = CTE + "SELECT outcome || chr(9) || n || ' ' || share AS line FROM (" + J.OUTCOME_SHARE_QUERY + ")"

CASES = {
    "normalize_archives": G.NORMALIZED_LINES_SQL,
    "read_games": G.READ_GAMES_SQL,
    "games_with_tags": G.GAMES_WITH_TAGS_SQL,
    "word_count": J.WORD_COUNT_SQL,
    "word_count_archive_text": J.WORD_COUNT_ARCHIVE_TEXT_SQL,
    "word_count_documents": J.WORD_COUNT_DOCUMENTS_SQL,
    "outcome_counts": CTE + J.OUTCOME_COUNTS_QUERY,
    "outcome_share": CTE + J.OUTCOME_SHARE_QUERY,
    "player_rates_finished": CTE + J.PLAYER_RATES_FINISHED_QUERY,
    "ply_distribution": CTE + J.PLY_DISTRIBUTION_QUERY,
    "ply_distribution_numeric": CTE + J.PLY_DISTRIBUTION_NUMERIC_QUERY,
    "player_rates_all": CTE + J.PLAYER_RATES_ALL_QUERY,
    "top_words": J.TOP_WORDS_SQL,
    "merge_game_exports": X.MERGE_GAME_EXPORTS_SQL,
    "exports_as_games": X.EXPORTS_AS_GAMES_SQL,
    "outcome_counts_exports": X.MERGED_EXPORTS_CTE + J.OUTCOME_COUNTS_QUERY,
    "outcome_share_exports": X.MERGED_EXPORTS_CTE + J.OUTCOME_SHARE_QUERY,
    "ply_distribution_exports": X.MERGED_EXPORTS_CTE + J.PLY_DISTRIBUTION_QUERY,
    "player_rates_exports": X.MERGED_EXPORTS_CTE + J.PLAYER_RATES_ALL_QUERY,
    "fill_missing_ratings": CTE + players.FILL_MISSING_RATINGS_QUERY,
    "league_table": league.LEAGUE_TABLE_SQL,
    "stream_corrected_scores": corrected_scores.CORRECTED_SCORES_SQL,
    "write_kv_text": SHARE_LINES,
    "write_games_pgn": CTE + "SELECT white, black, result, ply FROM games",
}
for _name in ["outcome_share_by_site", "outcome_share_by_month", "player_rates_overall", "player_points",
              "head_to_head", "termination_reason_counts", "game_length_by_outcome", "eco_outcome_share",
              "time_control_outcome_share", "rating_gap_outcomes", "computer_vs_human_outcomes",
              "top_players_by_games", "player_activity_by_month", "first_move_counts", "rate_invariant_check",
              "player_game_rows", "player_outcome_tally", "opening_trend_by_month", "event_outcome_share",
              "player_rates_by_event"]:
    CASES[_name] = CTE + getattr(R, _name.upper() + "_QUERY")
for _name in ["validate_games", "dedupe_games", "file_ingest_summary", "late_games_report"]:
    CASES[_name] = CTE + getattr(Q, _name.upper() + "_QUERY")
for _name in ["tokenize_words", "tokenize_delimited", "outcome_counts_as_written", "outcome_share_tag_lines",
              "ply_distribution_tag_lines", "extract_loose_tag", "player_rates_all_as_written"]:
    CASES[_name] = getattr(LJ, _name.upper() + "_SQL")
for _name in ["line_context_fill", "tag_value_counts"]:
    CASES[_name] = CTE + getattr(LJ, _name.upper() + "_QUERY")
CASES["approx_top_words"] = ("SELECT word, n AS n_est FROM (" + J.WORD_COUNT_SQL + ") "
                             "WHERE n >= 0.001 * (SELECT sum(n) FROM (" + J.WORD_COUNT_SQL + "))")

# The full set runs on the smallest tables; the core jobs also on the tables with
# nulls, repeated rows and repeated keys.
CORE = ["normalize_archives", "read_games", "games_with_tags", "outcome_counts", "outcome_share",
        "player_rates_finished", "ply_distribution", "player_rates_all", "merge_game_exports",
        "player_rates_all_as_written", "outcome_counts_as_written", "dedupe_games", "file_ingest_summary",
        "fill_missing_ratings", "league_table", "stream_corrected_scores"]
PARAMS = [("sf0.001", n) for n in sorted(CASES)] + [("odd", n) for n in CORE]


@pytest.mark.parametrize("folder,name", PARAMS)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same(getattr(W, name)(spark, base), duck(base), CASES[name])


def test_daily_counts_reference_is_consistent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = duck(base)
    rows = con.execute(CTE + S.DAILY_OUTCOME_COUNTS_QUERY).fetchall()
    total = con.execute(CTE + "SELECT count(*) FROM games_with_tags WHERE game_date IS NOT NULL "
                        "AND result IN ('1-0', '0-1', '1/2-1/2', '*')").fetchall()[0][0]
    assert sum(r[2] for r in rows) == total
