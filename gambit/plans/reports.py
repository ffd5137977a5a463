"""Reports over the games tables: shares per site, month, opening, time control,
rating gap and computer flags; player activity and head-to-head records; game
lengths, first moves, termination reasons; top-k lists; tally law checks.

Inputs are ``games`` (read_games) or ``tagged`` (games_with_tags) DataFrames.
Every report is one or two grouped aggregates with map-side partial
aggregation; top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.format import round_half_up
from gambit.functions.outcomes import FINISHED_RESULTS, is_unlettered_result, label_outcome
from gambit.operators.aggregates import share_of_total, tally_outcomes
from gambit.operators.games import player_game_rows



def _finished():
    """Results of a finished game: exactly 1-0, 0-1 or 1/2-1/2."""
    return F.col("result").isin(*FINISHED_RESULTS)


def _labelled(tagged: DataFrame, *keep: str) -> DataFrame:
    return tagged.where(is_unlettered_result("result")).select(*keep, label_outcome("result").alias("outcome"))


def outcome_share_by(tagged: DataFrame, key: str, key_expr=None) -> DataFrame:
    """(key, outcome, n, share) with share = n / counted games of that key, a double."""
    src = tagged if key_expr is None else tagged.withColumn(key, key_expr)
    counts = _labelled(src, key).groupBy(key, "outcome").agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, within=[key])


def outcome_share_by_site(tagged: DataFrame) -> DataFrame:
    return outcome_share_by(tagged, "site")


def outcome_share_by_month(tagged: DataFrame) -> DataFrame:
    """Month of play ('YYYY-MM' of game_date), whatever file the game came in."""
    return outcome_share_by(tagged, "month", F.date_format("game_date", "yyyy-MM"))


def player_rates_overall(games: DataFrame) -> DataFrame:
    """Per player, both colours together: games, finished, rates over finished, rounded half up."""
    rows = player_game_rows(games, keep=()).where(F.col("player").isNotNull())
    t = tally_outcomes(rows, keys=["player"])
    finished = F.col("wins") + F.col("losses") + F.col("draws")
    t = t.withColumn("finished", finished).where(F.col("finished") > 0)
    return t.select(
        "player", "games", "finished",
        *[round_half_up(F.col(c) / F.col("finished")).alias(r)
          for c, r in (("wins", "win_rate"), ("losses", "loss_rate"), ("draws", "draw_rate"))],
    )


def player_points(games: DataFrame) -> DataFrame:
    """Per (player, colour): finished games, points (win 1, draw 0.5) and score = points / finished."""
    rows = player_game_rows(games, keep=()).where(F.col("player").isNotNull() & F.col("outcome").isNotNull())
    agg = rows.groupBy("player", "colour").agg(
        F.count(F.lit(1)).alias("finished"),
        (F.count_if(F.col("outcome") == "win") + F.lit(0.5) * F.count_if(F.col("outcome") == "draw")).alias("points"),
    )
    return agg.withColumn("score", F.col("points") / F.col("finished"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Per ordered (white, black) pair: games, white_wins, black_wins, draws."""
    pairs = games.where(F.col("white").isNotNull() & F.col("black").isNotNull())
    return pairs.groupBy("white", "black").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "1-0").alias("white_wins"),
        F.count_if(F.col("result") == "0-1").alias("black_wins"),
        F.count_if(F.col("result") == "1/2-1/2").alias("draws"),
    )


# Text between the last '{' of the movetext and the first '}' after it.
CLOSING_COMMENT_PATTERN = r"(?s)\{([^{}]*)\}[^{]*\z"


def termination_reason_counts(tagged: DataFrame) -> DataFrame:
    """(result, reason, n): reason from the closing '{...}' comment of the movetext."""
    mt = F.col("movetext")
    reason = F.when(mt.rlike(CLOSING_COMMENT_PATTERN), F.regexp_extract(mt, CLOSING_COMMENT_PATTERN, 1))
    return tagged.groupBy("result", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def game_length_by_outcome(games: DataFrame) -> DataFrame:
    """Per outcome label: games, min_ply, max_ply, mean_ply over games with a ply count."""
    src = games.where(F.col("ply_count").isNotNull())
    return _labelled(src, "ply_count").groupBy("outcome").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("ply_count").alias("min_ply"),
        F.max("ply_count").alias("max_ply"),
        F.avg(F.col("ply_count").cast("double")).alias("mean_ply"),
    )


def _finished_by(tagged: DataFrame, *keys) -> DataFrame:
    return tagged.where(_finished()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("result") == "1-0").alias("white_wins"),
        F.count_if(F.col("result") == "0-1").alias("black_wins"),
        F.count_if(F.col("result") == "1/2-1/2").alias("draws"),
    )


def _white_score():
    return (F.col("white_wins") + F.lit(0.5) * F.col("draws")) / F.col("games")


def eco_outcome_share(tagged: DataFrame) -> DataFrame:
    """Per ECO code: finished games, White's score and the draw share."""
    t = _finished_by(tagged, "eco")
    return t.select("eco", "games", _white_score().alias("white_score"),
                    (F.col("draws") / F.col("games")).alias("draw_share"))


def time_control_outcome_share(tagged: DataFrame) -> DataFrame:
    """Per time control: finished games and the shares of White wins, Black wins and draws."""
    t = _finished_by(tagged, "time_control")
    return t.select("time_control", "games",
                    *[(F.col(c) / F.col("games")).alias(c) for c in ("white_wins", "black_wins", "draws")])


def rating_gap_outcomes(tagged: DataFrame) -> DataFrame:
    """White's score per 100-point bucket of white_elo - black_elo (floor: -150 falls in -200)."""
    rated = tagged.where(F.col("white_elo").isNotNull() & F.col("black_elo").isNotNull())
    bucket = (F.floor((F.col("white_elo") - F.col("black_elo")) / F.lit(100)) * 100).cast("int")
    t = _finished_by(rated.withColumn("bucket", bucket), "bucket")
    return t.select("bucket", "games", _white_score().alias("white_score"))


def computer_vs_human_outcomes(tagged: DataFrame) -> DataFrame:
    """Per (white_is_comp, black_is_comp): finished games and result counts."""
    return _finished_by(tagged, "white_is_comp", "black_is_comp")


def opening_trend_by_month(tagged: DataFrame) -> DataFrame:
    """Per (eco, month of play): finished games and White's score, to follow openings over time.

    Late-arriving games count in the month they were played; undated games are left out.
    """
    dated = tagged.where(F.col("game_date").isNotNull()).withColumn("month", F.date_format("game_date", "yyyy-MM"))
    t = _finished_by(dated, "eco", "month")
    return t.select("eco", "month", "games", _white_score().alias("white_score"))


def player_rates_by_event(tagged: DataFrame) -> DataFrame:
    """Per (player, event): finished games and win/loss/draw rates over them, rounded half up.

    Both colours count; an event is the raw Event tag value (NULL is a group).
    """
    rows = player_game_rows(tagged, keep=("event",)).where(F.col("player").isNotNull() & F.col("outcome").isNotNull())
    t = tally_outcomes(rows, keys=["player", "event"])
    return t.select(
        "player", "event", F.col("games").alias("finished"),
        *[round_half_up(F.col(c) / F.col("games")).alias(r)
          for c, r in (("wins", "win_rate"), ("losses", "loss_rate"), ("draws", "draw_rate"))],
    )


def event_outcome_share(tagged: DataFrame) -> DataFrame:
    """(event, outcome, n, share) per Event tag value, e.g. rated versus casual play."""
    return outcome_share_by(tagged, "event")


def top_k(counts: DataFrame, k: int, value: str, key: str, rank: str = "rank") -> DataFrame:
    """The k rows with largest ``value`` (ties by ``key`` ascending), numbered from 1.

    ``orderBy().limit()`` is a distributed top-k (per-partition take-ordered,
    then a merge of at most k rows per partition); the final numbering runs on
    those k rows only.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())).cast("int"))


def top_words(word_counts: DataFrame, k: int = 100) -> DataFrame:
    return top_k(word_counts, k, "n", "word")


def top_players_by_games(games: DataFrame, k: int = 20) -> DataFrame:
    rows = player_game_rows(games, keep=()).where(F.col("player").isNotNull())
    counts = rows.groupBy("player").agg(F.count(F.lit(1)).alias("games"))
    return top_k(counts, k, "games", "player")


def player_activity_by_month(tagged: DataFrame) -> DataFrame:
    """Games per (player, month of play), both colours together."""
    dated = tagged.where(F.col("game_date").isNotNull()).withColumn("month", F.date_format("game_date", "yyyy-MM"))
    rows = dated.select("month", F.explode(F.array("white", "black")).alias("player"))
    return rows.where(F.col("player").isNotNull()).groupBy("player", "month").agg(F.count(F.lit(1)).alias("games"))


def first_move_counts(tagged: DataFrame) -> DataFrame:
    """How often each first White move occurs (movetext tokens split at single spaces)."""
    tokens = F.split(F.col("movetext"), " ")
    first = F.when(F.try_element_at(tokens, F.lit(1)) == "1.", F.try_element_at(tokens, F.lit(2)))
    return tagged.groupBy(first.alias("first_move")).agg(F.count(F.lit(1)).alias("n"))


def rate_invariant_check(games: DataFrame) -> DataFrame:
    """Laws of the unpivoted player rows, one row per check: left, right and ok.

    Both sides come from one aggregation over the player rows and the games,
    tagged and unioned, so the games are read once per side.
    """
    rows = player_game_rows(games, keep=()).select("colour", "outcome", F.lit("row").alias("kind"))
    gm = games.select(F.lit(None).cast("string").alias("colour"), F.lit(None).cast("string").alias("outcome"),
                      F.lit("game").alias("kind"))
    both = rows.unionByName(gm)

    def n(kind, colour=None, outcome=None):
        cond = F.col("kind") == kind
        if colour:
            cond = cond & (F.col("colour") == colour)
        if outcome:
            cond = cond & (F.col("outcome") == outcome)
        return F.count_if(cond)

    c = both.agg(
        n("row", "white", "win").alias("a1"), n("row", "black", "loss").alias("b1"),
        n("row", "black", "win").alias("a2"), n("row", "white", "loss").alias("b2"),
        n("row", "white", "draw").alias("a3"), n("row", "black", "draw").alias("b3"),
        n("row").alias("a4"), (F.lit(2) * n("game")).alias("b4"),
    )
    checks = F.array(
        *[F.struct(F.lit(name).alias("check"), F.col(a).alias("left"), F.col(b).alias("right"))
          for name, a, b in (("white_wins_vs_black_losses", "a1", "b1"), ("black_wins_vs_white_losses", "a2", "b2"),
                             ("draws_by_colour", "a3", "b3"), ("rows_vs_games", "a4", "b4"))]
    )
    return c.select(F.inline(checks)).withColumn("ok", F.col("left") == F.col("right"))


# Reference SQL (DuckDB) of the reports, over the games CTE.
_LABEL = ("CASE result WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black' WHEN '1/2-1/2' THEN 'Draw' "
          "ELSE result END")
_COUNTED = "result IS NOT NULL AND NOT regexp_matches(result, '[a-z]')"
_FIN = "result IN ('1-0', '0-1', '1/2-1/2')"

OUTCOME_SHARE_BY_SITE_QUERY = f"""
SELECT site, outcome, n, n / sum(n) OVER (PARTITION BY site) AS share FROM (
  SELECT site, {_LABEL} AS outcome, count(*)::BIGINT AS n FROM games_with_tags WHERE {_COUNTED} GROUP BY 1, 2)
"""

OUTCOME_SHARE_BY_MONTH_QUERY = f"""
SELECT month, outcome, n, n / sum(n) OVER (PARTITION BY month) AS share FROM (
  SELECT strftime(game_date, '%Y-%m') AS month, {_LABEL} AS outcome, count(*)::BIGINT AS n
  FROM games_with_tags WHERE {_COUNTED} GROUP BY 1, 2)
"""

_PLAYER_ROWS = """
  SELECT white AS player, 'white' AS colour,
         CASE result WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END AS o FROM games
  UNION ALL
  SELECT black, 'black', CASE result WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END
  FROM games
"""

PLAYER_RATES_OVERALL_QUERY = f"""
SELECT player, games, finished,
       floor(wins / finished * 100 + 0.5) / 100 AS win_rate,
       floor(losses / finished * 100 + 0.5) / 100 AS loss_rate,
       floor(draws / finished * 100 + 0.5) / 100 AS draw_rate
FROM (SELECT player, count(*)::BIGINT AS games, count(*) FILTER (WHERE o = 'win') AS wins, count(*) FILTER (WHERE o = 'loss') AS losses,
             count(*) FILTER (WHERE o = 'draw') AS draws, count(o)::BIGINT AS finished
      FROM ({_PLAYER_ROWS}) WHERE player IS NOT NULL GROUP BY player)
WHERE finished > 0
"""

PLAYER_POINTS_QUERY = f"""
SELECT player, colour, count(*)::BIGINT AS finished,
       (count(*) FILTER (WHERE o = 'win') + 0.5 * count(*) FILTER (WHERE o = 'draw'))::DOUBLE AS points,
       ((count(*) FILTER (WHERE o = 'win') + 0.5 * count(*) FILTER (WHERE o = 'draw')) / count(*))::DOUBLE AS score
FROM ({_PLAYER_ROWS}) WHERE player IS NOT NULL AND o IS NOT NULL GROUP BY player, colour
"""

PLAYER_GAME_ROWS_QUERY = """
SELECT file_id, line_no, 'white' AS colour, white AS player,
       CASE result WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END AS outcome FROM games
UNION ALL
SELECT file_id, line_no, 'black', black,
       CASE result WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END FROM games
"""

PLAYER_OUTCOME_TALLY_QUERY = f"""
SELECT player, colour, count(*)::BIGINT AS games, count(*) FILTER (WHERE o = 'win')::BIGINT AS wins,
       count(*) FILTER (WHERE o = 'loss')::BIGINT AS losses, count(*) FILTER (WHERE o = 'draw')::BIGINT AS draws
FROM ({_PLAYER_ROWS}) WHERE player IS NOT NULL GROUP BY player, colour
"""

HEAD_TO_HEAD_QUERY = """
SELECT white, black, count(*)::BIGINT AS games, count(*) FILTER (WHERE result = '1-0')::BIGINT AS white_wins,
       count(*) FILTER (WHERE result = '0-1')::BIGINT AS black_wins, count(*) FILTER (WHERE result = '1/2-1/2')::BIGINT AS draws
FROM games WHERE white IS NOT NULL AND black IS NOT NULL GROUP BY white, black
"""

TERMINATION_REASON_COUNTS_QUERY = r"""
SELECT result, CASE WHEN regexp_matches(movetext, '(?s)\{([^{}]*)\}[^{]*$')
                    THEN regexp_extract(movetext, '(?s)\{([^{}]*)\}[^{]*$', 1) END AS reason,
       count(*)::BIGINT AS n
FROM games_with_tags GROUP BY 1, 2
"""

GAME_LENGTH_BY_OUTCOME_QUERY = f"""
SELECT {_LABEL} AS outcome, count(*)::BIGINT AS games, min(ply_count) AS min_ply, max(ply_count) AS max_ply,
       avg(ply_count)::DOUBLE AS mean_ply
FROM games WHERE ply_count IS NOT NULL AND {_COUNTED} GROUP BY 1
"""

_FINISHED_COUNTS = f"""count(*)::BIGINT AS games, count(*) FILTER (WHERE result = '1-0')::BIGINT AS white_wins,
       count(*) FILTER (WHERE result = '0-1')::BIGINT AS black_wins, count(*) FILTER (WHERE result = '1/2-1/2')::BIGINT AS draws"""

ECO_OUTCOME_SHARE_QUERY = f"""
SELECT eco, games, (white_wins + 0.5 * draws) / games AS white_score, draws / games AS draw_share
FROM (SELECT eco, {_FINISHED_COUNTS} FROM games_with_tags WHERE {_FIN} GROUP BY eco)
"""

TIME_CONTROL_OUTCOME_SHARE_QUERY = f"""
SELECT time_control, games, white_wins / games AS white_wins, black_wins / games AS black_wins, draws / games AS draws
FROM (SELECT time_control, {_FINISHED_COUNTS} FROM games_with_tags WHERE {_FIN} GROUP BY time_control)
"""

RATING_GAP_OUTCOMES_QUERY = f"""
SELECT bucket, games, (white_wins + 0.5 * draws) / games AS white_score
FROM (SELECT CAST(floor((white_elo - black_elo) / 100) * 100 AS INT) AS bucket, {_FINISHED_COUNTS}
      FROM games_with_tags WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND {_FIN} GROUP BY 1)
"""

COMPUTER_VS_HUMAN_OUTCOMES_QUERY = f"""
SELECT white_is_comp, black_is_comp, {_FINISHED_COUNTS} FROM games_with_tags WHERE {_FIN} GROUP BY 1, 2
"""

OPENING_TREND_BY_MONTH_QUERY = f"""
SELECT eco, month, games, (white_wins + 0.5 * draws) / games AS white_score
FROM (SELECT eco, strftime(game_date, '%Y-%m') AS month, {_FINISHED_COUNTS}
      FROM games_with_tags WHERE game_date IS NOT NULL AND {_FIN} GROUP BY 1, 2)
"""

PLAYER_RATES_BY_EVENT_QUERY = """
SELECT player, event, count(*)::BIGINT AS finished,
       floor(count(*) FILTER (WHERE o = 'win') / count(*) * 100 + 0.5) / 100 AS win_rate,
       floor(count(*) FILTER (WHERE o = 'loss') / count(*) * 100 + 0.5) / 100 AS loss_rate,
       floor(count(*) FILTER (WHERE o = 'draw') / count(*) * 100 + 0.5) / 100 AS draw_rate
FROM (
  SELECT white AS player, event,
         CASE result WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END AS o
  FROM games_with_tags
  UNION ALL
  SELECT black, event, CASE result WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END
  FROM games_with_tags
) WHERE player IS NOT NULL AND o IS NOT NULL GROUP BY player, event
"""

EVENT_OUTCOME_SHARE_QUERY = f"""
SELECT event, outcome, n, n / sum(n) OVER (PARTITION BY event) AS share FROM (
  SELECT event, {_LABEL} AS outcome, count(*)::BIGINT AS n FROM games_with_tags WHERE {_COUNTED} GROUP BY 1, 2)
"""

TOP_PLAYERS_BY_GAMES_QUERY = f"""
SELECT player, games, CAST(row_number() OVER (ORDER BY games DESC, player COLLATE "C") AS INT) AS rank
FROM (SELECT player, count(*)::BIGINT AS games FROM ({_PLAYER_ROWS}) WHERE player IS NOT NULL GROUP BY player)
QUALIFY rank <= 20
"""

PLAYER_ACTIVITY_BY_MONTH_QUERY = """
SELECT player, month, count(*)::BIGINT AS games FROM (
  SELECT white AS player, strftime(game_date, '%Y-%m') AS month FROM games_with_tags WHERE game_date IS NOT NULL
  UNION ALL
  SELECT black, strftime(game_date, '%Y-%m') FROM games_with_tags WHERE game_date IS NOT NULL
) WHERE player IS NOT NULL GROUP BY 1, 2
"""

FIRST_MOVE_COUNTS_QUERY = """
SELECT CASE WHEN split_part(movetext, ' ', 1) = '1.' AND len(string_split(movetext, ' ')) >= 2
            THEN string_split(movetext, ' ')[2] END AS first_move, count(*)::BIGINT AS n
FROM games_with_tags GROUP BY 1
"""

RATE_INVARIANT_CHECK_QUERY = f"""
SELECT "check", "left", "right", "left" = "right" AS ok FROM (
  SELECT 'white_wins_vs_black_losses' AS "check",
         (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}) WHERE colour = 'white' AND outcome = 'win')::BIGINT AS "left",
         (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}) WHERE colour = 'black' AND outcome = 'loss')::BIGINT AS "right"
  UNION ALL SELECT 'black_wins_vs_white_losses',
         (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}) WHERE colour = 'black' AND outcome = 'win')::BIGINT,
         (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}) WHERE colour = 'white' AND outcome = 'loss')::BIGINT
  UNION ALL SELECT 'draws_by_colour',
         (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}) WHERE colour = 'white' AND outcome = 'draw')::BIGINT,
         (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}) WHERE colour = 'black' AND outcome = 'draw')::BIGINT
  UNION ALL SELECT 'rows_vs_games', (SELECT count(*) FROM ({PLAYER_GAME_ROWS_QUERY}))::BIGINT,
         (SELECT 2 * count(*) FROM games)::BIGINT)
"""
