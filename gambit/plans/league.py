"""League tables: the points, tie-break and place of every player in each season."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.outcomes import FINISHED_RESULTS, encode_outcome
from gambit.operators.games import GAMES_REFERENCE_CTE, player_game_rows
from gambit.sources import fs

#: What separates the season from the round in a game's event.
ROUND = " - Round "


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on columns of the same names, where NULL is a season like any other."""
    named = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys])
    return left.join(named, same).drop(*[f"{k}_" for k in keys])


def season_tables(games: DataFrame) -> DataFrame:
    """(season, player, games, points, tiebreak, place) over finished games between two players.

    A win is one point and a draw half a point. The tie-break adds up the final points of each opponent, in full for a win and by half
    for a draw. Games are first added up by pair of players; that table is written and read for both sums.
    """
    finished = games.where((F.col("white") != F.col("black")) & F.col("result").isin(*FINISHED_RESULTS)).select(
        F.substring_index("event", ROUND, 1).alias("season"), "white", "black", "result")
    rows = player_game_rows(finished, keep=("season", "white", "black"))
    opponent = F.when(F.col("colour") == "white", F.col("black")).otherwise(F.col("white"))
    pairs, _ = fs.materialize(rows.groupBy("season", "player", opponent.alias("opponent")).agg(
        F.count(F.lit(1)).alias("games"), F.sum(encode_outcome("outcome")).alias("score")), "season_pairs")
    finals = pairs.groupBy("season", F.col("player").alias("opponent")).agg(F.sum("score").alias("opponent_points"))
    table, _ = fs.materialize(_join(pairs, finals, ["season", "opponent"]).groupBy("season", "player").agg(
        F.sum("games").alias("games"), F.sum("score").alias("points"),
        F.sum(F.col("score") * F.col("opponent_points")).alias("tiebreak")), "season_points")
    return _join(table, _places(table), ["season", "points", "tiebreak"]).select(
        "season", "player", "games", "points", "tiebreak", "place")


def _places(table: DataFrame) -> DataFrame:
    """(season, points, tiebreak, place): 1 plus the number of the season's players above.

    Players who are equal in both are counted first. They are then ranked by points, and within equal points by tie-break, so no
    task sorts all players of a season.
    """
    equal = table.groupBy("season", "points", "tiebreak").agg(F.count(F.lit(1)).alias("players"))
    more = Window.partitionBy("season").orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    above = equal.groupBy("season", "points").agg(F.sum("players").alias("players")).select(
        "season", "points", F.coalesce(F.sum("players").over(more), F.lit(0)).alias("above"))
    higher = Window.partitionBy("season", "points").orderBy(F.desc("tiebreak")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = equal.withColumn("level", F.coalesce(F.sum("players").over(higher), F.lit(0)))
    return _join(ranked, above, ["season", "points"]).select(
        "season", "points", "tiebreak", (F.lit(1) + F.col("above") + F.col("level")).cast("bigint").alias("place"))


# Reference SQL (DuckDB) over the view league_lines; the CTE's join with the file table finds none of these files.
LEAGUE_TABLE_SQL = GAMES_REFERENCE_CTE.replace("pgn_lines", "league_lines") + """
, once AS (
  SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM games_with_tags
), sides AS (
  SELECT string_split(event, ' - Round ')[1] AS season, unnest([white, black]) AS player, unnest([black, white]) AS opponent,
         unnest(CASE result WHEN '1-0' THEN [1.0, 0.0] WHEN '0-1' THEN [0.0, 1.0] ELSE [0.5, 0.5] END)::DOUBLE AS score
  FROM once WHERE white <> black AND result IN ('1-0', '0-1', '1/2-1/2')
), points AS (
  SELECT season, player, count(*)::BIGINT AS games, sum(score) AS points FROM sides GROUP BY ALL
), tiebreaks AS (
  SELECT s.season, s.player, sum(s.score * p.points) AS tiebreak
  FROM sides s JOIN points p ON p.season IS NOT DISTINCT FROM s.season AND p.player = s.opponent GROUP BY ALL
)
SELECT p.season, p.player, games, points, tiebreak,
       rank() OVER (PARTITION BY p.season ORDER BY points DESC, tiebreak DESC)::BIGINT AS place
FROM points p JOIN tiebreaks t ON t.player = p.player AND t.season IS NOT DISTINCT FROM p.season
"""
