"""Reports on players across games: streaks, profiles, missing ratings, and one name for the spellings of a handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.outcomes import FINISHED_RESULTS
from gambit.operators.carry import carry_forward
from gambit.operators.games import player_game_rows

# Column that counts each outcome of a player's games.
_RECORD = {"win": "wins", "loss": "losses", "draw": "draws"}


def winning_streaks(games: DataFrame) -> DataFrame:
    """(player, games, longest, first_day, last_day): each player's longest run of wins over finished, dated games.

    A player's games are in order of game_date, game_time (NULL first), file_id and line_no. The games of one minute are first
    summed up: wins at the start, at the end, and in the longest run. Whole minutes are then joined to streaks, so a
    task holds a row for each minute that an account has played in, never its games.
    """
    finished = games.where(
        F.col("result").isin(*FINISHED_RESULTS) & F.col("game_date").isNotNull() & ~F.col("white").eqNullSafe(F.col("black")))
    rows = player_game_rows(finished, keep=("game_date", "game_time", "file_id", "line_no")).where(F.col("player").isNotNull())
    order = F.struct("game_time", "file_id", "line_no", (F.col("outcome") == "win").alias("won"))
    minutes = rows.groupBy("player", "game_date", F.substring("game_time", 1, 5).alias("minute")).agg(
        F.array_sort(F.collect_list(order)).alias("played"))
    # One letter per game: the runs of wins are the parts between the others.
    marks = F.array_join(F.transform("played", lambda g: F.when(g["won"], "w").otherwise("-")), "")
    runs = F.transform(F.split(marks, "-", -1), F.length)
    minutes = minutes.select("player", "game_date", "minute", F.size("played").alias("n"), runs.alias("runs"))
    earlier = Window.partitionBy("player").orderBy("game_date", "minute").rowsBetween(Window.unboundedPreceding, -1)
    # Streaks that reach over minutes are numbered by the breaks before them; a minute without a break only lengthens one.
    broken = F.size("runs") > 1
    streak = F.coalesce(F.count_if(broken).over(earlier), F.lit(0))
    numbered = minutes.withColumn("streak", streak)
    parts = numbered.select("player", "game_date", "n", F.inline(F.when(broken, F.array(
        F.struct(F.col("streak").alias("streak"), F.col("runs")[0].alias("wins")),
        F.struct((F.col("streak") + 1).alias("streak"), F.element_at("runs", -1).alias("wins")),
        F.struct(F.lit(None).cast("bigint").alias("streak"), F.array_max("runs").alias("wins")),
    )).otherwise(F.array(F.struct(F.col("streak").alias("streak"), F.col("runs")[0].alias("wins"))))))
    day = F.unix_date("game_date")
    won = F.col("wins") > 0
    # Runs inside a minute stand for themselves; only the longest of a day can matter.
    streaks = parts.groupBy("player", "streak", F.when(F.col("streak").isNull(), F.col("game_date")).alias("day")).agg(
        F.when(F.col("streak").isNull(), F.max("wins")).otherwise(F.sum("wins")).alias("wins"),
        F.min(F.when(won, day)).alias("first"), F.max(F.when(won, day)).alias("last"))
    # The longest streak; among equals the one that starts first, and so ends first.
    best = streaks.groupBy("player").agg(F.max(F.struct("wins", (-F.col("first")).alias("first"), (-F.col("last")).alias("last"))).alias("best"))
    counts = minutes.groupBy("player").agg(F.sum("n").cast("bigint").alias("games"))
    return counts.join(best, "player").select(
        "player", "games", F.col("best.wins").cast("bigint").alias("longest"),
        *[F.when(F.col("best.wins") > 0, F.date_from_unix_date((-F.col(f"best.{end}")).cast("int"))).alias(f"{end}_day")
          for end in ("first", "last")])


def resolve_handles(*games: DataFrame) -> DataFrame:
    """(handle, games, player): every spelling of a handle, and the most frequent one of its group.

    Spellings are of one player if they are equal in lower case and without outer spaces. Of equally frequent
    ones, the smallest in code-point order names the player.
    """
    counts = None
    for table in games:
        handles = table.select(F.explode(F.array("white", "black")).alias("handle")).where(F.col("handle").isNotNull())
        found = handles.groupBy("handle").agg(F.count(F.lit(1)).alias("games"))
        counts = found if counts is None else counts.unionByName(found)
    counts = counts.groupBy("handle").agg(F.sum("games").alias("games")).withColumn("same", F.lower(F.trim("handle")))
    names = counts.groupBy("same").agg(F.min(F.struct((-F.col("games")).alias("rank"), "handle")).alias("first"))
    return counts.join(names, "same").select("handle", "games", F.col("first.handle").alias("player"))


def profiles(games: DataFrame, names: DataFrame) -> DataFrame:
    """One row per player over all their games: record, active dates, favourite openings, main rival and best win.

    ``names`` maps each ``handle`` to its ``player``; games of a player against themselves are left out. Each game counts towards two
    choices of each player, the rival and the opening. These counts combine in each task, and the record is the sum over the
    rivals, so a busy account costs no task more than the number of its opponents.
    """
    for side in ("white", "black"):
        named = names.select(F.col("handle").alias(side), F.col("player").alias(f"{side}_player"))
        games = games.join(named, side).drop(side).withColumnRenamed(f"{side}_player", side)
    played = games.where(F.col("white") != F.col("black"))
    rows = player_game_rows(played, keep=("white", "black", "white_elo", "black_elo", "game_date", "eco"))
    is_white, won = F.col("colour") == "white", F.col("outcome") == "win"
    beaten = F.when(won, F.when(is_white, F.col("black_elo")).otherwise(F.col("white_elo")))
    opponent = F.when(is_white, F.col("black")).otherwise(F.col("white"))
    choices = rows.select("player", "outcome", "game_date", beaten.alias("beaten"), F.inline(F.array(
        F.struct(F.lit("rival").alias("choice"), opponent.alias("value")),
        F.struct(F.concat("colour", F.lit("_opening")).alias("choice"), F.col("eco").alias("value")))))
    counts = choices.groupBy("player", "choice", "value").agg(
        F.count(F.lit(1)).alias("games"), *[F.count_if(F.col("outcome") == o).alias(n) for o, n in _RECORD.items()],
        F.min("game_date").alias("first_day"), F.max("game_date").alias("last_day"), F.max("beaten").alias("best_win"))

    def overall(total, column: str):
        return total(F.when(F.col("choice") == "rival", F.col(column))).alias(column)

    def favourite(choice: str):
        wanted = (F.col("choice") == choice) & F.col("value").isNotNull()
        return F.min(F.when(wanted, F.struct(-F.col("games"), "value")))["value"].alias(choice)

    return counts.groupBy("player").agg(
        *[overall(F.sum, c) for c in ("games", *_RECORD.values())], overall(F.min, "first_day"), overall(F.max, "last_day"),
        *[favourite(c) for c in ("white_opening", "black_opening", "rival")], overall(F.max, "best_win"))


def fill_missing_ratings(games: DataFrame) -> DataFrame:
    """Games with each missing rating replaced by the player's latest one known before the game, where there is one.

    Returns file_id, line_no, white, black, white_elo, black_elo, white_filled and black_filled. A player's games, both colours
    together, are in order of game_date, game_time (NULL first), file_id and line_no. Undated games and those of a player against
    themselves stay as they are and fill no others. Ratings are carried forward minute by minute, so no task
    sorts all games of a busy account. ``games`` is read twice.
    """
    counted = F.col("game_date").isNotNull() & ~F.coalesce(F.col("white") == F.col("black"), F.lit(False))
    sides = games.where(counted).select("file_id", "line_no", "game_date", "game_time", F.inline(F.array(*[
        F.struct(F.lit(side).alias("colour"), F.col(side).alias("player"), F.col(f"{side}_elo").alias("stated"))
        for side in ("white", "black")]))).where(F.col("player").isNotNull())
    # A minute's text sorts as its games do; a day's games without a time come first.
    minute = F.concat(F.col("game_date").cast("string"), F.coalesce(F.concat(F.lit(" "), F.substring("game_time", 1, 5)), F.lit("")))
    known = carry_forward(
        sides.withColumn("minute", minute).withColumn("known", F.col("stated")), ["known"], ["player"],
        ["game_date", "game_time", "file_id", "line_no"], block_col="minute")
    found = known.where(F.col("stated").isNull() & F.col("known").isNotNull()).groupBy("file_id", "line_no").agg(
        *[F.max(F.when(F.col("colour") == side, F.col("known"))).alias(f"{side}_known") for side in ("white", "black")])
    return games.join(found, ["file_id", "line_no"], "left").select(
        "file_id", "line_no", "white", "black",
        *[F.coalesce(f"{side}_elo", f"{side}_known").alias(f"{side}_elo") for side in ("white", "black")],
        *[F.col(f"{side}_known").isNotNull().alias(f"{side}_filled") for side in ("white", "black")])


# Reference SQL (DuckDB) over the games CTE and the view game_exports.
RESOLVE_HANDLES_QUERY = """
SELECT handle, games, first_value(handle) OVER (
         PARTITION BY lower(trim(handle, ' ')) ORDER BY games DESC, handle COLLATE "C") AS player
FROM (
  SELECT handle, count(*)::BIGINT AS games FROM (
    SELECT white AS handle FROM games UNION ALL SELECT black FROM games
    UNION ALL SELECT white FROM game_exports UNION ALL SELECT black FROM game_exports)
  WHERE handle IS NOT NULL GROUP BY handle)
"""

FILL_MISSING_RATINGS_QUERY = """
, sides AS (
  SELECT file_id, line_no, game_date, game_time, white AS player, white_elo AS elo FROM games_with_tags
  WHERE game_date IS NOT NULL AND white IS DISTINCT FROM black AND white IS NOT NULL
  UNION ALL
  SELECT file_id, line_no, game_date, game_time, black, black_elo FROM games_with_tags
  WHERE game_date IS NOT NULL AND white IS DISTINCT FROM black AND black IS NOT NULL
), known AS (
  SELECT file_id, line_no, player, last_value(elo IGNORE NULLS) OVER (
           PARTITION BY player ORDER BY game_date, game_time NULLS FIRST, file_id, line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS elo
  FROM sides
)
SELECT g.file_id, g.line_no, g.white, g.black,
       coalesce(g.white_elo, w.elo) AS white_elo, coalesce(g.black_elo, b.elo) AS black_elo,
       g.white_elo IS NULL AND w.elo IS NOT NULL AS white_filled, g.black_elo IS NULL AND b.elo IS NOT NULL AS black_filled
FROM games_with_tags g
LEFT JOIN known w ON w.file_id = g.file_id AND w.line_no = g.line_no AND w.player = g.white
LEFT JOIN known b ON b.file_id = g.file_id AND b.line_no = g.line_no AND b.player = g.black
"""
