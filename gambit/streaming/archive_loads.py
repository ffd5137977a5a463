"""Archive files loaded as they arrive, each one whole and exactly once, with results kept current.

A row of the file table announces that all lines of an archive file are there. The stream over that table starts the
loads; what has been loaded is read from the commit log, so stops, restarts and file times don't matter.

All files that wait are parsed in one pass over the lines, however many there are. Each row that the pass writes bears the number of the
commit that will make it visible. The commits follow one by one, in the order of upload: each adds the games of some files and the
counts that they contribute to a running result. The result is the sum of these counts, which every few passes are added up into one table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gambit.functions.outcomes import is_unlettered_result, label_outcome
from gambit.operators.aggregates import count_by_key, tally_outcomes
from gambit.operators.games import archive_game_tags, archive_games, player_game_rows
from gambit.sources import commits
from gambit.streaming.text_stream import ANY_AGE

#: Passes after which the counts so far are added up.
COMPACT_EVERY = 16


@dataclass(frozen=True)
class Load:
    """What is loaded of each archive file: its games, and optionally counts for a running result.

    ``games`` takes lines and the file table. ``tally`` takes games and the columns to count by besides its own keys, and gives one
    row per key with counts that can be added up; ``keys`` names the key columns.
    """

    games: Callable[[DataFrame, DataFrame], DataFrame] = archive_games
    tally: Callable[[DataFrame, list[str]], DataFrame] | None = None
    keys: tuple[str, ...] = ()


def outcome_tally(games: DataFrame, by: list[str]) -> DataFrame:
    """(outcome, n) as the outcome-count job labels games."""
    labelled = games.select(*by, label_outcome("result", "star_is_draw").alias("outcome"))
    return count_by_key(labelled.where(F.col("outcome").isNotNull()), [*by, "outcome"])


def player_tally(games: DataFrame, by: list[str]) -> DataFrame:
    """Per player and colour: counted games, wins, losses and draws."""
    rows = player_game_rows(games.where(is_unlettered_result("result")), keep=by)
    return tally_outcomes(rows.where(F.col("player").isNotNull()), [*by, "player", "colour"])


def daily_tally(games: DataFrame, by: list[str]) -> DataFrame:
    """(day, outcome, n) over dated games."""
    labelled = games.where(F.col("game_date").isNotNull()).select(
        *by, F.col("game_date").alias("day"), label_outcome("result", "star_is_draw").alias("outcome"))
    return count_by_key(labelled.where(F.col("outcome").isNotNull()), [*by, "day", "outcome"])


GAMES = Load()
OUTCOME_COUNTS = Load(tally=outcome_tally, keys=("outcome",))
PLAYER_TALLIES = Load(tally=player_tally, keys=("player", "colour"))
DAILY_COUNTS = Load(
    games=lambda lines, files: archive_game_tags(lines, ("game_date", "result"), files), tally=daily_tally, keys=("day", "outcome"))


def _totals(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def _turns(waiting: DataFrame, first: int, files_at_once: int) -> DataFrame:
    """(file_id, number, place): each file's place in the order of upload, ties by file_id, and its commit, from ``first`` on."""
    # In a struct, a missing time comes first.
    ordered = waiting.groupBy("file_id").agg(F.min(F.struct("uploaded_at")).alias("at")).orderBy("at", "file_id").select("file_id")
    placed = ordered.rdd.zipWithIndex().map(lambda r: (r[0][0], first + r[1] // files_at_once, r[1]))
    return waiting.sparkSession.createDataFrame(placed, "file_id bigint, number bigint, place bigint")


def _passes(log: DataFrame) -> list[str]:
    """Folders of the passes that have a commit, oldest first."""
    return [r.folder for r in log.groupBy("folder").agg(F.min("number").alias("first")).orderBy("first").collect()]


def _committed(spark: SparkSession, root: str, log: DataFrame, passes: list[str], name: str) -> DataFrame:
    """The rows that these passes have written under ``name``, without those whose commit was never made."""
    rows = spark.read.parquet(*[f"{root}/{p}/{name}" for p in passes])
    return rows.join(log.select("folder", "number"), ["folder", "number"], "left_semi").drop("folder", "number")


def _result(spark: SparkSession, root: str, log: DataFrame, passes: list[str], load: Load) -> DataFrame:
    # Every few passes, one also holds the sum of all before it.
    summed = (len(passes) - 1) // COMPACT_EVERY * COMPACT_EVERY
    parts = _committed(spark, root, log, passes[summed:], "tally")
    return _totals(parts.unionByName(spark.read.parquet(f"{root}/{passes[summed]}/tally_before")) if summed else parts, load.keys)


def load_arrived(spark: SparkSession, root: str, files: DataFrame, lines: DataFrame, load: Load, files_at_once: int = 64) -> int:
    """Load the archive files of ``files`` that are not in the log under ``root`` yet; return the number of commits.

    Files are taken in the order of their upload, ties by file_id, some with each commit. After a stop, the next call takes the
    uncommitted ones first. The lines are read once, so the time for a backlog grows with its lines only.
    """
    log = commits.log(spark, root)
    loaded = log.select(F.explode("files").alias("file_id"))
    waiting = files.where(F.col("file_id").isNotNull()).join(loaded, "file_id", "left_anti")
    low, high = waiting.agg(F.min("file_id"), F.max("file_id")).first()
    if low is None:
        return 0
    folder = commits.new_folder()
    path = f"{root}/{folder}"
    _turns(waiting, log.count(), files_at_once).write.parquet(f"{path}/turns")
    turns = spark.read.parquet(f"{path}/turns")
    mark = turns.select("file_id", "number", F.lit(folder).alias("folder"))
    # The range lets a few new files be found without reading all lines.
    new = lines.where(F.col("file_id").between(low, high)).join(turns.select("file_id"), "file_id", "left_semi")
    load.games(new, files).join(mark, "file_id").write.parquet(f"{path}/games")
    if load.tally:
        load.tally(spark.read.parquet(f"{path}/games"), ["folder", "number"]).write.parquet(f"{path}/tally")
        passes = _passes(log)
        if passes and len(passes) % COMPACT_EVERY == 0:
            _result(spark, root, log, passes, load).write.parquet(f"{path}/tally_before")
    made = 0
    for number, group in groupby(turns.orderBy("place").toLocalIterator(), lambda r: r.number):
        commits.commit(spark, root, number, folder, files=[r.file_id for r in group])
        made += 1
    return made


def start(spark: SparkSession, files_path: str, lines_path: str, root: str, load: Load = GAMES, files_at_once: int = 64,
          available_now: bool = True) -> StreamingQuery:
    """Load archive files whenever the file table grows. With ``available_now``, load what has arrived and stop."""
    schema = spark.read.parquet(files_path).schema

    def arrived(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        load_arrived(session, root, session.read.parquet(files_path), session.read.parquet(lines_path), load, files_at_once)

    # As a pattern, since a stream's plain path can't be a table of a single file.
    stream = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(f"{files_path}*")
    writer = stream.writeStream.foreachBatch(arrived).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def loaded_games(spark: SparkSession, root: str) -> DataFrame:
    """The games of all committed loads, of which there must be one."""
    log = commits.log(spark, root)
    return _committed(spark, root, log, _passes(log), "games")


def current_result(spark: SparkSession, root: str, load: Load) -> DataFrame:
    """The running result of all committed loads, of which there must be one."""
    log = commits.log(spark, root)
    return _result(spark, root, log, _passes(log), load)


# Reference SQL (DuckDB) of the daily counts, over the games CTE.
DAILY_OUTCOME_COUNTS_QUERY = """
SELECT game_date AS day, outcome, count(*)::BIGINT AS n FROM (
  SELECT game_date, CASE result WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black'
                                WHEN '1/2-1/2' THEN 'Draw' WHEN '*' THEN 'Draw' END AS outcome
  FROM games_with_tags WHERE game_date IS NOT NULL) WHERE outcome IS NOT NULL GROUP BY 1, 2
"""
