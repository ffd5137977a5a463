"""Archive quality: validation with a quarantine, de-duplication of repeated
game blocks, per-file ingest summaries and late-game reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.outcomes import JOB_RESULTS
from gambit.functions.text import content_digest

# Columns that identify a game's content (everything but its place in the archive).
CONTENT_COLUMNS = (
    "game_no", "event", "site", "white", "black", "white_elo", "black_elo", "white_is_comp", "black_is_comp",
    "time_control", "game_date", "game_time", "eco", "ply", "result", "movetext",
)


def validation_reasons(tagged: DataFrame) -> DataFrame:
    """(file_id, line_no, valid, reason): the first failing check of each game.

    missing_player: white or black NULL or ''; bad_result: not exactly 1-0, 0-1,
    1/2-1/2 or *; no_movetext: the game was cut off after its tags.
    """
    reason = (F.when(F.col("white").isNull() | (F.col("white") == "") | F.col("black").isNull() | (F.col("black") == ""),
                     F.lit("missing_player"))
              .when(~F.coalesce(F.col("result").isin(*JOB_RESULTS), F.lit(False)), F.lit("bad_result"))
              .when(F.col("movetext").isNull(), F.lit("no_movetext")))
    return tagged.select("*", reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def validate_games(tagged: DataFrame) -> DataFrame:
    return validation_reasons(tagged).select("file_id", "line_no", "valid", "reason")


def write_validated(tagged: DataFrame, table_path: str) -> tuple[str, str]:
    """Check every game once and write the result partitioned by ``valid``.

    Returns the folders of the valid games table and of the quarantine (failing
    games with their reason). One pass over the games produces both.
    """
    validation_reasons(tagged).write.mode("errorifexists").partitionBy("valid").parquet(table_path)
    root = table_path.rstrip("/")
    return f"{root}/valid=true", f"{root}/valid=false"


def first_copies(tagged: DataFrame) -> DataFrame:
    """Each game once: of copies (equal in every content column, NULL matching NULL) the one with the smallest
    (file_id, line_no), with all columns of the tagged games and ``copies``, their number.

    Copies are found by a digest of their content, so movetext is no part of the shuffle key.
    """
    grouped = tagged.groupBy(content_digest(CONTENT_COLUMNS).alias("digest")).agg(
        F.min(F.struct("file_id", "line_no", *CONTENT_COLUMNS)).alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("first.*", "copies")


def dedupe_games(tagged: DataFrame) -> DataFrame:
    """(file_id, line_no, copies, game_no, white, black, result, ply) of ``first_copies``."""
    return first_copies(tagged).select("file_id", "line_no", "copies", "game_no", "white", "black", "result", "ply")


def file_ingest_summary(files: DataFrame, raw_lines: DataFrame, lines: DataFrame, games: DataFrame,
                        tagged: DataFrame) -> DataFrame:
    """Per archive file: lines, parsed games, games cut off after their tags, stray lines before the first game."""
    n_lines = raw_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    n_games = games.groupBy("file_id").agg(F.count(F.lit(1)).alias("games"), F.min("line_no").alias("first_game"))
    cut = tagged.where(F.col("movetext").isNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("cut_off"))
    # Stray lines: normalized lines before the file's first game (all if it has none).
    stray = (lines.select("file_id", "line_no")
             .join(n_games.select("file_id", "first_game"), "file_id", "left")
             .where(F.col("first_game").isNull() | (F.col("line_no") < F.col("first_game")))
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("stray")))
    out = (files.select("file_id", "wrapper")
           .join(n_lines, "file_id", "left").join(n_games.drop("first_game"), "file_id", "left")
           .join(cut, "file_id", "left").join(stray, "file_id", "left"))
    return out.select("file_id", "wrapper",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "games", "cut_off", "stray")])


def late_games_report(files: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per monthly archive file: games, games played before the claimed month, undated games."""
    monthly = files.where(F.col("month").isNotNull()).select("file_id", "month")
    per_file = tagged.select("file_id", "game_date").join(
        monthly.select("file_id", F.to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd").alias("month_start")),
        "file_id",
    ).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("game_date") < F.col("month_start")).alias("late"),
        F.count_if(F.col("game_date").isNull()).alias("undated"),
    )
    out = monthly.join(per_file, "file_id", "left")
    return out.select("file_id", "month",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("games", "late", "undated")])


# Reference SQL (DuckDB) over the games CTE.
VALIDATE_GAMES_QUERY = """
SELECT file_id, line_no, reason IS NULL AS valid, reason FROM (
  SELECT file_id, line_no,
         CASE WHEN white IS NULL OR white = '' OR black IS NULL OR black = '' THEN 'missing_player'
              WHEN result IS NULL OR result NOT IN ('1-0', '0-1', '1/2-1/2', '*') THEN 'bad_result'
              WHEN movetext IS NULL THEN 'no_movetext' END AS reason
  FROM games_with_tags)
"""

DEDUPE_GAMES_QUERY = """
SELECT min_by(file_id, (file_id, line_no)) AS file_id, min_by(line_no, (file_id, line_no)) AS line_no,
       count(*)::BIGINT AS copies, game_no, white, black, result, ply
FROM games_with_tags
GROUP BY game_no, event, site, white, black, white_elo, black_elo, white_is_comp, black_is_comp,
         time_control, game_date, game_time, eco, ply, result, movetext
"""

FILE_INGEST_SUMMARY_QUERY = """
SELECT f.file_id, f.wrapper,
       coalesce((SELECT count(*) FROM pgn_lines l WHERE l.file_id = f.file_id), 0)::BIGINT AS lines,
       coalesce((SELECT count(*) FROM games g WHERE g.file_id = f.file_id), 0)::BIGINT AS games,
       coalesce((SELECT count(*) FROM games_with_tags t WHERE t.file_id = f.file_id AND t.movetext IS NULL), 0)::BIGINT AS cut_off,
       coalesce((SELECT count(*) FROM normalized_lines n WHERE n.file_id = f.file_id
                 AND n.line_no < coalesce((SELECT min(line_no) FROM games g WHERE g.file_id = f.file_id), 9223372036854775807)), 0)::BIGINT AS stray
FROM archive_files f
"""

LATE_GAMES_REPORT_QUERY = """
SELECT f.file_id, f.month,
       count(t.file_id)::BIGINT AS games,
       count(*) FILTER (WHERE t.game_date < CAST(f.month || '-01' AS DATE))::BIGINT AS late,
       count(*) FILTER (WHERE t.file_id IS NOT NULL AND t.game_date IS NULL)::BIGINT AS undated
FROM archive_files f LEFT JOIN games_with_tags t USING (file_id)
WHERE f.month IS NOT NULL GROUP BY f.file_id, f.month
"""
