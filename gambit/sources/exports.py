"""Exported game records: merge re-exports into a current-games table.

``game_exports`` rows are game records exported from a game database; a game
may be exported again later with a corrected result or ply count. The current
table holds, per game_no, the export with the greatest ``exported_at``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.text import digits_to_int
from gambit.sources import fs

EXPORT_COLUMNS = (
    "game_no", "event", "site", "white", "black", "white_elo", "black_elo", "white_is_comp",
    "black_is_comp", "time_control", "game_date", "game_time", "eco", "ply", "result", "movetext",
    "exported_at",
)


def latest_exports(exports: DataFrame) -> DataFrame:
    """One row per non-NULL game_no: its row with the greatest exported_at, as stored.

    A grouped ``max`` over a struct led by exported_at: map-side partial
    aggregation keeps a frequently re-exported game cheap, exact repeats
    collapse, and ties on exported_at are broken by the remaining columns so the
    choice is deterministic.
    """
    rest = [c for c in EXPORT_COLUMNS if c not in ("game_no", "exported_at")]
    latest = (exports.where(F.col("game_no").isNotNull())
              .groupBy("game_no")
              .agg(F.max(F.struct("exported_at", *rest)).alias("r")))
    return latest.select("game_no", *[F.col("r")[c].alias(c) for c in rest], F.col("r")["exported_at"].alias("exported_at"))


def unkeyed_exports(exports: DataFrame) -> DataFrame:
    """Rows that cannot be merged: a NULL game_no."""
    return exports.where(F.col("game_no").isNull())


def merge_exports(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``: per game_no the latest export wins.

    Merging the same updates again gives the same table.
    """
    updates = updates.select(*EXPORT_COLUMNS)
    both = updates if current is None else current.select(*EXPORT_COLUMNS).unionByName(updates)
    return latest_exports(both)


def upsert_current_games(spark: SparkSession, updates: DataFrame, table_dir: str) -> str:
    """Merge ``updates`` into the versioned Parquet table under ``table_dir``.

    Each merge writes a complete new version folder, then adds an empty commit
    marker ``_commits/<version>``; the current table is the newest committed
    version. Readers never see a half-written version, a failed merge leaves the
    previous one current, and no file is overwritten or removed. Rows with a
    NULL game_no are set aside in ``<version>_unkeyed``. Re-running with the same
    updates gives an equal table. Returns the path of the new current version.
    """
    root = table_dir.rstrip("/")
    current_path = current_version(spark, root)
    current = spark.read.parquet(current_path) if current_path else None
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    merge_exports(current, updates).write.mode("errorifexists").parquet(f"{root}/{version}")
    unkeyed_exports(updates).write.mode("errorifexists").parquet(f"{root}/{version}_unkeyed")
    fs.write_small_text(spark, f"{root}/_commits/{version}", "")
    return f"{root}/{version}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version under ``table_dir``, or None before the first merge."""
    root = table_dir.rstrip("/")
    committed = [n for n in fs.list_names(spark, f"{root}/_commits") if n.startswith("v-")]
    return f"{root}/{max(committed)}" if committed else None


def exports_as_games(current: DataFrame) -> DataFrame:
    """Current exports in the shape of the games table: game_no, white, black, result, ply, ply_count."""
    return current.select("game_no", "white", "black", "result", "ply", digits_to_int("ply").alias("ply_count"))


# Reference SQL (DuckDB) over the view game_exports.
MERGED_EXPORTS_CTE = """
WITH merged_exports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_no
      ORDER BY exported_at DESC, event DESC NULLS LAST, site DESC NULLS LAST, white DESC NULLS LAST,
               black DESC NULLS LAST, white_elo DESC NULLS LAST, black_elo DESC NULLS LAST,
               white_is_comp DESC NULLS LAST, black_is_comp DESC NULLS LAST, time_control DESC NULLS LAST,
               game_date DESC NULLS LAST, game_time DESC NULLS LAST, eco DESC NULLS LAST, ply DESC NULLS LAST,
               result DESC NULLS LAST, movetext DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM game_exports WHERE game_no IS NOT NULL)) WHERE rn = 1
), games AS (
  SELECT game_no, white, black, result, ply,
         CASE WHEN regexp_full_match(ply, '[0-9]{1,9}') THEN CAST(ply AS INT) END AS ply_count
  FROM merged_exports
)
"""
MERGE_GAME_EXPORTS_SQL = MERGED_EXPORTS_CTE + "SELECT * FROM merged_exports"
EXPORTS_AS_GAMES_SQL = MERGED_EXPORTS_CTE + "SELECT * FROM games"
