"""One table of games for analysts: archive and exported games together, each game once, bad ones set aside.

The published games and the quarantine come from one pass over the sources, are written side by side and become
visible together with one commit. A run on unchanged sources finds their checksum in the log and writes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gambit.functions.text import content_digest
from gambit.plans.quality import CONTENT_COLUMNS, first_copies, validation_reasons
from gambit.sources import commits

#: Part of the checksum of the sources: raise it when the rules below change, so that the tables are built anew.
RULES = 1
GAME_SCHEMA = (
    "source string, file_id bigint, line_no bigint, game_no bigint, month string, event string, site string, white string, "
    "black string, white_elo int, black_elo int, white_is_comp boolean, black_is_comp boolean, time_control string, "
    "game_date date, game_time string, eco string, ply string, result string, movetext string"
)


def latest_versions(exports: DataFrame) -> DataFrame:
    """Exported games with a ``reason`` for those that can't be published as they are.

    Per game_no the row with the greatest exported_at, equal rows being one. Different rows that share it are a 'conflict' and all
    returned; so is every row without a game_no, as 'no_game_no'.
    """
    rows = exports.select(*CONTENT_COLUMNS, "exported_at")
    rows = rows.withColumn("digest", content_digest(CONTENT_COLUMNS))
    known = rows.where(F.col("game_no").isNotNull())
    # The greatest and the least digest among a game's latest rows; they differ if the rows do. Reversed digits turn the order round.
    hexed, turned = "0123456789abcdef", "fedcba9876543210"
    top = known.groupBy("game_no").agg(
        F.max(F.struct("exported_at", "digest", *[c for c in CONTENT_COLUMNS if c != "game_no"])).alias("top"),
        F.max(F.struct("exported_at", F.translate("digest", hexed, turned).alias("digest"))).alias("low"),
    )
    agree = F.col("top.digest") == F.translate("low.digest", turned, hexed)
    single = top.where(agree).select("game_no", *[F.col("top")[c].alias(c) for c in CONTENT_COLUMNS if c != "game_no"])
    disputed = top.where(~agree).select("game_no", F.col("top.exported_at").alias("exported_at"))
    conflicts = known.join(disputed, ["game_no", "exported_at"], "left_semi").dropDuplicates(["game_no", "digest"])
    parts = [
        single.select(*CONTENT_COLUMNS, F.lit(None).cast("string").alias("set_aside")),
        conflicts.select(*CONTENT_COLUMNS, F.lit("conflict").alias("set_aside")),
        rows.where(F.col("game_no").isNull()).select(*CONTENT_COLUMNS, F.lit("no_game_no").alias("set_aside")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def all_games(tagged: DataFrame, exports: DataFrame) -> DataFrame:
    """Every game of both sources with its ``reason``, NULL for games to publish."""
    nowhere = F.lit(None).cast("bigint")
    archived = first_copies(tagged).select(
        F.lit("archive").alias("source"), "file_id", "line_no", *CONTENT_COLUMNS, F.lit(None).cast("string").alias("set_aside"))
    exported = latest_versions(exports).select(
        F.lit("export").alias("source"), nowhere.alias("file_id"), nowhere.alias("line_no"), *CONTENT_COLUMNS, "set_aside")
    checked = validation_reasons(archived.unionByName(exported)).drop("valid")
    return checked.withColumn("reason", F.coalesce("set_aside", "reason")).drop("set_aside").withColumn(
        "month", F.date_format("game_date", "yyyy-MM"))


def content_checksum(tables: list[DataFrame]) -> str:
    """A checksum of the tables' rows, whatever their order."""
    found = [str(RULES)]
    for table in tables:
        # xxhash64 skips NULLs, so their places are hashed too.
        columns = [F.col(c) for c in table.columns]
        row = F.xxhash64(*columns, *[c.isNull() for c in columns])
        found.append(str(table.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).first()))
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


def publish(spark: SparkSession, root: str, sources: list[DataFrame], build: Callable[[], DataFrame]) -> bool:
    """Publish the games and the quarantine of ``build`` under ``root``, unless the latest commit is of the same sources.

    Returns whether anything was written. A run that stops on the way leaves the tables as they were.
    """
    inputs = content_checksum(sources)
    latest = commits.log(spark, root).orderBy(F.desc("number")).first()
    if latest and latest.inputs == inputs:
        return False
    folder = commits.new_folder()
    games = build().withColumn("published", F.col("reason").isNull())
    # Adaptive execution splits busy months and joins small ones, so that files are of even size.
    games.hint("rebalance", "published", "month").write.partitionBy("published", "month").parquet(f"{root}/{folder}")
    commits.commit(spark, root, latest.number + 1 if latest else 0, folder, inputs)
    return True


def _current(spark: SparkSession, root: str, published: bool) -> DataFrame:
    schema = GAME_SCHEMA + ", reason string, published boolean"
    games = spark.read.schema(schema).parquet(commits.folders(spark, root)[-1])
    # Columns that partition the files are read last, so they are put back in their place.
    return games.where(F.col("published") == published).select(*StructType.fromDDL(GAME_SCHEMA).names, "reason")


def games(spark: SparkSession, root: str) -> DataFrame:
    """The published games, partitioned by month of play."""
    return _current(spark, root, True).drop("reason")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The games that were set aside, with their reason."""
    return _current(spark, root, False)
