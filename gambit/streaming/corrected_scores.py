"""Player records that are kept current while exported games arrive, each export replacing what its game counted for before.

Every update writes how the games it touches stand now and what that changes in the players' records; one commit makes
both visible. Merging the same exports again changes nothing, so neither their order nor a stop on the way matters. What
updates have written is added up every few commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gambit.operators.games import player_game_rows
from gambit.sources import commits, fs
from gambit.streaming.text_stream import ANY_AGE

#: Commits after which the standings and the records so far are added up.
COMPACT_EVERY = 16
COUNTS = ("games", "wins", "losses", "draws")


def _standings(versions: DataFrame) -> DataFrame:
    """(game_no, stand): per game its latest exported_at, with the least and the greatest content among its versions of that time."""
    moments = versions.groupBy("game_no", "stand.exported_at").agg(F.min("stand.low").alias("low"), F.max("stand.high").alias("high"))
    return moments.groupBy("game_no").agg(F.max(F.struct("exported_at", "low", "high")).alias("stand"))


def _later(now: Column, was: Column) -> Column:
    both = F.struct(now["exported_at"].alias("exported_at"), F.least(now["low"], was["low"]).alias("low"),
                    F.greatest(now["high"], was["high"]).alias("high"))
    return F.when(was.isNull() | (now["exported_at"] > was["exported_at"]), now).when(
        now["exported_at"] < was["exported_at"], was).otherwise(both)


def _records(changes: DataFrame) -> DataFrame:
    """(player, counts): what the games' new standings add, less what the old ones had added.

    A game whose latest versions differ counts for nobody.
    """
    stands = changes.select(F.inline(F.array(
        F.struct(F.col("stand"), F.lit(1).alias("sign")), F.struct(F.col("was").alias("stand"), F.lit(-1).alias("sign")))))
    settled = stands.where(F.col("stand").isNotNull() & F.col("stand.low").eqNullSafe(F.col("stand.high")))
    rows = player_game_rows(settled.select("stand.low.*", "sign"), keep=("sign",)).where(F.col("player").isNotNull())
    outcomes = {"wins": "win", "losses": "loss", "draws": "draw"}
    return rows.groupBy("player").agg(F.sum("sign").alias("games"), *[
        F.sum(F.when(F.col("outcome") == o, F.col("sign")).otherwise(0)).alias(c) for c, o in outcomes.items()])


def _sums(records: DataFrame) -> DataFrame:
    return records.groupBy("player").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("games > 0")


def update(spark: SparkSession, root: str, exports: DataFrame) -> bool:
    """Take ``exports`` into the records under ``root``; return whether they changed how any game stands.

    Rows without a game_no are left out.
    """
    content = F.struct("white", "black", "result")
    versions = exports.where(F.col("game_no").isNotNull()).select(
        "game_no", F.struct("exported_at", content.alias("low"), content.alias("high")).alias("stand"))
    arrived, arrived_path = fs.materialize(_standings(versions), "arrived_exports")
    folders = commits.folders(spark, root)
    earlier = commits.parts(spark, folders, "standings", COMPACT_EVERY)
    if earlier is None:
        merged = arrived.withColumn("was", F.lit(None).cast(arrived.schema["stand"].dataType))
    else:
        # Only the games that have arrived are looked up, so the standings are read but not shuffled while an update is small.
        touched = _standings(earlier.select("game_no", "stand").join(arrived.select("game_no"), "game_no", "left_semi"))
        merged = arrived.join(touched.withColumnRenamed("stand", "was"), "game_no", "left").withColumn(
            "stand", _later(F.col("stand"), F.col("was")))
    folder = commits.new_folder()
    path = f"{root}/{folder}"
    merged.where(~F.col("stand").eqNullSafe(F.col("was"))).write.parquet(f"{path}/standings")
    fs.delete_own(spark, arrived_path)
    changes = spark.read.schema(merged.schema).parquet(f"{path}/standings")
    if changes.isEmpty():
        return False
    changed = _records(changes)
    changed.where(" OR ".join(f"{c} <> 0" for c in COUNTS)).write.parquet(f"{path}/records")
    if (len(folders) + 1) % COMPACT_EVERY == 0:
        everything = changes if earlier is None else earlier.unionByName(changes)
        _standings(everything).withColumn("was", F.lit(None).cast(arrived.schema["stand"].dataType)).write.parquet(f"{path}/standings_total")
        counts, before = spark.read.schema(changed.schema).parquet(f"{path}/records"), commits.parts(spark, folders, "records", COMPACT_EVERY)
        _sums(counts if before is None else before.unionByName(counts)).write.parquet(f"{path}/records_total")
    commits.commit(spark, root, len(folders), folder)
    return True


def start(spark: SparkSession, exports_path: str, root: str, files_at_once: int = 64, available_now: bool = True) -> StreamingQuery:
    """Update the records whenever files of exports arrive. With ``available_now``, take what has arrived and stop."""
    schema = spark.read.parquet(exports_path).schema
    # As a pattern, since a stream's plain path can't be a table of a single file.
    stream = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_at_once).parquet(f"{exports_path}*")
    writer = stream.writeStream.foreachBatch(lambda batch, _: update(batch.sparkSession, root, batch)).option(
        "checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """(player, games, wins, losses, draws) after all committed updates, for players who have a game."""
    records = commits.parts(spark, commits.folders(spark, root), "records", COMPACT_EVERY)
    if records is None:
        return spark.createDataFrame([], "player string, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return _sums(records)


# Reference SQL (DuckDB) over the view game_exports.
CORRECTED_SCORES_SQL = """
WITH latest AS (
  SELECT DISTINCT game_no, white, black, result FROM (
    SELECT *, max(exported_at) OVER (PARTITION BY game_no) AS top FROM game_exports WHERE game_no IS NOT NULL)
  WHERE exported_at = top
), settled AS (
  SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY game_no) = 1
), sides AS (
  SELECT white AS player, result, '1-0' AS won, '0-1' AS lost FROM settled
  UNION ALL SELECT black, result, '0-1', '1-0' FROM settled
)
SELECT player, count(*)::BIGINT AS games, count(*) FILTER (WHERE result = won)::BIGINT AS wins,
       count(*) FILTER (WHERE result = lost)::BIGINT AS losses, count(*) FILTER (WHERE result = '1/2-1/2')::BIGINT AS draws
FROM sides WHERE player IS NOT NULL GROUP BY player
"""
