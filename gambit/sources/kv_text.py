"""Key/value text output of the jobs: lines of key, TAB and value in part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.sources import fs


class OutputExistsError(RuntimeError):
    """The output folder already exists; nothing was written."""


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the ``line`` column as UTF-8 text part files (LF line ends) into a new folder.

    Refuses an existing folder and leaves it untouched. ``single_file`` writes one
    ordered part file (for small ordered outputs); the lines must then carry a
    ``pos`` column giving their order.
    """
    spark = lines.sparkSession
    if fs.exists(spark, path):
        raise OutputExistsError(path)
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions("pos")
    lines.select("line").write.mode("errorifexists").text(path)


def write_kv_text(df: DataFrame, key, value, path: str) -> None:
    """Write ``key + TAB + value`` lines of ``df`` into a new folder."""
    write_lines(df.select(F.concat(key, F.lit("\t"), value).alias("line")), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (line)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


# player + ' ' + colour + TAB + three TAB-separated rates; the player may hold spaces.
RATES_LINE_PATTERN = r"(?s)\A(.*) ([^ \t]*)\t([^\t]*)\t([^\t]*)\t([^\t]*)\z"


def read_rates_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse rate lines back into (player, colour, win_rate, loss_rate, draw_rate).

    Every line gives a row. A line of another form is split at its tabs, and fields that are missing or don't parse are NULL.
    """
    whole = F.col("line").rlike(RATES_LINE_PATTERN)
    parts = F.split("line", "\t")
    named = r"(?s)\A(.*) ([^ ]*)\z"

    def field(i, otherwise):
        return F.when(whole, F.regexp_extract("line", RATES_LINE_PATTERN, i)).otherwise(otherwise)

    def name(i):
        return field(i, F.when(parts[0].rlike(named), F.regexp_extract(parts[0], named, i)))

    def rate(i):
        return field(i, F.try_element_at(parts, F.lit(i - 1))).try_cast("double")

    return read_lines(spark, path).select(
        name(1).alias("player"), name(2).alias("colour"),
        rate(3).alias("win_rate"), rate(4).alias("loss_rate"), rate(5).alias("draw_rate"),
    )
