"""Archive tables: raw PGN lines per uploaded file, and their cleanup into plain PGN.

``pgn_lines(file_id, line_no, value)`` holds every physical line of every uploaded
archive file; ``archive_files(file_id, wrapper, ...)`` says how each file is
wrapped. ``normalize_archives`` turns the lines of all wrappers into plain PGN
lines that the game parser reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit.operators.carry import DEFAULT_BLOCK_SIZE, block_of

EVENT_PREFIX = '[Event "'


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a warehouse folder."""
    return spark.read.parquet(table_path(base_dir, name))


def _drop_last_char_if(value, suffix: str):
    return F.when(value.endswith(suffix), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def strip_bom_and_cr(value) -> "F.Column":
    """Drop one leading U+FEFF and one trailing CR (plain string functions, no regex)."""
    v = F.when(value.startswith("\ufeff"), value.substr(F.lit(2), F.length(value))).otherwise(value)
    return _drop_last_char_if(v, "\r")


def unwrap_rtf_text(value) -> "F.Column":
    """Drop one trailing backslash and unescape '\\{' and '\\}' (RTF line text)."""
    v = _drop_last_char_if(value, "\\")
    return F.replace(F.replace(v, F.lit("\\{"), F.lit("{")), F.lit("\\}"), F.lit("}"))


def block_layout(lines: DataFrame, files: DataFrame | None = None,
                 block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per (file_id, block of line numbers) with what its lines need from the whole file.

    Columns: file_id, block, wrapper ('pgn' when unknown; without a file table a
    file whose first line opens an RTF document is RTF), first_event (first line
    containing '[Event "'), last_line, and carry_in: the line number of the last
    game start in any earlier block of the file.

    Built from one grouped aggregate per block (map-side combined, so a file with
    a huge share of the lines costs no more than any other), then windows over
    the block table itself, which has ``lines / block_size`` rows per file.
    """
    v0 = strip_bom_and_cr(F.col("value"))
    has_event = F.col("value").contains(EVENT_PREFIX)
    cut_is_start = v0.substr(F.instr(v0, "["), F.length(v0)).startswith(EVENT_PREFIX)
    aggs = [
        F.min(F.when(has_event, F.col("line_no"))).alias("blk_first_event"),
        F.min_by(cut_is_start, F.when(has_event, F.col("line_no"))).alias("blk_first_cut_start"),
        F.max("line_no").alias("blk_last_line"),
        F.max(F.when(v0.startswith(EVENT_PREFIX), F.col("line_no"))).alias("blk_last_start"),
    ]
    if files is None:
        aggs.append(F.min_by(F.col("value").startswith("{\\rtf"), F.col("line_no")).alias("blk_opens_rtf"))
    if "block" not in lines.columns:
        lines = lines.withColumn("block", block_of("line_no", block_size))
    blocks = lines.groupBy("file_id", "block").agg(*aggs)

    whole = Window.partitionBy("file_id")
    if files is None:
        wrapper = F.when(F.min_by("blk_opens_rtf", "block").over(whole), F.lit("rtf")).otherwise(F.lit("pgn"))
    else:
        # file_id identifies an archive_files row, so this join keeps one row per block.
        blocks = blocks.join(files.select("file_id", "wrapper"), "file_id", "left")
        wrapper = F.coalesce(F.col("wrapper"), F.lit("pgn"))
    filed = blocks.select(
        "file_id", "block", "blk_first_event", "blk_last_start",
        wrapper.alias("wrapper"),
        F.min("blk_first_event").over(whole).alias("first_event"),
        F.min_by("blk_first_cut_start", "blk_first_event").over(whole).alias("first_cut_start"),
        F.max("blk_last_line").over(whole).alias("last_line"),
    )
    # In an RTF file the first line containing '[Event "' starts a game once cut at its first '['.
    rtf_start = F.when((F.col("wrapper") == "rtf") & F.col("first_cut_start")
                       & (F.col("blk_first_event") == F.col("first_event")), F.col("first_event"))
    block_start = F.greatest(F.col("blk_last_start"), rtf_start)
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return filed.select(
        "file_id", "block", "wrapper", "first_event", "last_line",
        F.max(block_start).over(earlier).alias("carry_in"),
    )


def _normalized(lines: DataFrame, layout: DataFrame, block_size: int) -> DataFrame:
    """Raw lines joined to their block's layout, with ``value`` cleaned and wrapper lines dropped."""
    if "block" not in lines.columns:
        lines = lines.select("file_id", "line_no", "value").withColumn("block", block_of("line_no", block_size))
    joined = lines.join(layout, ["file_id", "block"], "inner")
    v0 = strip_bom_and_cr(F.col("value"))
    rtf = F.col("wrapper") == "rtf"
    joined = joined.withColumn("value", F.when(rtf, unwrap_rtf_text(v0)).otherwise(v0))
    is_first = rtf & (F.col("line_no") == F.col("first_event"))
    keep = (~rtf) | (
        (F.col("line_no") >= F.col("first_event"))
        & ~((F.col("line_no") == F.col("last_line")) & (F.col("value") == "}"))
    )
    cut = F.col("value").substr(F.instr(F.col("value"), "["), F.length(F.col("value")))
    return joined.where(keep).withColumn("value", F.when(is_first, cut).otherwise(F.col("value")))


def normalize_archives(lines: DataFrame, files: DataFrame | None = None,
                       block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Clean raw archive lines into plain PGN lines.

    Every file: drop one leading U+FEFF and one trailing CR per line. RTF files
    also lose one trailing backslash per line and their escaped braces; lines
    before the first line containing '[Event "' are dropped, that line is cut
    before its first '[', and a closing '}' as the file's last line is dropped.
    Returns (file_id, line_no, value) with line numbers unchanged.
    """
    layout = block_layout(lines, files, block_size)
    return _normalized(lines, layout, block_size).select("file_id", "line_no", "value")


def archive_game_lines(lines: DataFrame, files: DataFrame | None = None, block_size: int = DEFAULT_BLOCK_SIZE,
                       raw_filter: Column | None = None) -> DataFrame:
    """Normalized lines with ``game_line``: the line_no of their game's Event line (NULL before the first game).

    Two passes over the raw lines: the block layout aggregate, then the lines
    themselves joined on (file_id, block) and filled forward inside their block
    (the window reuses the join's partitioning). ``raw_filter`` is a predicate on
    the raw ``value`` that keeps at least every line containing '[Event "' and
    every line the caller needs; it is applied before the join so dropped lines
    are never shuffled.
    """
    layout = block_layout(lines, files, block_size)
    src = lines.select("file_id", "line_no", "value")
    if raw_filter is not None:
        src = src.where(raw_filter)
    return _with_game_line(_normalized(src, layout, block_size))


def archive_tag_lines(lines: DataFrame, tags: Sequence[str], files: DataFrame | None = None,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``archive_game_lines`` for Event lines and the lines of ``tags`` only, from a single scan.

    Other lines, movetext first of all, are dropped before the one shuffle of
    lines. The block layout comes from that same shuffle, since game starts and
    RTF headers are all it needs. Without a file table, a file with a line that
    opens an RTF document before its first tag line is RTF.
    """
    value = F.col("value")
    # A comment may quote a tag; the parser tests tag lines again after cleaning.
    wanted = value.contains("[") & value.rlike(r'\[(?:' + "|".join(dict.fromkeys(["Event", *tags])) + r') "')
    if files is None:
        wanted = wanted | value.startswith("{\\rtf")
    # A block that can't be NULL keeps the filters of both uses of this shuffle equal, so that it runs once.
    block = F.coalesce(block_of("line_no", block_size), F.lit(0))
    src = lines.select("file_id", "line_no", "value", block.alias("block")).where(wanted).repartition("file_id", "block")
    return _with_game_line(_normalized(src, block_layout(src, files, block_size), block_size))


def _with_game_line(norm: DataFrame) -> DataFrame:
    """Normalized lines of blocks, with the line_no of their game's Event line."""
    starts = F.when(F.col("value").startswith(EVENT_PREFIX), F.col("line_no"))
    in_block = (Window.partitionBy("file_id", "block").orderBy("line_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return norm.select(
        "file_id", "line_no", "value",
        F.coalesce(F.max(starts).over(in_block), F.col("carry_in")).alias("game_line"),
    )


def archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized lines of the ``pgn_lines`` and ``archive_files`` tables in ``base_dir``."""
    return normalize_archives(read_table(spark, base_dir, "pgn_lines"), read_table(spark, base_dir, "archive_files"))
