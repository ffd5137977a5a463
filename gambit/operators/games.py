"""Game segmentation and game tables built from normalized PGN lines.

A game starts at each line beginning with '[Event "' and runs to the next such
line of the same file (or the file's end). Lines before a file's first game
belong to no game. Games are located with ``carry_forward`` (each line learns
the line number of the latest Event line at or before it), then aggregated per
(file_id, game start line). Repeated games give repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions.outcomes import side_outcome
from gambit.functions.text import digits_to_int, digits_to_long
from gambit.operators.carry import DEFAULT_BLOCK_SIZE, carry_forward
from gambit.sources.archive import archive_game_lines, archive_tag_lines

EVENT_PREFIX = '[Event "'

# Generic tag line: '[' + name + ' "' + value + '"]', value up to the last '"]'.
TAG_LINE_PATTERN = r'(?s)\A\[([A-Za-z0-9_]+) "(.*)"\]'

# The four tags the jobs read, as (column, PGN tag name).
JOB_TAGS = (("white", "White"), ("black", "Black"), ("result", "Result"), ("ply", "PlyCount"))


def _game_date(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"), F.try_to_date(text, "yyyy.MM.dd"))


def _is_yes(text: Column) -> Column:
    return F.coalesce(text == "Yes", F.lit(False))


# Columns of the full games table that come from tags, in order: the PGN tag and how its text is typed.
TAG_COLUMNS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "game_no": ("GameNo", digits_to_long),
    "event": ("Event", lambda text: text),
    "site": ("Site", lambda text: text),
    "white": ("White", lambda text: text),
    "black": ("Black", lambda text: text),
    "white_elo": ("WhiteElo", digits_to_int),
    "black_elo": ("BlackElo", digits_to_int),
    "white_is_comp": ("WhiteIsComp", _is_yes),
    "black_is_comp": ("BlackIsComp", _is_yes),
    "time_control": ("TimeControl", lambda text: text),
    "game_date": ("Date", _game_date),
    "game_time": ("Time", lambda text: text),
    "eco": ("ECO", lambda text: text),
    "ply": ("PlyCount", lambda text: text),
    "result": ("Result", lambda text: text),
}


def tag_name(value: Column) -> Column:
    """Tag name of a tag line, NULL for other lines (a tag name is never empty)."""
    return F.nullif(F.regexp_extract(value, TAG_LINE_PATTERN, 1), F.lit(""))


def tag_text(value: Column, name: Column | None = None) -> Column:
    """Tag value of a tag line (up to the last '"]'), NULL for other lines.

    Pass the line's ``tag_name`` column when it is already computed, to test the
    pattern once.
    """
    is_tag = (name if name is not None else tag_name(value)).isNotNull()
    return F.when(is_tag, F.regexp_extract(value, TAG_LINE_PATTERN, 2))


def segment_games(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``game_line``: the line_no of the game's Event line, NULL before the first game."""
    starts = lines.withColumn(
        "game_line", F.when(F.col("value").startswith(EVENT_PREFIX), F.col("line_no"))
    )
    return carry_forward(starts, ["game_line"], ["file_id"], "line_no", block_size, nondecreasing=True)


def _last_tag(tags: Sequence[tuple[str, str]]) -> list[Column]:
    """For each (column, tag): the value of the game's last line carrying that tag."""
    return [
        F.max_by(F.col("tag_value"), F.when(F.col("tag") == tag, F.col("line_no"))).alias(name)
        for name, tag in tags
    ]


def read_games(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per game with the four tags the jobs read, kept raw.

    Input: normalized lines (file_id, line_no, value). Output: file_id and
    line_no of the Event line, white, black, result, ply (NULL when absent, ''
    when empty; the last repeat wins) and ply_count, ply as INT when it is 1 to 9
    ASCII digits. Only tag lines take part, so the shuffles carry a fraction of
    the archive's bytes.
    """
    return games_from_segments(segment_games(lines.where(_job_tag_lines()), block_size))


def _job_tag_lines() -> Column:
    """One anchored test per line: Event lines (game starts) and the four job tags."""
    names = "|".join(["Event"] + [tag for _, tag in JOB_TAGS])
    return F.col("value").rlike(r'\A\[(?:' + names + r') "')


def games_from_segments(seg: DataFrame) -> DataFrame:
    """The games table from lines carrying ``game_line``: one grouped aggregate per game."""
    return _last_tags(seg, JOB_TAGS).select(
        "file_id", F.col("game_line").alias("line_no"), "white", "black", "result", "ply",
        digits_to_int("ply").alias("ply_count"),
    )


def _last_tags(seg: DataFrame, tags: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per game with the raw text of each (column, tag), from lines carrying ``game_line``."""
    tagged = seg.where(F.col("game_line").isNotNull())
    tagged = tagged.select("file_id", "line_no", "game_line", "value", tag_name(F.col("value")).alias("tag"))
    tagged = tagged.select("file_id", "line_no", "game_line", "tag",
                           tag_text(F.col("value"), F.col("tag")).alias("tag_value"))
    return tagged.groupBy("file_id", "game_line").agg(*_last_tag(tags))


def games_with_tags(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per game with all common tags typed and the movetext.

    Same games and tag rule as ``read_games``. game_no is GameNo as BIGINT (1-18
    digits), elos are INT (1-9 digits), game_date is Date 'YYYY.MM.DD' when
    valid, the computer flags are true only for exactly 'Yes'. movetext joins
    the non-empty lines after the game's last tag line (a line starting with
    '[' that contains '"]') with single spaces; NULL when there are none.
    """
    return tagged_from_segments(segment_games(lines, block_size))


def tagged_from_segments(seg: DataFrame) -> DataFrame:
    """The full games table from lines carrying ``game_line``.

    One ``collect_list`` per game gathers its non-empty lines in a single
    aggregate; tags and movetext are then read off the sorted array with array
    functions, instead of one ordered aggregate per tag.
    """
    seg = seg.where(F.col("game_line").isNotNull() & (F.col("value") != ""))
    is_tag_line = F.col("value").startswith("[") & F.col("value").contains('"]')
    seg = seg.select(
        "file_id", "line_no", "game_line", "value",
        is_tag_line.alias("is_tag_line"),
        tag_name(F.col("value")).alias("tag"),
    )
    seg = seg.withColumn("tag_value", tag_text(F.col("value"), F.col("tag")))
    games = seg.groupBy("file_id", "game_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "is_tag_line", "tag", "tag_value", "value"))).alias("ls")
    )
    ls = F.col("ls")
    last_tag_line = F.array_max(F.transform(F.filter(ls, lambda x: x["is_tag_line"]), lambda x: x["line_no"]))
    games = games.withColumn("last_tag_line", last_tag_line)

    def last_value(tag: str):
        hits = F.filter(ls, lambda x: x["tag"] == tag)
        return F.try_element_at(hits, F.lit(-1))["tag_value"]

    games = games.select("file_id", "game_line", "ls", "last_tag_line",
                         *[last_value(tag).alias(name) for name, (tag, _) in TAG_COLUMNS.items()])
    body = F.filter(ls, lambda x: ~x["is_tag_line"]
                    & (F.col("last_tag_line").isNull() | (x["line_no"] > F.col("last_tag_line"))))
    movetext = F.when(F.size(body) > 0, F.array_join(F.transform(body, lambda x: x["value"]), " "))
    return games.select("file_id", F.col("game_line").alias("line_no"), *_typed(TAG_COLUMNS), movetext.alias("movetext"))


def _typed(columns: Sequence[str]) -> list[Column]:
    return [TAG_COLUMNS[name][1](F.col(name)).alias(name) for name in columns]


def archive_games(lines: DataFrame, files: DataFrame | None = None,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``read_games`` straight from raw archive lines and the file table, in one scan and one shuffle of tag lines."""
    seg = archive_tag_lines(lines, [tag for _, tag in JOB_TAGS], files, block_size)
    return games_from_segments(seg.where(_job_tag_lines()))


def archive_game_tags(lines: DataFrame, columns: Sequence[str], files: DataFrame | None = None,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(file_id, line_no, columns...) of ``games_with_tags``, reading only the tags behind ``columns``.

    ``columns`` are any of TAG_COLUMNS. No other line, movetext least of all, is shuffled.
    """
    tags = [(name, TAG_COLUMNS[name][0]) for name in columns]
    seg = archive_tag_lines(lines, [tag for _, tag in tags], files, block_size)
    return _last_tags(seg, tags).select("file_id", F.col("game_line").alias("line_no"), *_typed(columns))


def archive_games_with_tags(lines: DataFrame, files: DataFrame | None = None,
                            block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``games_with_tags`` straight from raw archive lines and the file table, in two scans."""
    return tagged_from_segments(archive_game_lines(lines, files, block_size))


def player_game_rows(games: DataFrame, keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Unpivot each game into one row per side: (keep..., colour, player, outcome).

    outcome is 'win', 'loss' or 'draw' seen from that side for '1-0', '0-1' and
    '1/2-1/2', NULL for any other result. A NULL player stays NULL. Built with
    ``inline`` over a two-element array, so the games are read once (no union).
    """
    sides = F.array(
        F.struct(F.lit("white").alias("colour"), F.col("white").alias("player"),
                 side_outcome("result", "white").alias("outcome")),
        F.struct(F.lit("black").alias("colour"), F.col("black").alias("player"),
                 side_outcome("result", "black").alias("outcome")),
    )
    return games.select(*keep, F.inline(sides))


# Reference SQL (DuckDB) for the normalized lines and both game tables, as CTEs
# over the views pgn_lines and archive_files. It uses whole-file windows, which
# is fine for checking results on small tables; the DataFrame plans above are
# the scalable form.
GAMES_REFERENCE_CTE = r"""
WITH file_wrapper AS (
  SELECT file_id, any_value(wrapper) AS wrapper FROM archive_files GROUP BY file_id
), layout AS (
  SELECT file_id,
         min(line_no) FILTER (WHERE contains(value, '[Event "')) AS first_event,
         max(line_no) AS last_line
  FROM pgn_lines GROUP BY file_id
), stripped AS (
  SELECT l.file_id, l.line_no, coalesce(w.wrapper, 'pgn') AS wrapper, y.first_event, y.last_line,
         CASE WHEN starts_with(l.value, chr(65279)) THEN substr(l.value, 2) ELSE l.value END AS v0
  FROM pgn_lines l JOIN layout y USING (file_id) LEFT JOIN file_wrapper w USING (file_id)
), uncr AS (
  SELECT *, CASE WHEN suffix(v0, chr(13)) THEN substr(v0, 1, length(v0) - 1) ELSE v0 END AS v1 FROM stripped
), unrtf AS (
  SELECT *, CASE WHEN wrapper = 'rtf'
                 THEN replace(replace(CASE WHEN suffix(v1, '\') THEN substr(v1, 1, length(v1) - 1) ELSE v1 END,
                                      '\{', '{'), '\}', '}')
                 ELSE v1 END AS v2
  FROM uncr
), normalized_lines AS (
  SELECT file_id, line_no,
         CASE WHEN wrapper = 'rtf' AND line_no = first_event THEN substr(v2, strpos(v2, '[')) ELSE v2 END AS value
  FROM unrtf
  WHERE wrapper <> 'rtf'
     OR (line_no >= first_event AND NOT (line_no = last_line AND v2 = '}'))
), game_lines AS (
  SELECT file_id, line_no, value, game_line,
         CASE WHEN regexp_matches(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]')
              THEN regexp_extract(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]', 1) END AS tag,
         CASE WHEN regexp_matches(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]')
              THEN regexp_extract(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]', 2) END AS tag_value,
         starts_with(value, '[') AND contains(value, '"]') AS is_tag_line
  FROM (
    SELECT *, max(CASE WHEN starts_with(value, '[Event "') THEN line_no END)
                OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS game_line
    FROM normalized_lines
  ) WHERE game_line IS NOT NULL
), game_body AS (
  SELECT *, max(CASE WHEN is_tag_line THEN line_no END) OVER (PARTITION BY file_id, game_line) AS last_tag_line
  FROM game_lines
), tagged AS (
  SELECT file_id, game_line AS line_no,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'GameNo') AS game_no_raw,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'Event') AS event,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'Site') AS site,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'White') AS white,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'Black') AS black,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'WhiteElo') AS white_elo_raw,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'BlackElo') AS black_elo_raw,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'WhiteIsComp') AS white_is_comp_raw,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'BlackIsComp') AS black_is_comp_raw,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'TimeControl') AS time_control,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'Date') AS date_raw,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'Time') AS game_time,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'ECO') AS eco,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'PlyCount') AS ply,
         arg_max(tag_value, line_no) FILTER (WHERE tag = 'Result') AS result,
         string_agg(value, ' ' ORDER BY line_no)
           FILTER (WHERE NOT is_tag_line AND value <> '' AND (last_tag_line IS NULL OR line_no > last_tag_line)) AS movetext
  FROM game_body GROUP BY file_id, game_line
), games_with_tags AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_full_match(game_no_raw, '[0-9]{1,18}') THEN CAST(game_no_raw AS BIGINT) END AS game_no,
         event, site, white, black,
         CASE WHEN regexp_full_match(white_elo_raw, '[0-9]{1,9}') THEN CAST(white_elo_raw AS INT) END AS white_elo,
         CASE WHEN regexp_full_match(black_elo_raw, '[0-9]{1,9}') THEN CAST(black_elo_raw AS INT) END AS black_elo,
         coalesce(white_is_comp_raw = 'Yes', false) AS white_is_comp,
         coalesce(black_is_comp_raw = 'Yes', false) AS black_is_comp,
         time_control,
         CASE WHEN regexp_full_match(date_raw, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}')
              THEN CAST(try_strptime(date_raw, '%Y.%m.%d') AS DATE) END AS game_date,
         game_time, eco, ply, result, movetext
  FROM tagged
), games AS (
  SELECT file_id, line_no, white, black, result, ply,
         CASE WHEN regexp_full_match(ply, '[0-9]{1,9}') THEN CAST(ply AS INT) END AS ply_count
  FROM games_with_tags
)
"""

READ_GAMES_SQL = GAMES_REFERENCE_CTE + "SELECT * FROM games"
GAMES_WITH_TAGS_SQL = GAMES_REFERENCE_CTE + "SELECT * FROM games_with_tags"
NORMALIZED_LINES_SQL = GAMES_REFERENCE_CTE + "SELECT * FROM normalized_lines"
