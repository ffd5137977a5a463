"""Jobs that work line by line on raw or normalized archive text.

These count tag lines rather than parsed games, apply loose substring tests to
raw lines, or carry player names forward line by line; they give the text-level
answers next to the game-level jobs, so differences between the two show where
an archive's layout or naming breaks line-based processing. Line order within a file matters for the carried values; it
comes from ``carry_forward``, which never sorts a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions.format import format_decimal, format_percent, round_half_up
from gambit.functions.outcomes import label_outcome
from gambit.functions.text import java_trim
from gambit.operators.aggregates import count_by_key, share_of_total
from gambit.operators.carry import carry_forward
from gambit.operators.games import TAG_LINE_PATTERN
from gambit.operators.tokens import extract_tag
from gambit.plans.jobs import outcome_counts_lines, sort_by_key

# Unanchored tag patterns; the first match on a line counts.
RESULT_TAG_PATTERN = r'\[Result "([^a-z]*)"\]'
PLY_TAG_PATTERN = r'\[PlyCount "([0-9]*)"\]'
WHITE_NAME_PATTERN = r'\[White "([A-Za-z ]*)"\]'
BLACK_NAME_PATTERN = r'\[Black "([A-Za-z ]*)"\]'

# A whole token '[Result "1-0"]', '[Result "0-1"]' or '[Result "*"]' when lines are
# cut at '/' and 'n': it must touch the line's ends or one of those characters.
RESULT_TOKEN_PATTERN = r'(?<![^/n])\[Result "(1-0|0-1|\*)"\](?![^/n])'


def _first(value: Column, pattern: str) -> Column:
    return F.when(value.rlike(pattern), F.regexp_extract(value, pattern, 1))


def outcome_share_tag_lines(raw: DataFrame) -> DataFrame:
    """(outcome, n, share) over raw lines holding a Result tag without letters a-z."""
    hits = extract_tag(raw, RESULT_TAG_PATTERN, name="r")
    counts = count_by_key(hits.select(label_outcome("r").alias("outcome")), ["outcome"])
    return share_of_total(counts).select("outcome", "n", format_decimal("share", 2).alias("share"))


def ply_distribution_tag_lines(raw: DataFrame) -> DataFrame:
    """(ply, n, pct, pos) over raw lines holding a PlyCount tag of digits, text order."""
    hits = extract_tag(raw, PLY_TAG_PATTERN, name="ply")
    counts = share_of_total(count_by_key(hits, ["ply"]), scale=100.0, name="pct")
    return sort_by_key(counts.select("ply", "n", format_percent("pct", 4).alias("pct")), "ply")


def outcome_counts_as_written(raw: DataFrame) -> DataFrame:
    """(outcome, n) counting whole '/'- and 'n'-delimited Result tokens on raw lines.

    Equivalent to cutting every line into tokens and keeping exact matches, but it
    extracts only the matching tokens instead of materializing every token.
    A real draw '1/2-1/2' is cut apart and never counts; '*' counts as a draw.
    """
    hits = raw.select(F.explode(F.regexp_extract_all("value", F.lit(RESULT_TOKEN_PATTERN), 1)).alias("r"))
    labelled = hits.select(F.when(F.col("r") == "1-0", "White").when(F.col("r") == "0-1", "Black")
                           .otherwise("Draw").alias("outcome"))
    return count_by_key(labelled, ["outcome"])


def extract_loose_tag(raw: DataFrame) -> DataFrame:
    """(file_id, line_no, tag, name, hit): the substring tests of the finished-games rates job.

    A line containing 'White ' (else 'Black ') gives that tag and a name: the line
    trimmed, every 'White ' (or 'Black ') removed, then quotes and brackets removed.
    A line containing 'Result' hits '0-1', else '1-0', else '1/2-1/2' if present.
    """
    v = F.col("value")

    def name_of(word):
        return F.translate(F.replace(java_trim(v), F.lit(word + " "), F.lit("")), '"[]', "")

    tag = F.when(v.contains("White "), F.lit("White")).when(v.contains("Black "), F.lit("Black"))
    name = F.when(v.contains("White "), name_of("White")).when(v.contains("Black "), name_of("Black"))
    hit = F.when(v.contains("Result"),
                 F.when(v.contains("0-1"), F.lit("0-1")).when(v.contains("1-0"), F.lit("1-0"))
                 .when(v.contains("1/2-1/2"), F.lit("1/2-1/2")))
    out = raw.select("file_id", "line_no", tag.alias("tag"), name.alias("name"), hit.alias("hit"))
    return out.where(F.col("tag").isNotNull() | F.col("hit").isNotNull())


def line_context_fill(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, white, black): latest White and Black tag values at or before each line."""
    v = F.col("value")
    marked = lines.select(
        "file_id", "line_no",
        F.when(v.startswith('[White "') & v.rlike(TAG_LINE_PATTERN), F.regexp_extract(v, TAG_LINE_PATTERN, 2)).alias("white"),
        F.when(v.startswith('[Black "') & v.rlike(TAG_LINE_PATTERN), F.regexp_extract(v, TAG_LINE_PATTERN, 2)).alias("black"),
    )
    return carry_forward(marked, ["white", "black"], ["file_id"], "line_no")


def tag_value_counts(lines: DataFrame) -> DataFrame:
    """(tag, value, n) over normalized lines of the form '[Name "value"]'."""
    v = F.col("value")
    tags = lines.where(v.rlike(TAG_LINE_PATTERN)).select(
        F.regexp_extract(v, TAG_LINE_PATTERN, 1).alias("tag"), F.regexp_extract(v, TAG_LINE_PATTERN, 2).alias("value"))
    return count_by_key(tags, ["tag", "value"])


def _side_rows(keyed: DataFrame, result: str) -> DataFrame:
    """Two rows per result line: (player_key, outcome) for the white and the black key."""
    r = F.col(result)
    sides = F.array(
        F.struct(F.col("wk").alias("player_key"),
                 F.when(r == "1-0", "win").when(r == "0-1", "loss").when(r == "1/2-1/2", "draw").alias("outcome")),
        F.struct(F.col("bk").alias("player_key"),
                 F.when(r == "0-1", "win").when(r == "1-0", "loss").when(r == "1/2-1/2", "draw").alias("outcome")),
    )
    return keyed.select(F.inline(sides))


def player_rates_all_as_written(raw: DataFrame) -> DataFrame:
    """(player_key, win_rate, loss_rate, draw_rate) with players carried forward line by line.

    Per file, in line order: a line with a White tag of letters and spaces sets the
    white key to 'name white'; otherwise a Black one sets 'name black'; otherwise
    a Result line without letters a-z counts one game for both current keys (''
    until set). Names outside letters and spaces leave the previous player in
    place. Rates divide by the key's games and are written with two decimals.
    """
    v = F.col("value")
    white = _first(v, WHITE_NAME_PATTERN)
    black = F.when(white.isNull(), _first(v, BLACK_NAME_PATTERN))
    result = F.when(white.isNull() & black.isNull(), _first(v, RESULT_TAG_PATTERN))
    marked = raw.select(
        "file_id", "line_no",
        F.concat(white, F.lit(" white")).alias("wk"), F.concat(black, F.lit(" black")).alias("bk"),
        result.alias("res"),
    ).where(F.col("wk").isNotNull() | F.col("bk").isNotNull() | F.col("res").isNotNull())
    filled = carry_forward(marked, ["wk", "bk"], ["file_id"], "line_no")
    keyed = filled.where(F.col("res").isNotNull()).select(
        F.coalesce("wk", F.lit("")).alias("wk"), F.coalesce("bk", F.lit("")).alias("bk"), "res")
    tally = _side_rows(keyed, "res").groupBy("player_key").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("win", "loss", "draw")],
    ).where(F.col("win") + F.col("loss") + F.col("draw") > 0)
    return tally.select("player_key", *[format_decimal(F.col(o) / F.col("games"), 2).alias(f"{r}_rate")
                                        for o, r in (("win", "win"), ("loss", "loss"), ("draw", "draw"))])


def player_rates_finished_as_written(raw: DataFrame) -> DataFrame:
    """(player_key, win_rate, loss_rate, draw_rate) as the brace-record rates job computes them.

    Each file is cut into records at '}' and records into lines, so the tested
    lines are the pieces of physical lines between braces. On each piece: a piece
    containing 'White ' sets the white key to its loose name + ' white',
    otherwise 'Black ' sets the black key to name + ' Black'; independently, a
    piece containing 'Result' scores the current keys by the first of '0-1',
    '1-0', '1/2-1/2' it contains. A draw is credited twice to the white key and
    not to the black key. Keys start as '' in each file. Rates are chained: the
    win rate is rounded half up first and replaces the win count in the next
    denominator, and likewise the loss rate.
    """
    pieces = raw.select("file_id", "line_no", F.posexplode(F.split("value", r"\}", -1)).alias("piece_no", "value"))
    marked = pieces
    v = F.col("value")

    def name_of(word):
        return F.translate(F.replace(java_trim(v), F.lit(word + " "), F.lit("")), '"[]', "")

    hit = F.when(v.contains("Result"),
                 F.when(v.contains("0-1"), F.lit("0-1")).when(v.contains("1-0"), F.lit("1-0"))
                 .when(v.contains("1/2-1/2"), F.lit("1/2-1/2")))
    marked = marked.select(
        "file_id", "line_no", "piece_no",
        F.when(v.contains("White "), F.concat(name_of("White"), F.lit(" white"))).alias("wk"),
        F.when(~v.contains("White ") & v.contains("Black "), F.concat(name_of("Black"), F.lit(" Black"))).alias("bk"),
        hit.alias("res"),
    ).where(F.col("wk").isNotNull() | F.col("bk").isNotNull() | F.col("res").isNotNull())
    filled = carry_forward(marked, ["wk", "bk"], ["file_id"], ["line_no", "piece_no"])
    keyed = filled.where(F.col("res").isNotNull()).select(
        F.coalesce("wk", F.lit("")).alias("wk"), F.coalesce("bk", F.lit("")).alias("bk"), "res")
    r = F.col("res")
    emits = F.array(
        F.struct(F.col("wk").alias("player_key"),
                 F.when(r == "1-0", "win").when(r == "0-1", "loss").otherwise("draw").alias("outcome")),
        F.struct(F.when(r == "1/2-1/2", F.col("wk")).otherwise(F.col("bk")).alias("player_key"),
                 F.when(r == "0-1", "win").when(r == "1-0", "loss").otherwise("draw").alias("outcome")),
    )
    tally = keyed.select(F.inline(emits)).groupBy("player_key").agg(
        *[F.count_if(F.col("outcome") == o).cast("double").alias(o) for o in ("win", "loss", "draw")])
    win = round_half_up(F.col("win") / (F.col("win") + F.col("loss") + F.col("draw")))
    t = tally.withColumn("win_rate", win)
    t = t.withColumn("loss_rate", round_half_up(F.col("loss") / (F.col("win_rate") + F.col("loss") + F.col("draw"))))
    t = t.withColumn("draw_rate", round_half_up(F.col("draw") / (F.col("win_rate") + F.col("loss_rate") + F.col("draw"))))
    return t.select("player_key", "win_rate", "loss_rate", "draw_rate")


def rates_spaced_lines(rates: DataFrame) -> DataFrame:
    return rates.select(F.concat("player_key", F.lit("\t"), F.concat_ws(" ", "win_rate", "loss_rate", "draw_rate")).alias("line"))


def rates_tabbed_lines(rates: DataFrame) -> DataFrame:
    return rates.select(F.concat_ws("\t", "player_key", *[F.col(c).cast("string") for c in ("win_rate", "loss_rate", "draw_rate")]).alias("line"))


# Job name -> its text lines from raw archive lines.
TEXT = {
    "outcome_counts_as_written": lambda raw: outcome_counts_lines(outcome_counts_as_written(raw)),
    "player_rates_finished_as_written": lambda raw: rates_tabbed_lines(player_rates_finished_as_written(raw)),
    "player_rates_all_as_written": lambda raw: rates_spaced_lines(player_rates_all_as_written(raw)),
}


# Reference SQL (DuckDB) over the raw view pgn_lines, or the games CTE.
TOKENIZE_WORDS_SQL = r"""
SELECT doc_id, line_no, CAST(i AS INT) AS pos, words[i] AS word
FROM (SELECT doc_id, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS words FROM annotation_lines),
     LATERAL (SELECT unnest(generate_series(1, len(words))) AS i)
"""

TOKENIZE_DELIMITED_SQL = r"""
SELECT file_id, line_no, CAST(i AS INT) AS pos, toks[i] AS token
FROM (SELECT file_id, line_no, regexp_extract_all(value, '[/n]|[^/n]+') AS toks FROM pgn_lines),
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
"""

OUTCOME_COUNTS_AS_WRITTEN_SQL = r"""
SELECT CASE tok WHEN '[Result "1-0"]' THEN 'White' WHEN '[Result "0-1"]' THEN 'Black' ELSE 'Draw' END AS outcome,
       count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[/n]|[^/n]+')) AS tok FROM pgn_lines)
WHERE tok IN ('[Result "1-0"]', '[Result "0-1"]', '[Result "*"]') GROUP BY 1
"""

OUTCOME_SHARE_TAG_LINES_SQL = r"""
SELECT outcome, n, rtrim(rtrim(printf('%.2f', n / sum(n) OVER ()), '0'), '.') AS share FROM (
  SELECT CASE r WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black' WHEN '1/2-1/2' THEN 'Draw' ELSE r END AS outcome,
         count(*)::BIGINT AS n
  FROM (SELECT regexp_extract(value, '\[Result "([^a-z]*)"\]', 1) AS r FROM pgn_lines
        WHERE regexp_matches(value, '\[Result "([^a-z]*)"\]')) GROUP BY 1)
"""

PLY_DISTRIBUTION_TAG_LINES_SQL = r"""
SELECT ply, n, rtrim(rtrim(printf('%.4f', n * 100.0 / sum(n) OVER ()), '0'), '.') || '%' AS pct,
       row_number() OVER (ORDER BY ply COLLATE "C")::BIGINT AS pos
FROM (SELECT regexp_extract(value, '\[PlyCount "([0-9]*)"\]', 1) AS ply, count(*)::BIGINT AS n FROM pgn_lines
      WHERE regexp_matches(value, '\[PlyCount "([0-9]*)"\]') GROUP BY 1)
"""

EXTRACT_LOOSE_TAG_SQL = r"""
SELECT * FROM (
  SELECT file_id, line_no,
         CASE WHEN contains(value, 'White ') THEN 'White' WHEN contains(value, 'Black ') THEN 'Black' END AS tag,
         CASE WHEN contains(value, 'White ')
              THEN translate(replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'White ', ''), '"[]', '')
              WHEN contains(value, 'Black ')
              THEN translate(replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'Black ', ''), '"[]', '')
         END AS name,
         CASE WHEN contains(value, 'Result') THEN
              CASE WHEN contains(value, '0-1') THEN '0-1' WHEN contains(value, '1-0') THEN '1-0'
                   WHEN contains(value, '1/2-1/2') THEN '1/2-1/2' END END AS hit
  FROM pgn_lines) WHERE tag IS NOT NULL OR hit IS NOT NULL
"""

LINE_CONTEXT_FILL_QUERY = r"""
SELECT file_id, line_no,
       last_value(CASE WHEN starts_with(value, '[White "') AND regexp_matches(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]')
                       THEN regexp_extract(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]', 2) END IGNORE NULLS)
         OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS white,
       last_value(CASE WHEN starts_with(value, '[Black "') AND regexp_matches(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]')
                       THEN regexp_extract(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]', 2) END IGNORE NULLS)
         OVER (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS black
FROM normalized_lines
"""

TAG_VALUE_COUNTS_QUERY = r"""
SELECT regexp_extract(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]', 1) AS tag,
       regexp_extract(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]', 2) AS value, count(*)::BIGINT AS n
FROM normalized_lines WHERE regexp_matches(value, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]') GROUP BY 1, 2
"""

PLAYER_RATES_ALL_AS_WRITTEN_SQL = r"""
WITH marked AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_matches(value, '\[White "([A-Za-z ]*)"\]')
              THEN regexp_extract(value, '\[White "([A-Za-z ]*)"\]', 1) || ' white' END AS wk,
         CASE WHEN NOT regexp_matches(value, '\[White "([A-Za-z ]*)"\]') AND regexp_matches(value, '\[Black "([A-Za-z ]*)"\]')
              THEN regexp_extract(value, '\[Black "([A-Za-z ]*)"\]', 1) || ' black' END AS bk,
         CASE WHEN NOT regexp_matches(value, '\[White "([A-Za-z ]*)"\]') AND NOT regexp_matches(value, '\[Black "([A-Za-z ]*)"\]')
                   AND regexp_matches(value, '\[Result "([^a-z]*)"\]')
              THEN regexp_extract(value, '\[Result "([^a-z]*)"\]', 1) END AS res
  FROM pgn_lines
), filled AS (
  SELECT coalesce(last_value(wk IGNORE NULLS) OVER w, '') AS wk, coalesce(last_value(bk IGNORE NULLS) OVER w, '') AS bk, res
  FROM marked WINDOW w AS (PARTITION BY file_id ORDER BY line_no ROWS UNBOUNDED PRECEDING)
), sides AS (
  SELECT wk AS player_key, CASE res WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END AS o
  FROM filled WHERE res IS NOT NULL
  UNION ALL
  SELECT bk, CASE res WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END
  FROM filled WHERE res IS NOT NULL
)
SELECT player_key,
       rtrim(rtrim(printf('%.2f', w / g), '0'), '.') AS win_rate,
       rtrim(rtrim(printf('%.2f', l / g), '0'), '.') AS loss_rate,
       rtrim(rtrim(printf('%.2f', d / g), '0'), '.') AS draw_rate
FROM (SELECT player_key, count(*)::DOUBLE AS g, count(*) FILTER (WHERE o = 'win')::DOUBLE AS w,
             count(*) FILTER (WHERE o = 'loss')::DOUBLE AS l, count(*) FILTER (WHERE o = 'draw')::DOUBLE AS d
      FROM sides GROUP BY player_key)
WHERE w + l + d > 0
"""
