"""The six archive jobs, each a DataFrame plan over ``games`` or text lines.

word_count               how often each word occurs
outcome_counts           White wins, Black wins and draws ('*' counts as a draw)
outcome_share            games per outcome label and their share
player_rates_finished    per player and colour, rates over finished games
ply_distribution         percentage of games per raw PlyCount value
player_rates_all         per player and colour, rates over all counted games

Each job also has a ``*_lines`` function giving the text lines the job writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.format import format_decimal, format_percent, round_half_up
from gambit.functions.outcomes import is_unlettered_result, label_outcome
from gambit.functions.text import word_array
from gambit.operators.aggregates import count_by_key, outcome_rates, share_of_total, tally_outcomes
from gambit.operators.games import player_game_rows


def words(df: DataFrame, col: str = "value") -> DataFrame:
    """One row per whitespace-separated word of ``col`` (NULL text gives none)."""
    return df.select(F.explode(word_array(col)).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """(word, n): occurrences of each word; case and punctuation kept."""
    return count_by_key(words(df, col), ["word"])


def word_count_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("line"))


def outcome_counts(games: DataFrame) -> DataFrame:
    """(outcome, n): '1-0' White, '0-1' Black, '1/2-1/2' and '*' Draw; other results left out."""
    labelled = games.select(label_outcome("result", "star_is_draw").alias("outcome"))
    return count_by_key(labelled.where(F.col("outcome").isNotNull()), ["outcome"])


def outcome_counts_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat_ws("\t", "outcome", F.col("n").cast("string")).alias("line"))


def outcome_share(games: DataFrame) -> DataFrame:
    """(outcome, n, share) over games whose result has no letter a-z.

    Labels: White, Black, Draw, or the raw result itself. share is n over all
    counted games, written with at most two decimals.
    """
    counted = games.where(is_unlettered_result("result")).select(label_outcome("result", "keep").alias("outcome"))
    counts = count_by_key(counted, ["outcome"])
    return share_of_total(counts).select("outcome", "n", format_decimal("share", 2).alias("share"))


def outcome_share_lines(shares: DataFrame) -> DataFrame:
    return shares.select(
        F.concat(F.col("outcome"), F.lit("\t"), F.col("n").cast("string"), F.lit(" "), F.col("share")).alias("line")
    )


def player_rates_finished(games: DataFrame) -> DataFrame:
    """(player, colour, win_rate, loss_rate, draw_rate) over finished games, rounded half up."""
    rows = player_game_rows(games, keep=()).where(F.col("player").isNotNull())
    rates = outcome_rates(tally_outcomes(rows), over="finished")
    return rates.select(
        "player", "colour",
        *[round_half_up(c).alias(c) for c in ("win_rate", "loss_rate", "draw_rate")],
    )


def player_rates_finished_lines(rates: DataFrame) -> DataFrame:
    return rates.select(
        F.concat(F.col("player"), F.lit(" "), F.col("colour"), F.lit("\t"),
                 F.concat_ws("\t", *[F.col(c).cast("string") for c in ("win_rate", "loss_rate", "draw_rate")])
                 ).alias("line")
    )


PLY_PATTERN = r"\A[0-9]*\z"


def ply_counts(games: DataFrame) -> DataFrame:
    """(ply, n, pct) over games whose raw ply is all ASCII digits or empty, grouped on raw text."""
    counted = games.where(F.col("ply").rlike(PLY_PATTERN)).select("ply")
    counts = count_by_key(counted, ["ply"])
    return share_of_total(counts, scale=100.0, name="pct").select("ply", "n", format_percent("pct", 4).alias("pct"))


def number_rows(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number rows 1.. in ``order``. For aggregated results (one row per distinct key)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def sort_by_key(df: DataFrame, key: str, numeric: bool = False, descending: bool = False,
                name: str = "pos") -> DataFrame:
    """Number rows of an aggregated result by ``key``: text (code-point) order, or as a number.

    ``numeric`` compares digit strings of any length by value (leading zeros
    dropped: longer is larger, equal lengths compare as text); a key without
    digits has no number and goes last; equal numbers such as '007' and '7' go
    in text order. Meant for one row per distinct key.
    """
    k = F.col(key)
    if not numeric:
        return number_rows(df, [k.desc() if descending else k.asc()])
    digits = F.regexp_replace(key, r"\A0+", "")
    has_number = k.rlike(r"\A[0-9]+\z")
    size, text = F.length(digits), digits
    order = [has_number.desc(), size.desc() if descending else size.asc(),
             text.desc() if descending else text.asc(), k.asc()]
    return number_rows(df, order)


def ply_distribution(games: DataFrame) -> DataFrame:
    """(ply, n, pct, pos), pos following ascending code-point order of ply ('' first, '118' before '37')."""
    return sort_by_key(ply_counts(games), "ply")


def ply_distribution_numeric(games: DataFrame) -> DataFrame:
    """(ply, n, pct, pos) ordered by ply as a number, largest first, '' last, ties by text."""
    return sort_by_key(ply_counts(games), "ply", numeric=True, descending=True)


def ply_distribution_lines(dist: DataFrame) -> DataFrame:
    return dist.select("pos", F.concat(F.col("ply"), F.lit("\t"), F.col("pct")).alias("line"))


def player_rates_all(games: DataFrame) -> DataFrame:
    """(player, colour, win_rate, loss_rate, draw_rate) over all counted games, as formatted text.

    Counted games have a result without letters a-z; rates divide by all of the
    key's counted games (unfinished included), so they may sum to less than 1.
    """
    counted = games.where(is_unlettered_result("result"))
    rows = player_game_rows(counted, keep=()).where(F.col("player").isNotNull())
    rates = outcome_rates(tally_outcomes(rows), over="all")
    return rates.select(
        "player", "colour",
        *[format_decimal(c, 2).alias(c) for c in ("win_rate", "loss_rate", "draw_rate")],
    )


def player_rates_all_lines(rates: DataFrame) -> DataFrame:
    return rates.select(
        F.concat(F.col("player"), F.lit(" "), F.col("colour"), F.lit("\t"),
                 F.concat_ws(" ", "win_rate", "loss_rate", "draw_rate")).alias("line")
    )


# Reference SQL (DuckDB) of the jobs, over the games CTE or the text tables.
def _share_text(x: str, places: int) -> str:
    return f"rtrim(rtrim(printf('%.{places}f', {x}), '0'), '.')"


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM annotation_lines)
GROUP BY word
"""

WORD_COUNT_ARCHIVE_TEXT_SQL = WORD_COUNT_SQL.replace("annotation_lines", "pgn_lines")

WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

OUTCOME_COUNTS_QUERY = """
SELECT outcome, count(*)::BIGINT AS n FROM (
  SELECT CASE result WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black'
                     WHEN '1/2-1/2' THEN 'Draw' WHEN '*' THEN 'Draw' END AS outcome
  FROM games) WHERE outcome IS NOT NULL GROUP BY outcome
"""

OUTCOME_SHARE_QUERY = f"""
SELECT outcome, n, {_share_text('n / sum(n) OVER ()', 2)} AS share FROM (
  SELECT CASE result WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black' WHEN '1/2-1/2' THEN 'Draw'
                     ELSE result END AS outcome, count(*)::BIGINT AS n
  FROM games WHERE result IS NOT NULL AND NOT regexp_matches(result, '[a-z]') GROUP BY 1)
"""

PLAYER_RATES_FINISHED_QUERY = """
SELECT player, colour,
       floor(wins / fin * 100 + 0.5) / 100 AS win_rate,
       floor(losses / fin * 100 + 0.5) / 100 AS loss_rate,
       floor(draws / fin * 100 + 0.5) / 100 AS draw_rate
FROM (
  SELECT player, colour, count(*) FILTER (WHERE o = 'win')::DOUBLE AS wins, count(*) FILTER (WHERE o = 'loss')::DOUBLE AS losses,
         count(*) FILTER (WHERE o = 'draw')::DOUBLE AS draws, (count(*) FILTER (WHERE o = 'win') + count(*) FILTER (WHERE o = 'loss') + count(*) FILTER (WHERE o = 'draw'))::DOUBLE AS fin
  FROM (
    SELECT white AS player, 'white' AS colour,
           CASE result WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END AS o FROM games
    UNION ALL
    SELECT black, 'black',
           CASE result WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END FROM games
  ) WHERE player IS NOT NULL GROUP BY player, colour
) WHERE fin > 0
"""

PLY_DISTRIBUTION_QUERY = f"""
SELECT ply, n, {_share_text('n * 100.0 / sum(n) OVER ()', 4)} || '%' AS pct,
       row_number() OVER (ORDER BY ply COLLATE "C")::BIGINT AS pos
FROM (SELECT ply, count(*)::BIGINT AS n FROM games WHERE regexp_full_match(ply, '[0-9]*') GROUP BY ply)
"""

PLY_DISTRIBUTION_NUMERIC_QUERY = f"""
SELECT ply, n, {_share_text('n * 100.0 / sum(n) OVER ()', 4)} || '%' AS pct,
       row_number() OVER (ORDER BY ply = '' ,
                          length(ltrim(ply, '0')) DESC, ltrim(ply, '0') DESC, ply COLLATE "C")::BIGINT AS pos
FROM (SELECT ply, count(*)::BIGINT AS n FROM games WHERE regexp_full_match(ply, '[0-9]*') GROUP BY ply)
"""

PLAYER_RATES_ALL_QUERY = f"""
SELECT player, colour,
       {_share_text('wins / games', 2)} AS win_rate,
       {_share_text('losses / games', 2)} AS loss_rate,
       {_share_text('draws / games', 2)} AS draw_rate
FROM (
  SELECT player, colour, count(*)::DOUBLE AS games, count(*) FILTER (WHERE o = 'win')::DOUBLE AS wins,
         count(*) FILTER (WHERE o = 'loss')::DOUBLE AS losses, count(*) FILTER (WHERE o = 'draw')::DOUBLE AS draws
  FROM (
    SELECT white AS player, 'white' AS colour,
           CASE result WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END AS o
    FROM games WHERE result IS NOT NULL AND NOT regexp_matches(result, '[a-z]')
    UNION ALL
    SELECT black, 'black',
           CASE result WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' END
    FROM games WHERE result IS NOT NULL AND NOT regexp_matches(result, '[a-z]')
  ) WHERE player IS NOT NULL GROUP BY player, colour
) WHERE wins + losses + draws > 0
"""

TOP_WORDS_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "C") AS INT) AS rank
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 100
"""
