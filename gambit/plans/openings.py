"""The opening book: how often each line of opening moves was played, and how its games ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions.outcomes import BLACK_WINS, DRAWN, FINISHED_RESULTS, JOB_RESULTS, WHITE_WINS

#: Half-moves in the book.
DEPTH = 20
#: Half-moves by which lines are shortened at once.
STEP = 5
TALLIES = ("games", "white_wins", "black_wins", "draws")


def moves(movetext: Column) -> Column:
    """The moves of a game as an array: comments, move numbers and results are left out."""
    tokens = F.split(F.regexp_replace(movetext, r"\{[^}]*(\}|\z)", " "), " +")
    return F.filter(tokens, lambda t: (t != "") & ~t.rlike(r"\A[0-9]+\.+\z") & ~t.isin(*JOB_RESULTS))


def opening_book(tagged: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(moves, ply, games, white_wins, black_wins, draws) for each line of the first 1 to ``depth`` moves of a finished game.

    Games are first counted by their longest line. Each step then shortens the lines by a few moves and adds up those that have
    become equal, so a game is not repeated for each of its moves.
    """
    line = F.slice(moves(F.col("movetext")), 1, depth)
    played = tagged.where(F.col("movetext").isNotNull() & F.col("result").isin(*FINISHED_RESULTS)).select(
        F.array_join(line, " ").alias("moves"), F.size(line).alias("ply"), "result")
    won = [F.count_if(F.col("result") == r).alias(n) for n, r in zip(TALLIES[1:], (WHITE_WINS, BLACK_WINS, DRAWN), strict=True)]
    lines = played.where("ply > 0").groupBy("moves", "ply").agg(F.count(F.lit(1)).alias("games"), *won)
    sums = [F.sum(t).alias(t) for t in TALLIES]

    def shortened(rows: DataFrame, to: Column) -> DataFrame:
        rows = rows.withColumn("ply", to)
        return rows.withColumn("moves", F.expr("substring_index(moves, ' ', ply)")).groupBy("moves", "ply").agg(*sums)

    book = None
    for top in range(depth, 0, -STEP):
        low = max(top - STEP, 0)
        part = shortened(lines.where(F.col("ply") > low), F.explode(F.sequence(F.lit(low + 1), F.col("ply"))))
        book = part if book is None else book.unionByName(part)
        lines = shortened(lines, F.least("ply", F.lit(low)))
    return book


# Reference SQL (DuckDB) over the games CTE.
OPENING_BOOK_QUERY = r"""
SELECT array_to_string(m[1:k], ' ') AS moves, k::INT AS ply, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE result = '1-0')::BIGINT AS white_wins,
       count(*) FILTER (WHERE result = '0-1')::BIGINT AS black_wins,
       count(*) FILTER (WHERE result = '1/2-1/2')::BIGINT AS draws
FROM (
  SELECT result, list_filter(string_split_regex(regexp_replace(movetext, '\{[^}]*(\}|$)', ' ', 'g'), ' +'),
                             lambda t: t <> '' AND NOT regexp_full_match(t, '[0-9]+\.+')
                                       AND t NOT IN ('1-0', '0-1', '1/2-1/2', '*')) AS m
  FROM games_with_tags WHERE movetext IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2')
), LATERAL (SELECT unnest(generate_series(1, least(20, len(m)))) AS k)
GROUP BY 1, 2
"""
