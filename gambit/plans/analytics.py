"""Analytics over the games: sketches, sampling, player communities, strength
ratings, rating replay and an outcome model.

Iterative jobs (communities, ratings, rating replay) run a small number of
distributed rounds; each round is a few joins and grouped aggregates, and the
round's result is written as a Parquet table under ``spark.checkpoint.dir`` and
read back. That cuts the lineage (a lost executor only repeats the current
round) and gives the next round real size statistics: a plain ``checkpoint()``
keeps the estimate of the plan it replaced, and join estimates compounded over
many rounds grow without bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.outcomes import FINISHED_RESULTS
from gambit.sources import fs

# --------------------------------------------------------------------- sketches


def approx_distinct(values: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (relative std. error ``rsd``)."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def player_handles(games: DataFrame) -> DataFrame:
    """Every non-NULL white or black handle occurrence."""
    return games.select(F.explode(F.array("white", "black")).alias("player")).where(F.col("player").isNotNull())


def approx_quantiles(games: DataFrame, col: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000,
                     name: str = "ply") -> DataFrame:
    """Greenwald-Khanna quantile estimates: one row per p with a value whose rank error is at most 1/accuracy."""
    q = games.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, list(probs), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias(name))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col(name).cast("int"))


def heavy_hitters(word_counts: DataFrame, support: float = 0.001, key: str = "word") -> DataFrame:
    """Words making up at least ``support`` of all occurrences, with their counts as estimates.

    The per-word counts come from a distributed grouped count (map-side combined),
    so the estimate is exact; the total is a scalar subquery over the same counts.
    """
    total = word_counts.agg(F.sum("n")).scalar()
    return word_counts.where(F.col("n") >= total * F.lit(support)).select(key, F.col("n").alias("n_est"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 20_240_101) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


# ------------------------------------------------------------------ communities


def _star_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _with_minimum(neighbours: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Join each (u, v) with the smallest v of its u; also return the minimums and the folder of their table.

    The minimums are written first: both sides of the join are then plain shuffles, which adaptive
    execution can split where one u (the centre of a large star) holds most of the rows.
    """
    mins, path = fs.materialize(neighbours.groupBy("u").agg(F.min("v").alias("m")), "components")
    return neighbours.join(mins, "u"), mins, path


def _large_star(edges: DataFrame) -> tuple[DataFrame, str]:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    linked, _, path = _with_minimum(both)
    return linked.where("v > u").select(F.col("v").alias("a"), F.least("m", "u").alias("b")), path


def _small_star(edges: DataFrame) -> tuple[DataFrame, str]:
    linked, mins, path = _with_minimum(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        mins.select(F.col("u").alias("a"), F.col("m").alias("b"))), path


def _edge_digest(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) converge in O(log^2 n)
    rounds; each round is two grouped minimums and two joins. The loop runs
    until a round leaves the edge set unchanged.
    """
    spark = nodes.sparkSession
    current, path = fs.materialize(_star_edges(edges), "components")
    before, digest = None, _edge_digest(current)
    while digest != before and digest[0]:
        starred, mins_path = _large_star(current)
        half, half_path = fs.materialize(_star_edges(starred), "components")
        starred, more_mins_path = _small_star(half)
        current, next_path = fs.materialize(_star_edges(starred), "components")
        for done in (path, mins_path, half_path, more_mins_path):
            fs.delete_own(spark, done)
        path, before, digest = next_path, digest, _edge_digest(current)
    # At the fixed point every component is a star (centre, member) with the
    # centre its smallest node; edges are stored as (smaller, larger).
    labelled = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return (nodes.select("node").distinct().join(labelled, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def player_components(games: DataFrame) -> DataFrame:
    """(player, component, size): players linked by chains of games; component is its smallest handle."""
    nodes = player_handles(games).select(F.col("player").alias("node"))
    edges = games.where(F.col("white").isNotNull() & F.col("black").isNotNull()).select(
        F.col("white").alias("a"), F.col("black").alias("b"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("player"), "component", "size")


# ------------------------------------------------------------- strength ratings


def _white_score(result_col: str = "result"):
    r = F.col(result_col)
    return F.when(r == "1-0", 1.0).when(r == "0-1", 0.0).when(r == "1/2-1/2", 0.5)


def pair_scores(games: DataFrame) -> DataFrame:
    """Finished games aggregated per ordered pair: (white, black, n, white_points)."""
    fin = games.where(F.col("white").isNotNull() & F.col("black").isNotNull()
                      & F.col("result").isin(*FINISHED_RESULTS) & (F.col("white") != F.col("black")))
    return fin.groupBy("white", "black").agg(F.count(F.lit(1)).alias("n"), F.sum(_white_score()).alias("wp"))


def bradley_terry(pairs: DataFrame, tolerance: float = 0.5, prior_games: float = 2.0, max_rounds: int = 200) -> DataFrame:
    """Fit strengths g_p with P(p scores against q) = g_p / (g_p + g_q), until no rating moves by more than ``tolerance`` points.

    Newman, "Efficient computation of rankings from pairwise comparisons" (JMLR 2023): with w_ij the points of i against j,
    g_i <- sum_j w_ij g_j / (g_i + g_j) over sum_j w_ji / (g_i + g_j), which takes a fraction of the rounds of the
    older minorize-maximize rule to the same strengths. Draws count half a point to each side. Every player also gets
    ``prior_games`` virtual games scored half against a reference of strength 1, which keeps unbeaten or winless players
    finite. Returns (player, strength, games).
    """
    sides = pairs.select(F.col("white").alias("p"), F.col("black").alias("q"), "n", F.col("wp").alias("pts")).unionByName(
        pairs.select(F.col("black").alias("p"), F.col("white").alias("q"), "n", (F.col("n") - F.col("wp")).alias("pts")))
    sides, sides_path = fs.materialize(sides, "bt-sides")
    g, path = sides.select("p").distinct().withColumn("g", F.lit(1.0)), None
    prior = F.lit(prior_games / 2) / (F.col("gp") + 1)
    both = F.col("gp") + F.col("gq")
    for _ in range(max_rounds):
        gp = g.select("p", F.col("g").alias("gp"))
        gq = g.select(F.col("p").alias("q"), F.col("g").alias("gq"))
        sums = sides.join(gp, "p").join(gq, "q").groupBy("p").agg(
            F.max("gp").alias("gp"), F.sum("n").alias("games"),
            F.sum(F.col("pts") * F.col("gq") / both).alias("won"), F.sum((F.col("n") - F.col("pts")) / both).alias("lost"))
        g, next_path = fs.materialize(
            sums.select("p", "games", "gp", ((F.col("won") + prior) / (F.col("lost") + prior)).alias("g")), "bt-strength")
        if path:
            fs.delete_own(g.sparkSession, path)
        path = next_path
        moved = g.agg(F.max(F.abs(F.log10(F.col("g") / F.col("gp")))) * 400).first()[0]
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"ratings still move by {moved:.2f} points after {max_rounds} rounds")
    fs.delete_own(g.sparkSession, sides_path)
    return g.select(F.col("p").alias("player"), F.col("g").alias("strength"), "games")


def player_strength_ratings(games: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """(player, rating, games): Bradley-Terry strengths on the Elo scale, 1500 + 400 log10(strength)."""
    bt = bradley_terry(pair_scores(games), tolerance)
    return bt.select("player", (F.lit(1500.0) + F.lit(400.0) * F.log10("strength")).alias("rating"), "games")


# ----------------------------------------------------------------- Elo replay


#: Rating memory that is summed at once; exp() of it stays far from the largest double, and what is older weighs nothing.
_MEMORY = 300.0


def _replayed(changes: DataFrame) -> DataFrame:
    """Follow each player through their slots: adds rating ``after`` and ``before`` each slot, relative to the start.

    Within a slot a rating r moves towards where its games pull it, r' = v * (at - r) + gain, so it ends at
    exp(-v) * r + pull. Over many slots that is a sum of pulls, each faded by the v since then.
    """
    slots = Window.partitionBy("player").orderBy("slot")
    faded = changes.withColumn("pull", (F.lit(1.0) - F.exp(-F.col("v"))) * (F.col("gain") / F.col("v") + F.col("at"))) \
        .withColumn("sum_v", F.sum("v").over(slots)).withColumn("block", F.floor(F.col("sum_v") / _MEMORY))
    since = F.col("sum_v") - F.col("block") * _MEMORY
    own = F.sum(F.col("pull") * F.exp(since)).over(Window.partitionBy("player", "block").orderBy("slot"))
    last = F.sum(F.col("pull") * F.exp(since - _MEMORY)).over(Window.partitionBy("player").orderBy("block").rangeBetween(-1, -1))
    return faded.withColumn("after", F.exp(-since) * (own + F.coalesce(last, F.lit(0.0)))) \
        .withColumn("before", F.lag("after", 1, 0.0).over(slots)).select("player", "slot", "games", "at", "before", "after")


def elo_replay(tagged: DataFrame, k: float = 20.0, initial: float = 1500.0, tolerance: float = 0.25,
               max_rounds: int = 100) -> DataFrame:
    """Each player's number of finished games and Elo rating after the last one: (player, games, rating).

    A game-by-game replay is one chain through all games, which cannot be split. Here the games of one hour are
    rated together, and all hours at once: each round takes the players' ratings at every hour from the round
    before, and follows each player through their own games. Rounds end when no rating at any hour moves by more
    than ``tolerance`` points. Undated games come first; unfinished ones and those without two players are skipped.
    """
    spark = tagged.sparkSession
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    games = (tagged.where(F.col("white").isNotNull() & F.col("black").isNotNull()
                          & F.col("result").isin(*FINISHED_RESULTS) & (F.col("white") != F.col("black")))
             .select(F.concat_ws(" ", text(F.col("game_date")), text(F.substring("game_time", 1, 2))).alias("slot"),
                     "white", "black", _white_score().alias("s")))
    games, games_path = fs.materialize(games, "elo-games")
    ratings = games.select(F.explode(F.array("white", "black")).alias("player"), "slot").distinct().withColumn("before", F.lit(0.0))
    path = None
    for _ in range(max_rounds):
        white = ratings.select(F.col("player").alias("white"), "slot", F.col("before").alias("rw"))
        black = ratings.select(F.col("player").alias("black"), "slot", F.col("before").alias("rb"))
        scored = games.join(white, ["white", "slot"]).join(black, ["black", "slot"]).withColumn(
            "e", F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("rb") - F.col("rw")) / F.lit(400.0))))
        gain, v = k * (F.col("s") - F.col("e")), k * math.log(10) / 400 * F.col("e") * (1 - F.col("e"))
        sides = scored.select("slot", F.inline(F.array(
            F.struct(F.col("white").alias("player"), F.col("rw").alias("at"), gain.alias("gain"), v.alias("v")),
            F.struct(F.col("black").alias("player"), F.col("rb").alias("at"), (-gain).alias("gain"), v.alias("v")))))
        changes = sides.groupBy("player", "slot").agg(
            F.count(F.lit(1)).alias("games"), F.max("at").alias("at"), F.sum("gain").alias("gain"), F.sum("v").alias("v"))
        ratings, next_path = fs.materialize(_replayed(changes), "elo-ratings")
        if path:
            fs.delete_own(spark, path)
        path = next_path
        moved = ratings.agg(F.max(F.abs(F.col("before") - F.col("at")))).first()[0]
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"ratings still move by {moved:.2f} points after {max_rounds} rounds")
    fs.delete_own(spark, games_path)
    return ratings.groupBy("player").agg(F.sum("games").alias("games"), (F.lit(initial) + F.max_by("after", "slot")).alias("rating"))


# ------------------------------------------------------------- outcome model


def outcome_features(tagged: DataFrame) -> DataFrame:
    """Finished games with model inputs: ratings, time control, opening family and computer flags."""
    tc = F.col("time_control")
    fin = tagged.where(F.col("result").isin(*FINISHED_RESULTS))
    return fin.select(
        "file_id", "line_no", "result",
        F.col("white_elo").cast("double").alias("white_elo"),
        F.col("black_elo").cast("double").alias("black_elo"),
        F.when(tc.rlike(r"\A[0-9]+\+[0-9]+\z"), F.split(tc, r"\+")[0].cast("double")).alias("base_seconds"),
        F.when(tc.rlike(r"\A[0-9]+\+[0-9]+\z"), F.split(tc, r"\+")[1].cast("double")).alias("increment"),
        F.coalesce(F.substring("eco", 1, 1), F.lit("?")).alias("eco_family"),
        F.col("white_is_comp").cast("double").alias("white_comp"),
        F.col("black_is_comp").cast("double").alias("black_comp"),
    )


def outcome_predictor(tagged: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train a multinomial logistic regression on recorded results and score held-out games.

    Missing ratings and time controls are imputed with medians learned on the
    training split; the rating difference, opening family and computer flags are
    features. Training and scoring are Spark ML stages (distributed L-BFGS).
    Returns held-out rows: (file_id, line_no, result, predicted, p_white, p_black, p_draw).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (Imputer, IndexToString, OneHotEncoder, SQLTransformer, StringIndexer,
                                    VectorAssembler)

    data = outcome_features(tagged)
    bucket = F.abs(F.xxhash64("file_id", "line_no")) % 1000
    train = data.where(bucket >= int(test_fraction * 1000))
    test = data.where(bucket < int(test_fraction * 1000))
    numeric = ["white_elo", "black_elo", "base_seconds", "increment"]
    label = StringIndexer(inputCol="result", outputCol="label", stringOrderType="alphabetAsc")
    pipeline = Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=[f"{c}_i" for c in numeric], strategy="median"),
        StringIndexer(inputCol="eco_family", outputCol="eco_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["eco_idx"], outputCols=["eco_vec"], handleInvalid="keep"),
        label,
        SQLTransformer(statement="SELECT *, white_elo_i - black_elo_i AS elo_gap FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_i" for c in numeric] + ["elo_gap", "eco_vec", "white_comp", "black_comp"],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=100, regParam=1e-4),
    ])
    model = pipeline.fit(train)
    labels = model.stages[3].labels
    scored = model.transform(test)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    from pyspark.ml.functions import vector_to_array

    probs = vector_to_array("probability")
    out = to_text.transform(scored).select(
        "file_id", "line_no", "result", "predicted",
        *[probs[labels.index(r)].alias(n) for r, n in (("1-0", "p_white"), ("0-1", "p_black"), ("1/2-1/2", "p_draw"))
          if r in labels],
    )
    return out


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """(games, accuracy, majority_accuracy) of held-out predictions."""
    n = predictions.agg(F.count(F.lit(1)).alias("games"),
                        F.avg((F.col("predicted") == F.col("result")).cast("double")).alias("accuracy"))
    top = predictions.groupBy("result").count().agg(F.max("count").alias("top"))
    return n.select("games", "accuracy", (top.scalar() / F.col("games")).alias("majority_accuracy"))
