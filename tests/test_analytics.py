import math
import random

from pyspark.sql import functions as F

from gambit.plans import analytics as A


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    groups = {}
    for n, c in comp.items():
        groups.setdefault(c, []).append(n)
    return {n: (min(groups[c]), len(groups[c])) for n, c in comp.items()}


def test_player_components_match_union_find(spark):
    # Invented handles and random pairings.
    rnd = random.Random(5)
    players = [f"p{i:03d}" for i in range(120)] + ["Hub", "solo"]
    games = []
    for _ in range(150):
        a, b = rnd.sample(players[:120], 2)
        games.append((a, b, "1-0"))
    games += [("Hub", f"p{i:03d}", "0-1") for i in range(0, 120, 30)] + [("solo", None, "*"), (None, None, "1-0")]
    df = spark.createDataFrame(games, "white string, black string, result string")
    handles = {p for w, b, _ in games for p in (w, b) if p is not None}
    want = _union_find(sorted(handles), [(a, b) for a, b, _ in games if a and b])
    got = {r.player: (r.component, r.size) for r in A.player_components(df).collect()}
    assert got == want


def test_sketches_are_within_their_bounds(spark):
    rnd = random.Random(1)
    words = [f"w{rnd.randint(0, 3000)}" for _ in range(20000)] + ["the"] * 3000
    df = spark.createDataFrame([(w,) for w in words], "word string")
    est = A.approx_distinct(df, "word", "d").collect()[0][0]
    exact = len(set(words))
    assert abs(est - exact) <= 0.05 * exact
    counts = df.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    hh = {r.word: r.n_est for r in A.heavy_hitters(counts, 0.001).collect()}
    total = len(words)
    for w in set(words):
        n = words.count(w) if w == "the" else None
        if n:
            assert abs(hh[w] - n) <= 0.0005 * total
    assert all(words.count(w) >= 0.0005 * total for w in hh)
    plies = spark.createDataFrame([(i % 200 + 1,) for i in range(5000)], "ply_count int")
    q = {r.p: r.ply for r in A.approx_quantiles(plies, "ply_count").collect()}
    ranked = sorted(i % 200 + 1 for i in range(5000))
    for p, v in q.items():
        lo, hi = ranked.index(v) + 1, len(ranked) - ranked[::-1].index(v)
        assert lo - 0.01 * 5000 <= p * 5000 <= hi + 0.01 * 5000


def test_sample_keeps_about_one_percent_unchanged(spark):
    df = spark.range(40000).withColumn("v", F.col("id") * 2)
    s = A.sample_rows(df, 0.01)
    n = s.count()
    assert abs(n - 400) <= 4 * math.sqrt(400) + 1
    assert s.where(F.col("v") != F.col("id") * 2).count() == 0


def _rated_games(spark, n=3000, seed=11):
    # Invented players with hidden strengths; results drawn from the Elo expectation.
    rnd = random.Random(seed)
    strength = {f"s{i}": rnd.uniform(1000, 2400) for i in range(40)}
    rows = []
    for i in range(n):
        w, b = rnd.sample(sorted(strength), 2)
        p = 1 / (1 + 10 ** ((strength[b] - strength[w]) / 400))
        u = rnd.random()
        result = "1-0" if u < p * 0.9 else ("1/2-1/2" if u < p * 0.9 + 0.1 else "0-1")
        rows.append((1, i + 1, w, b, int(strength[w]), int(strength[b]), "300+3", "B01", result,
                     False, False, f"2025-{1 + i % 12:02d}-01"))
    schema = ("file_id long, line_no long, white string, black string, white_elo int, black_elo int, "
              "time_control string, eco string, result string, white_is_comp boolean, black_is_comp boolean, d string")
    return spark.createDataFrame(rows, schema).withColumn("game_date", F.to_date("d")).drop("d"), strength


def test_strength_ratings_order_players_like_their_true_strength(spark):
    games, strength = _rated_games(spark)
    fitted = {r.player: r.rating for r in A.player_strength_ratings(games).collect()}
    names = sorted(strength)
    agree = sum((strength[a] > strength[b]) == (fitted[a] > fitted[b])
                for i, a in enumerate(names) for b in names[i + 1:])
    assert agree / (len(names) * (len(names) - 1) / 2) > 0.85


def test_strength_ratings_predict_each_players_points(spark):
    # At the best fit, a player's points are those expected from the ratings, with the two virtual games counted in.
    games, _ = _rated_games(spark)
    fitted = {r.player: 10 ** ((r.rating - 1500) / 400) for r in A.player_strength_ratings(games, tolerance=0.01).collect()}
    left = {p: 1 - 2 * g / (g + 1) for p, g in fitted.items()}
    for r in games.collect():
        score = {"1-0": 1.0, "0-1": 0.0}.get(r.result, 0.5) - fitted[r.white] / (fitted[r.white] + fitted[r.black])
        left[r.white] += score
        left[r.black] -= score
    assert max(map(abs, left.values())) < 0.05
    assert A.player_strength_ratings(games.where("false")).collect() == []


def _one_by_one(rows):
    rating, games = {}, {}
    for r in rows:
        w, b = rating.get(r.white, 1500.0), rating.get(r.black, 1500.0)
        gain = 20 * ({"1-0": 1.0, "0-1": 0.0}.get(r.result, 0.5) - 1 / (1 + 10 ** ((b - w) / 400)))
        rating[r.white], rating[r.black] = w + gain, b - gain
        for p in (r.white, r.black):
            games[p] = games.get(p, 0) + 1
    return rating, games


def test_elo_replay_stays_close_to_a_game_by_game_replay(spark):
    # Invented games: 12,000 among 40 players, so about 600 each, and one of them in a third of all games.
    games, _ = _rated_games(spark, n=12000)
    day = F.col("line_no") / 40
    games = (games.withColumn("white", F.when((F.col("line_no") % 3 == 0) & (F.col("black") != "s0"), "s0").otherwise(F.col("white")))
             .withColumn("game_date", F.when(day >= 1, F.date_add(F.lit("2025-01-01"), day.cast("int"))))
             .withColumn("game_time", F.format_string("%02d:00:00", (F.col("line_no") % 40 / 2).cast("int"))))
    rating, played = _one_by_one(games.orderBy("game_date", "game_time", "file_id", "line_no").collect())
    found = {r.player: r for r in A.elo_replay(games).collect()}
    assert {p: r.games for p, r in found.items()} == played
    off = [abs(found[p].rating - r) for p, r in rating.items()]
    assert sum(off) / len(off) < 3 and all(d < 0.1 * rating[p] for d, p in zip(off, rating))
    assert abs(sum(r.rating - 1500 for r in found.values())) < len(found)  # what one player gains, another loses
    assert A.elo_replay(games.limit(0)).columns == ["player", "games", "rating"]


def test_outcome_model_beats_the_majority_class_on_held_out_games(spark):
    games, _ = _rated_games(spark, n=4000, seed=3)
    preds = A.outcome_predictor(games)
    acc = A.prediction_accuracy(preds).collect()[0]
    assert acc.games > 500
    assert acc.accuracy > acc.majority_accuracy + 0.05
