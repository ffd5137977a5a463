import random


from gambit.operators.carry import carry_forward, number_rows_within


def _brute_fill(rows):
    out, last = {}, {}
    for key, order, val in sorted(rows, key=lambda r: (r[0], r[1])):
        if val is not None:
            last[key] = val
        out[(key, order)] = last.get(key)
    return out


def test_carry_forward_matches_sequential_fill_across_blocks(spark):
    rnd = random.Random(3)
    rows = []
    for key in ("hot", "a", "b"):
        n = 400 if key == "hot" else 30
        orders = sorted(rnd.sample(range(1, 5000), n))
        rows += [(key, o, (f"v{o}" if rnd.random() < 0.1 else None)) for o in orders]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    want = _brute_fill(rows)
    for block in (7, 64, 1 << 16):
        got = {(r.k, r.o): r.v for r in carry_forward(df, ["v"], ["k"], "o", block_size=block).collect()}
        assert got == want


def test_number_rows_within_is_dense_and_ordered(spark):
    rows = [("f", o) for o in range(0, 3000, 3)] + [("g", 5), ("g", 1)]
    df = spark.createDataFrame(rows, "k string, o long")
    got = {(r.k, r.o): r.pos for r in number_rows_within(df, ["k"], "o", block_size=50).collect()}
    assert [got[("f", o)] for o in range(0, 3000, 3)] == list(range(1, 1001))
    assert got[("g", 1)] == 1 and got[("g", 5)] == 2


def test_nondecreasing_fast_path_matches_sequential_fill(spark):
    rnd = random.Random(9)
    rows = []
    for key in ("hot", "a"):
        for o in sorted(rnd.sample(range(1, 8000), 500 if key == "hot" else 40)):
            rows.append((key, o, o if rnd.random() < 0.08 else None))
    df = spark.createDataFrame(rows, "k string, o long, v long")
    want = _brute_fill(rows)
    for block in (5, 100, 1 << 16):
        got = {(r.k, r.o): r.v for r in
               carry_forward(df, ["v"], ["k"], "o", block_size=block, nondecreasing=True).collect()}
        assert got == want
