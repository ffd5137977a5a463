
from gambit.functions.format import format_decimal, format_percent, pack_fields, round_half_up, unpack_fields
from gambit.functions.outcomes import encode_outcome, player_key
from gambit.functions.text import delimited_pieces, digits_to_int, java_trim, word_array
from gambit.operators.aggregates import count_total, sum_vectors


def test_format_decimal_rounds_binary_value_half_even(spark):
    vals = [1.0, 0.5, 5 / 8, 1 / 40, 3 / 40, 29 / 200, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(format_decimal("x", 2)).collect()]
    assert got == ["1", "0.5", "0.62", "0.03", "0.07", "0.14", "0"]


def test_format_percent_four_places(spark):
    df = spark.createDataFrame([(100 / 8,), (200 / 7,), (100.0,)], "x double")
    assert [r[0] for r in df.select(format_percent("x")).collect()] == ["12.5%", "28.5714%", "100%"]


def test_round_half_up(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (5 / 8,), (1 / 40,), (3 / 40,), (29 / 200,), (2 / 7,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [1.0, 0.5, 0.63, 0.03, 0.08, 0.14, 0.29]


def test_words_split_only_on_five_whitespace_characters(spark):
    df = spark.createDataFrame([(" a\tb\x0bc  A\x0ca,",), ("",), ("x y　z\r",), (None,)], "v string")
    got = [r[0] for r in df.select(word_array("v")).collect()]
    assert got == [["a", "b\x0bc", "A", "a,"], [], ["x y　z"], None]


def test_delimited_pieces_keep_delimiters(spark):
    df = spark.createDataFrame([('[Result "1-0"]',), ('[Result "1/2-1/2"]',), ("",), ("Nn/",)], "v string")
    got = [r[0] for r in df.select(delimited_pieces("v", "/n")).collect()]
    assert got == [['[Result "1-0"]'], ['[Result "1', "/", '2-1', "/", '2"]'], [], ["N", "n", "/"]]


def test_java_trim_and_digits(spark):
    df = spark.createDataFrame([("\x01 ab \r",), ("007",), ("1234567890",), ("12a",)], "v string")
    rows = df.select(java_trim("v"), digits_to_int("v")).collect()
    assert rows[0][0] == "ab"
    assert [r[1] for r in rows] == [None, 7, None, None]


def test_sort_by_key_text_and_numeric_orders(spark):
    from gambit.plans.jobs import sort_by_key

    df = spark.createDataFrame([(p,) for p in ["9", "10", "", "007", "7", "100", "123456789012345678901234"]], "ply string")
    text = [r.ply for r in sort_by_key(df, "ply").orderBy("pos").collect()]
    assert text == ["", "007", "10", "100", "123456789012345678901234", "7", "9"]
    desc = [r.ply for r in sort_by_key(df, "ply", numeric=True, descending=True).orderBy("pos").collect()]
    assert desc == ["123456789012345678901234", "100", "10", "9", "007", "7", ""]


def test_filter_tokens_and_extract_tag(spark):
    from gambit.operators.tokens import extract_tag, filter_tokens

    toks = spark.createDataFrame([("[Result \"1-0\"]",), ("[Result \"1-0\"] ",), ("x",)], "token string")
    assert filter_tokens(toks, ['[Result "1-0"]']).count() == 1
    lines = spark.createDataFrame([('x [PlyCount "12"] [PlyCount "3"]',), ('[PlyCount ""]',), ("none",)], "value string")
    assert [r.tag_value for r in extract_tag(lines, r'\[PlyCount "([0-9]*)"\]').collect()] == ["12", ""]


def test_sized_conf_scales_shuffle_partitions_with_input():
    from gambit.session import sized_conf

    small = sized_conf(10 << 20, cores=8)
    big = sized_conf(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_sized_conf_keeps_user_settings(spark, tmp_path):
    from gambit.session import apply_sized_conf

    (tmp_path / "a.pgn").write_text("x\n" * 1000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = apply_sized_conf(spark, str(tmp_path))
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_packed_fields_read_back(spark):
    rows = [("a b", 1, 0.5), (None, None, 2.0), ("", 7, None)]
    df = spark.createDataFrame(rows, "name string, n int, x double")
    for sep in ("\t", "|"):
        packed = df.select(pack_fields(["name", "n", "x"], sep).alias("line"))
        found = packed.select(*unpack_fields("line", sep, ["string", "int", "double"])).collect()
        assert [tuple(r) for r in found] == [(name or "", n, x) for name, n, x in rows]


def test_outcome_vectors_add_up_per_player_and_colour(spark):
    rows = [("ann", "white", "win"), ("ann", "white", "draw"), ("ann", "black", "loss"), ("ann", "white", "win")]
    df = spark.createDataFrame(rows, "player string, colour string, outcome string")
    keyed = df.select(player_key("player", "colour").alias("key"), encode_outcome("outcome", "vector").alias("v"), encode_outcome("outcome").alias("s"))
    assert {r.key: r.sums for r in sum_vectors(keyed, ["key"], "v").collect()} == {"ann white": [2, 0, 1], "ann black": [0, 1, 0]}
    assert [r.s for r in keyed.collect()] == [1.0, 0.5, 0.0, 1.0]
    assert [tuple(r) for r in count_total(df).collect()] == [(4,)]
