"""Column functions: rating text, durations, labels and tokens."""

from pyspark.sql import functions as F

from cinedex.functions import (blend_ratings, multi_hot, parse_decimal,
                               regex_replace, remap_values, rescale_rating,
                               sentinel_to_null, split_list, title_key, tokenize)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_accepts_plain_numbers_only(spark):
    got = _one(spark, [" 3,9 ", "--", "N/A", "3d", None, "", "-1.5", "1e5", "9" * 45, "+2"],
               parse_decimal)
    assert got[0] == 3.9000000953674316 and got[6] == -1.5 and got[9] == 2.0
    assert got[1:6] == [None] * 5 and got[7] is None and got[8] is None


def test_rescale_uses_single_precision(spark):
    got = _one(spark, ["6.1", "7.3", "8", "N/A", None],
               lambda c: rescale_rating(parse_decimal(c, decimal_comma=False)))
    assert got == [3.0, 3.7, 4.0, None, None]


def test_blend_rounds_single_precision_sum(spark):
    df = spark.createDataFrame([("4,0", "4,5"), ("3,0", None)], "p string, s string")
    got = [r[0] for r in df.select(blend_ratings(parse_decimal("p"), parse_decimal("s"))).collect()]
    assert got == [4.3, None]


def test_sentinel_to_null_is_exact(spark):
    assert _one(spark, ["--", " --", "N/A", "", None], sentinel_to_null) == [None, " --", "N/A", "", None]


def test_remap_is_whole_value_and_does_not_chain(spark):
    got = _one(spark, ["Drame", "Policier", "Drame, Action", "Science Fiction", None, "Crime"],
               remap_values)
    assert got == ["Drama", "Crime", "Drame, Action", "Sci-Fi", None, "Crime"]
    chained = _one(spark, ["a"], lambda c: remap_values(c, {"a": "b", "b": "c"}))
    assert chained == ["b"]


def test_split_and_separator_normalisation(spark):
    assert _one(spark, ["Drama, Crime", "Drama,Crime", "a, , b", None], split_list) == [
        ["Drama", "Crime"], ["Drama,Crime"], ["a", "", "b"], None]
    assert _one(spark, ["Drama,Crime", "Drama,  Crime", None], regex_replace) == [
        "Drama, Crime", "Drama, Crime", None]


def test_multi_hot_flags(spark):
    df = spark.createDataFrame([("Comedy, Romance",), ("Comedy,Romance",), (None,)], "g string")
    rows = df.select(*multi_hot(split_list("g"))).collect()
    assert rows[0]["Comedy"] == 1 and rows[0]["Romance"] == 1 and rows[0]["Drama"] == 0
    assert sum(rows[1]) == 0 and sum(rows[2]) == 0
    assert len(rows[0]) == 16


def test_tokenize_rules(spark):
    # decomposed accent (e + combining acute) splits the word; stop words go; repeats stay
    texts = ["The space war, space!", "Love \u00e9t\u00e9", "N/A", None,
             "cafe\u0301 x_y 42 a", "\u00c9T\u00c9 \u00c9t\u00e9"]
    got = _one(spark, texts, tokenize)
    assert got == [["space", "war", "space"], ["love", "été"], [], [], ["cafe", "x_y", "42"],
                   ["été", "été"]]


def test_title_keys_join_spellings(spark):
    # Decomposed accents, no-break and ideographic spaces, line separators and capitals, made up for the test.
    spellings = ["Été  à Brume", "E\u0301te\u0301 a\u0300 Brume", "\u00a0ÉTÉ\u3000À\u2028BRUME\n", "été à brume"]
    rows = spark.createDataFrame([(t,) for t in [*spellings, "Ete a Brume", "été à brume!", "\u2003 ", None]], "t string")
    keys = [r[0] for r in rows.select(title_key("t")).collect()]
    assert set(keys[:4]) == {"été à brume"} and keys[4:] == ["ete a brume", "été à brume!", "", None]
