"""Table operators: dedupe, null handling, unions, ordinals, means, one-hot, time zones."""

import datetime

import pytest
from pyspark.sql import functions as F

from cinedex.functions import timestamps_to_utc
from cinedex.operators.aggregates import impute_mean
from cinedex.operators.cleaning import drop_columns, drop_nulls, filter_allowed_values
from cinedex.operators.encoding import one_hot_fit
from cinedex.operators.ordering import dedupe_keep_first, row_ordinal
from cinedex.operators.union import union_aligned, union_many


def test_dedupe_then_null_filter_drops_whole_title(spark):
    df = spark.createDataFrame(
        [(1, "A", None), (2, "A", "x"), (3, "B", "y"), (4, None, "z"), (5, None, "w")],
        "o long, Title string, Actors string")
    first = dedupe_keep_first(df, ["Title"], ["o"])
    assert sorted(r["o"] for r in first.collect()) == [1, 3, 4]
    assert sorted(r["o"] for r in drop_nulls(first).collect()) == [3]


def test_dedupe_all_columns_keeps_first_repeat(spark):
    df = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, "b", "c")], "o long, x string, y string")
    assert sorted(r["o"] for r in dedupe_keep_first(df, None, ["o"]).collect()) == [1, 2]


def test_dedupe_does_not_depend_on_partitioning(spark):
    rows = [(i, f"t{i % 7}") for i in range(500)]
    df = spark.createDataFrame(rows, "o long, t string")
    a = {tuple(r) for r in dedupe_keep_first(df.repartition(13), ["t"], ["o"]).collect()}
    b = {tuple(r) for r in dedupe_keep_first(df.coalesce(1), ["t"], ["o"]).collect()}
    assert a == b == {(i, f"t{i}") for i in range(7)}


def test_drop_nulls_counts_nan_and_keeps_sentinels(spark):
    df = spark.createDataFrame([(1, 1.0, "N/A"), (2, float("nan"), "x"), (3, 2.0, None), (4, 3.0, "")],
                               "k long, v double, s string")
    assert sorted(r["k"] for r in drop_nulls(df).collect()) == [1, 4]
    assert sorted(r["k"] for r in drop_nulls(df, ["s"]).collect()) == [1, 2, 4]


def test_filter_allowed_values_case_sensitive(spark):
    df = spark.createDataFrame([(x,) for x in ["Movie", "Series", "movie", "Short", None, "Movie "]],
                               "Type string")
    assert [r[0] for r in filter_allowed_values(df).collect()] == ["Movie", "Series"]


def test_drop_columns_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_columns(df, ["b", "zz"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"], strict=True)


def test_unions(spark):
    left = spark.createDataFrame([(1, "x")], "k int, v string")
    right = spark.createDataFrame([("y", 2, "extra")], "v string, k int, e string")
    assert [tuple(r) for r in union_aligned(left, right).collect()] == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        union_aligned(right, left)
    many = union_many([left, right, spark.createDataFrame([], "z int")])
    assert many.columns == ["k", "v", "e", "z", "source_rank"]
    assert sorted(tuple(r) for r in many.collect()) == [(1, "x", None, None, 0), (2, "y", "extra", None, 1)]


def test_row_ordinal_is_dense_and_global(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(1000)], "r long").repartition(7)
    got = row_ordinal(df, "r", rows_per_bucket=50).collect()
    assert sorted((x["r"], x["ordinal"]) for x in got) == [(i * 3, i) for i in range(1000)]


def test_row_ordinal_ties_share_the_smaller_count(spark):
    df = spark.createDataFrame([(5,), (5,), (1,), (9,)], "r long")
    got = sorted((x["r"], x["ordinal"]) for x in row_ordinal(df, "r").collect())
    assert got == [(1, 0), (5, 1), (5, 1), (9, 3)]


def test_impute_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, v double")
    assert [r["v"] for r in impute_mean(df, "v").collect()] == [None, None]
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 2.0)], "k int, v double")
    assert [r["v"] for r in impute_mean(df, "v").orderBy("k").collect()] == [1.0, 1.5, 2.0]


def test_one_hot_sorted_categories_and_unseen_zero(spark):
    enc = one_hot_fit(spark.createDataFrame([("b",), ("a",), (None,)], "t string"), "t")
    assert enc.categories == ["a", "b"]
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "t string")
    got = [r["e"] for r in enc.transform(df, "t", "e").collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    wide = enc.columns(df, "t")
    assert wide.columns == ["t_a", "t_b"]


def test_timestamps_to_utc_handles_daylight_saving(spark):
    rows = [(datetime.datetime(2026, 1, 15, 12, 0),), (datetime.datetime(2026, 7, 15, 12, 0),),
            (datetime.datetime(2026, 3, 29, 2, 30),),   # skipped local time
            (datetime.datetime(2026, 10, 25, 2, 30),),  # repeated local time
            (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r["ts"] for r in timestamps_to_utc(df, "Europe/Paris").collect()]
    assert got == [datetime.datetime(2026, 1, 15, 11, 0), datetime.datetime(2026, 7, 15, 10, 0),
                   datetime.datetime(2026, 3, 29, 1, 30), datetime.datetime(2026, 10, 25, 0, 30),
                   None]
    assert [r["ts"] for r in timestamps_to_utc(df).collect()] == [r[0] for r in rows]


def test_row_ordinal_cuts_long_tables_into_small_ranges(spark, monkeypatch):
    from cinedex import session
    written, write = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df, name: written.append(write(df, name)) or written[-1])
    assert row_ordinal(spark.range(900_000), "id").where("id <> ordinal").count() == 0
    assert max(r["count"] for r in written[0].groupBy("__b").count().collect()) < 450_000
