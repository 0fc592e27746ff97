"""Batch recommendations on a small made-up catalogue, against a direct computation."""

import numpy as np
from pyspark.sql import functions as F

from cinedex.plans.recommend import (attach_attributes, build_item_index, recommend_all_items, recommend_batch,
                                     recommend_title, seed_lookup, unknown_seeds)

# made-up catalogue rows: (source_rank, source_row, Title, Summary)
ITEMS = [(0, 1, "Alpha", "space war robots"), (0, 2, "Beta", "space war"),
         (0, 3, "Gamma", "love story paris"), (1, 1, "Delta", "space robots love"),
         (1, 2, "Eps", "war war war"), (1, 3, "Zeta", "N/A")]


def _items(spark):
    rows = [(r, s, t, "Drama", "Movie", "1-2 hours", "A, B", 3.5, text) for r, s, t, text in ITEMS]
    return spark.createDataFrame(rows, "source_rank int, source_row long, Title string, "
                                 "Genre string, Type string, Runtime string, Actors string, "
                                 "Rating double, Summary string")


def test_batch_excludes_only_the_seed_itself(spark):
    index = build_item_index(_items(spark), n_terms=50, scoring="tfidf")
    def dense(v):
        out = np.zeros(v["size"])
        out[v["indices"]] = v["values"]
        return out

    vec = {(r["source_rank"], r["source_row"]): dense(r["vector"]) for r in index.items.collect()}
    seeds = spark.createDataFrame([(1, "Alpha"), (2, "Alpha"), (3, "Nope"), (4, None), (5, "Eps")],
                                  "seed_id long, title string")
    got = recommend_batch(seeds, index, k=3).orderBy("seed_id", "rank").collect()
    by_seed = {}
    for r in got:
        by_seed.setdefault(r["seed_id"], []).append((r["recommended_title"]["Title"], r["score"]))
    assert set(by_seed) == {1, 2, 5}
    assert by_seed[1] == by_seed[2]
    keys = {t: (r, s) for r, s, t, _ in ITEMS}
    for sid, title in ((1, "Alpha"), (5, "Eps")):
        me = keys[title]
        others = sorted(((-round(float(vec[me] @ vec[k]), 6), k), t) for t, k in keys.items() if k != me)
        assert [t for _, t in others[:3]] == [t for t, _ in by_seed[sid]]
    # a same-source item ranks first for Alpha (Beta shares "space war")
    assert by_seed[1][0][0] == "Beta"
    assert sorted(r["title"] for r in unknown_seeds(seeds, index.items).collect()
                  if r["title"]) == ["Nope"]
    found = {r["seed_id"]: r["found"] for r in seed_lookup(seeds, index.items).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False, 5: True}


def test_recommend_title_and_zero_vectors_rank_last(spark):
    index = build_item_index(_items(spark), n_terms=50, k=3)
    rows = recommend_title("Zeta", index, k=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert all(r["score"] == 0 for r in rows)          # N/A has no tokens: all scores 0
    assert [r["Title"] for r in rows] == ["Alpha", "Beta", "Gamma", "Delta", "Eps"]
    assert recommend_title("Nobody", index).count() == 0


def test_seed_stream_with_restart_equals_batch(spark, tmp_path):
    from cinedex.streaming.seeds import answered, start_seed_stream
    import datetime
    index = build_item_index(_items(spark), n_terms=50, k=3)
    ts = datetime.datetime(2026, 6, 1)
    seeds = spark.createDataFrame(
        [(1, "Alpha", ts), (2, "Eps", ts), (3, "Nope", ts), (4, "Alpha", ts), (5, None, ts)],
        "seed_id long, title string, requested_at timestamp")
    landing, out, chk = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "chk")
    for part in (seeds.where("seed_id <= 2"), seeds.where("seed_id > 2")):
        part.write.mode("append").parquet(landing)     # land, run, stop; land more, restart
        start_seed_stream(spark, landing, seeds.schema, index, out, chk).awaitTermination()
    cols = ["seed_id", "rank", "score"]
    streamed = sorted(tuple(r[c] for c in cols) for r in answered(spark, out).collect())
    batch = sorted(tuple(r[c] for c in cols) for r in recommend_batch(seeds, index).collect())
    assert streamed == batch and {s for s, _, _ in streamed} == {1, 2, 4}
    # A new checkpoint answers all requests again, here with shorter lists; each keeps its last answer.
    fewer = build_item_index(_items(spark).where("source_row < 3"), n_terms=50, k=3)
    start_seed_stream(spark, landing, seeds.schema, fewer, out, str(tmp_path / "new")).awaitTermination()
    again = sorted(tuple(r[c] for c in cols) for r in answered(spark, out).collect())
    assert again == sorted(tuple(r[c] for c in cols) for r in recommend_batch(seeds, fewer).collect())


def test_neighbours_carry_the_fields_of_the_right_item(spark):
    items = _items(spark).withColumn("Rating", F.col("source_rank") * 10.0 + F.col("source_row"))
    index = build_item_index(items, n_terms=50, k=3)
    neighbours = recommend_all_items(index, k=2)
    position = {(r, s): t for r, s, t, _ in ITEMS}
    rows = attach_attributes(neighbours, index.items).collect()
    assert len(rows) == 2 * len(ITEMS)
    for r in rows:
        near = r["neighbour_rank"], r["neighbour_row"]
        assert (r["Title"], r["Rating"]) == (position[near], near[0] * 10.0 + near[1])
    # Each item's list is what a request for its title gets.
    for (rank, row), title in position.items():
        listed = [r["Title"] for r in sorted(rows, key=lambda r: r["rank"]) if (r["seed_rank"], r["seed_row"]) == (rank, row)]
        assert listed == [r["Title"] for r in recommend_title(title, index, k=2).collect()]


def test_cosine_scores_are_those_of_unit_vectors(spark):
    index = build_item_index(_items(spark), n_terms=50, k=3, scoring="cosine")
    vectors = {r["Title"]: np.array(r["vector"]) for r in index.items.collect()}
    assert all(abs(np.linalg.norm(v) - (t != "Zeta")) < 1e-9 for t, v in vectors.items())
    found = recommend_title("Alpha", index, k=5).collect()
    assert all(abs(r["score"] - vectors["Alpha"] @ vectors[r["Title"]]) < 1e-6 for r in found)
    assert [r["score"] for r in found] == sorted((r["score"] for r in found), reverse=True)


def test_feature_table_columns(spark):
    from cinedex.functions.labels import GENRE_FLAGS
    from cinedex.plans.features import feature_table
    rows = [(r, s, t, g, ty, rt, "A, B", 3.5, text) for (r, s, t, text), g, ty, rt in zip(
        ITEMS, ["Drame", "Comedy, Romance", "Policier", "Action", "Drama", None],
        ["Movie", "Series", "Movie", "Short", "Movie", "Movie"],
        ["1h 45min", "< 30 minutes", "2h 01min", "1h", "0h 20min", "1h 00min"])]
    cat = spark.createDataFrame(rows, "source_rank int, source_row long, Title string, "
                                "Genre string, Type string, Runtime string, Actors string, "
                                "Rating double, Summary string")
    out = feature_table(cat, n_terms=20, k=2)
    cols = out.columns
    assert all(f in cols for f in GENRE_FLAGS) and "Genre" not in cols
    assert {c for c in cols if c.startswith("Type_")} == {"Type_Movie", "Type_Series"}
    assert {c for c in cols if c.startswith("Runtime_")} == {
        "Runtime_1-2 hours", "Runtime_< 30 minutes", "Runtime_> 2 hrs"}
    assert [c for c in cols if c.startswith("Summary_tfidf_")] == ["Summary_tfidf_0", "Summary_tfidf_1"]
    got = {r["Title"]: r for r in out.collect()}
    assert set(got) == {"Alpha", "Beta", "Gamma", "Eps"}        # Short and null genre drop
    assert got["Alpha"]["Drama"] == 1 and got["Gamma"]["Crime"] == 1
    assert got["Beta"]["Comedy"] == 1 and got["Beta"]["Romance"] == 1
    assert got["Gamma"]["Runtime_> 2 hrs"] == 1.0 and got["Beta"]["Type_Series"] == 1.0


def test_requests_of_unknown_number_do_not_shuffle_the_items(spark):
    index = build_item_index(_items(spark), n_terms=50, k=3)
    seeds = spark.createDataFrame(spark.sparkContext.parallelize([(1, "Alpha"), (2, "Nope"), (3, "Eps")]), "seed_id long, title string")
    answers = recommend_batch(seeds, index, k=2)
    assert "SortMergeJoin" not in answers._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["seed_id"], r["rank"]) for r in answers.collect()) == [(1, 1), (1, 2), (3, 1), (3, 2)]
