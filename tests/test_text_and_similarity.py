"""TF-IDF, SVD and dot-product neighbours against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinedex.operators.similarity import all_pair_scores, top_k_neighbours, unit_vectors
from cinedex.operators.text_model import (TextModel, fit_text_model, fit_text_model_randomized,
                                          fit_vocabulary, tfidf_weights, top_vocabulary)

DOCS = [(1, "The space war, space!"), (2, "Space love"), (3, "Love été"), (4, "N/A")]


def test_tfidf_weights_small_example(spark):
    df = spark.createDataFrame(DOCS, "id long, s string")
    got = {(r["id"], r["term"]): r["weight"] for r in
           tfidf_weights(df, ["id"], "s", top_vocabulary(df, "s")).collect()}
    want = {(1, "space"): 0.844493, (1, "war"): 0.535566, (2, "love"): 0.707107,
            (2, "space"): 0.707107, (3, "love"): 0.619130, (3, "été"): 0.785288}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - v) < 1e-6 for k, v in want.items())


def test_tfidf_ranking_small_example(spark):
    df = spark.createDataFrame(DOCS, "id long, s string")
    model = fit_vocabulary(df, "s")
    vec = model.transform(df, "s", out_col="v", dense_tfidf=True)
    seeds = vec.select(F.col("id").alias("seed"), F.col("id").alias("self"), "v")
    ranked = top_k_neighbours(seeds, vec, vector="v", k=10, seed_cols=["seed"], item_cols=["id"],
                              exclude=[("self", "id")])
    by_seed = {}
    for r in ranked.orderBy("seed", "rank").collect():
        by_seed.setdefault(r["seed"], []).append((r["id"], r["score"]))
    assert [i for i, _ in by_seed[1]] == [2, 3, 4]
    assert [i for i, _ in by_seed[4]] == [1, 2, 3]
    assert abs(dict(by_seed[1])[2] - 0.597147) < 1e-6
    assert abs(dict(by_seed[2])[3] - 0.437791) < 1e-6


def test_skip_first_keeps_the_original_rule(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0])]   # a, b, c
    vec = spark.createDataFrame(rows, "id long, v array<double>")
    seeds = vec.where("id = 1").select(F.col("id").alias("seed"), F.col("id").alias("self"), "v")
    fixed = top_k_neighbours(seeds, vec, vector="v", k=2, seed_cols=["seed"], item_cols=["id"],
                             exclude=[("self", "id")])
    original = top_k_neighbours(seeds, vec, vector="v", k=2, seed_cols=["seed"], item_cols=["id"],
                                skip_first=True)
    assert [r["id"] for r in fixed.orderBy("rank").collect()] == [2, 3]
    assert [r["id"] for r in original.orderBy("rank").collect()] == [1, 3]


def _random_docs(n, seed=0):
    rng = np.random.default_rng(seed)
    words = [f"w{i:03d}" for i in range(60)]
    return [(i, " ".join(rng.choice(words, size=rng.integers(0, 12)))) for i in range(n)]


def _dense_tfidf(docs, vocab, n):
    import collections
    idx = {w: i for i, w in enumerate(vocab)}
    dfc = collections.Counter(w for _, t in docs for w in set(t.split()))
    x = np.zeros((n, len(vocab)))
    for r, (_, t) in enumerate(docs):
        for w, c in collections.Counter(t.split()).items():
            if w in idx:
                x[r, idx[w]] = c * (np.log((1 + n) / (1 + dfc[w])) + 1)
        nr = np.linalg.norm(x[r])
        if nr:
            x[r] /= nr
    return x


def test_svd_matches_numpy_and_reloads(spark, tmp_path):
    docs = _random_docs(300)
    df = spark.createDataFrame(docs, "id long, s string")
    model = fit_text_model(df, "s", n_terms=40, k=8)
    x = _dense_tfidf(docs, model.vocabulary, len(docs))
    _, sv, vt = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(model.singular_values, sv[:8], atol=1e-9)
    for i in range(8):
        assert abs(np.linalg.norm(model.components[i]) - 1) < 1e-9
        j = int(np.argmax(np.abs(model.components[i])))
        assert model.components[i, j] > 0
    lat = np.array([r["latent"] for r in model.transform(df, "s").orderBy("id").collect()])
    want = x @ vt[:8].T
    assert np.allclose(lat @ lat.T, want @ want.T, atol=1e-9)
    model.save(spark, str(tmp_path / "m"))
    again = TextModel.load(spark, str(tmp_path / "m"))
    lat2 = np.array([r["latent"] for r in again.transform(df, "s").orderBy("id").collect()])
    assert np.allclose(lat, lat2)
    approx = fit_text_model_randomized(df, "s", n_terms=40, k=8, power_iterations=4)
    # a randomised range finder gives Ritz values: never above the true values, the
    # leading one tight, the rest close on this deliberately flat spectrum
    assert np.all(approx.singular_values <= sv[:8] + 1e-9)
    assert abs(approx.singular_values[0] - sv[0]) < 1e-4
    assert np.allclose(approx.singular_values, sv[:8], rtol=2e-2)


def _brute_top(vectors, ids, k):
    out = {}
    for a, va in zip(ids, vectors):
        cand = []
        for b, vb in zip(ids, vectors):
            if b == a:
                continue
            s = None if va is None or vb is None else round(float(np.dot(va, vb)), 6)
            cand.append((s is None, -(s or 0.0), b))
        out[a] = [b for _, _, b in sorted(cand)[:k]]
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.integers(-3, 3), min_size=3, max_size=3)),
                min_size=2, max_size=25),
       st.integers(1, 6), st.sampled_from([1, 5]))
def test_top_k_matches_brute_force_any_partitioning(spark, vecs, k, parts):
    # small integer vectors force many ties; null vectors score null and rank last
    ids = list(range(len(vecs)))
    rows = [(i, None if v is None else [float(x) for x in v]) for i, v in zip(ids, vecs)]
    df = spark.createDataFrame(rows, "id long, v array<double>").repartition(parts)
    seeds = df.select(F.col("id").alias("seed"), F.col("id").alias("self"), "v")
    for budget in (1 << 30, 64):       # broadcast and blocked strategies
        got = top_k_neighbours(seeds, df, vector="v", k=k, seed_cols=["seed"], item_cols=["id"],
                               exclude=[("self", "id")], broadcast_bytes=budget)
        by_seed = {}
        for r in got.orderBy("seed", "rank").collect():
            by_seed.setdefault(r["seed"], []).append(r["id"])
        want = _brute_top([None if v is None else np.array(v, float) for _, v in rows], ids, k)
        assert by_seed == {a: b for a, b in want.items() if b}


def test_all_pairs_with_nulls_and_ragged_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, None), (1, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    got = sorted((r["vec_a"], r["vec_b"], r["score"]) for r in
                 all_pair_scores(df, key="id", vector="v", block_rows=2).collect())
    assert len(got) == 16
    assert (1, 2, 3.0) in got and (2, 2, 9.0) in got and (1, 1, 1.5) in got
    assert all(s is None for a, b, s in got if a == 3 or b == 3)


def test_unit_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>")
    assert [r[0] for r in df.select(unit_vectors("v")).collect()] == [[0.6, 0.8], [0.0, 0.0]]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["space", "war", "love", "été", "the", "x", "n/a", "42"]),
                         max_size=8), min_size=1, max_size=20))
def test_tfidf_rows_have_unit_or_zero_norm(spark, docs):
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "id long, s string")
    model = fit_vocabulary(df, "s", n_terms=5)
    for r in model.transform(df, "s", out_col="v", dense_tfidf=True).collect():
        norm = float(np.linalg.norm(r["v"]))
        assert abs(norm - 1.0) < 1e-9 or norm == 0.0
    weights = tfidf_weights(df, ["id"], "s", top_vocabulary(df, "s", 5))
    sums = {}
    for r in weights.collect():
        sums[r["id"]] = sums.get(r["id"], 0.0) + r["weight"] ** 2
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_approximate_neighbours_recall_and_exact_scores(spark):
    from cinedex.operators.similarity import approx_top_k_neighbours
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vecs = centres[rng.integers(0, 6, 400)] + 0.3 * rng.normal(size=(400, 8))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)],
                               "id long, v array<double>")
    got = approx_top_k_neighbours(df, vector="v", k=10, key_cols=["id"], n_probes=6, max_block=40).collect()
    s = vecs @ vecs.T
    np.fill_diagonal(s, -np.inf)
    hits = 0
    for r in got:
        a, b = r["seed_id"], r["neighbour_id"]
        assert a != b
        assert abs(r["score"] - round(float(s[a, b]), 6)) < 1e-6
    found = {(r["seed_id"], r["neighbour_id"]) for r in got}
    for a in range(400):
        hits += sum((a, int(b)) in found for b in np.argsort(-s[a])[:10])
    assert hits / 4000 >= 0.9


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_blocks_shuffle_no_vectors(spark):
    df = spark.range(50).select("id", F.array(F.col("id").cast("double"), F.lit(1.0)).alias("v"))
    pairs = all_pair_scores(df, key="id", vector="v", block_rows=7)
    assert "Exchange" not in _plan(pairs)
    assert {(r["vec_a"], r["vec_b"]): r["score"] for r in pairs.collect()} == {
        (a, b): a * b + 1.0 for a in range(50) for b in range(50)}


def test_long_lists_of_items_are_ranked_exactly_without_a_shuffle_of_copies(spark):
    from cinedex.operators.similarity import top_k_candidates
    rng = np.random.default_rng(5)
    vecs = np.round(rng.normal(size=(5000, 4)), 2)
    vecs[100:160] = vecs[100]           # more equal vectors than a list holds
    vecs[200:230] = 0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, v array<double>")
    seeds = df.where("id % 20 = 0").select(F.col("id").alias("seed"), "v")
    options = dict(vector="v", k=5, seed_cols=["seed"], item_cols=["id"], exclude=[("seed", "id")], broadcast_bytes=64)
    assert "Exchange" not in _plan(top_k_candidates(seeds, df, **options))
    found = {}
    for r in top_k_neighbours(seeds, df, **options).orderBy("seed", "rank").collect():
        found.setdefault(r["seed"], []).append(r["id"])
    scores = np.round(vecs @ vecs.T, 6)
    assert found == {a: [int(b) for b in np.lexsort([np.arange(5000), -scores[a]]) if b != a][:5] for a in range(0, 5000, 20)}


def test_search_skips_items_too_short_for_a_list(monkeypatch):
    import pyarrow as pa
    from cinedex.operators import similarity

    rng = np.random.default_rng(5)
    n = 6000
    vectors = rng.normal(size=(n, 8))
    vectors *= (rng.uniform(0.01, 1, n) ** 2 / np.linalg.norm(vectors, axis=1))[:, None]
    key = pa.array(np.arange(n))
    rows = pa.StructArray.from_arrays([key, pa.array(list(vectors))], names=["id", "v"])
    seeds = pa.StructArray.from_arrays([key[:300], pa.array(list(vectors[:300]))], names=["seed", "v"])
    looked_at = []
    true_places = similarity._true_places
    monkeypatch.setattr(similarity, "_true_places", lambda flags: looked_at.append(flags.size) or true_places(flags))
    scored = []
    reaching = similarity._reaching
    monkeypatch.setattr(similarity, "_reaching", lambda scores, least: scored.append(scores.size) or reaching(scores, least))
    best = similarity._Best(seeds, "v", 5, ["seed"], ["id"], ["id"], [("seed", "id")])
    for start in range(0, n, 3000):
        best.add(rows.slice(start, 3000), "v")
    assert sum(looked_at) < 300 * n / 2
    assert sum(scored) < 300 * n / 2
    scores = vectors[:300] @ vectors.T
    scores[np.arange(300), np.arange(300)] = -np.inf
    found = best.table().sort_values(["seed", "score"], ascending=[True, False])
    assert np.allclose(found["score"].to_numpy().reshape(300, 5), -np.sort(-scores, axis=1)[:, :5])


def test_true_places_match_numpy():
    from cinedex.operators.similarity import _true_places

    rng = np.random.default_rng(6)
    for shape in ((1, 1), (3, 5), (7, 8), (16, 33), (0, 4)):
        for share in (0, 0.05, 1):
            flags = rng.random(shape) < share
            assert _true_places(flags).tolist() == np.flatnonzero(flags).tolist()


def test_scores_of_seeds_that_find_nothing_are_not_looked_through(monkeypatch):
    import pyarrow as pa

    from cinedex.operators import similarity

    rng = np.random.default_rng(7)
    n = 40_000
    vectors = rng.normal(size=(n, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]     # of equal length: none is too short for a list
    rows = pa.StructArray.from_arrays([pa.array(np.arange(n)), pa.array(vectors.tolist())], names=["id", "v"])
    seeds = pa.StructArray.from_arrays([rows.field("id")[:300], rows.field("v")[:300]], names=["seed", "v"])
    looked_at = []
    true_places = similarity._true_places
    monkeypatch.setattr(similarity, "_true_places", lambda flags: looked_at.append(flags.size) or true_places(flags))
    best = similarity._Best(seeds, "v", 5, ["seed"], ["id"], ["id"], [])
    for start in range(0, n, 10_000):
        best.add(rows.slice(start, 10_000), "v")
    assert sum(looked_at) < 300 * n / 2
    scores = vectors[:300] @ vectors.T
    found = best.table().sort_values(["seed", "score"])
    assert np.allclose(found["score"].to_numpy().reshape(300, 5), np.sort(scores, axis=1)[:, -5:])


def test_scores_that_reach_their_rows_least_match_numpy():
    from cinedex.operators.similarity import _reaching

    rng = np.random.default_rng(8)
    scores = rng.normal(size=(40, 70))
    scores[3, 5], scores[4] = np.nan, np.inf
    for least in (-np.inf, 0.0, 2.0, np.inf):
        column = np.full((40, 1), least)
        assert _reaching(scores, column).tolist() == np.flatnonzero(scores >= column).tolist()


def test_scoring_long_vectors_copies_few_of_them_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from cinedex.operators import similarity

    rng = np.random.default_rng(9)
    vectors = rng.random((400, 1000))
    rows = pa.StructArray.from_arrays([pa.array(np.arange(400)), pa.array(list(vectors))], names=["id", "v"])
    seeds = pa.StructArray.from_arrays([rows.field("id"), rows.field("v")], names=["seed", "v"])
    best = similarity._Best(seeds, "v", 100, ["seed"], ["id"], ["id"], [])
    tracemalloc.start()
    best.add(rows, "v")
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 << 20
    found = best.table().sort_values(["seed", "score"])
    assert np.allclose(found["score"].to_numpy().reshape(400, 100), np.sort(vectors @ vectors.T, axis=1)[:, -100:])


def test_rows_look_for_their_clusters_a_few_at_a_time():
    import pandas as pd

    from cinedex.operators.similarity import _probes

    rng = np.random.default_rng(10)
    vectors, centres = rng.normal(size=(3000, 4)), rng.normal(size=(30, 4))
    parts = list(_probes(pd.DataFrame({"id": range(3000), "__v": list(vectors)}), centres, 24))
    assert max(len(p) for p in parts) <= 24 * 512
    found = pd.concat(parts)
    assert found["id"].tolist() == np.repeat(np.arange(3000), 24).tolist()
    assert found["__c"].tolist() == np.argsort(-(vectors @ centres.T), axis=1)[:, :24].ravel().tolist()
