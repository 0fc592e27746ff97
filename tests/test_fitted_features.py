"""Vocabulary and weights in one pass, the saved feature model, and lake conversion."""

import numpy as np
import pytest

from cinedex.operators.encoding import OneHotEncoding, one_hot_fit
from cinedex.operators.similarity import top_k_candidates
from cinedex.operators.text_model import tfidf_weights, top_vocabulary
from cinedex.plans.catalogue import catalogue_from_tables
from cinedex.plans.features import FeatureModel, feature_rows
from cinedex.sources.lake import csv_folder_to_parquet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_scans_once_and_weights_move_no_terms(spark, sf0001):
    service = spark.read.parquet(f"{sf0001}/service_raw.parquet")
    vocabulary = top_vocabulary(service, "summary", 50)
    assert _plan(vocabulary).count("FileScan") == 1
    assert "hashpartitioning" not in _plan(tfidf_weights(service, ["row_no"], "summary", vocabulary))


def test_labels_that_differ_in_case_get_their_own_columns(spark):
    rows = spark.createDataFrame([(1, "2h"), (2, "2H"), (3, None), (4, "3h")], "id int, r string")
    encoder = one_hot_fit(rows, "r")
    out = {r["id"]: tuple(r)[1:] for r in encoder.columns(rows, "r").collect()}
    assert encoder.column_names("r") == ["r_2H", "r_2h_2", "r_3h"]
    assert out == {1: (0, 1, 0), 2: (1, 0, 0), 3: (0, 0, 0), 4: (0, 0, 1)}
    assert len(set(n.lower() for n in OneHotEncoding(["A", "a", "a_2"]).column_names("x"))) == 3


def test_reloaded_feature_model_encodes_new_rows_alike(spark, sf0001, tmp_path):
    rows = feature_rows(catalogue_from_tables(spark, sf0001)).cache()
    model = FeatureModel.fit(rows, n_terms=30, k=3)
    model.save(spark, str(tmp_path / "model"))
    again = FeatureModel.load(spark, str(tmp_path / "model"))
    fitted, applied = model.transform(rows), again.transform(rows)
    assert fitted.columns == applied.columns
    assert sorted(fitted.collect(), key=str) == sorted(applied.collect(), key=str)
    unseen = again.transform(rows.replace({"Movie": "Play", "Series": "Play"}, subset=["Type"]))
    flags = [c for c in unseen.columns if c.startswith("Type_")]
    assert flags and all(v == 0 for r in unseen.select(*[f"`{c}`" for c in flags]).collect() for v in r)


def test_a_task_keeps_k_candidates_over_many_batches(spark):
    values = np.random.default_rng(3).integers(-5, 6, (500, 4)).astype(float)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id int, v array<double>").coalesce(1)
    seeds = items.where("id < 7").selectExpr("id as seed", "v")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        found = top_k_candidates(seeds, items, vector="v", k=5, seed_cols=["seed"], item_cols=["id"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    for seed in range(7):
        scores = values @ values[seed]
        expected = sorted(range(500), key=lambda i: (-scores[i], i))[:5]
        assert sorted(r["id"] for r in found if r["seed"] == seed) == sorted(expected)


def test_lake_files_with_one_stem_raise(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / "land" / folder).mkdir(parents=True)
        (tmp_path / "land" / folder / "films.csv").write_text("x\n1\n")
    with pytest.raises(ValueError, match="films.parquet"):
        csv_folder_to_parquet(spark, str(tmp_path / "land"), str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()
    (tmp_path / "more").mkdir()
    for i in range(20):
        (tmp_path / "more" / f"t{i}.csv").write_text(f"x\n{i}\n")
    made = csv_folder_to_parquet(spark, str(tmp_path / "more"), str(tmp_path / "lake"))
    assert sorted(r["x"] for p in made.values() for r in spark.read.parquet(p).collect()) == list(range(20))
