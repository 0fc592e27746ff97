"""Stages of the corpus pipeline on small made-up tables with odd rows."""

import collections

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, uses int, similar_id int, position int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, 2, 3) for i, t, s in rows], SCHEMA).repartition(3)


def test_one_of_similar_rows_stays(spark):
    text, other = "a b c d e f g h", "one two three four five six"
    docs = documents(spark, [(3, text, "x"), (2, text, "y"), (2, text, "y"), (5, other, "x"), (5, other, "x"), (None, text, "x"),
                             (None, "new words that no other row has", "x"), (None, "new words that no other row has", "x"),
                             (8, None, "x"), (9, "", "x")])
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted([r["doc_id"] for r in kept.collect()], key=str) == [2, 5, 8, 9, None]
    assert corpus_pipeline.keep_one_of_similar(spark, docs.where("false"), "").count() == 0


def test_mix_repeats_rows_in_training_order(spark):
    words = lambda n: " ".join(["word"] * n)
    rows = [(i, words(10) + f" {i}", "a") for i in range(12)] + [(None, words(9) + f" x{i}", "a") for i in range(6)]
    rows += [(100 + i, words(10) + f" {i}", "b") for i in range(60)] + [(7, None, "b"), (8, "", None)]
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = collections.Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    # Source a is short of its share, so each of its rows is used three times, with or without an id.
    assert {found[i, t] for i, t, s in rows if s == "a"} == {3}
    assert not any(found[i, t] for i, t, s in rows if not t)
    taken = sum(len(t.split()) * n for (i, t), n in found.items())
    assert abs(taken - sum(len((t or "").split()) for _, t, _ in rows)) <= 22
    assert corpus_pipeline.mix_sources(spark, docs.where("false"), "").count() == 0


def test_stage_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "n-gram Jaccard join", "benchmark decontamination",
        "mixing sources to target weights", "token-ID / binary output"]
