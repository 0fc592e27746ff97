"""Merged titles, reports, the saved encoder, extraction rules and index updates, with hand-computed values."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel

from cinedex.operators.page_rules import Rule, Selector, harvest_by_rules
from cinedex.plans.catalogue import catalogue_from_tables, clean_items
from cinedex.plans.encoder import FeatureEncoder
from cinedex.plans.refresh import harvested_reviews, index_changes, refresh_recommendations, write_index_changes
from cinedex.plans.titles import unify_titles

FILM = "Title string, Genre string, Rating double, source_rank int, source_row long"


def test_one_record_per_film(spark):
    # Spellings of one film, made up for the test: decomposed accents, odd white space and capitals.
    rows = [("Été", "Drame", 3.0, 0, 1), ("Été", "Comedy, Drama, ", 4.0, 1, 1), ("ÉTÉ ", None, None, 1, 2),
            ("été", "Drame", 2.0, 1, 3), ("Ete", "", 1.0, 1, 4), (" 　", "Drame", 1.0, 0, 2), (None, "Drame", 1.0, 0, 3)]
    found = {r["title_key"]: tuple(r)[1:] for r in unify_titles(spark.createDataFrame(rows, FILM)).collect()}
    assert found == {
        "été": (sorted(["Été", "Été", "ÉTÉ ", "été"]), ["Comedy", "Drama"], 1, 3, 3.0, 3.0),
        "ete": (["Ete"], [], 0, 1, None, 1.0)}


def test_encoder_in_a_pipeline_is_saved_whole(spark, sf0001, tmp_path):
    items = clean_items(catalogue_from_tables(spark, sf0001)).cache()
    fitted = Pipeline(stages=[FeatureEncoder(nTerms=40, k=4)]).fit(items.where("source_rank = 0"))
    fitted.save(str(tmp_path / "encoder"))
    again = PipelineModel.load(str(tmp_path / "encoder"))
    key = lambda r: (r["source_rank"], r["source_row"])
    before, after = (sorted(m.transform(items).collect(), key=key) for m in (fitted, again))
    assert before == after and len(before) == items.count()
    names = before[0]["feature_names"]
    assert {"Drama", "Type_Movie"} <= set(names) and all(len(r["features"]) == len(names) for r in before)
    # One row alone is encoded as among the others.
    one = items.where(f"source_rank = 1 and source_row = {[r for r in before if r['source_rank'] == 1][0]['source_row']}")
    assert again.transform(one).collect()[0]["Summary_tfidf"] == pytest.approx([r for r in before if r["source_rank"] == 1][0]["Summary_tfidf"])


def test_labels_unknown_to_the_fit_encode_to_zeros(spark):
    columns = "Title string, Genre string, Type string, Runtime string, Actors string, Rating double, Summary string"
    old = spark.createDataFrame([("a", "Drame", "Movie", "1h 05min", "x", 1.0, "space war"), ("b", "Crime", "Movie", "2h 10min", "x", 1.0, "space love")], columns)
    new = spark.createDataFrame([("c", "Drame, Crime", "Series", "0h 10min", "x", 1.0, "unseen"), ("d", "Drame", "Movie", "1h 59min", "x", 1.0, "war")], columns)
    rows = {r["Title"]: r for r in FeatureEncoder(nTerms=5, k=2).fit(old).transform(new).collect()}
    on = {t: {n for n, v in zip(r["feature_names"], r["features"]) if v} for t, r in rows.items()}
    assert on == {"c": {"Crime"}, "d": {"Drama", "Runtime_1-2 hours", "Type_Movie"}}
    assert set(rows["c"]["Summary_tfidf"]) == {0.0}


PAGE = """<html><body><h1> Fish &amp; chips </h1><nav><ul><li><a>One</a><li><a> Two </a></ul></nav><a>Outside</a>
<!-- <div class="ad">hidden</div> --><script>"<h1>no</h1>"</script><p>open<div class="big ad">Buy<b> now</b></div></body></html>"""


def test_rules_read_a_new_layout(spark):
    rules = [Rule("heading", Selector("h1")), Rule("ad", Selector("div", ("ad",)), default="N/A"), Rule("exact", Selector("div", ("ad", "big")), default="-"),
             Rule("menu", Selector("a", inside=Selector("li", inside=Selector("nav"))), match=None), Rule("second", Selector("li"), match=1), Rule("third", Selector("li"), match=2)]
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>no record"), (4, "<body></body>")], "page_id long, html string")
    found = {}
    for r in harvest_by_rules(pages, Selector("body"), rules).collect():
        found.setdefault((r["page_id"], r["record_pos"]), {})[r["field"]] = r["value"]
    assert found == {(1, 0): {"heading": "Fish & chips", "ad": "Buy now", "exact": "-", "menu": "One, Two", "second": "Two", "third": None},
                     (4, 0): {"heading": None, "ad": "N/A", "exact": "-", "menu": None, "second": None, "third": None}}


CARD = ('<div class="card entity-card entity-card-list cf"><h2><a>{}</a></h2><div class="meta-body-item meta-body-info">1h 45min'
        '</div><div class="content-txt">{}</div></div>')


def test_refresh_writes_every_step_and_repeats_alike(spark, sf001, tmp_path):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("listing_pages", "genres", "service_raw", "seed_titles")]
    first = refresh_recommendations(*tables, str(tmp_path / "first"))
    tables[0] = tables[0].union(tables[0])
    second = refresh_recommendations(*tables, str(tmp_path / "second"))
    assert sorted(first.collect(), key=str) == sorted(second.collect(), key=str) and first.count() > 0
    read = lambda name: spark.read.parquet(str(tmp_path / name))
    assert read("first/reviews").count() == harvested_reviews(*tables[:2]).count()
    asked, answered = {r["seed_id"] for r in tables[3].collect()}, {r["seed_id"] for r in first.collect()}
    assert {r["seed_id"] for r in read("first/unknown-seeds").collect()} == asked - answered
    documents = [read(f"{n}/published/documents") for n in ("first", "second")]
    assert index_changes(*documents).count() == 0 and documents[0].count() == first.count()


def test_index_changes_bring_an_index_up_to_date(spark, tmp_path):
    def documents(rows):
        schema = ("_index string, _id string, seed_id long, rank int, _source struct<input_title:string,recommended_title:"
                  "struct<Title:string,Actors:string,Rating:double,Summary:string,Genre:string,Runtime:string,Type:string>>")
        return spark.createDataFrame([("r", i, 1, int(i), ("in", (title, "a", rating, None, "g", "1h", "Movie"))) for i, title, rating in rows], schema)

    old = documents([("1", "same", 3.0), ("2", "old", 3.0), ("3", "gone", 3.0), ("4", "near", 3.0)])
    new = documents([("1", "same", 3.0), ("2", "new", 3.0), ("5", "added", None), ("4", "near", 3.0000000001)])
    changes = index_changes(old, new)
    assert {(r["action"], r["_id"], r["_source"] and r["_source"]["recommended_title"]["Title"]) for r in changes.collect()} == {
        ("index", "2", "new"), ("index", "5", "added"), ("delete", "3", None)}
    write_index_changes(changes, str(tmp_path / "bulk"))
    lines = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "bulk")).collect()]
    assert sorted(next(iter(x)) for x in lines) == ["delete", "index", "index", "input_title", "input_title"]
