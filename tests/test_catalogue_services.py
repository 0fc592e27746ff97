"""Items related by cast, title suggestions and deliveries into a standing catalogue, against direct counts and rebuilds."""

import itertools

from pyspark.sql import functions as F

from cinedex.plans.cast import related_by_cast
from cinedex.plans.catalogue import catalogue, clean_items
from cinedex.plans.refresh import harvested_reviews
from cinedex.plans.standing import extend_catalogue, start_standing_catalogue
from cinedex.plans.suggest import near_keys, suggest_titles


def test_related_items_equal_a_comparison_of_all_pairs(spark):
    # Made-up casts: one actor in most items, repeated names, odd white space, and casts too long for groups.
    names = [chr(97 + i) for i in range(12)]
    casts = [["a", *names[i % 5:i % 5 + i % 4]] for i in range(60)] + [names, names[:10], names[3:], ["z"], []]
    rows = [(", ".join(c) if i % 7 else ", ".join([*c, " a ", "", "[]"]), float(i % 3), i % 2, i) for i, c in enumerate(casts)]
    items = spark.createDataFrame(rows, "Actors string, Rating double, source_rank int, source_row long")
    sets = {(r, n): ({x.strip() for x in a.split(", ")} - {"", "[]"}, -s) for a, s, r, n in rows}
    expected = set()
    for key, (own, _) in sets.items():
        others = sorted((-len(own & c), low, other) for other, (c, low) in sets.items() if other != key and own & c)
        expected |= {(*key, i + 1, -n, tuple(sorted(own & sets[o][0])), *o) for i, (n, _, o) in enumerate(others[:10])}
    found = [(*r[:4], tuple(r["actors"]), *r[5:]) for r in related_by_cast(items).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_near_texts_equal_a_comparison_of_all_pairs(spark):
    texts = ["".join(t) for n in range(1, 6) for t in itertools.product("aé", repeat=n)] + ["le chat noir", "le chien noir", "chat noir", "le chat n", "𝒳 le chat noir"]
    frame = spark.createDataFrame([(t,) for t in texts], "wanted string")
    for most in (0, 1, 2, 3):
        found = {tuple(r) for r in near_keys(frame, frame.toDF("known"), most).collect()}
        assert found == {(a, b, d) for a in texts for b in texts if (d := _edits(a, b)) <= most}


def test_suggestions_rank_by_distance_then_catalogue_order(spark):
    items = spark.createDataFrame([("Été indien", 1, 5), ("Ete indien", 0, 9), ("ÉTÉ  INDIEN", 1, 2), ("Nuit", 0, 1)],
                                  "Title string, source_rank int, source_row long")
    seeds = spark.createDataFrame([(1, "été indien"), (2, "Nuit"), (3, None), (4, " "), (5, "nothing near"), (6, "Nuits "), (7, "Nuits ")],
                                  "seed_id long, title string")
    found = sorted(tuple(r) for r in suggest_titles(seeds, items).collect())
    assert found == [(1, "été indien", 1, 0, "ÉTÉ  INDIEN", 1, 2), (1, "été indien", 2, 0, "Été indien", 1, 5),
                     (1, "été indien", 3, 2, "Ete indien", 0, 9), (6, "Nuits ", 1, 1, "Nuit", 0, 1), (7, "Nuits ", 1, 1, "Nuit", 0, 1)]


def test_a_delivery_equals_a_rebuild_and_counts_once(spark, sf001, tmp_path):
    service, reviews, pages, genres = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("service_raw", "review_raw", "listing_pages", "genres"))
    reviews = reviews.where("row_no % 3 = 0")  # leaves titles for the pages to add
    old, new, again = (str(tmp_path / n) for n in ("old", "new", "again"))
    start_standing_catalogue(service, reviews, old)
    changes = {r["Title"]: r for r in extend_catalogue(old, pages, genres, new).collect()}

    def items(frame):
        return {r["Title"]: (r["Genre"], r["Type"], r["Runtime"], r["Actors"], round(r["Rating"], 6), r["Summary"]) for r in frame.collect()}

    delivered = harvested_reviews(pages, genres).withColumn("row_no", F.col("row_no") + reviews.agg(F.max("row_no")).first()[0] + 1)
    before = items(clean_items(catalogue(service, reviews)))
    after = items(clean_items(catalogue(service, reviews.unionByName(delivered, allowMissingColumns=True))))
    assert items(spark.read.parquet(f"{old}/items")) == before
    assert items(spark.read.parquet(f"{new}/items")) == after
    assert {t for t, r in changes.items() if r["change"] == "added"} == after.keys() - before.keys() != set()
    assert {t for t, r in changes.items() if r["change"] == "updated"} == {t for t in before if before[t][4] != after[t][4]}
    assert all(round(r["old_Rating"], 6) == before[t][4] for t, r in changes.items() if r["change"] == "updated")

    assert extend_catalogue(new, pages, genres, again).count() == 0
    assert items(spark.read.parquet(f"{again}/items")) == after
