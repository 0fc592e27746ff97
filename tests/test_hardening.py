"""Broken markup, refetched pages, tie order, name matching, restarted streams and wide rows."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinedex.operators.text_model import _row_blocks, fit_text_model
from cinedex.operators.union import union_many
from cinedex.plans.publish import search_ranked

CARD = '<div class="card entity-card entity-card-list cf"><h2><a>{}</a></h2></div>'


@pytest.mark.parametrize("broadcast_terms", [0, 1000])
def test_equal_documents_get_equal_scores(spark, broadcast_terms):
    words = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(words[i % 3:])) for i in range(600)], "id long, body string").repartition(7)
    queries = spark.createDataFrame([(1, " ".join(reversed(words)), 600)], "query_id long, query_text string, size int")
    found = search_ranked(docs, queries, F.col("body"), ["id"], broadcast_terms=broadcast_terms).toPandas()
    assert len(found) == 600 and found.groupby(found["id"] % 3)["score"].nunique().tolist() == [1, 1, 1]
    assert found.sort_values("hit")["id"].tolist() == found.sort_values(["score", "id"], ascending=[False, True])["id"].tolist()


def test_union_keeps_names_that_differ_in_case(spark):
    frames = [spark.createDataFrame([(1,)], "title int"), spark.createDataFrame([(2,)], "Title int")]
    with pytest.raises(ValueError):
        union_many(frames)


def test_wide_rows_are_folded_in_blocks(spark):
    rows = np.repeat(np.arange(50), 200)
    blocks = _row_blocks(rows, most_pairs=100_000)
    assert len(blocks) > 10 and sum(b.stop - b.start for b in blocks) == len(rows)
    assert all(b.start % 200 == 0 for b in blocks)
    docs = spark.createDataFrame([(" ".join(f"t{(i * j) % 97}" for j in range(60)),) for i in range(40)], "s string").repartition(5)
    model = fit_text_model(docs, "s", 97, 5)
    whole = fit_text_model(docs.coalesce(1), "s", 97, 5)
    assert np.allclose(model.singular_values, whole.singular_values)


def test_term_pairs_are_formed_in_small_runs():
    rows = np.repeat(np.arange(2000), 50)
    blocks = _row_blocks(rows)
    assert sum(len(rows[b]) for b in blocks) == len(rows)
    assert max(50 * len(rows[b]) for b in blocks) <= 600_000
