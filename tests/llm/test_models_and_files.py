"""Token files, search, mixing and trained models, on small made-up rows and the landed tables."""

import os
import textwrap
import zlib

import numpy as np
import pytest

from cinedex.llm.license_scan import TEMPLATES, licence_notices
from cinedex.llm.quality import good_documents, quality_scores_job
from cinedex.llm.source_mix import mix_sources, source_targets, training_sequence
from cinedex.llm.token_files import read_document, token_records, write_token_table
from cinedex.llm.vector_search import top_k_search, whole_components
from cinedex.session import scratch_path

TEXTS = [(5, "It's   a Test-case, isn't it?\n\n"), (3, None), (9, "ÉCOLE école, école ẞ H̱ello hello."), (3, "again"),
         (None, "no id"), (7, ""), (8, "1234 … ,,, word.,;word"), (1, "<|endoftext|> x" * 3), (2, "word " * 3000)]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_table_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    path = scratch_path(spark, "token-test")
    write_token_table(spark.createDataFrame(TEXTS, "doc_id long, text string"), path, tokenizer_file, 2, shard_ids=10)
    start, expected = 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records(spark, path).collect()), key=lambda r: r[1]) == expected
    assert read_document(spark, path, 2) == tokenizer.encode("word " * 3000, add_special_tokens=False).ids + [2]
    assert read_document(spark, path, 3, copy=1) == tokenizer.encode("again", add_special_tokens=False).ids + [2]
    assert read_document(spark, path, 4) is None


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(6).round(1)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(30)] + [(900, None), (901, [float("nan")] * 6), (902, [1.0]), (903, [None] * 6)]
    vectors = whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows if i < 900}
    expected = []
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    queries = vectors.where("vec_id % 50 = 0 and vec_id < 700")
    for limit in (300, 1 << 20):
        assert sorted(map(tuple, top_k_search(queries, vectors, query_bytes=limit).collect())) == expected


def test_targets_share_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), "c": pytest.approx(970 / 3), None: 0.0}


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(400, None, "a"), (1, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mix_sources(docs).toPandas() for _ in range(2))
    assert first.drop(columns="positions").equals(again.drop(columns="positions"))
    assert (first["taken"] <= 3 * first["size"]).all() and len(first) == len(rows)
    totals = first.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (totals["taken"] - totals["target"]).abs().max() <= 1
    order = training_sequence(mix_sources(docs)).toPandas()
    assert order["position"].between(0, 1).all() and len(order) == first["positions"].dropna().map(len).sum()


def test_quality_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scores = quality_scores_job(spark, tables).toPandas()
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas()
    held = scores[scores["held_out"]].merge(labels, on="doc_id")
    assert scores["score"].between(0, 1).all() and (held["predicted"] == held["quality"]).mean() > 0.97


def test_without_labels_everything_stays(spark):
    docs = spark.createDataFrame([(1, None, 2.5), (2, "", None), (3, "x", 1.0)], "doc_id long, text string, score double")
    assert sorted(map(tuple, good_documents(docs, None).collect())) == [(1, None, 2.5), (2, "", None), (3, "x", 1.0)]


def test_licence_notices(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame(
        [(1, f"Some text of its own.\n{notice}"), (2, "The license plate was under the table."), (3, None), (4, ""),
         (5, f"x\n\nCopyright 2020 someone. {notice}"), (6, "Licensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    found = {(r["doc_id"], r["first_byte"], r["family"]) for r in licence_notices(docs).collect()}
    assert found == {(1, 22, "mit"), (5, 3, "mit"), (6, 0, "apache")}


def test_wrapped_and_unknown_licence_notices(spark):
    whole = {family: max(own, key=len) for family, own in TEMPLATES.items() if family in ("apache", "bsd", "gpl", "mit")}
    other = {"lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                     "Public License as published by the Free Software Foundation.",
             "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
             "epl": "This program is made available under the terms of the Eclipse Public License 2.0.", "short": "Licensed under the LGPL 2.1."}
    rows, expected = [], set()
    for i, (name, notice) in enumerate([*whole.items(), *other.items()]):
        for width in (40, 72, 1000):
            rows.append((i * 2000 + width, "Words before it.\n\n# " + "\n# ".join(textwrap.wrap(notice, width)) + "\n\nThe end."))
            expected.add((i * 2000 + width, 18, name if name in whole else "unknown"))
    rows += [(-i, f"The river was under the bridge number {i}.\nNobody had permission to cross it.") for i in range(1, 300)]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["first_byte"], r["family"]) for r in found) == sorted(expected)


def test_licence_wordings_the_model_has_not_seen(spark):
    """Made-up lines: short forms, unlisted licences and ordinary sentences with a notice's words."""
    expected = {
        "This package is distributed under the MIT license.": "mit", "SPDX-License-Identifier: MIT": "mit", "The MIT License (MIT)": "mit",
        "Released under GPLv3.": "gpl", "BSD 2-Clause License": "bsd", "Licensed under CC BY 4.0.": "cc",
        "Licensed under the Python Software Foundation License.": "unknown", "Licensed under the Open Font License.": "unknown",
        "You may use free software to draw maps.": None, "The shop was licensed under a new name in May.": None,
        "The museum was released from its debts.": None, "You can redistribute the leaflets in your street.": None,
        "The license was revoked in 1999.": None, "The new version was distributed to schools.": None,
        "Permission was refused.": None, "He went to the bridge with his brother.": None}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in licence_notices(docs).collect()}
    right = sum(found.get(i) == family for i, family in enumerate(expected.values()) if family)
    assert right / len(found) >= 0.9  # precision
    assert right / sum(f is not None for f in expected.values()) >= 0.9  # recall


def test_licence_notices_of_an_empty_table(spark):
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
