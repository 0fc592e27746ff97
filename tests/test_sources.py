"""Sinks and sources round-trip without loss; publishing is idempotent."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cinedex.plans.publish import index_documents, search_filter
from cinedex.sources.files import (read_csv, read_json, write_bulk_ndjson, write_csv,
                                   write_json_lines, write_parquet, write_parquet_single_file)
from cinedex.sources.lake import csv_folder_to_parquet, file_inventory, publish_new_only


def test_csv_round_trip_keeps_hard_text(spark, tmp_path):
    # made-up text with commas, quotes, a line break, padding, accents, empty and null
    rows = [(1, 'a, "quoted" value'), (2, "two\nlines"), (3, "  padded  "), (4, "été ✓"),
            (5, ""), (6, None)]
    df = spark.createDataFrame(rows, "k long, t string")
    write_csv(df, str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), schema="k long, t string")
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[0]) == [
        (1, 'a, "quoted" value'), (2, "two\nlines"), (3, "  padded  "), (4, "été ✓"),
        (5, None), (6, None)]


def test_csv_inference_and_folder_conversion(spark, tmp_path):
    df = spark.createDataFrame([(1, "1.5", "x"), (2, None, "y,z")], "k long, d string, s string")
    write_csv(df.coalesce(1), str(tmp_path / "land" / "one.csv"))
    out = csv_folder_to_parquet(spark, str(tmp_path / "land"), str(tmp_path / "lake"))
    assert len(out) == 1
    back = spark.read.parquet(list(out.values())[0])
    assert dict(back.dtypes)["d"] == "double"
    assert os.listdir(tmp_path / "land")


def test_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    # made-up rows: line breaks and quotes in fields, some longer than a split of the file, blank lines between quotes
    rows = [(i, ['plain', 'a "b", c', 'one\ntwo', '\n\n"\n', 'x,\n' * 2000][i % 5] + str(i), None if i % 7 == 0 else i / 4)
            for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t string, d double")
    write_csv(df.coalesce(1), str(tmp_path / "one"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "5000")
        for schema in (None, "k long, t string, d double"):
            back = read_csv(spark, str(tmp_path / "one"), schema=schema, split_bytes=5000)
            assert back.columns == df.columns and dict(back.dtypes)["d"] == "double"
            assert sorted(tuple(r) for r in back.collect()) == rows
            assert back.rdd.getNumPartitions() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_parquet_modes(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    path = str(tmp_path / "p")
    write_parquet(df, path)
    with pytest.raises(AnalysisException):
        write_parquet(df, path)
    write_parquet(df, path, mode="overwrite")
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [1, 2]
    write_parquet_single_file(df.repartition(4), str(tmp_path / "one"))
    assert len([f for f in os.listdir(tmp_path / "one") if f.endswith(".parquet")]) == 1


def _seed_docs(spark):
    # made-up seed requests, one with a null title
    ts = datetime.datetime(2026, 6, 1, 12, 0, 0, 123456)
    rows = [(i, None if i == 3 else f"title {i}", ts) for i in range(5)]
    df = spark.createDataFrame(rows, "seed_id long, title string, requested_at timestamp")
    return index_documents(df, ["seed_id"])


def test_document_ids_are_deterministic(spark):
    a = {r["_id"] for r in _seed_docs(spark).collect()}
    b = {r["_id"] for r in _seed_docs(spark).collect()}
    assert a == b and len(a) == 5


def test_json_lines_cap_and_nulls(spark, tmp_path):
    docs = _seed_docs(spark)
    write_json_lines(docs, str(tmp_path / "all"))
    back = read_json(spark, str(tmp_path / "all"), schema=docs.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))
    lines = [json.loads(l) for f in os.listdir(tmp_path / "all") if f.endswith(".json")
             for l in open(tmp_path / "all" / f)]
    assert any(l["_source"]["title"] is None for l in lines)
    write_json_lines(docs, str(tmp_path / "cap"), cap=2)
    capped = sorted(r["_id"] for r in read_json(spark, str(tmp_path / "cap"), schema=docs.schema).collect())
    assert capped == sorted(r["_id"] for r in docs.collect())[:2]


def test_bulk_pairs_stay_together(spark, tmp_path):
    docs = _seed_docs(spark).repartition(3)
    lines = write_bulk_ndjson(docs, str(tmp_path / "b")).collect()
    for f in os.listdir(tmp_path / "b"):
        if f.startswith("part-"):
            content = open(tmp_path / "b" / f).read().splitlines()
            assert len(content) % 2 == 0
            for action, source in zip(content[::2], content[1::2]):
                assert "index" in json.loads(action) and "index" not in json.loads(source)
    by_id = {r["_id"]: r for r in lines}
    for d in docs.collect():
        src = json.loads(by_id[d["_id"]]["source_line"])
        assert src["seed_id"] == d["_source"]["seed_id"] and src["title"] == d["_source"]["title"]
        assert src["requested_at"].startswith("2026-06-01T12:00:00.123456")


def test_search_filter_null_fails_condition(spark):
    df = spark.createDataFrame([(1, 1, "Series"), (1, 2, None), (2, 1, "Series")],
                               "seed_id long, rank int, t string")
    got = search_filter(df, F.col("t") == "Series", size=10).collect()
    assert [(r[0], r[1]) for r in got] == [(1, 1), (2, 1)]


def _listing(spark, rows):
    # made-up object listings: repeated rows, both locations, suffix look-alikes
    ts = datetime.datetime(2026, 6, 1)
    return spark.createDataFrame(
        [(i, loc, key, size, ts + datetime.timedelta(hours=h), tag) for i, loc, key, size, h, tag in rows],
        "object_id long, location string, object_key string, size_bytes long, "
        "modified_at timestamp, etag string")


def test_inventory_and_publish_new_only(spark, tmp_path):
    listing = _listing(spark, [
        (1, "bucket", "a.csv", 10, 0, "e1"), (1, "bucket", "a.csv", 10, 0, "e1"),
        (2, "bucket", "a.csv", 11, 5, "e2"), (3, "bucket", "b.CSV", 1, 0, "e3"),
        (4, "local", "x.parquet", 5, 0, "l1"), (5, "local", "x.parquet", 6, 3, "l2"),
        (6, "local", "y.parquet.bak", 1, 0, "l3"), (7, "local", "z.parquet", 1, 0, "l4"),
        (8, "bucket", "z.parquet", 9, 0, "other")])
    inv = file_inventory(listing, ".csv").collect()
    assert [(r["object_key"], r["size_bytes"], r["etag"]) for r in inv] == [("a.csv", 11, "e2")]
    bucket = str(tmp_path / "bucket")
    listing.where("location = 'bucket'").select("object_key", "size_bytes", "modified_at", "etag") \
        .write.parquet(bucket)
    local = listing.where("location = 'local'")
    first = publish_new_only(local, bucket, str(tmp_path / "s1"))
    assert [(r["object_key"], r["size_bytes"]) for r in first.collect()] == [("x.parquet", 6)]
    assert publish_new_only(local, bucket, str(tmp_path / "s2")).count() == 0
    assert spark.read.parquet(bucket).where("object_key = 'x.parquet'").count() == 1


def test_ordered_parquet_scan_gives_file_positions(spark, tmp_path):
    from cinedex.sources.files import read_parquet_ordered
    df = spark.createDataFrame([(i, f"r{i}") for i in range(50)], "k long, v string")
    df.coalesce(1).write.parquet(str(tmp_path / "t"))
    got = sorted((r["k"], r["source_row_index"]) for r in
                 read_parquet_ordered(spark, str(tmp_path / "t")).collect())
    assert got == [(i, i) for i in range(50)]
