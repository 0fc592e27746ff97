"""Keyword ranking against a direct computation; streams against their batch jobs."""

import math
import os
import re

from pyspark.sql import functions as F

from cinedex.plans.publish import search_ranked


def _bm25(docs, query, k1=1.2, b=0.75):
    toks = {d: re.findall(r"[^\W_]+", t.lower()) for d, t in docs.items()}
    n, avg = len(toks), sum(map(len, toks.values())) / len(toks)
    out = {}
    for d, t in toks.items():
        s = 0.0
        for q in re.findall(r"[^\W_]+", query.lower()):
            nq = sum(1 for x in toks.values() if q in x)
            f = t.count(q)
            if nq and f:
                idf = math.log(1 + (n - nq + 0.5) / (nq + 0.5))
                s += idf * f * (k1 + 1) / (f + k1 * (1 - b + b * len(t) / avg))
        if s > 0:
            out[d] = s
    return out


def test_bm25_matches_direct_computation(spark):
    # made-up documents and queries (upper case, repeats, an empty query)
    docs = {1: "Space war in space", 2: "Love in Paris", 3: "war and love", 4: "Nothing here"}
    ddf = spark.createDataFrame([(k, 1, v) for k, v in docs.items()], "seed_id long, rank int, t string")
    queries = spark.createDataFrame([(10, "space LOVE love", None), (11, "", 5), (12, "war", 1)],
                                    "query_id long, query_text string, size int")
    got = search_ranked(ddf, queries, F.col("t"), ["seed_id", "rank"]).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["hit"], r["seed_id"], r["score"]))
    want = _bm25(docs, "space LOVE love")
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(h, d) for h, d, _ in sorted(by_q[10])] == [(i + 1, d) for i, (d, _) in enumerate(ranked)]
    assert all(abs(s - want[d]) < 1e-9 for _, d, s in by_q[10])
    assert 11 not in by_q and len(by_q[12]) == 1


def test_publish_stream_restart_publishes_each_key_once(spark, tmp_path):
    import datetime
    from cinedex.streaming.publish import published_rows, start_publish_stream
    ts = datetime.datetime(2026, 6, 1)
    schema = ("object_id long, location string, object_key string, size_bytes long, "
              "modified_at timestamp, etag string")
    bucket = str(tmp_path / "bucket")
    spark.createDataFrame([("b.parquet", 1, ts, "e")], "object_key string, size_bytes long, "
                          "modified_at timestamp, etag string").write.parquet(bucket)
    landing, out, chk = str(tmp_path / "land"), str(tmp_path / "pub"), str(tmp_path / "chk")
    later = ts + datetime.timedelta(days=1)
    batches = [[(1, "local", "a.parquet", 5, ts, "x"), (2, "local", "b.parquet", 5, ts, "y")],
               [(3, "local", "a.parquet", 8, later, "x2"), (4, "local", "c.parquet", 7, ts, "z"),
                (5, "local", "d.csv", 7, ts, "w")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        start_publish_stream(spark, landing, schema, bucket, out, chk).awaitTermination()
    got = sorted((r["object_key"], r["etag"]) for r in published_rows(spark, out).collect())
    assert got == [("a.parquet", "x2"), ("c.parquet", "z")]     # latest landing of a.parquet
    assert spark.read.parquet(bucket).count() == 3               # each key appended once
    assert os.path.isdir(chk)
