"""Publishing recommendations as search documents, and searching them.

A document is ``(_index, _id, _source)``.  The id is a hash of the record's key, so
re-publishing the same rows yields the same ids and never duplicates documents.  The
snapshot is JSON Lines (no silent cap) and the bulk file pairs an action line with a
source line inside one text row, so no file splits a pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.functions.text import SEARCH_WORD_PATTERN
from cinedex.plans.recommend import recommend_batch_job
from cinedex.session import read_table, scratch_path
from cinedex.sources.files import read_json, write_bulk_ndjson, write_json_lines, write_parquet

DEFAULT_INDEX = "recommendations"
BM25_K1 = 1.2
BM25_B = 0.75


def document_id(keys: Sequence[str]) -> Column:
    """Deterministic text id from the key columns: SHA-256 of their JSON."""
    return F.sha2(F.to_json(F.struct(*keys)), 256)


def index_documents(df: DataFrame, keys: Sequence[str], index: str = DEFAULT_INDEX,
                    source: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``(_index, _id, *keep, _source)``; ``_source`` holds ``source`` (default all columns)."""
    source = list(source or df.columns)
    return df.select(F.lit(index).alias("_index"), document_id(keys).alias("_id"), *keep,
                     F.struct(*source).alias("_source"))


def publish(docs: DataFrame, folder: str, cap: int | None = None) -> dict[str, str]:
    """Write the documents table, a JSON Lines snapshot and the bulk file below ``folder``."""
    paths = {"documents": f"{folder}/documents", "snapshot": f"{folder}/snapshot",
             "bulk": f"{folder}/bulk"}
    write_parquet(docs, paths["documents"])
    stored = docs.sparkSession.read.parquet(paths["documents"])
    write_json_lines(stored.select("_index", "_id", "_source"), paths["snapshot"], cap=cap)
    write_bulk_ndjson(stored, paths["bulk"])
    return paths


def search_filter(docs: DataFrame, condition: Column | None = None, size: int = 10,
                  order: Sequence[str] = ("seed_id", "rank")) -> DataFrame:
    """The first ``size`` documents (by ``order``) that satisfy ``condition``.

    ``condition=None`` matches all.  A null in a compared field fails the condition.
    """
    hits = docs if condition is None else docs.where(F.coalesce(condition, F.lit(False)))
    return hits.orderBy(*order).limit(size)


def search_tokens(c: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters or numbers (stop words kept)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(SEARCH_WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def search_ranked(docs: DataFrame, queries: DataFrame, text: Column, doc_keys: Sequence[str],
                  default_size: int = 10, k1: float = BM25_K1, b: float = BM25_B,
                  broadcast_terms: int = 1_000_000) -> DataFrame:
    """BM25 keyword search: per query, the best documents with a positive score.

    Postings ``(doc, term, tf)`` join the queries' terms on term; hits are summed per
    (query, doc) and the top ``size`` per query kept (descending score, then the
    document keys).  When the (query, term) table has at most ``broadcast_terms`` rows
    (counted first) it is broadcast; otherwise both sides shuffle on term and AQE
    splits a skewed term.
    """
    doc_keys = list(doc_keys)
    toks = docs.select(*doc_keys, search_tokens(text).alias("__tok"))
    toks = toks.select(*doc_keys, F.size("__tok").alias("__len"),
                       F.explode_outer("__tok").alias("term"))
    lens = docs.select(*doc_keys, F.size(search_tokens(text)).alias("__len"))
    stats = lens.select(F.struct(F.count(F.lit(1)).alias("n"),
                                 F.avg("__len").alias("avg")).alias("s")).scalar()
    terms = queries.select(F.explode(search_tokens("query_text")).alias("term")).distinct()
    few = terms.count() <= broadcast_terms
    # Only the queries' terms leave their rows: nothing else is counted or shuffled.
    toks = toks.join(F.broadcast(terms) if few else terms, "term", "left_semi")
    postings = (toks.where(F.col("term").isNotNull())
                .groupBy(*doc_keys, "__len", "term").agg(F.count(F.lit(1)).alias("tf")))
    df_t = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_t"))
    n, avg = stats.getField("n"), stats.getField("avg")
    idf = F.log(F.lit(1.0) + (n - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5))
    q = queries.select("query_id", F.coalesce("size", F.lit(default_size)).alias("__size"),
                       F.explode(search_tokens("query_text")).alias("term"))
    q = q.groupBy("query_id", "__size", "term").agg(F.count(F.lit(1)).alias("qf"))
    q = q.join(df_t, "term")
    if q.count() <= broadcast_terms:
        q = F.broadcast(q)          # few query terms: postings stream past them, no shuffle
    tf = F.col("tf")
    part = F.col("qf") * idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("__len") / avg))
    scored = (q.join(postings, "term").groupBy("query_id", "__size", *doc_keys)
              .agg(F.collect_list(F.struct("term", part.alias("part"))).alias("parts"))
              # Added in term order, so equal documents get equal scores however rows are dealt.
              .withColumn("score", F.aggregate(F.array_sort("parts"), F.lit(0.0), lambda s, p: s + p["part"]))
              .drop("parts").where(F.col("score") > 0))
    max_size = queries.select(F.max(F.coalesce("size", F.lit(default_size)))).first()[0] or 0
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), *doc_keys)
    ranked = scored.withColumn("hit", F.row_number().over(w)).where(F.col("hit") <= max_size)
    return ranked.where(F.col("hit") <= F.col("__size")).select(
        "query_id", F.col("hit").cast("int"), *doc_keys, "score")


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

SEED_DOCUMENTS_SQL = """
SELECT 'recommendations' AS _index, sha256('{"seed_id":' || seed_id || '}') AS _id,
       struct_pack(seed_id := seed_id, title := title, requested_at := requested_at) AS _source
FROM seed_titles
"""


# ---- jobs over landed tables -------------------------------------------------------

def recommendation_documents(recs: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    return index_documents(recs, ["seed_id", "rank"], index,
                           source=["input_title", "recommended_title"], keep=["seed_id", "rank"])


def index_documents_job(spark: SparkSession, tables_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    return index_documents(read_table(spark, tables_dir, "seed_titles"), ["seed_id"], index)


def json_snapshot_sink_job(spark: SparkSession, tables_dir: str, cap: int | None = None) -> DataFrame:
    docs = index_documents_job(spark, tables_dir)
    path = scratch_path(spark, "snapshot")
    write_json_lines(docs, path, cap=cap)
    return read_json(spark, path, schema=docs.schema)


def bulk_ndjson_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = index_documents_job(spark, tables_dir)
    return write_bulk_ndjson(docs, scratch_path(spark, "bulk"))


def publish_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations -> documents table, JSON Lines snapshot and bulk file."""
    docs = recommendation_documents(recommend_batch_job(spark, tables_dir))
    paths = publish(docs, scratch_path(spark, "published"))
    return spark.read.parquet(paths["documents"])


def search_filter_job(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    docs = publish_recommendations_job(spark, tables_dir)
    cond = (F.col("_source.recommended_title.Type") == "Series") & (F.col("rank") <= 3)
    return search_filter(docs, cond, size)


def search_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = publish_recommendations_job(spark, tables_dir)
    text = F.concat_ws(" ", F.col("_source.recommended_title.Title"),
                       F.col("_source.recommended_title.Summary"))
    return search_ranked(docs, read_table(spark, tables_dir, "search_terms"), text,
                         ["seed_id", "rank"])
