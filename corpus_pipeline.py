"""From raw documents to token files: five stages, each reading what the one before it kept.

Every stage is a function of (spark, docs, tables_dir).  ``docs`` has the columns of the
``documents`` table; ``tables_dir`` holds the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import decontaminate, jaccard_join, quality, source_mix, token_files
from cinedex.llm.steps import stored
from cinedex.session import read_table, scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.good_documents(docs, quality.fit_quality_model(docs, read_table(spark, tables_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones.

    Of rows that repeat an id and its text one stays.  A row without an id stays if no other row has its text.
    """
    groups = stored(jaccard_join.jaccard_components(docs), "similar-groups")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("similar_id")).distinct()
    kept = docs.join(others, docs["doc_id"] == others["similar_id"], "left_anti")
    repeated = stored(groups.groupBy(F.col("doc_id").alias("repeated_id")).count()
                      .where("count > 1 or repeated_id is null").select("repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"].eqNullSafe(repeated["repeated_id"])
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    known = docs.where(docs["doc_id"].isNotNull()).select(F.col("text").alias("known_text"))
    return (kept.join(repeated, same, "left_anti").unionByName(once.where(once["doc_id"].isNotNull()))
            .unionByName(once.where(once["doc_id"].isNull()).join(known, once["text"].eqNullSafe(known["known_text"]), "left_anti")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat every document as often as the mix uses it, in training order.

    A use of under half a document doesn't count.  Rows are told apart by id, text and source, so rows
    without an id have their own number of uses, and equal rows share theirs.  The order is also
    written as a table ``training-order`` (position, doc_id, use) below the checkpoint folder, as
    token files are sorted by id.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"], docs["source"])
    mixed = source_mix.mix_sources(docs.select(row.alias("doc_id"), "text", "source")).where("taken > 0")
    whole = F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    uses = stored(source_mix.training_sequence(mixed.withColumn("positions", whole))
                  .groupBy(F.col("doc_id").alias("used_row"), "use").agg(F.min("position").alias("position")), "uses")
    order = docs.select("doc_id", row.alias("row")).join(uses, F.col("row") == F.col("used_row"))
    stored(order.select("position", "doc_id", "use").orderBy("position", "doc_id", "use"), "training-order")
    return (docs.join(uses, row == uses["used_row"]).orderBy(uses["position"], uses["used_row"])
            .select(*[docs[c] for c in docs.columns]))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token table and list its records."""
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_token_table(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    return token_files.token_records(spark, path)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.split()[0].lower())
    return STAGES[-1][1](spark, docs, tables_dir)
