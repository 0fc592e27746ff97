"""Publish newly landed local objects continuously, skipping keys the bucket has."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinedex.sources.lake import OBJECT_COLUMNS, latest_per_key, with_suffix


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def run_id(checkpoint: str) -> str:
    """Name of the stream that a checkpoint belongs to; batch numbers only count within it."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


RECORD_COLUMNS = ["object_id"] + OBJECT_COLUMNS


def publish_batch(batch: DataFrame, epoch_id: int, bucket_table: str, published_root: str,
                  extension: str, run: str = "0") -> None:
    """Publish one micro-batch of listing rows; safe to replay for the same ``epoch_id``.

    Candidates are local keys with the extension that the bucket lacks, or that this
    stream published itself (so a later, newer landing of such a key updates its
    record).  They are recorded once under ``published_root/run=<run>/batch=<id>``; only keys the
    bucket listing lacks are appended to it, so each key is uploaded once.
    """
    spark = batch.sparkSession
    record = f"{published_root}/run={run}/batch={epoch_id}"
    if not _exists(spark, record):
        bucket_keys = spark.read.parquet(bucket_table).select("object_key")
        if _exists(spark, published_root):
            mine = spark.read.parquet(published_root).select("object_key")
            bucket_keys = bucket_keys.join(mine, "object_key", "left_anti")
        local = with_suffix(batch.where(F.col("location") == "local"), extension)
        fresh = local.join(bucket_keys.distinct(), "object_key", "left_anti")
        best = fresh.groupBy("object_key").agg(F.max(F.struct(
            "modified_at", "object_id", "size_bytes", "etag")).alias("b"))
        best.select("b.object_id", "object_key", "b.size_bytes", "b.modified_at", "b.etag") \
            .write.mode("overwrite").parquet(record)
    rows = spark.read.parquet(record)
    missing = rows.join(spark.read.parquet(bucket_table).select("object_key"), "object_key",
                        "left_anti")
    missing.select(OBJECT_COLUMNS).write.mode("append").parquet(bucket_table)


def start_publish_stream(spark: SparkSession, landing: str, schema: StructType | str,
                         bucket_table: str, published_root: str, checkpoint: str,
                         extension: str = ".parquet", files_per_batch: int = 1) -> StreamingQuery:
    """Stream listing files from ``landing`` and publish new local keys.

    Runs until the landed files are processed (``availableNow``); progress is kept in
    ``checkpoint``, so starting again continues with files landed since.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return (stream.writeStream
            .foreachBatch(lambda df, eid: publish_batch(df, eid, bucket_table, published_root,
                                                        extension, run_id(checkpoint)))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def published_rows(spark: SparkSession, published_root: str) -> DataFrame:
    """One row per key the stream published, with its latest local metadata."""
    records = spark.read.parquet(published_root).select(*RECORD_COLUMNS)
    return latest_per_key(records).select(OBJECT_COLUMNS)
