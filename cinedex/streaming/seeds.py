"""Answer seed titles as they arrive, against a model fitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinedex.plans.recommend import ItemIndex, recommend_batch
from cinedex.session import materialize
from cinedex.streaming.publish import run_id


def answer_batch(batch: DataFrame, epoch_id: int, index: ItemIndex, out_root: str,
                 k: int = 10, run: str = "0") -> None:
    """Recommendations for one micro-batch of seed requests, written to its own folder.

    The folder is overwritten on replay, so a batch re-run after a failure leaves
    exactly one copy of its rows.
    """
    # Written first, as a stream's batch has no known size and would make every join shuffle the items.
    recommend_batch(materialize(batch, "seed-batch"), index, k=k).write.mode("overwrite").parquet(
        f"{out_root}/run={run}/batch={epoch_id}")


def start_seed_stream(spark: SparkSession, landing: str, schema: StructType | str,
                      index: ItemIndex, out_root: str, checkpoint: str,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Stream seed requests from ``landing`` and answer each micro-batch.

    Requests are answered when they arrive, late or not; nothing aggregates over time,
    so no watermark is needed.  Runs until the landed files are processed.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return (stream.writeStream
            .foreachBatch(lambda df, eid: answer_batch(df, eid, index, out_root, run=run_id(checkpoint)))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def answered(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest answer to every seed request.

    A stream with a new checkpoint answers all landed requests again; of a request's answers the one
    written last counts, whole.
    """
    rows = spark.read.parquet(out_root)
    batches = rows.groupBy("seed_id", "run", "batch").agg(F.max("_metadata.file_modification_time").alias("written"))
    last = batches.groupBy("seed_id").agg(F.max(F.struct("written", "run", "batch")).alias("last"))
    return rows.join(last.select("seed_id", "last.run", "last.batch"), ["seed_id", "run", "batch"]).drop("run", "batch")
