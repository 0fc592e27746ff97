"""Write an intermediate table and give back the shuffle space it took."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinedex.session import materialize

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_space_freed(spark: SparkSession):
    """Queries run inside drop their shuffle files when they end, not when the driver collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back: a lost executor costs no earlier step."""
    with shuffle_space_freed(df.sparkSession):
        return materialize(df, name)
