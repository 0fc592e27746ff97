"""Jobs over the lake: file inventory, publishing, and the table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cinedex.sources.files import read_csv, write_csv, write_parquet, write_parquet_single_file
from cinedex.sources.lake import OBJECT_COLUMNS, file_inventory, publish_new_only
from cinedex.session import read_table, scratch_path

REVIEW_TEXT_COLUMNS = ["title", "duration", "genre", "release_date", "director", "actors",
                       "press_rating", "spectator_rating", "synopsis"]


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

BUCKET_CSV_FILES_SQL = """
SELECT object_key, size_bytes, modified_at, etag FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key
                               ORDER BY modified_at DESC, object_id DESC) AS k
  FROM lake_objects WHERE location = 'bucket' AND ends_with(object_key, '.csv'))
WHERE k = 1
"""

NEW_LOCAL_PARQUET_FILES_SQL = """
SELECT object_key, size_bytes, modified_at, etag FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key
                               ORDER BY modified_at DESC, object_id DESC) AS k
  FROM lake_objects WHERE location = 'local' AND ends_with(object_key, '.parquet'))
WHERE k = 1 AND object_key NOT IN (SELECT object_key FROM lake_objects WHERE location = 'bucket')
"""


REVIEW_TEXT_READ_BACK_SQL = (
    "SELECT row_no, " + ", ".join(f"nullif({c}, '') AS {c}" for c in REVIEW_TEXT_COLUMNS)
    + " FROM review_raw")

SERVICE_KEPT_COLUMNS_SQL = """
SELECT row_no, title, genre, series_or_movie, runtime, actors, imdb_score, summary FROM service_raw
"""

SEED_REQUESTS_SQL = "SELECT seed_id, title, requested_at FROM seed_titles"


def file_inventory_job(spark: SparkSession, tables_dir: str, suffix: str = ".csv") -> DataFrame:
    return file_inventory(read_table(spark, tables_dir, "lake_objects"), suffix)


def publish_new_only_job(spark: SparkSession, tables_dir: str,
                         extension: str = ".parquet") -> DataFrame:
    """Publish the listing's local objects that the bucket lacks.

    The bucket listing table starts as the listing's bucket rows; published rows are
    appended to it.  A second run over the same input is checked to publish nothing.
    """
    listing = read_table(spark, tables_dir, "lake_objects")
    bucket_table = scratch_path(spark, "bucket-listing")
    write_parquet(listing.where(F.col("location") == "bucket").select(OBJECT_COLUMNS), bucket_table)
    local = listing.where(F.col("location") == "local")
    published = publish_new_only(local, bucket_table, scratch_path(spark, "published"), extension)
    again = publish_new_only(local, bucket_table, scratch_path(spark, "published"), extension)
    if again.limit(1).count():
        raise RuntimeError("a second publish run found new objects")
    return published


def parquet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with each row's file and position in it."""
    from cinedex.sources.files import read_parquet_ordered
    return read_parquet_ordered(spark, f"{tables_dir.rstrip('/')}/review_raw.parquet")


def csv_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review table as CSV and read it back as text (``row_no`` as bigint)."""
    path = scratch_path(spark, "review-csv")
    write_csv(read_table(spark, tables_dir, "review_raw"), path)
    schema = "row_no bigint, " + ", ".join(f"{c} string" for c in REVIEW_TEXT_COLUMNS)
    return read_csv(spark, path, schema=schema)


def parquet_compact_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "service-compact")
    write_parquet_single_file(read_table(spark, tables_dir, "service_raw"), path)
    return spark.read.parquet(path).select(
        "row_no", "title", "genre", "series_or_movie", "runtime", "actors", "imdb_score", "summary")


def parquet_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write seed requests twice: the default mode must refuse, overwrite must replace."""
    df = read_table(spark, tables_dir, "seed_titles")
    path = scratch_path(spark, "seed-titles")
    write_parquet(df, path)
    try:
        write_parquet(df, path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError("writing to an existing path in the default mode did not fail")
    write_parquet(df, path, mode="overwrite")
    return spark.read.parquet(path)
