"""Object listings of the landing folder and the bucket: inventory and publishing.

A listing row describes one object (``object_key``, ``size_bytes``, ``modified_at``,
``etag``).  Listing pages overlap, so the same object may be listed repeatedly; a key
listed with different metadata resolves to its latest ``modified_at``, then largest
``object_id``.  Publishing compares keys only: an object already in the bucket is never
uploaded again, even if its etag or size differs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.sources.files import list_files, read_csv, write_parquet

OBJECT_COLUMNS = ["object_key", "size_bytes", "modified_at", "etag"]


def latest_per_key(listing: DataFrame) -> DataFrame:
    """One row per ``object_key``: the latest ``modified_at``, then largest ``object_id``.

    A grouped ``max`` over a struct led by the tie-break columns: partial aggregation
    collapses repeated listings before the shuffle.
    """
    best = listing.groupBy("object_key").agg(F.max(F.struct(
        "modified_at", "object_id", "size_bytes", "etag")).alias("b"))
    return best.select("object_key", "b.size_bytes", "b.modified_at", "b.etag")


def with_suffix(listing: DataFrame, suffix: str) -> DataFrame:
    """Rows whose key ends with ``suffix`` exactly (case-sensitive)."""
    return listing.where(F.col("object_key").endswith(F.lit(suffix)))


def file_inventory(listing: DataFrame, suffix: str = ".csv", location: str = "bucket") -> DataFrame:
    """One row per distinct key at ``location`` ending with ``suffix``."""
    rows = with_suffix(listing.where(F.col("location") == location), suffix)
    return latest_per_key(rows)


def new_objects(local: DataFrame, bucket_keys: DataFrame, extension: str = ".parquet") -> DataFrame:
    """Local objects with ``extension`` whose key the bucket lacks (anti-join on key)."""
    candidates = latest_per_key(with_suffix(local, extension))
    return candidates.join(bucket_keys.select("object_key").distinct(), "object_key", "left_anti")


def publish_new_only(local: DataFrame, bucket_table: str, staging_path: str,
                     extension: str = ".parquet") -> DataFrame:
    """Append local objects the bucket lacks to the bucket listing table.

    The new rows are first written to ``staging_path`` (so the result does not change
    once the bucket table grows), then appended.  Returns the published rows; running
    again publishes nothing.
    """
    spark = local.sparkSession
    bucket = spark.read.parquet(bucket_table)
    write_parquet(new_objects(local, bucket, extension).select(OBJECT_COLUMNS), staging_path)
    published = spark.read.parquet(staging_path)
    published.write.mode("append").parquet(bucket_table)
    return published


def csv_folder_to_parquet(spark: SparkSession, landing: str, out_root: str,
                          mode: str = "errorifexists", at_once: int = 16) -> dict[str, str]:
    """Convert every ``.csv`` file below ``landing`` into ``<out_root>/<stem>.parquet``.

    Types are inferred; all part files are written; the CSV files stay in place.
    ``at_once`` files are converted side by side, since a quoted CSV file can't be split.
    Two files with one stem would share a table, so they raise before anything is written.
    Returns the stem -> table path map.
    """
    sources: dict[str, str] = {}
    for path in list_files(spark, landing, ".csv"):
        stem = path.rstrip("/").rsplit("/", 1)[-1][: -len(".csv")]
        if stem in sources:
            raise ValueError(f"{sources[stem]} and {path} would both become {stem}.parquet")
        sources[stem] = path
    out = {stem: f"{out_root.rstrip('/')}/{stem}.parquet" for stem in sources}

    def convert(stem: str) -> None:
        write_parquet(read_csv(spark, sources[stem]), out[stem], mode)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(convert, sources))
    return out
