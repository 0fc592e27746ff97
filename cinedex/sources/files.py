"""File sources and sinks.

CSV is written and read with RFC 4180 quoting (quotes doubled, embedded line breaks
kept) and without trimming, so text round-trips unchanged.  Spark reads a file with quoted
line breaks in one task, so large files are first cut between records into smaller ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cinedex.session import materialize, scratch_path

# ISO-8601 with microseconds: Spark's default JSON format would cut to milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header line and no index column; nulls become empty fields."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as they are written, ``(file, number, record)``; the header is number 1.

    Lines are read in parallel.  A line continues a record if the quotes before it in its file are odd in number.
    """
    block, in_order = ["file", "start"], Window.partitionBy("file", "start").orderBy("line")
    quotes = F.length("record") - F.length(F.replace("record", F.lit('"')))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("record")).withColumn("quotes", quotes)
    odd = (F.sum("quotes").over(in_order) - F.col("quotes")) % 2        # within the block, before the line
    lines = materialize(lines.withColumn("odd", odd).withColumn("odds", F.sum("odd").over(in_order))
                        .withColumn("place", F.row_number().over(in_order)), "csv-lines")
    # What each block finds: whether a quote is open, and how many records began before it.
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.sum("quotes").alias("quotes"), F.sum("odd").alias("odds"), F.count("*").alias("lines"))
    blocks = blocks.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("open") == 1, F.col("odds")).otherwise(F.col("lines") - F.col("odds"))
    blocks = blocks.withColumn("begun", begun).select(*block, "open", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"))
    lines = lines.join(F.broadcast(blocks), block).withColumn(
        "number", F.col("before") + F.when(F.col("open") == 1, F.col("odds")).otherwise(F.col("place") - F.col("odds")))
    whole = (F.col("odd") == F.col("open")) & (F.col("quotes") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "record")))
    joined = lines.where(~whole).groupBy("file", "number").agg(F.array_join(pieces["record"], "\n").alias("record"))
    return lines.where(whole).select("file", "number", "record").unionByName(joined)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer_schema: bool = True, multi_line: bool = True,
             empty_as_null: bool = True, split_bytes: int = 128 << 20) -> DataFrame:
    """Read CSV with header, never splitting quoted fields.

    Without ``schema`` the types are inferred (an extra pass over the data).  With
    ``empty_as_null`` empty strings read back as null, like empty fields.  If a file with quoted line breaks is larger
    than ``split_bytes``, its records are first written to several files; fields that hold a quote must be quoted.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    names = None
    if multi_line and (spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0) > split_bytes:
        names = reader.csv(path).columns        # reads the first record only
        parts = scratch_path(spark, "csv-parts")
        csv_records(spark, path).where("number > 1").select("record").write.text(parts)
        path, reader = parts, reader.option("header", "false")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    df = reader.csv(path)
    if names and schema is None:
        df = df.toDF(*names)
    if empty_as_null:
        df = df.withColumns({f.name: F.when(F.col(f"`{f.name}`") != "", F.col(f"`{f.name}`"))
                             for f in df.schema.fields if isinstance(f.dataType, StringType)})
    return df


def read_parquet_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its file order: ``source_file`` and ``source_row_index``.

    Row order matters to keep-first dedupe and tie-breaks; Parquet exposes each row's
    file and position as metadata, so no ordering pass is needed.
    """
    df = spark.read.parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.row_index").alias("source_row_index"))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; the default mode fails on an existing path, ``overwrite`` replaces."""
    df.write.mode(mode).parquet(path)


def write_parquet_single_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet as exactly one data file (on request only: one task writes it all).

    ``repartition(1)`` keeps the upstream stages parallel; only the final write is a
    single task.
    """
    (df.repartition(1).write.mode(mode).option("maxRecordsPerFile", 0).parquet(path))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists",
                     cap: int | None = None, order_by: str = "_id") -> None:
    """One JSON object per line with null fields kept; ``cap`` keeps the first rows by
    ``order_by`` (a bounded top-n), otherwise every row is written."""
    if cap is not None:
        df = df.orderBy(order_by).limit(cap)
    (df.write.mode(mode).option("ignoreNullFields", "false")
       .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              array_file: bool = False) -> DataFrame:
    """Read JSON Lines, or with ``array_file`` files holding one JSON array each."""
    reader = (spark.read.option("multiLine", str(array_file).lower())
              .option("timestampFormat", JSON_TIMESTAMP_FORMAT))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-load lines per document: ``_id``, the action line and the source line.

    The action line is ``{"index": {"_index": ..., "_id": ...}}``; the source line is
    the JSON of ``_source`` with null fields kept.
    """
    action = F.to_json(F.struct(F.struct("_index", "_id").alias("index")))
    source = F.to_json("_source", {"ignoreNullFields": "false",
                                   "timestampFormat": JSON_TIMESTAMP_FORMAT})
    return docs.select("_id", action.alias("action_line"), source.alias("source_line"))


def write_bulk_ndjson(docs: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write newline-delimited bulk text; returns the lines per document.

    Each document is one text row holding both lines, so a file never separates an
    action line from its source line.
    """
    lines = bulk_lines(docs)
    lines.select(F.concat_ws("\n", "action_line", "source_line").alias("value")) \
        .write.mode(mode).text(path)
    return lines


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files below ``folder`` whose name ends with ``suffix`` (metadata only)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(folder).select("path"))
    return sorted(r["path"] for r in listing.where(F.col("path").endswith(suffix)).collect())
