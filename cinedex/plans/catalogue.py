"""Harmonise the two landed sources into one seven-column catalogue.

Streaming-service rows come first (``source_rank`` 0), review-site rows second
(``source_rank`` 1); ``source_row`` keeps each row's position in its landed file, so
(``source_rank``, ``source_row``) is the catalogue order every later step relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import duckdb_text as sql
from cinedex.functions.numbers import (blend_ratings, decimal_text, parse_cleaned, rescale_rating,
                                       sentinel_to_null)
from cinedex.operators.cleaning import drop_columns, drop_nulls, filter_allowed_values
from cinedex.operators.ordering import dedupe_keep_first
from cinedex.session import read_table, scratch_path

CATALOGUE_COLUMNS = ["Title", "Genre", "Type", "Runtime", "Actors", "Rating", "Summary"]
ORDER_COLUMNS = ["source_rank", "source_row"]

# Streaming-service columns the catalogue does not use (landed, snake_case names).
SERVICE_UNUSED_COLUMNS = [
    "tags", "languages", "country_availability", "director", "writer", "view_rating",
    "awards_received", "awards_nominated", "boxoffice", "netflix_release_date",
    "production_house", "netflix_link", "imdb_votes", "image", "awards_nominated_for",
    "release_date",
]

DEFAULT_RUNTIME = "1-2 hour"
ITEM_TYPES = ("Movie", "Series")


def service_rating(df: DataFrame, score: str = "imdb_score") -> DataFrame:
    """Add ``Rating``: the 0-10 score as a 32-bit float, halved, one decimal.

    The trimmed text is its own projection so the regular-expression check and the
    cast read it once per row.
    """
    staged = df.withColumn("__score_text", decimal_text(score, decimal_comma=False))
    return staged.withColumn("Rating", rescale_rating(parse_cleaned("__score_text"))) \
        .drop("__score_text")


def impute_rating(df: DataFrame, column: str = "Rating") -> DataFrame:
    """Fill null ratings with the unrounded mean over all rows (null if none)."""
    mean = df.select(F.avg(column)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), mean))


def normalize_service_source(raw: DataFrame) -> DataFrame:
    """Streaming-service table to the catalogue schema.

    Unused columns drop, a null runtime becomes ``1-2 hour``, the rating is rescaled
    to 0-5 and imputed by its mean over *all* lines, then lines without summary or
    actors drop.
    """
    df = drop_columns(raw, SERVICE_UNUSED_COLUMNS)
    df = df.withColumn("runtime", F.coalesce(F.col("runtime"), F.lit(DEFAULT_RUNTIME)))
    df = impute_rating(service_rating(df))
    df = df.select(
        F.col("title").alias("Title"), F.col("genre").alias("Genre"),
        F.col("series_or_movie").alias("Type"), F.col("runtime").alias("Runtime"),
        F.col("actors").alias("Actors"), F.col("Rating"), F.col("summary").alias("Summary"),
        F.col("row_no").alias("source_row"))
    return drop_nulls(df, ["Summary", "Actors"])


def parsed_notes(raw: DataFrame, press: str = "press_rating",
                 spectator: str = "spectator_rating") -> DataFrame:
    """Add ``__press`` and ``__spectator``: the notes as 32-bit floats, ``--`` null."""
    staged = raw.withColumns({
        "__press_text": decimal_text(sentinel_to_null(press)),
        "__spectator_text": decimal_text(sentinel_to_null(spectator)),
    })
    return staged.withColumns({
        "__press": parse_cleaned("__press_text"),
        "__spectator": parse_cleaned("__spectator_text"),
    }).drop("__press_text", "__spectator_text")


def merge_ratings(raw: DataFrame, press: str = "press_rating",
                  spectator: str = "spectator_rating") -> DataFrame:
    """Add ``Rating``: press and spectator notes merged into one rating out of five.

    Each note's nulls take that note's mean over all rows (as a 32-bit float); the
    two are summed in single precision, halved and rounded to one decimal.  Both
    means come from one aggregate, reused as a scalar subquery.
    """
    df = parsed_notes(raw, press, spectator)
    means = df.select(F.struct(F.avg("__press").alias("p"),
                               F.avg("__spectator").alias("s"))).scalar()
    p = F.coalesce(F.col("__press"), means.getField("p").cast("float"))
    s = F.coalesce(F.col("__spectator"), means.getField("s").cast("float"))
    return df.withColumn("Rating", blend_ratings(p, s)).drop("__press", "__spectator")


def normalize_review_source(raw: DataFrame) -> DataFrame:
    """Review-site table to the catalogue schema; every row is kept."""
    df = merge_ratings(raw)
    return df.select(
        F.col("title").alias("Title"), F.col("genre").alias("Genre"),
        F.lit("Movie").alias("Type"), F.col("duration").alias("Runtime"),
        F.col("actors").alias("Actors"), F.col("Rating"), F.col("synopsis").alias("Summary"),
        F.col("row_no").alias("source_row"))


def catalogue(service_raw: DataFrame, review_raw: DataFrame) -> DataFrame:
    """Both normalised sources stacked: service rows (rank 0), then review rows (rank 1)."""
    cols = CATALOGUE_COLUMNS + ORDER_COLUMNS
    service = normalize_service_source(service_raw).withColumn("source_rank", F.lit(0))
    review = normalize_review_source(review_raw).withColumn("source_rank", F.lit(1))
    return service.select(cols).unionByName(review.select(cols))


def write_catalogue(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the catalogue as a Parquet table and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_items(catalogue_df: DataFrame) -> DataFrame:
    """The rows the recommender uses, in catalogue order.

    First row per exact Title (null titles are one group), then rows with any missing
    field drop (so a title whose first row is incomplete disappears), then only
    ``Movie`` and ``Series`` stay.
    """
    first = dedupe_keep_first(catalogue_df, ["Title"], ORDER_COLUMNS)
    complete = drop_nulls(first, CATALOGUE_COLUMNS)
    return filter_allowed_values(complete, "Type", ITEM_TYPES)


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

SERVICE_ROWS_SQL = f"""
WITH r AS (
  SELECT *, {sql.rescale(sql.parse_decimal('imdb_score', decimal_comma=False))} AS rating
  FROM service_raw),
m AS (SELECT avg(rating) AS mean_rating FROM r)
SELECT title AS Title, genre AS Genre, series_or_movie AS Type,
       coalesce(runtime, '1-2 hour') AS Runtime, actors AS Actors,
       coalesce(rating, mean_rating) AS Rating, summary AS Summary, row_no AS source_row
FROM r, m WHERE summary IS NOT NULL AND actors IS NOT NULL
"""

REVIEW_RATING_SQL = f"""
WITH r AS (
  SELECT *, {sql.parse_decimal('press_rating')} AS p, {sql.parse_decimal('spectator_rating')} AS s
  FROM review_raw),
m AS (SELECT avg(p) AS mp, avg(s) AS ms FROM r)
SELECT r.*, {sql.blend('coalesce(p, mp::FLOAT)', 'coalesce(s, ms::FLOAT)')} AS Rating FROM r, m
"""

MERGED_RATINGS_SQL = f"SELECT row_no, Rating FROM ({REVIEW_RATING_SQL})"

REVIEW_ROWS_SQL = f"""
SELECT title AS Title, genre AS Genre, 'Movie' AS Type, duration AS Runtime, actors AS Actors,
       Rating, synopsis AS Summary, row_no AS source_row
FROM ({REVIEW_RATING_SQL})
"""

CATALOGUE_SQL = f"""
SELECT Title, Genre, Type, Runtime, Actors, Rating, Summary, 0 AS source_rank, source_row
FROM ({SERVICE_ROWS_SQL})
UNION ALL
SELECT Title, Genre, Type, Runtime, Actors, Rating, Summary, 1 AS source_rank, source_row
FROM ({REVIEW_ROWS_SQL})
"""

CLEAN_ITEMS_SQL = f"""
WITH c AS ({CATALOGUE_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY Title ORDER BY source_rank, source_row) AS k
      FROM c)
SELECT Title, Genre, Type, Runtime, Actors, Rating, Summary, source_rank, source_row FROM f
WHERE k = 1 AND Title IS NOT NULL AND Genre IS NOT NULL AND Type IS NOT NULL
  AND Runtime IS NOT NULL AND Actors IS NOT NULL AND Rating IS NOT NULL AND NOT isnan(Rating)
  AND Summary IS NOT NULL AND Type IN ('Movie', 'Series')
"""


# ---- jobs over landed tables -------------------------------------------------------

def normalize_service_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_service_source(read_table(spark, tables_dir, "service_raw"))


def normalize_review_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_review_source(read_table(spark, tables_dir, "review_raw"))


def merge_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_ratings(read_table(spark, tables_dir, "review_raw")).select("row_no", "Rating")


def catalogue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue(read_table(spark, tables_dir, "service_raw"),
                     read_table(spark, tables_dir, "review_raw"))


def build_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalogue and write it to a new table in the scratch area."""
    return write_catalogue(catalogue_from_tables(spark, tables_dir),
                           scratch_path(spark, "catalogue"))


def catalogue_clean_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_items(catalogue_from_tables(spark, tables_dir))
