"""Jobs applying single cleaning steps to the landed tables.

Each function reads one or two landed tables from ``tables_dir`` and returns the
step's result with the row key (``row_no``) beside it, so a step can be inspected on
its own before it is composed into the catalogue jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import duckdb_text as sql
from cinedex.functions.labels import GENRE_RENAMES, regex_replace, remap_values, split_list
from cinedex.functions.numbers import blend_ratings, parse_decimal, sentinel_to_null
from cinedex.functions.runtime import bucket_runtime, parse_duration
from cinedex.functions.text import tokenize
from cinedex.functions.timestamps import timestamps_to_utc
from cinedex.operators.aggregates import column_means
from cinedex.operators.cleaning import drop_columns, drop_nulls, filter_allowed_values
from cinedex.operators.encoding import one_hot_fit
from cinedex.operators.ordering import dedupe_keep_first, row_ordinal
from cinedex.operators.union import union_aligned, union_many
from cinedex.plans.catalogue import SERVICE_UNUSED_COLUMNS, impute_rating, parsed_notes, service_rating
from cinedex.session import read_table


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

PRESS_NUMBER_SQL = f"SELECT row_no, {sql.parse_decimal('press_rating')} AS press FROM review_raw"

SERVICE_RATING_SQL = (f"SELECT row_no, "
                      f"{sql.rescale(sql.parse_decimal('imdb_score', decimal_comma=False))} AS Rating "
                      f"FROM service_raw")

BLENDED_NOTES_SQL = (f"SELECT row_no, {sql.blend(sql.parse_decimal('press_rating'), sql.parse_decimal('spectator_rating'))} "
                     f"AS Rating FROM review_raw")

NOTES_WITHOUT_SENTINEL_SQL = """
SELECT row_no,
       CASE WHEN press_rating = '--' THEN NULL ELSE press_rating END AS press_rating,
       CASE WHEN spectator_rating = '--' THEN NULL ELSE spectator_rating END AS spectator_rating
FROM review_raw
"""

GENRE_SEPARATORS_SQL = r"SELECT row_no, regexp_replace(genre, ',\s*', ', ', 'g') AS genre FROM service_raw"

DURATION_MINUTES_SQL = f"SELECT row_no, {sql.parse_duration('duration')} AS minutes FROM review_raw"

RUNTIME_LABEL_SQL = f"SELECT row_no, {sql.bucket_runtime('duration')} AS Runtime FROM review_raw"

GENRE_RENAMED_SQL = """
SELECT row_no, CASE genre
  WHEN 'Science fiction' THEN 'Sci-Fi' WHEN 'Science Fiction' THEN 'Sci-Fi'
  WHEN 'Comédie' THEN 'Comedy' WHEN 'Drame' THEN 'Drama' WHEN 'Comédie dramatique' THEN 'Drama'
  WHEN 'Police' THEN 'Crime' WHEN 'Policier' THEN 'Crime'
  WHEN 'Epouvante-horreur' THEN 'Horror' WHEN 'Historique' THEN 'Documentary'
  ELSE genre END AS genre
FROM review_raw
"""

GENRE_LIST_SQL = "SELECT row_no, string_split(genre, ', ') AS genres FROM service_raw"

SUMMARY_TOKENS_SQL = f"SELECT row_no, {sql.tokens('summary')} AS tokens FROM service_raw"

SERVICE_USED_COLUMNS_SQL = """
SELECT row_no, title, genre, series_or_movie, hidden_gem_score, runtime, actors, imdb_score, summary
FROM service_raw
"""

SERVICE_WITH_TEXT_SQL = """
SELECT row_no, title, actors, summary FROM service_raw
WHERE summary IS NOT NULL AND actors IS NOT NULL
"""

COMPLETE_REVIEW_ROWS_SQL = """
SELECT * FROM review_raw
WHERE row_no IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL AND genre IS NOT NULL
  AND release_date IS NOT NULL AND director IS NOT NULL AND actors IS NOT NULL
  AND press_rating IS NOT NULL AND spectator_rating IS NOT NULL AND synopsis IS NOT NULL
"""

RENAMED_SERVICE_COLUMNS_SQL = """
SELECT row_no, title, series_or_movie AS Type, imdb_score AS Rating FROM service_raw
"""

MOVIE_TYPE_SQL = "SELECT row_no, title, 'Movie' AS Type FROM review_raw"

RUNTIME_FILLED_SQL = "SELECT row_no, coalesce(runtime, '1-2 hour') AS runtime FROM service_raw"

MOVIES_AND_SERIES_SQL = """
SELECT row_no, title, series_or_movie FROM service_raw
WHERE series_or_movie IN ('Movie', 'Series')
"""

FIRST_ROW_PER_TITLE_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_no) AS k FROM review_raw)
WHERE k = 1
"""

ROW_ORDINALS_SQL = "SELECT row_no, (rank() OVER (ORDER BY row_no) - 1)::BIGINT AS ordinal FROM review_raw"

ALIGNED_UNION_SQL = """
SELECT row_no, title, genre, actors, 0 AS side FROM service_raw
UNION ALL
SELECT row_no, title, genre, actors, 1 AS side FROM review_raw
"""

SOURCES_BY_NAME_SQL = """
SELECT row_no, title, duration, genre, release_date, director, actors, press_rating,
       spectator_rating, synopsis, NULL::VARCHAR AS tags, NULL::VARCHAR AS languages,
       NULL::VARCHAR AS series_or_movie, NULL::VARCHAR AS hidden_gem_score,
       NULL::VARCHAR AS country_availability, NULL::VARCHAR AS runtime, NULL::VARCHAR AS writer,
       NULL::VARCHAR AS view_rating, NULL::VARCHAR AS imdb_score,
       NULL::VARCHAR AS awards_received, NULL::VARCHAR AS awards_nominated_for,
       NULL::VARCHAR AS boxoffice, NULL::VARCHAR AS netflix_release_date,
       NULL::VARCHAR AS production_house, NULL::VARCHAR AS netflix_link,
       NULL::VARCHAR AS imdb_votes, NULL::VARCHAR AS image, NULL::VARCHAR AS summary,
       NULL::VARCHAR AS awards_nominated, 0 AS source_rank
FROM review_raw
UNION ALL
SELECT row_no, title, NULL, genre, release_date, director, actors, NULL, NULL, NULL, tags,
       languages, series_or_movie, hidden_gem_score, country_availability, runtime, writer,
       view_rating, imdb_score, awards_received, awards_nominated_for, boxoffice,
       netflix_release_date, production_house, netflix_link, imdb_votes, image, summary,
       awards_nominated, 1
FROM service_raw
"""

RATING_MEANS_SQL = f"""
SELECT (SELECT avg({sql.parse_decimal('press_rating')}) FROM review_raw) AS press_mean,
       (SELECT avg({sql.parse_decimal('spectator_rating')}) FROM review_raw) AS spectator_mean,
       (SELECT avg({sql.parse_decimal('imdb_score', decimal_comma=False)}) FROM service_raw)
         AS imdb_mean
"""

IMPUTED_RATING_SQL = f"""
WITH r AS ({SERVICE_RATING_SQL}), m AS (SELECT avg(Rating) AS mean FROM r)
SELECT row_no, coalesce(Rating, mean) AS Rating FROM r, m
"""

def _genre_flags_sql() -> str:
    from cinedex.functions.labels import GENRE_FLAGS
    from cinedex.plans.catalogue import CATALOGUE_SQL
    flags = ",\n       ".join(
        f"coalesce(list_contains(g, '{f}'), false)::INTEGER AS \"{f}\"" for f in GENRE_FLAGS)
    return (f"WITH c AS ({CATALOGUE_SQL}),\n"
            f"s AS (SELECT source_rank, source_row, string_split({sql.remap('Genre')}, ', ') AS g FROM c)\n"
            f"SELECT source_rank, source_row,\n       {flags}\nFROM s")


GENRE_FLAGS_SQL = _genre_flags_sql()

# Local Paris wall-clock time to UTC; a repeated local time takes the earlier instant.
EVENTS_IN_UTC_SQL = """
WITH x AS (SELECT *, ts AT TIME ZONE 'Europe/Paris' AS i FROM events)
SELECT event_id,
       (CASE WHEN (i - INTERVAL 1 HOUR) AT TIME ZONE 'Europe/Paris' = ts
             THEN i - INTERVAL 1 HOUR ELSE i END) AT TIME ZONE 'UTC' AS ts,
       user_id, event_type, value, props
FROM x
"""

TYPE_ONE_HOT_SQL = """
WITH c AS (SELECT list_sort(list(DISTINCT series_or_movie)) AS cats FROM service_raw
           WHERE series_or_movie IS NOT NULL),
rows AS (SELECT 0 AS side, row_no, series_or_movie AS v FROM service_raw
         UNION ALL SELECT 1, row_no, 'Movie' FROM review_raw)
SELECT side, row_no, cats AS categories,
       list_transform(cats, lambda x: CASE WHEN v = x THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS encoded
FROM rows, c
"""


def _review(spark, d):
    return read_table(spark, d, "review_raw")


def _service(spark, d):
    return read_table(spark, d, "service_raw")


def parse_decimal_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _review(spark, tables_dir).select("row_no", parse_decimal("press_rating").alias("press"))


def rescale_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_rating(_service(spark, tables_dir)).select("row_no", "Rating")


def blend_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = parsed_notes(_review(spark, tables_dir))
    return df.select("row_no", blend_ratings("__press", "__spectator").alias("Rating"))


def sentinel_to_null_job(spark: SparkSession, tables_dir: str, sentinels=("--",)) -> DataFrame:
    return _review(spark, tables_dir).select(
        "row_no", sentinel_to_null("press_rating", sentinels).alias("press_rating"),
        sentinel_to_null("spectator_rating", sentinels).alias("spectator_rating"))


def regex_replace_job(spark: SparkSession, tables_dir: str, pattern: str = r",\s*",
                      replacement: str = ", ") -> DataFrame:
    return _service(spark, tables_dir).select(
        "row_no", regex_replace("genre", pattern, replacement).alias("genre"))


def parse_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _review(spark, tables_dir).select("row_no", parse_duration("duration").alias("minutes"))


def bucket_runtime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _review(spark, tables_dir).select("row_no", bucket_runtime("duration").alias("Runtime"))


def remap_values_job(spark: SparkSession, tables_dir: str, mapping=GENRE_RENAMES) -> DataFrame:
    return _review(spark, tables_dir).select("row_no", remap_values("genre", mapping).alias("genre"))


def split_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _service(spark, tables_dir).select("row_no", split_list("genre").alias("genres"))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _service(spark, tables_dir).select("row_no", tokenize("summary").alias("tokens"))


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_columns(_service(spark, tables_dir), SERVICE_UNUSED_COLUMNS)


def drop_nulls_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = drop_nulls(_service(spark, tables_dir), ["summary", "actors"])
    return df.select("row_no", "title", "actors", "summary")


def drop_nulls_any_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_nulls(_review(spark, tables_dir))


def filter_allowed_values_job(spark: SparkSession, tables_dir: str,
                              allowed=("Movie", "Series")) -> DataFrame:
    df = filter_allowed_values(_service(spark, tables_dir), "series_or_movie", allowed)
    return df.select("row_no", "title", "series_or_movie")


def dedupe_keep_first_job(spark: SparkSession, tables_dir: str, key=("title",)) -> DataFrame:
    return dedupe_keep_first(_review(spark, tables_dir), None if key is None else list(key),
                             ["row_no"])


def row_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_ordinal(_review(spark, tables_dir).select("row_no"), "row_no")


def rename_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service columns under their catalogue names (type and rating)."""
    from cinedex.operators.cleaning import rename_columns
    return rename_columns(_service(spark, tables_dir).select(
        "row_no", "title", "series_or_movie", "imdb_score"),
        {"series_or_movie": "Type", "imdb_score": "Rating"})


def constant_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows tagged with the constant type ``Movie``."""
    return _review(spark, tables_dir).select("row_no", "title", F.lit("Movie").alias("Type"))


def fill_constant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service runtimes with nulls replaced by ``1-2 hour``."""
    from cinedex.operators.cleaning import fill_constant
    return fill_constant(_service(spark, tables_dir).select("row_no", "runtime"),
                         {"runtime": "1-2 hour"})


def multi_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre flags of every catalogue row: labels translated, split, one 0/1 column each."""
    from cinedex.functions.labels import multi_hot
    from cinedex.plans.catalogue import catalogue_from_tables
    cat = catalogue_from_tables(spark, tables_dir)
    return cat.select("source_rank", "source_row",
                      *multi_hot(split_list(remap_values("Genre"))))


def union_aligned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    left = _service(spark, tables_dir).select("row_no", "title", "genre", "actors")
    right = _review(spark, tables_dir)
    return union_aligned(left.withColumn("side", F.lit(0)), right.withColumn("side", F.lit(1)))


def union_many_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_many([_review(spark, tables_dir), _service(spark, tables_dir)])


def column_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    review = column_means(parsed_notes(_review(spark, tables_dir)),
                          {"press_mean": "__press", "spectator_mean": "__spectator"})
    service = column_means(_service(spark, tables_dir).withColumn(
        "__imdb", parse_decimal("imdb_score", decimal_comma=False)), {"imdb_mean": "__imdb"})
    # two one-row aggregates side by side
    return review.select("*", service.select("imdb_mean").scalar().alias("imdb_mean"))


def impute_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_rating(service_rating(_service(spark, tables_dir))).select("row_no", "Rating")


def one_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    service = _service(spark, tables_dir)
    encoder = one_hot_fit(service, "series_or_movie")
    left = encoder.transform(service, "series_or_movie", "encoded").select(
        F.lit(0).alias("side"), "row_no", "encoded")
    right = encoder.transform(_review(spark, tables_dir).withColumn("series_or_movie", F.lit("Movie")),
                              "series_or_movie", "encoded").select(
        F.lit(1).alias("side"), "row_no", "encoded")
    cats = F.array(*[F.lit(c) for c in encoder.categories]).cast("array<string>")
    return left.unionByName(right).select("side", "row_no", cats.alias("categories"), "encoded")


def timestamps_to_utc_job(spark: SparkSession, tables_dir: str,
                          source_tz: str = "Europe/Paris") -> DataFrame:
    return timestamps_to_utc(read_table(spark, tables_dir, "events"), source_tz)
