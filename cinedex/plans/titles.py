"""One record per film across both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import duckdb_text as sql
from cinedex.functions.labels import remap_values, split_list
from cinedex.functions.text import title_key
from cinedex.plans.catalogue import CATALOGUE_SQL, catalogue_from_tables


def genre_labels(genre: str = "Genre"):
    """The distinct non-empty labels of a genre text, translated first; an empty array for null."""
    labels = F.filter(split_list(remap_values(genre)), lambda label: label != "")
    return F.coalesce(F.array_distinct(labels), F.array().cast("array<string>"))


def unify_titles(catalogue_df: DataFrame) -> DataFrame:
    """Merge catalogue rows whose titles differ only in case, Unicode form or white space.

    Returns, per ``title_key``: ``titles`` (all spellings) and ``genres``, both sorted by code point,
    the rows of either source and their mean ratings (null without any).  Rows without a title are
    left out.  Everything adds up within a task first, so a title on many listings moves as one row.
    """
    rows = (catalogue_df.withColumn("title_key", title_key("Title")).where("title_key <> ''")
            .withColumn("labels", genre_labels()))

    def of_source(rank: int, value):
        return F.when(F.col("source_rank") == rank, value)

    return rows.groupBy("title_key").agg(
        F.array_sort(F.collect_set("Title")).alias("titles"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("genres"),
        F.count(of_source(0, F.lit(1))).alias("service_rows"), F.count(of_source(1, F.lit(1))).alias("review_rows"),
        F.avg(of_source(0, F.col("Rating"))).alias("service_rating"), F.avg(of_source(1, F.col("Rating"))).alias("review_rating"))


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

_SPACES = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

FILMS_SQL = f"""
WITH c AS (
  SELECT *, trim(regexp_replace(nfc_normalize(lower(Title)), '{_SPACES}', ' ', 'g')) AS title_key,
         list_filter(string_split(coalesce({sql.remap('Genre')}, ''), ', '), lambda x: x <> '') AS labels
  FROM ({CATALOGUE_SQL}))
SELECT title_key, list_sort(list(DISTINCT Title)) AS titles, list_sort(list_distinct(flatten(list(labels)))) AS genres,
       count(*) FILTER (source_rank = 0) AS service_rows, count(*) FILTER (source_rank = 1) AS review_rows,
       avg(Rating) FILTER (source_rank = 0) AS service_rating, avg(Rating) FILTER (source_rank = 1) AS review_rating
FROM c WHERE title_key <> '' GROUP BY title_key
"""


# ---- jobs over landed tables -------------------------------------------------------

def unify_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unify_titles(catalogue_from_tables(spark, tables_dir))
