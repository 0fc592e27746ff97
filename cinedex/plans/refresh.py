"""The whole chain in one run: fetched pages to recommendations and search documents, and the update of a published index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.plans.catalogue import catalogue, clean_items, write_catalogue
from cinedex.plans.harvest import harvest_listings
from cinedex.plans.publish import publish, publish_recommendations_job, recommendation_documents
from cinedex.plans.recommend import DISPLAY_FIELDS, build_item_index, recommend_batch, unknown_seeds
from cinedex.session import read_table, scratch_path
from cinedex.sources.files import write_parquet


def harvested_reviews(pages: DataFrame, genres: DataFrame) -> DataFrame:
    """The review table of a harvest; empty texts are null, as when it lands as a CSV file."""
    reviews = harvest_listings(pages, genres)
    return reviews.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else c for c, t in reviews.dtypes])


def refresh_recommendations(pages: DataFrame, genres: DataFrame, service_raw: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """Recommendations for the requested titles over a catalogue of fresh pages and the service file.

    Writes each step's result below ``folder``: ``reviews``, ``catalogue``, ``unknown-seeds``,
    ``recommendations`` and the search documents in ``published``.  The next step reads what was written.
    """
    spark = pages.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    reviews = written(harvested_reviews(pages, genres), "reviews")
    rows = write_catalogue(catalogue(service_raw, reviews), f"{folder}/catalogue")
    index = build_item_index(clean_items(rows))
    written(unknown_seeds(seeds, index.items), "unknown-seeds")
    recommended = written(recommend_batch(seeds, index), "recommendations")
    publish(recommendation_documents(recommended), f"{folder}/published")
    return recommended


def index_changes(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """What a search index needs to hold exactly the ``fresh`` documents.

    Both tables have ``_index``, ``_id``, ``seed_id``, ``rank`` and ``_source``.  ``action`` is ``index`` for new
    and changed documents and ``delete`` for those that are gone, whose ``_source`` is null.  Ratings count as
    equal if they agree to six decimals.
    """
    def compared(source: str):
        record = f"{source}.recommended_title"
        return F.struct(f"{source}.input_title", *[
            F.round(f"{record}.{f}", 6).alias(f) if f == "Rating" else F.col(f"{record}.{f}") for f in DISPLAY_FIELDS])

    keys = ["_index", "_id", "seed_id", "rank"]
    old = published.select(*[F.col(k).alias(f"old{k}") for k in keys], F.col("_source").alias("old_source"))
    both = fresh.join(old, (F.col("_index") == F.col("old_index")) & (F.col("_id") == F.col("old_id")), "full")
    gone = F.col("_id").isNull()
    changed = both.where(gone | F.col("old_id").isNull() | ~compared("_source").eqNullSafe(compared("old_source")))
    return changed.select(F.when(gone, "delete").otherwise("index").alias("action"),
                          *[F.coalesce(k, f"old{k}").alias(k) for k in keys], "_source")


def write_index_changes(changes: DataFrame, path: str) -> None:
    """Write the bulk file: an ``index`` action with its source line in one row, a ``delete`` action alone."""
    target = F.struct("_index", "_id")
    index = F.concat_ws("\n", F.to_json(F.struct(target.alias("index"))), F.to_json("_source", {"ignoreNullFields": "false"}))
    delete = F.to_json(F.struct(target.alias("delete")))
    changes.select(F.when(F.col("action") == "index", index).otherwise(delete).alias("value")).write.text(path)


def refresh_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_recommendations(*[read_table(spark, tables_dir, t) for t in ("listing_pages", "genres", "service_raw", "seed_titles")],
                                   scratch_path(spark, "refresh"))


def sync_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes from the documents of the landed tables to those of a refresh; writes them as a table and as a bulk file."""
    published = publish_recommendations_job(spark, tables_dir)
    folder = scratch_path(spark, "index-changes")
    write_parquet(index_changes(published, recommendation_documents(refresh_recommendations_job(spark, tables_dir))), f"{folder}/table")
    changes = spark.read.parquet(f"{folder}/table")
    write_index_changes(changes, f"{folder}/bulk")
    return changes.select("action", "_index", "_id", "seed_id", "rank", "_source")
