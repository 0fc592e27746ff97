"""A standing catalogue that takes in new listing pages without reading the old sources again.

Its folder holds what the next delivery needs:

* ``first_rows``: the first row of every title, complete or not, with the unfilled notes of review rows;
* ``totals``: sum and count of either note, from which missing ones are filled, and the next free row number;
* ``fetches``: ids of the pages taken in so far;
* ``items``: the clean items, as a full rebuild would give them.

A delivery reads one folder and writes another, so a failed run is repeated from the old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinedex.functions.numbers import blend_ratings
from cinedex.operators.cleaning import drop_nulls, filter_allowed_values
from cinedex.operators.ordering import dedupe_keep_first
from cinedex.plans.catalogue import CATALOGUE_COLUMNS, ITEM_TYPES, ORDER_COLUMNS, normalize_service_source, parsed_notes
from cinedex.plans.refresh import harvested_reviews
from cinedex.session import materialize, read_table, scratch_path
from cinedex.sources.files import write_parquet

_ROW = [*CATALOGUE_COLUMNS, *ORDER_COLUMNS, "press", "spectator"]
_TOTALS = ["press_sum", "press_count", "spectator_sum", "spectator_count"]


def _review_rows(reviews: DataFrame) -> DataFrame:
    """Review rows in the catalogue's columns, with their notes in place of a rating."""
    return parsed_notes(reviews).select(
        F.col("title").alias("Title"), F.col("genre").alias("Genre"), F.lit("Movie").alias("Type"), F.col("duration").alias("Runtime"),
        F.col("actors").alias("Actors"), F.lit(None).cast("double").alias("Rating"), F.col("synopsis").alias("Summary"),
        F.lit(1).alias("source_rank"), F.col("row_no").alias("source_row"), F.col("__press").alias("press"), F.col("__spectator").alias("spectator"))


def _totals(rows: DataFrame) -> DataFrame:
    return rows.agg(*[f(note).alias(f"{note}_{name}") for note in ("press", "spectator") for name, f in (("sum", F.sum), ("count", F.count))],
                    (F.max("source_row") + 1).alias("next_row"))


def _rating(totals: Row) -> Column:
    """The rating of a row, with missing notes filled by the means that ``totals`` give."""
    def filled(note: str) -> Column:
        count = totals[f"{note}_count"]
        return F.coalesce(note, F.lit(totals[f"{note}_sum"] / count if count else None).cast("float"))

    return F.when(F.col("source_rank") == 0, F.col("Rating")).otherwise(blend_ratings(filled("press"), filled("spectator")))


def _items(rows: DataFrame) -> DataFrame:
    return filter_allowed_values(drop_nulls(rows, CATALOGUE_COLUMNS), "Type", ITEM_TYPES)


def _write(folder: str, **tables: DataFrame) -> None:
    for name, table in tables.items():
        write_parquet(table, f"{folder}/{name}")


def start_standing_catalogue(service_raw: DataFrame, review_raw: DataFrame, folder: str) -> None:
    """Write the standing catalogue of both sources to the new ``folder``."""
    spark = service_raw.sparkSession
    service = normalize_service_source(service_raw).select(
        *CATALOGUE_COLUMNS, F.lit(0).alias("source_rank"), "source_row", *[F.lit(None).cast("float").alias(n) for n in ("press", "spectator")])
    reviews = _review_rows(review_raw)
    _write(folder, totals=_totals(reviews).withColumn("next_row", F.coalesce("next_row", F.lit(0))),
           first_rows=dedupe_keep_first(service.unionByName(reviews).where("Title is not null"), ["Title"], ORDER_COLUMNS),
           fetches=spark.createDataFrame([], "page_id long"))
    rows = spark.read.parquet(f"{folder}/first_rows")
    _write(folder, items=_items(rows.withColumn("Rating", _rating(spark.read.parquet(f"{folder}/totals").first())))
           .select(*CATALOGUE_COLUMNS, *ORDER_COLUMNS))


def extend_catalogue(standing: str, pages: DataFrame, genres: DataFrame, folder: str) -> DataFrame:
    """Take fetched listing pages into the catalogue in ``standing``, write it to the new ``folder`` and list the changes.

    The films on the pages count as further review rows after all earlier ones.  ``change`` is ``added``
    for titles that were no item before and ``updated`` for items whose rating, to six decimals, is another
    because the means behind missing notes have moved; ``old_Rating`` is the earlier one.  Pages that
    were taken in before, or come twice, change nothing.
    """
    spark = pages.sparkSession
    old, fetches, old_totals = (spark.read.parquet(f"{standing}/{t}") for t in ("first_rows", "fetches", "totals"))
    # Ids alone are matched with those of all earlier pages; page texts only with what that finds.
    known = materialize(pages.select("page_id").distinct().join(fetches, "page_id", "left_semi"), "known-fetches")
    pages = pages.join(known, "page_id", "left_anti")
    before = old_totals.first()
    reviews = harvested_reviews(pages, genres).withColumn("row_no", F.col("row_no") + before["next_row"])
    rows = materialize(_review_rows(reviews), "delivered-rows")
    added = _totals(rows).first()
    after = Row(**{n: (before[n] or 0) + (added[n] or 0) for n in _TOTALS}, next_row=added["next_row"] or before["next_row"])

    fresh = dedupe_keep_first(rows.where("Title is not null"), ["Title"], ORDER_COLUMNS).join(old, "Title", "left_anti")
    _write(folder, totals=spark.createDataFrame([after], old_totals.schema),
           first_rows=old.select(*_ROW).unionByName(fresh.select(*_ROW)),
           fetches=fetches.union(pages.select("page_id").distinct()))

    first = spark.read.parquet(f"{folder}/first_rows")
    was_known = (F.col("source_rank") == 0) | (F.col("source_row") < before["next_row"])
    items = _items(first.withColumns({"old_Rating": F.when(was_known, _rating(before)), "Rating": _rating(after)}))
    _write(folder, items=items.select(*CATALOGUE_COLUMNS, *ORDER_COLUMNS))
    change = (F.when(F.col("old_Rating").isNull(), "added")
              .when(F.round("Rating", 6) != F.round("old_Rating", 6), "updated"))
    return items.select(change.alias("change"), "Title", "Genre", "Type", "Runtime", "Actors", "Rating", "Summary", "old_Rating").where("change is not null")


# ---- jobs over landed tables -------------------------------------------------------

def extend_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the fetched listing pages add to the catalogue of the landed sources or change in it."""
    service_raw, review_raw, pages, genres = (read_table(spark, tables_dir, t) for t in ("service_raw", "review_raw", "listing_pages", "genres"))
    standing = scratch_path(spark, "standing-catalogue")
    start_standing_catalogue(service_raw, review_raw, standing)
    return extend_catalogue(standing, pages, genres, scratch_path(spark, "extended-catalogue"))
