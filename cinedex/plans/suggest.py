"""Catalogue titles that were probably meant by a request that no item answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.functions.text import title_key
from cinedex.plans.catalogue import ORDER_COLUMNS, catalogue_from_tables, clean_items
from cinedex.plans.recommend import unknown_seeds
from cinedex.session import materialize, read_table


def near_keys(wanted: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """Pairs (``wanted``, ``known``) of texts at most ``most`` edits apart, with their ``distance``.

    Each known text is cut into ``most + 1`` pieces.  A text that close holds one of them unchanged
    and at most ``most`` characters off its place, so only texts that share a piece are compared.
    """
    def size(length: str) -> str:
        return f"({length} * (i + 1)) div {most + 1} - ({length} * i) div {most + 1}"

    pieces = F.expr(f"transform(sequence(0, {most}), i -> struct(length(known) as length, i as number, "
                    f"substring(known, int((length(known) * i) div {most + 1}) + 1, int({size('length(known)')})) as text))")
    # The same pieces of every length in reach, at every place that the edits may have moved them to.
    places = F.expr(f"""array_distinct(flatten(flatten(
        transform(sequence(greatest(0, length(wanted) - {most}), length(wanted) + {most}), n ->
            transform(sequence(0, {most}), i ->
                transform(filter(sequence(-{most}, {most}), s -> (n * i) div {most + 1} + s >= 0), s -> struct(n as length, i as number,
                    substring(wanted, int((n * i) div {most + 1} + s) + 1, int({size('n')})) as text)))))))""")
    pairs = (wanted.select("wanted", F.explode(places).alias("piece")).join(known.select("known", F.explode(pieces).alias("piece")), "piece")
             .select("wanted", "known", F.levenshtein("wanted", "known", most).alias("distance")))
    return pairs.where("distance >= 0").distinct()


def suggest_titles(seed_titles: DataFrame, items: DataFrame, max_distance: int = 2, k: int = 5) -> DataFrame:
    """Up to ``k`` item titles for each request whose title no item has exactly.

    Titles are compared by ``title_key``, so case, Unicode form and extra white space don't matter.
    Those at most ``max_distance`` inserted, deleted or replaced characters away rank by that
    distance, then in catalogue order.  Null and blank titles get no suggestions.  Equal titles are
    compared once, however often they are requested or listed.
    """
    seeds = materialize(unknown_seeds(seed_titles, items).select("seed_id", "title", title_key("title").alias("wanted"))
                        .where("wanted <> ''"), "unknown-titles")
    titles = materialize(items.select(F.col("Title").alias("suggested_title"), *ORDER_COLUMNS, title_key("Title").alias("known")), "title-keys")
    near = near_keys(seeds.select("wanted").distinct(), titles.select("known").distinct(), max_distance)
    first = Window.partitionBy("wanted").orderBy("distance", *ORDER_COLUMNS)
    ranked = near.join(titles, "known").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return seeds.join(ranked, "wanted").select(
        "seed_id", "title", "rank", "distance", "suggested_title", F.col("source_rank").cast("int"), F.col("source_row").cast("long"))


# ---- jobs over landed tables -------------------------------------------------------

def suggest_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the requested titles that the catalogue doesn't have."""
    return suggest_titles(read_table(spark, tables_dir, "seed_titles"), clean_items(catalogue_from_tables(spark, tables_dir)))
