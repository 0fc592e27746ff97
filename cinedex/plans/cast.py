"""Items related by the actors they have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.functions.labels import split_list
from cinedex.plans.catalogue import CLEAN_ITEMS_SQL, ORDER_COLUMNS, catalogue_from_tables, clean_items

#: Casts up to this size are looked up by every group of their actors; longer ones are compared actor by actor.
GROUPED_ACTORS = 8

_SPACES = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def cast_names(actors: str = "Actors") -> Column:
    """The distinct names of an actor list, sorted, without outer white space; ``[]`` and empty pieces are none."""
    names = F.transform(split_list(actors), lambda name: F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    return F.array_sort(F.array_distinct(F.filter(names, lambda name: ~name.isin("", "[]"))))


def _best(rows: DataFrame, of: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group.  Spark cuts groups to ``k`` rows in every task before it shuffles them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*of).orderBy(*order))).where(F.col("rank") <= k)


def _pairs_of_long_casts(items: DataFrame) -> DataFrame:
    """Items beside all others they share an actor with, where either cast is a long one."""
    by_actor = items.select("item", "names", F.explode("names").alias("actor"))
    other = by_actor.select("actor", F.col("item").alias("other"), F.col("names").alias("other_names"))
    pairs = by_actor.where(F.size("names") > GROUPED_ACTORS).join(other, "actor").where("item <> other")
    pairs = pairs.withColumn("actors", F.array_sort(F.array_intersect("names", "other_names"))).where("actor = actors[0]")
    back = pairs.where(F.size("other_names") <= GROUPED_ACTORS).select(F.col("other").alias("item"), F.col("item").alias("other"), "actors")
    return pairs.select("item", "other", "actors").union(back)


def related_by_cast(items: DataFrame, k: int = 10) -> DataFrame:
    """For every item, the ``k`` others that share most of its actors.

    Others rank by the number of common actors, then by rating (to six decimals), then in catalogue
    order.  ``actors`` lists the common names.  Items that share no actor with another have no rows.

    An actor may be in a large part of all items, so items aren't paired through single actors.
    Items whose common actors are exactly some group of names differ in rating and order only, so
    ``k + 1`` of them are enough: each group of names keeps its best items, and every item looks
    up the groups within its own cast.
    """
    item = F.struct((-F.round("Rating", 6)).alias("low"), *ORDER_COLUMNS)
    casts = items.select(item.alias("item"), cast_names().alias("names")).where(F.size("names") > 0)
    groups = F.expr("transform(sequence(1, shiftleft(1, size(names)) - 1), m -> filter(names, (name, i) -> getbit(m, i) = 1))")
    grouped = casts.where(F.size("names") <= GROUPED_ACTORS).select("item", "names", F.explode(groups).alias("group"))
    best = (_best(grouped, ["group"], [F.col("item")], k + 1).groupBy("group")
            .agg(F.collect_list(F.struct("item", "names")).alias("best")).where(F.size("best") > 1))
    found = grouped.join(best, "group").select("item", "names", "group", F.explode("best").alias("o")).where("item <> o.item")
    # A pair counts at the group of all its common actors, so it comes once.
    found = found.where(F.size(F.array_intersect("names", "o.names")) == F.size("group"))
    pairs = found.select("item", F.col("o.item").alias("other"), F.col("group").alias("actors")).union(_pairs_of_long_casts(casts))
    ranked = _best(pairs.withColumn("shared", F.size("actors")), ["item"], [F.desc("shared"), F.col("other")], k)
    return ranked.select(F.col("item.source_rank").cast("int").alias("source_rank"),
                         F.col("item.source_row").cast("long").alias("source_row"), "rank", "shared", "actors",
                         F.col("other.source_rank").cast("int").alias("neighbour_rank"),
                         F.col("other.source_row").cast("long").alias("neighbour_row"))


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

RELATED_BY_CAST_SQL = f"""
WITH i AS (SELECT source_rank, source_row, round(Rating, 6) AS rating, unnest(string_split(Actors, ', ')) AS piece
           FROM ({CLEAN_ITEMS_SQL})),
a AS (SELECT DISTINCT source_rank, source_row, rating, regexp_replace(piece, '^{_SPACES}|{_SPACES}$', '', 'g') AS name FROM i),
n AS (SELECT * FROM a WHERE name NOT IN ('', '[]')),
p AS (SELECT x.source_rank, x.source_row, y.source_rank AS neighbour_rank, y.source_row AS neighbour_row, y.rating,
             count(*)::INTEGER AS shared, list_sort(list(x.name)) AS actors
      FROM n x JOIN n y ON x.name = y.name AND (x.source_rank, x.source_row) <> (y.source_rank, y.source_row) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_rank, source_row
                                   ORDER BY shared DESC, rating DESC, neighbour_rank, neighbour_row)::INTEGER AS rank FROM p)
SELECT source_rank, source_row, rank, shared, actors, neighbour_rank, neighbour_row FROM r WHERE rank <= 10
"""


# ---- jobs over landed tables -------------------------------------------------------

def related_by_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items that share most actors with each catalogue item."""
    return related_by_cast(clean_items(catalogue_from_tables(spark, tables_dir)))
