"""Content-based recommendations: the items most like a seed item by summary.

Items are the cleaned catalogue rows.  The text model (vocabulary, IDF, SVD) is fitted
once on the items' summaries; every item gets a latent vector, and a seed's neighbours
are the other items with the highest dot product (rounded to six decimals), ties to
the earlier item in catalogue order.  Item vectors are written once to the scratch
area, so scoring, seed lookup and display joins read a materialised table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import duckdb_text as sql
from cinedex.operators.similarity import top_k_neighbours, unit_vectors
from cinedex.operators.text_model import TextModel, fit_text_model
from cinedex.plans.catalogue import (CLEAN_ITEMS_SQL, ORDER_COLUMNS, catalogue_from_tables,
                                     clean_items)
from cinedex.session import materialize, read_table, scratch_path

DISPLAY_FIELDS = ["Title", "Actors", "Rating", "Summary", "Genre", "Runtime", "Type"]
VECTOR = "vector"


@dataclass
class ItemIndex:
    """Items with their vectors, and the model that produced them."""

    items: DataFrame            # catalogue columns + source_rank, source_row + vector
    model: TextModel


def build_item_index(items: DataFrame, n_terms: int = 1000, k: int | None = 50,
                     scoring: str = "latent", materialize_vectors: bool = True) -> ItemIndex:
    """Fit the text model on the items' summaries and attach each item's vector.

    ``scoring``: ``latent`` (k SVD components), ``cosine`` (latent, unit length) or
    ``tfidf`` (the unit TF-IDF vector itself, no reduction, stored sparse).  The items are written
    once first: fitting reads them several times (vocabulary, Gram matrix, vectors).
    """
    if materialize_vectors:
        items = materialize(items, "items")
    model = fit_text_model(items, "Summary", n_terms=n_terms,
                           k=None if scoring == "tfidf" else k)
    vec = model.transform(items, "Summary", out_col=VECTOR, sparse_tfidf=(scoring == "tfidf"))
    if scoring == "cosine":
        vec = vec.withColumn(VECTOR, unit_vectors(VECTOR))
    if materialize_vectors:
        vec = materialize(vec, "item-vectors")
    return ItemIndex(vec, model)


def seed_lookup(seed_titles: DataFrame, items: DataFrame) -> DataFrame:
    """Resolve each requested title to an item by exact title (no trimming).

    One row per request: ``found`` and the item's (source_rank, source_row), or false
    and nulls.  Null titles never match.
    """
    keys = items.select(F.col("Title").alias("__title"), *ORDER_COLUMNS)
    out = seed_titles.join(keys, seed_titles["title"] == keys["__title"], "left")
    return out.select("seed_id", "title", F.col("__title").isNotNull().alias("found"),
                      F.col("source_rank").cast("int").alias("source_rank"),
                      F.col("source_row").cast("long").alias("source_row"))


def _neighbours(seeds: DataFrame, index: ItemIndex, seed_cols: list[str], k: int,
                skip_first: bool) -> DataFrame:
    exclude = [] if skip_first else [("__self_rank", "source_rank"), ("__self_row", "source_row")]
    return top_k_neighbours(seeds, index.items, vector=VECTOR, k=k, seed_cols=seed_cols,
                            item_cols=ORDER_COLUMNS, item_order=ORDER_COLUMNS,
                            exclude=exclude, skip_first=skip_first)


def recommend_batch(seed_titles: DataFrame, index: ItemIndex, k: int = 10,
                    skip_first: bool = False) -> DataFrame:
    """Nested recommendation rows, one per matched seed request and rank 1..k.

    Unknown and null titles give no rows (see :func:`unknown_seeds`); a title
    requested by several seed ids gives rows for each.  Each distinct seed item is
    scored once, however often it is requested, and the ranked neighbours are joined
    back to the requests.  Requests and ranks are written first: both are small beside the items,
    so the joins with the items know their size and need not shuffle the items.
    """
    items = index.items
    requests = seed_titles.join(
        items.select(F.col("Title").alias("title"), F.col("source_rank").alias("__self_rank"),
                     F.col("source_row").alias("__self_row"), VECTOR), "title")
    requests = materialize(requests.select("seed_id", F.col("title").alias("input_title"),
                                           "__self_rank", "__self_row", VECTOR), "seed-requests")
    seed_items = requests.dropDuplicates(["__self_rank", "__self_row"])
    requests = requests.drop(VECTOR)
    seed_items = seed_items.select(F.col("__self_rank").alias("__seed_rank"),
                                   F.col("__self_row").alias("__seed_row"),
                                   "__self_rank", "__self_row", VECTOR)
    ranked = materialize(_neighbours(seed_items, index, ["__seed_rank", "__seed_row"], k, skip_first), "seed-ranks")
    display = items.select(*ORDER_COLUMNS, F.struct(*DISPLAY_FIELDS).alias("recommended_title"))
    answered = ranked.join(display, ORDER_COLUMNS).select(
        F.col("__seed_rank").alias("__self_rank"), F.col("__seed_row").alias("__self_row"),
        "rank", "score", "recommended_title")
    return (requests.join(answered, ["__self_rank", "__self_row"])
            .select("seed_id", "input_title", "rank", "score", "recommended_title"))


def unknown_seeds(seed_titles: DataFrame, items: DataFrame) -> DataFrame:
    """Requests whose title matches no item (null titles included)."""
    known = items.select(F.col("Title").alias("title"))
    return seed_titles.join(known, "title", "left_anti")


def recommend_title(title: str, index: ItemIndex, k: int = 10,
                    skip_first: bool = False) -> DataFrame:
    """The k items most like the item titled exactly ``title``, with display fields."""
    items = index.items
    seeds = items.where(F.col("Title") == F.lit(title)).select(
        F.lit(0).alias("__seed"), F.col("source_rank").alias("__self_rank"),
        F.col("source_row").alias("__self_row"), VECTOR)
    ranked = _neighbours(seeds, index, ["__seed"], k, skip_first)
    return (ranked.join(items, ORDER_COLUMNS)
            .select("rank", "score", *DISPLAY_FIELDS).orderBy("rank"))


def recommend_all_items(index: ItemIndex, k: int = 10) -> DataFrame:
    """The k nearest other items of every item, keyed by catalogue position."""
    items = index.items
    seeds = items.select(F.col("source_rank").alias("seed_rank"),
                         F.col("source_row").alias("seed_row"),
                         F.col("source_rank").alias("__self_rank"),
                         F.col("source_row").alias("__self_row"), VECTOR)
    ranked = _neighbours(seeds, index, ["seed_rank", "seed_row"], k, False)
    return ranked.select(F.col("seed_rank").cast("int"), F.col("seed_row").cast("long"),
                         "rank", "score", F.col("source_rank").cast("int").alias("neighbour_rank"),
                         F.col("source_row").cast("long").alias("neighbour_row"))


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

SEED_ITEMS_SQL = f"""
WITH items AS ({CLEAN_ITEMS_SQL})
SELECT s.seed_id, s.title, i.Title IS NOT NULL AS found, i.source_rank::INTEGER AS source_rank,
       i.source_row::BIGINT AS source_row
FROM seed_titles s LEFT JOIN items i ON s.title = i.Title
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings),
p AS (SELECT a.vec_id, b.vec_id AS neighbour_id, round(list_dot_product(a.v, b.v), 6) AS score
      FROM e a, e b WHERE a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, neighbour_id) AS rank
      FROM p)
SELECT vec_id, rank::INTEGER AS rank, neighbour_id, score FROM r WHERE rank <= 10
"""


ITEM_RECORDS_SQL = f"""
SELECT source_rank, source_row, Title AS input_title,
       struct_pack(Title := Title, Actors := Actors, Rating := Rating, Summary := Summary,
                   Genre := Genre, Runtime := Runtime, Type := Type) AS recommended_title
FROM ({CLEAN_ITEMS_SQL})
"""

EMBEDDING_PAIR_SCORES_SQL = """
WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings)
SELECT a.vec_id AS vec_a, b.vec_id AS vec_b, list_dot_product(a.v, b.v) AS score
FROM e a, e b
"""

TFIDF_RECOMMENDATIONS_SQL = f"""
WITH items AS ({CLEAN_ITEMS_SQL}),
t AS (SELECT source_rank, source_row, unnest({sql.tokens('Summary')}) AS term FROM items),
c AS (SELECT source_rank, source_row, term, count(*) AS c FROM t GROUP BY ALL),
v AS (SELECT term, sum(c) AS total, count(*) AS dfc FROM c GROUP BY term
      ORDER BY total DESC, term LIMIT 1000),
n AS (SELECT count(*) AS n FROM items),
w0 AS (SELECT c.source_rank, c.source_row, c.term, c.c * (ln((1 + n.n) / (1 + v.dfc)) + 1) AS raw
       FROM c JOIN v USING (term), n),
w AS (SELECT source_rank, source_row, term,
             raw / sqrt(sum(raw * raw) OVER (PARTITION BY source_rank, source_row)) AS wt FROM w0),
seeds AS (SELECT s.seed_id, s.title AS input_title, i.source_rank AS sr, i.source_row AS srow
          FROM seed_titles s JOIN items i ON s.title = i.Title),
dots AS (SELECT s.seed_id, b.source_rank, b.source_row, sum(a.wt * b.wt) AS score
         FROM seeds s JOIN w a ON a.source_rank = s.sr AND a.source_row = s.srow
         JOIN w b ON a.term = b.term GROUP BY ALL),
cand AS (SELECT s.seed_id, s.input_title, i.*, round(coalesce(d.score, 0), 6) AS score
         FROM seeds s JOIN items i ON NOT (i.source_rank = s.sr AND i.source_row = s.srow)
         LEFT JOIN dots d ON d.seed_id = s.seed_id AND d.source_rank = i.source_rank
                         AND d.source_row = i.source_row),
r AS (SELECT *, row_number() OVER (PARTITION BY seed_id
                                   ORDER BY score DESC, source_rank, source_row) AS rank FROM cand)
SELECT seed_id, input_title, rank::INTEGER AS rank, score,
       struct_pack(Title := Title, Actors := Actors, Rating := Rating, Summary := Summary,
                   Genre := Genre, Runtime := Runtime, Type := Type) AS recommended_title
FROM r WHERE rank <= 10
"""


# ---- jobs over landed tables -------------------------------------------------------

def _index(spark: SparkSession, tables_dir: str, scoring: str = "latent") -> ItemIndex:
    return build_item_index(clean_items(catalogue_from_tables(spark, tables_dir)), scoring=scoring)


def _batch_job(spark: SparkSession, tables_dir: str, scoring: str, skip_first: bool) -> DataFrame:
    index = _index(spark, tables_dir, scoring)
    seeds = read_table(spark, tables_dir, "seed_titles")
    unknown_seeds(seeds, index.items).write.parquet(scratch_path(spark, "unknown-seeds"))
    out = recommend_batch(seeds, index, skip_first=skip_first)
    path = scratch_path(spark, "recommendations")
    out.write.parquet(path)
    return spark.read.parquet(path)


def recommend_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for every seed request; writes the table and the unknown titles."""
    return _batch_job(spark, tables_dir, "latent", False)


def recommend_batch_skip_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`recommend_batch_job`, dropping the top-ranked item instead of the seed."""
    return _batch_job(spark, tables_dir, "latent", True)


def recommend_batch_cosine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`recommend_batch_job`, scored by cosine of the latent vectors."""
    return _batch_job(spark, tables_dir, "cosine", False)


def recommend_batch_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`recommend_batch_job`, scored on unreduced TF-IDF vectors."""
    return _batch_job(spark, tables_dir, "tfidf", False)


def recommend_title_job(spark: SparkSession, tables_dir: str,
                        title: str = "Minuit sur Valbrune") -> DataFrame:
    return recommend_title(title, _index(spark, tables_dir))


def recommend_all_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest items of every item; writes the neighbour table."""
    out = recommend_all_items(_index(spark, tables_dir))
    path = scratch_path(spark, "neighbours")
    out.write.parquet(path)
    return spark.read.parquet(path)


def recommend_all_items_approx(index: ItemIndex, k: int = 10, **options) -> DataFrame:
    """Approximate k nearest other items of every item (inverted-file search)."""
    from cinedex.operators.similarity import approx_top_k_neighbours
    ranked = approx_top_k_neighbours(index.items, vector=VECTOR, k=k, key_cols=ORDER_COLUMNS,
                                     **options)
    return ranked.select(F.col("seed_source_rank").cast("int").alias("seed_rank"),
                         F.col("seed_source_row").cast("long").alias("seed_row"),
                         F.col("rank").cast("int"), "score",
                         F.col("neighbour_source_rank").cast("int").alias("neighbour_rank"),
                         F.col("neighbour_source_row").cast("long").alias("neighbour_row"))


def recommend_all_items_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_all_items_approx(_index(spark, tables_dir))


def attach_attributes(neighbours: DataFrame, items: DataFrame) -> DataFrame:
    """Add each neighbour's display fields, joined by its catalogue position."""
    shown = items.select(F.col("source_rank").alias("neighbour_rank"),
                         F.col("source_row").alias("neighbour_row"), *DISPLAY_FIELDS)
    return neighbours.join(shown, ["neighbour_rank", "neighbour_row"])


def attach_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-items neighbours with the neighbour's display fields."""
    index = _index(spark, tables_dir)
    return attach_attributes(recommend_all_items(index), index.items).select(
        "seed_rank", "seed_row", "rank", "score", *DISPLAY_FIELDS)


def nest_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's display fields packed into one record beside its title."""
    items = clean_items(catalogue_from_tables(spark, tables_dir))
    return items.select("source_rank", "source_row", F.col("Title").alias("input_title"),
                        F.struct(*DISPLAY_FIELDS).alias("recommended_title"))


def seed_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = clean_items(catalogue_from_tables(spark, tables_dir))
    return seed_lookup(read_table(spark, tables_dir, "seed_titles"), items)


def pairwise_dot_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cinedex.operators.similarity import all_pair_scores
    emb = read_table(spark, tables_dir, "embeddings")
    return all_pair_scores(emb, key="vec_id", vector="embedding")


def top_k_neighbours_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten best other vectors of each embedding by dot product, ties to the smaller id."""
    emb = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias(VECTOR))
    seeds = emb.select(F.col("vec_id").alias("seed_id"), F.col("vec_id").alias("__self"), VECTOR)
    ranked = top_k_neighbours(seeds, emb, vector=VECTOR, k=k, seed_cols=["seed_id"],
                              item_cols=["vec_id"], exclude=[("__self", "vec_id")])
    return ranked.select(F.col("seed_id").alias("vec_id"), "rank",
                         F.col("vec_id").alias("neighbour_id"), "score")
