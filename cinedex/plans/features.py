"""The model's feature table and the text-model jobs.

The feature table follows the recommender's cleaning order: first row per title,
complete rows only, runtime labels, genre labels translated and expanded into flags,
only movies and series, one-hot runtime and type, and fifty latent summary columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions import duckdb_text as sql
from cinedex.functions.labels import GENRE_FLAGS, multi_hot, remap_values, split_list
from cinedex.functions.runtime import bucket_runtime
from cinedex.operators.cleaning import drop_nulls, filter_allowed_values
from cinedex.operators.encoding import OneHotEncoding, one_hot_fit
from cinedex.operators.ordering import dedupe_keep_first
from cinedex.operators.text_model import (TextModel, fit_text_model, fit_text_model_randomized,
                                          tfidf_weights, top_vocabulary)
from cinedex.plans.catalogue import (CATALOGUE_COLUMNS, ITEM_TYPES, ORDER_COLUMNS,
                                     catalogue_from_tables)
from cinedex.session import materialize, read_table, scratch_path


ENCODED_COLUMNS = ("Runtime", "Type")


def feature_rows(catalogue_df: DataFrame) -> DataFrame:
    """Clean catalogue rows as far as no fitted state is needed."""
    df = dedupe_keep_first(catalogue_df, ["Title"], ORDER_COLUMNS)
    df = drop_nulls(df, CATALOGUE_COLUMNS)
    df = df.withColumn("Runtime", bucket_runtime("Runtime"))
    df = df.withColumn("Genre", remap_values("Genre"))
    df = df.select("*", *multi_hot(split_list("Genre"), GENRE_FLAGS)).drop("Genre")
    return filter_allowed_values(df, "Type", ITEM_TYPES)


@dataclass
class FeatureModel:
    """What the features learn from a catalogue: the labels of two columns and the text model.

    Fitted once, it encodes any later rows into the same columns; labels it hasn't seen give zeros.
    """

    encoders: dict[str, OneHotEncoding]
    text: TextModel

    @classmethod
    def fit(cls, rows: DataFrame, n_terms: int = 1000, k: int = 50) -> FeatureModel:
        """Learn from the result of :func:`feature_rows`."""
        return cls({c: one_hot_fit(rows, c) for c in ENCODED_COLUMNS},
                   fit_text_model(rows, "Summary", n_terms=n_terms, k=k))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Encode the result of :func:`feature_rows` (keys kept for joins)."""
        for column, encoder in self.encoders.items():
            rows = encoder.columns(rows, column)
        out = self.text.transform(rows, "Summary", out_col="__latent")
        latent = [F.col("__latent")[i].alias(f"Summary_tfidf_{i}") for i in range(self.text.k)]
        return out.select(*[F.col(f"`{c}`") for c in rows.columns], *latent)

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the model as Parquet tables below ``path``."""
        labels = [(c, label) for c, encoder in self.encoders.items() for label in encoder.categories]
        spark.createDataFrame(labels, "column string, label string").coalesce(1).write.mode(mode).parquet(
            f"{path}/labels")
        self.text.save(spark, f"{path}/text", mode)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        labels = spark.read.parquet(f"{path}/labels").collect()
        return cls({c: OneHotEncoding(sorted(r["label"] for r in labels if r["column"] == c))
                    for c in ENCODED_COLUMNS}, TextModel.load(spark, f"{path}/text"))


def feature_table(catalogue_df: DataFrame, n_terms: int = 1000, k: int = 50) -> DataFrame:
    """Fit the features on a catalogue and encode it (keys kept for joins)."""
    # the encoders and the text model each read the cleaned rows: write them once
    rows = materialize(feature_rows(catalogue_df), "feature-rows")
    return FeatureModel.fit(rows, n_terms, k).transform(rows)


# ---- reference SQL (DuckDB, views named after the tables) ------------------------

_TERM_COUNTS = f"""
WITH t AS (SELECT row_no, unnest({sql.tokens('summary')}) AS term FROM service_raw),
c AS (SELECT row_no, term, count(*) AS c FROM t GROUP BY ALL),
v AS (SELECT term, sum(c)::BIGINT AS total_count, count(*)::BIGINT AS doc_count FROM c
      GROUP BY term ORDER BY total_count DESC, term LIMIT 1000)
"""

SUMMARY_VOCABULARY_SQL = _TERM_COUNTS + """
SELECT term, total_count, doc_count, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index
FROM v
"""

SUMMARY_TFIDF_SQL = _TERM_COUNTS + """,
n AS (SELECT count(*) AS n FROM service_raw),
w AS (SELECT c.row_no, c.term, c.c * (ln((1 + n.n) / (1 + v.doc_count)) + 1) AS raw
      FROM c JOIN v USING (term), n)
SELECT row_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_no)) AS weight FROM w
"""


def _service(spark, d):
    return read_table(spark, d, "service_raw")


def feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table(catalogue_from_tables(spark, tables_dir))


def top_vocabulary_job(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return top_vocabulary(_service(spark, tables_dir), "summary", n)


def tfidf_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    service = _service(spark, tables_dir)
    return tfidf_weights(service, ["row_no"], "summary", top_vocabulary(service, "summary"))


def svd_fit_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return fit_text_model(_service(spark, tables_dir), "summary", k=k).components_frame(spark)


def svd_fit_randomized_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    model = fit_text_model_randomized(_service(spark, tables_dir), "summary", k=k)
    return model.components_frame(spark)


def svd_project_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    service = _service(spark, tables_dir).select("row_no", "summary")
    model = fit_text_model(service, "summary", k=k)
    return model.transform(service, "summary").select("row_no", "latent")


def feature_model_fit_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the service summaries, save, reload, and apply to the review synopses."""
    model = fit_text_model(_service(spark, tables_dir), "summary")
    path = scratch_path(spark, "text-model")
    model.save(spark, path)
    reloaded = TextModel.load(spark, path)
    review = read_table(spark, tables_dir, "review_raw").select("row_no", "synopsis")
    return reloaded.transform(review, "synopsis").select("row_no", "latent")
