"""The whole feature encoding as ``pyspark.ml`` stages: fit once, save, and encode later items unchanged."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions.labels import GENRE_FLAGS, multi_hot, remap_values, split_list
from cinedex.functions.runtime import bucket_runtime
from cinedex.plans.catalogue import catalogue_from_tables, clean_items
from cinedex.plans.features import ENCODED_COLUMNS, FeatureModel
from cinedex.session import materialize, scratch_path

TEXT_COLUMNS = ["Title", "Actors", "Rating", "Summary"]


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns runtime and type labels, the vocabulary and the latent components from catalogue items.

    ``nTerms`` is the size of the vocabulary, ``k`` the number of components.
    """

    nTerms = Param(Params._dummy(), "nTerms", "terms in the vocabulary", TypeConverters.toInt)
    k = Param(Params._dummy(), "k", "latent components", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, nTerms: int = 1000, k: int = 50):
        super().__init__()
        self._setDefault(nTerms=1000, k=50)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        rows = materialize(dataset.select("Type", "Summary", bucket_runtime("Runtime").alias("Runtime")), "encoder-rows")
        return FeatureEncoderModel(FeatureModel.fit(rows, self.getOrDefault(self.nTerms), self.getOrDefault(self.k)))


class FeatureEncoderModel(Model, MLReadable, MLWritable):
    """Encodes items; a row depends on the fit and on itself only.

    Replaces ``Genre``, ``Runtime`` and ``Type`` by ``features`` (0.0 or 1.0), whose meaning
    ``feature_names`` tells in the same order, and adds the latent summary ``Summary_tfidf``.  A
    label that the fit hasn't seen gives zeros in its group, and unknown terms are ignored.
    """

    def __init__(self, fitted: FeatureModel | None = None):
        super().__init__()
        self.fitted = fitted

    @property
    def feature_names(self) -> list[str]:
        labels = [f"{c}_{label}" for c in ENCODED_COLUMNS for label in self.fitted.encoders[c].categories]
        return [*GENRE_FLAGS, *labels]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flags = F.array(*multi_hot(split_list(remap_values("Genre")))).cast("array<double>")
        rows = dataset.withColumn("Runtime", bucket_runtime("Runtime")).withColumn("features", flags)
        for column in ENCODED_COLUMNS:
            rows = self.fitted.encoders[column].transform(rows, column, "__one_hot")
            rows = rows.withColumn("features", F.concat("features", "__one_hot")).drop("__one_hot")
        names = F.array(*[F.lit(n) for n in self.feature_names])
        return self.fitted.text.transform(rows.drop("Genre", *ENCODED_COLUMNS).withColumn("feature_names", names), "Summary", "Summary_tfidf")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: FeatureEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.fitted.save(self.sparkSession, f"{path}/fitted")


class _ModelReader(MLReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = FeatureEncoderModel(FeatureModel.load(self.sparkSession, f"{path}/fitted"))
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def feature_encoder_fit_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the streaming service's items, save, reload, and encode the items of both sources."""
    items = materialize(clean_items(catalogue_from_tables(spark, tables_dir)), "items")
    path = scratch_path(spark, "feature-encoder")
    FeatureEncoder().fit(items.where("source_rank = 0")).save(path)
    return FeatureEncoderModel.load(path).transform(items).select(
        F.col("source_rank").cast("int"), F.col("source_row").cast("bigint"), *TEXT_COLUMNS, "feature_names", "features", "Summary_tfidf")
