"""Summary vectorisation: vocabulary, smoothed TF-IDF, truncated SVD, projection.

Tokens come from a native regular expression.  The vocabulary is one aggregate over
the terms counted in each task, followed by a top-n; only the n kept terms (model state)
reach the driver.  The SVD needs one more pass: every task counts its rows' vocabulary
terms with NumPy, folds their sparse outer products into a V x V Gram matrix, Spark sums
the partial matrices by row, and the driver solves the small V x V eigenproblem.
Projection is a per-batch NumPy product with the V x k components.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from cinedex.functions.text import english_stop_words, tokenize
from cinedex.session import ship_package, spread

SPARSE_VECTOR = StructType([StructField("size", IntegerType()),
                            StructField("indices", ArrayType(IntegerType())),
                            StructField("values", ArrayType(DoubleType()))])


def with_tokens(df: DataFrame, text_col: str, stop_words: Iterable[str] | None = None,
                out: str = "__t") -> DataFrame:
    """Add ``out``: the tokens of ``text_col`` (see ``tokenize``)."""
    return df.withColumn(out, tokenize(text_col, stop_words))


#: Distinct terms that a task holds before it passes them on.
_HELD_TERMS = 1 << 20


def _row_counts(tokens: pa.Array) -> pa.Table:
    """``term``, ``total_count`` and ``doc_count`` of a batch of token lists."""
    terms = tokens.flatten().dictionary_encode()
    filled = tokens.is_valid().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(tokens)), np.where(filled, np.diff(tokens.offsets.to_numpy()), 0))
    at, size = terms.indices.to_numpy(), len(terms.dictionary)
    held = np.bincount(np.unique(rows * size + at) % size, minlength=size) if size else np.zeros(0, np.int64)
    return pa.table({"term": terms.dictionary, "total_count": pa.array(np.bincount(at, minlength=size).astype(np.int64)),
                     "doc_count": pa.array(held.astype(np.int64))})


def _summed(parts: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(parts).group_by("term").aggregate([("total_count", "sum"), ("doc_count", "sum")])
    return total.select(["term", "total_count_sum", "doc_count_sum"]).rename_columns(["term", "total_count", "doc_count"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, rows = [], 0
    for batch in batches:
        parts.append(_row_counts(batch.column(0)))
        rows += parts[-1].num_rows
        if rows > _HELD_TERMS:
            parts = [_summed(parts)]
            rows = parts[0].num_rows
            if rows > _HELD_TERMS // 2:
                yield from parts[0].to_batches()
                parts, rows = [], 0
    if parts:
        yield from _summed(parts).to_batches()


def term_statistics(df: DataFrame, text_col: str, stop_words: Iterable[str] | None = None) -> DataFrame:
    """Per term: ``total_count`` (occurrences) and ``doc_count`` (rows holding it).

    Every task splits its texts once and adds up their terms, so one row for each distinct term of
    a task is all that moves.
    """
    ship_package(df.sparkSession)
    counted = df.select(tokenize(text_col, stop_words).alias("__t")).mapInArrow(
        _count_terms, "term string, total_count bigint, doc_count bigint")
    return counted.groupBy("term").agg(F.sum("total_count").alias("total_count"), F.sum("doc_count").alias("doc_count"))


def top_vocabulary(df: DataFrame, text_col: str, n: int = 1000,
                   stop_words: Iterable[str] | None = None) -> DataFrame:
    """The ``n`` terms with the highest total count, ties to the smaller term.

    ``term_index`` numbers the kept terms 0.. in code-point order.  The top-n is a
    bounded ``TakeOrderedAndProject``; the index window runs over those n rows only.
    """
    stats = term_statistics(spread(df.select(text_col)), text_col, stop_words)
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(n)
    return top.withColumn("term_index",
                          (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def tfidf_weights(df: DataFrame, keys: list[str], text_col: str, vocabulary: DataFrame,
                  n_docs: int | None = None, stop_words: Iterable[str] | None = None) -> DataFrame:
    """Long TF-IDF table ``(keys..., term, weight)``, one row per row and kept term.

    ``weight = count * (ln((1 + N) / (1 + doc_count)) + 1)``, divided by the row's L2
    norm over kept terms.  N defaults to the row count of ``df``.  Tasks hold the
    vocabulary and weigh each row where it is read, so no term is shuffled.
    """
    ship_package(df.sparkSession)
    kept = sorted(vocabulary.select("term", "doc_count").collect())
    model = TextModel([r["term"] for r in kept], np.array([r["doc_count"] for r in kept]),
                      df.count() if n_docs is None else n_docs, ())
    index, idf, terms = model._index, model.idf, np.array(model.vocabulary, dtype=object)
    schema = df.select(*keys).schema.add("term", StringType()).add("weight", DoubleType())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows, cols, w = _tfidf_rows(batch.column(len(keys)).to_pandas(), index, idf)
            of_row = [batch.column(i).take(pa.array(rows)) for i in range(len(keys))]
            yield pa.RecordBatch.from_arrays(
                [*of_row, pa.array(terms[cols], pa.string()), pa.array(w)], names=[*keys, "term", "weight"])

    tokens = tokenize(text_col, stop_words).alias("__t")
    return spread(df.select(*keys, text_col)).select(*keys, tokens).mapInArrow(weigh, schema)


# ---- NumPy kernels used inside tasks ------------------------------------------------

def _tfidf_rows(tokens: pd.Series, index: pd.Index, idf: np.ndarray):
    """Row numbers, term indices and unit-normalised weights of a batch of token lists."""
    n = len(tokens)
    dim = len(index)
    lengths = np.fromiter((0 if a is None else len(a) for a in tokens), np.int64, count=n)
    if lengths.sum() == 0 or dim == 0:
        return n, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    words = np.concatenate([a for a in tokens if a is not None and len(a)])
    rows = np.repeat(np.arange(n), lengths)
    cols = index.get_indexer(words)
    keep = cols >= 0
    keys, counts = np.unique(rows[keep] * dim + cols[keep], return_counts=True)
    rows, cols = keys // dim, keys % dim
    w = counts * idf[cols]
    norm = np.sqrt(np.bincount(rows, weights=w * w, minlength=n))
    w = w / np.where(norm[rows] > 0, norm[rows], 1.0)
    return n, rows, cols, w


def _dense(n: int, rows, cols, w, dim: int) -> np.ndarray:
    m = np.zeros((n, dim))
    m[rows, cols] = w
    return m


@dataclass
class TextModel:
    """A fitted summary model: vocabulary, document frequencies and SVD components."""

    vocabulary: list[str]
    doc_count: np.ndarray
    n_docs: int
    stop_words: tuple[str, ...]
    components: np.ndarray | None = None          # k x V, rows are unit vectors
    singular_values: np.ndarray | None = None
    _index: pd.Index = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._index = pd.Index(self.vocabulary)
        self.doc_count = np.asarray(self.doc_count, dtype=np.float64)

    @property
    def idf(self) -> np.ndarray:
        return np.log((1.0 + self.n_docs) / (1.0 + self.doc_count)) + 1.0

    @property
    def k(self) -> int:
        return 0 if self.components is None else self.components.shape[0]

    # -- transform -------------------------------------------------------------------
    def transform(self, df: DataFrame, text_col: str, out_col: str = "latent",
                  dense_tfidf: bool = False, sparse_tfidf: bool = False) -> DataFrame:
        """Add ``out_col``: the latent vector (``array<double>`` of length k).

        With ``dense_tfidf`` (or no components) the column holds the unit TF-IDF vector
        over the vocabulary instead; with ``sparse_tfidf`` the same vector as
        ``struct<size, indices, values>``, holding only the row's terms.  Rows without
        vocabulary terms get zeros (an empty sparse vector).
        """
        if sparse_tfidf:
            return self._transform_sparse(df, text_col, out_col)
        ship_package(df.sparkSession)
        index, idf, dim = self._index, self.idf, len(self.vocabulary)
        comps = None if (dense_tfidf or self.components is None) else self.components.T.copy()
        stop = self.stop_words
        with_terms = with_tokens(spread(df), text_col, stop)
        names = [c for c in with_terms.columns if c != "__t"]
        schema = with_terms.select(*[F.col(f"`{c}`") for c in names]).schema.add(
            out_col, ArrayType(DoubleType()))

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for start in range(0, len(pdf), 2048):
                    part = pdf.iloc[start:start + 2048]
                    n, rows, cols, w = _tfidf_rows(part["__t"], index, idf)
                    x = _dense(n, rows, cols, w, dim)
                    z = x if comps is None else x @ comps
                    out = part[names].copy()
                    out[out_col] = list(z)
                    yield out

        return with_terms.mapInPandas(project, schema)

    def _transform_sparse(self, df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        ship_package(df.sparkSession)
        index, idf, dim = self._index, self.idf, len(self.vocabulary)
        with_terms = with_tokens(spread(df), text_col, self.stop_words)
        names = [c for c in with_terms.columns if c != "__t"]
        schema = with_terms.select(*[F.col(f"`{c}`") for c in names]).schema.add(
            out_col, SPARSE_VECTOR)

        def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                n, rows, cols, w = _tfidf_rows(pdf["__t"], index, idf)
                cuts = np.searchsorted(rows, np.arange(1, n))
                out = pdf[names].copy()
                out[out_col] = [{"size": dim, "indices": c.astype(np.int32), "values": v}
                                for c, v in zip(np.split(cols, cuts), np.split(w, cuts))]
                yield out

        return with_terms.mapInPandas(project, schema)

    # -- persistence -----------------------------------------------------------------
    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the model as Parquet tables below ``path``."""
        spark.createDataFrame(
            [(t, i, float(d)) for i, (t, d) in enumerate(zip(self.vocabulary, self.doc_count))],
            "term string, term_index int, doc_count double",
        ).coalesce(1).write.mode(mode).parquet(f"{path}/vocabulary")
        comps = [] if self.components is None else [
            (i, float(s), [float(x) for x in row])
            for i, (s, row) in enumerate(zip(self.singular_values, self.components))]
        spark.createDataFrame(
            comps, "component int, singular_value double, loadings array<double>",
        ).coalesce(1).write.mode(mode).parquet(f"{path}/components")
        meta = json.dumps({"n_docs": self.n_docs, "stop_words": list(self.stop_words),
                           "has_components": self.components is not None})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode(mode).parquet(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        vocab = sorted(spark.read.parquet(f"{path}/vocabulary").collect(),
                       key=lambda r: r["term_index"])
        comps = sorted(spark.read.parquet(f"{path}/components").collect(),
                       key=lambda r: r["component"])
        model = cls([r["term"] for r in vocab], np.array([r["doc_count"] for r in vocab]),
                    int(meta["n_docs"]), tuple(meta["stop_words"]))
        if meta["has_components"]:
            model.components = np.array([r["loadings"] for r in comps], dtype=np.float64)
            model.singular_values = np.array([r["singular_value"] for r in comps])
        return model

    # -- inspection ------------------------------------------------------------------
    def components_frame(self, spark: SparkSession) -> DataFrame:
        """``(component, singular_value, term, loading)``, one row per component and term."""
        comps = spark.createDataFrame(
            [(i, float(self.singular_values[i]), [float(x) for x in self.components[i]])
             for i in range(self.k)],
            "component int, singular_value double, loadings array<double>")
        vocab = spark.createDataFrame(list(enumerate(self.vocabulary)), "term_index int, term string")
        long = comps.select("component", "singular_value",
                            F.posexplode("loadings").alias("term_index", "loading"))
        return long.join(F.broadcast(vocab), "term_index").select(
            "component", "singular_value", "term", "loading")


# ---- fitting -------------------------------------------------------------------------

def _sum_matrices(parts: DataFrame, dim: int, width: int) -> np.ndarray:
    """Sum partial matrices emitted as ``(row, values)`` rows; returns dim x width.

    Each task adds up its share of the matrix rows as they arrive, so it holds one running
    sum per row and never all partials of a row.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            for row, values in zip(pdf["row"], pdf["values"]):
                sums[row] = sums[row] + values if row in sums else np.array(values)
        yield pd.DataFrame({"row": np.array(list(sums), np.int32), "values": list(sums.values())})

    summed = parts.repartition("row").mapInPandas(add, "row int, values array<double>")
    out = np.zeros((dim, width))
    for r in summed.collect():
        out[r["row"]] = r["values"]
    return out


def _pair_indices(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries grouped by row (``rows`` sorted), every (left, right) entry pair of
    the same row: the sparse outer product of each row with itself."""
    if len(rows) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    lengths = np.diff(np.r_[starts, len(rows)])
    per_entry = np.repeat(lengths, lengths)            # row length of each entry
    entry_start = np.repeat(starts, lengths)            # first entry of each entry's row
    left = np.repeat(np.arange(len(rows)), per_entry)
    # right: for each left entry, its row's entries in order
    block_start = np.repeat(entry_start, per_entry)
    offsets = np.arange(len(left)) - np.repeat(np.cumsum(per_entry) - per_entry, per_entry)
    return left, block_start + offsets


def _row_blocks(rows: np.ndarray, most_pairs: int = 500_000) -> list[slice]:
    """Cut entries grouped by row into runs of whole rows with about ``most_pairs`` entry pairs."""
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    pairs = np.cumsum(np.diff(np.r_[starts, len(rows)]) ** 2)
    cuts = starts[np.flatnonzero(np.diff(pairs // most_pairs)) + 1]
    return [slice(a, b) for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(rows)])]


def _fold(with_terms: DataFrame, index: pd.Index, idf: np.ndarray, dim: int,
          right: np.ndarray | None) -> np.ndarray:
    """Sum over rows of x^T x (``right=None``) or of x^T (x @ right), x the TF-IDF rows.

    Each task accumulates sparse outer products (work ~ nnz^2 per row, not V^2) and
    emits one dim x width partial.  Outer products are formed for a bounded number of
    term pairs at a time, however many terms the rows of a batch have.
    """
    ship_package(with_terms.sparkSession)
    width = dim if right is None else right.shape[1]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(dim * width) if right is None else np.zeros((dim, width))
        seen = False
        for pdf in batches:
            n, rows, cols, w = _tfidf_rows(pdf["__t"], index, idf)
            if len(w) == 0:
                continue
            seen = True
            if right is None:
                for part in _row_blocks(rows):
                    left, other = _pair_indices(rows[part])
                    c, v = cols[part], w[part]
                    acc += np.bincount(c[left] * dim + c[other], weights=v[left] * v[other],
                                       minlength=dim * dim)
            else:
                y = np.zeros((n, width))
                np.add.at(y, rows, w[:, None] * right[cols])
                np.add.at(acc, cols, w[:, None] * y[rows])
        if seen:
            acc = acc.reshape(dim, width)
            nz = np.nonzero(np.any(acc != 0, axis=1))[0]
            yield pd.DataFrame({"row": nz.astype(np.int32), "values": list(acc[nz])})

    parts = with_terms.select("__t").mapInPandas(fold, "row int, values array<double>")
    return _sum_matrices(parts, dim, width)


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so that its entry of largest magnitude is positive."""
    out = vectors.copy()
    for i in range(out.shape[0]):
        j = int(np.argmax(np.abs(out[i])))
        if out[i, j] < 0:
            out[i] = -out[i]
    return out


def _top_eigen(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    tol = max(vals[0], 0.0) * gram.shape[0] * np.finfo(np.float64).eps * 10 if len(vals) else 0
    keep = [i for i in range(min(k, len(vals))) if vals[i] > tol]
    sv = np.sqrt(np.maximum(vals[keep], 0.0))
    return sv, _orient(vecs[:, keep].T)


def fit_vocabulary(df: DataFrame, text_col: str, n_terms: int = 1000,
                   stop_words: Iterable[str] | None = None) -> TextModel:
    """Fit vocabulary and document frequencies (no components)."""
    stop = tuple(english_stop_words() if stop_words is None else stop_words)
    vocab = top_vocabulary(df, text_col, n_terms, stop).collect()
    vocab.sort(key=lambda r: r["term_index"])
    n_docs = df.count()
    return TextModel([r["term"] for r in vocab], np.array([r["doc_count"] for r in vocab]),
                     n_docs, stop)


def fit_text_model(df: DataFrame, text_col: str, n_terms: int = 1000, k: int | None = 50,
                   stop_words: Iterable[str] | None = None) -> TextModel:
    """Fit vocabulary, IDF and (unless ``k`` is None) the exact top-k right singular
    vectors of the uncentred TF-IDF matrix, each oriented with its largest entry positive."""
    model = fit_vocabulary(df, text_col, n_terms, stop_words)
    if k is None or not model.vocabulary:
        return model
    with_terms = with_tokens(spread(df.select(text_col)), text_col, model.stop_words)
    gram = _fold(with_terms, model._index, model.idf, len(model.vocabulary), None)
    model.singular_values, model.components = _top_eigen(gram, k)
    return model


def fit_text_model_randomized(df: DataFrame, text_col: str, n_terms: int = 1000, k: int = 50,
                              oversample: int = 10, power_iterations: int = 2, seed: int = 0,
                              stop_words: Iterable[str] | None = None) -> TextModel:
    """Like :func:`fit_text_model` but with a randomised range finder.

    Each pass folds ``x^T (x @ Q)`` (V x l, l = k + oversample) instead of the full V x V
    Gram matrix, so task and driver memory stay linear in the vocabulary size.
    """
    model = fit_vocabulary(df, text_col, n_terms, stop_words)
    dim = len(model.vocabulary)
    if dim == 0:
        return model
    with_terms = with_tokens(spread(df.select(text_col)), text_col, model.stop_words).cache()
    try:
        width = min(dim, k + oversample)
        q = np.random.default_rng(seed).standard_normal((dim, width))
        for _ in range(power_iterations + 1):
            q, _ = np.linalg.qr(_fold(with_terms, model._index, model.idf, dim, q))
        small = q.T @ _fold(with_terms, model._index, model.idf, dim, q)
        sv, vecs = _top_eigen((small + small.T) / 2.0, k)
        model.singular_values, model.components = sv, _orient(vecs @ q.T)
    finally:
        with_terms.unpersist()
    return model
