"""Document quality from all passages: attention-based multiple-instance learning.

A document is a bag of passages of equal length.  Every passage is described by the bytes it
uses and by how its words repeat, and encoded by a small network.  Gated attention weighs the
passages, and the weighted sum of their encodings gives the document's score.  Only document
labels are needed: attention learns which passages decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.text_arrays import distinct_in_rows, hash_spans, split_words, text_slices
from cinedex.session import read_table, ship_package

PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on, and the most passages that one of them contributes.
TRAINING_DOCS = 8_000
TRAINING_PASSAGES = 128
ACCEPTED_SCORE = 0.7

_HIDDEN, _GATE = 24, 12
_LETTERS = np.r_[65:91, 97:123]
#: Byte classes: letters are one, bytes above 127 are one, every other ASCII byte is its own.
_CLASS = np.concatenate([np.arange(128), np.full(128, 127)])
_CLASS[97:123], _CLASS[65:91] = 97, 65
N_FEATURES = 128 + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a slice of texts, and each text's first passage (n + 1 values).

    A text without words is one passage whose features are all zero.
    """
    starts, ends, first = split_words(data, offsets)
    words = np.diff(first)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    at = np.concatenate([[0], np.cumsum(passages)])
    n, row = at[-1], np.repeat(np.arange(len(words)), words)
    of_word = at[row] + (np.arange(len(row)) - first[row]) // PASSAGE_WORDS
    sizes = np.maximum(1, np.bincount(of_word, minlength=n))[:, None]
    out = np.zeros((n, N_FEATURES), np.float32)
    if len(starts):
        of_byte = np.repeat(of_word, ends - starts)
        length = ends - starts
        byte = np.arange(length.sum()) + np.repeat(starts - (np.cumsum(length) - length), length)
        uses = np.bincount(of_byte * 128 + _CLASS[data[byte]], minlength=n * 128).reshape(n, 128)
        out[:, :128] = np.minimum(4, uses / sizes)
        hashes = hash_spans(data, starts, ends)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        _, kept = distinct_in_rows(hashes, np.searchsorted(of_word, np.arange(n + 1)))
        in_text, bounds = distinct_in_rows(hashes, first)
        out[:, 128] = np.bincount(of_word, again, minlength=n) / sizes[:, 0]
        out[:, 129] = np.diff(kept) / sizes[:, 0]
        out[:, 130] = np.repeat(np.diff(bounds) / np.maximum(1, words), passages)
        out[:, 131] = np.bincount(of_word, length, minlength=n) / sizes[:, 0] / 10
    return out, at


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document classifier with plain NumPy parameters."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.p = {"E": draw(N_FEATURES, _HIDDEN), "e": np.zeros(_HIDDEN, np.float32),
                  "V": draw(_HIDDEN, _GATE), "U": draw(_HIDDEN, _GATE), "w": draw(_GATE, 1)[:, 0],
                  "c": draw(_HIDDEN, 1)[:, 0], "b": np.zeros(1, np.float32)}
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def _forward(self, x, at):
        p, sizes = self.p, np.diff(at)
        h = np.tanh(((x - self.mean) * self.scale) @ p["E"] + p["e"])
        v, u = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        s = (v * u) @ p["w"]
        a = np.exp(s - np.repeat(np.maximum.reduceat(s, at[:-1]), sizes))
        a /= np.repeat(np.add.reduceat(a, at[:-1]), sizes)
        z = np.add.reduceat(a[:, None] * h, at[:-1])
        return h, v, u, a, z, _sigmoid(z @ p["c"] + p["b"])

    def score(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._forward(x, at)[-1]

    def fit(self, x: np.ndarray, at: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 3e-3):
        self.mean = x.mean(0)
        self.scale = 1 / np.maximum(x.std(0), 0.02)
        rng, sizes = np.random.default_rng(11), np.diff(at)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                own = np.concatenate([[0], np.cumsum(sizes[rows])])
                take = np.repeat(at[rows] - own[:-1], sizes[rows]) + np.arange(own[-1])
                step += 1
                for k, g in self._gradients(x[take], own, y[rows]).items():
                    g = g + 1e-4 * self.p[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, x, at, y):
        p, sizes = self.p, np.diff(at)
        h, v, u, a, z, score = self._forward(x, at)
        d = ((score - y) / len(y)).astype(np.float32)
        dz = np.repeat(d[:, None] * p["c"], sizes, axis=0)
        da = (dz * h).sum(1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, at[:-1]), sizes))
        dv, du = ds[:, None] * p["w"] * u * (1 - v * v), ds[:, None] * p["w"] * v * u * (1 - u)
        dh = (a[:, None] * dz + dv @ p["V"].T + du @ p["U"].T) * (1 - h * h)
        return {"c": z.T @ d, "b": d.sum(keepdims=True), "w": (v * u).T @ ds, "V": h.T @ dv, "U": h.T @ du,
                "E": ((x - self.mean) * self.scale).T @ dh, "e": dh.sum(0)}


def _features(most):
    def run(batches):
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                x, at = passage_features(data, offsets)
                own = [np.unique(np.linspace(a, b - 1, min(most, b - a)).astype(int)) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(own)), pa.array([x[i].tobytes() for i in own])], names=["label", "x"])
    return run


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> AttentionModel | None:
    """Fit on at most ``most_docs`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are skipped.  Long
    documents contribute evenly spaced passages.  Returns None without labels of both kinds.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs))
    rows = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
            .select("label", "text").mapInArrow(_features(TRAINING_PASSAGES), "label int, x binary").toArrow())
    y = rows["label"].to_numpy()
    if len(np.unique(y)) < 2:
        return None
    # Sorted, as the order in which tasks end must not change the model.
    bags = sorted(zip(y.tolist(), rows["x"].to_pylist()))
    x = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for _, b in bags]
    return AttentionModel().fit(np.concatenate(x), np.concatenate([[0], np.cumsum([len(b) for b in x])]),
                                np.array([label for label, _ in bags], np.float32))


def _scores(model):
    def run(batches):
        for batch in batches:
            scores = [model.value.score(*passage_features(data, offsets)) if model.value else np.ones(len(offsets) - 1)
                      for _, offsets, data in text_slices(batch.column(batch.num_columns - 1))]
            kept = batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate(scores or [np.empty(0)]).astype(np.float64))],
                                             names=[*batch.schema.names[:-1], "score"])
    return run


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from the whole text alone.

    Null and empty texts are scored as a passage without words.  Without a model (no usable
    labels) every document scores 1, so that nothing is rejected.
    """
    spark = docs.sparkSession
    ship_package(spark)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scores(spark.sparkContext.broadcast(model)), "doc_id bigint, score double")


def good_documents(docs: DataFrame, model: AttentionModel | None, accepted: float = ACCEPTED_SCORE) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``accepted``, with their own columns."""
    ship_package(docs.sparkSession)
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    text = names[docs.columns.index("text")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema) + ", score double"
    scored = plain.withColumn("whole_text", F.col(text).cast("string")).mapInArrow(
        _scores(docs.sparkSession.sparkContext.broadcast(model)), schema)
    return scored.where(F.col("score") >= accepted).drop("score").toDF(*docs.columns)


def held_out(column: str = "doc_id"):
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.col(column).cast("string")) % 4 == 2


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
