"""Ranked keyword search with MaxScore, its bounds tightened by pairs of terms.

One pass over the texts writes, for every document, its length and how often it holds each term of
the items.  Every task then indexes its documents block by block: a posting list of scores for
each term, the highest score in it, and for pairs of common terms the highest sum that one
document reaches with both.

A query sorts its terms by their highest scores.  Documents that hold only the cheapest ones
can't enter its result while a bound on their sum is below the lowest score kept so far.
Independent maxima add up to a sum that hardly any document reaches, so terms are bounded two at a
time by their pairs.  Only the lists of the other terms are merged; the cheap terms are looked up for
documents that can still enter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.llm.steps import stored
from cinedex.llm.text_arrays import hash_spans, split_words, text_slices
from cinedex.session import read_table, ship_package

#: ASCII bytes other than letters and digits separate terms.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not chr(i).isalnum() for i in range(128)]

#: Documents in a block, and terms of a block's pairs (those with the longest lists).
BLOCK_ROWS = 8192
PAIR_TERMS = 64
#: Bytes of item terms that one pass over the documents carries; more items take more passes.
ITEM_BYTES = 64 << 20
#: How fast repeats of a term stop to count, and the share of the length correction in percent.
SATURATION, LENGTH_SHARE = 20, 50


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice of texts, and each text's first one."""
    starts, ends, first = split_words(data, offsets, _BETWEEN)
    return hash_spans(data, starts, ends), first


def _item_terms(batches):
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            hashes, first = _terms(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1).take(pa.array(np.repeat(np.arange(len(offsets) - 1), np.diff(first)))),
                 pa.array(hashes.view(np.int64))], names=["item_id", "term"])


def _occurrences(known):
    """Length of every document and its known terms, as places in the sorted term list, with their counts."""
    def run(batches):
        terms = known.value
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                hashes, first = _terms(data, offsets)
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                held = terms[at] == hashes
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[held]
                pairs, counts = np.unique(owner * len(terms) + at[held], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(offsets)) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(cuts, pa.array((pairs % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(counts))], names=["doc_id", "n", "terms", "counts"])
    return run


class Block:
    """Posting lists of one block of documents."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        order = np.lexsort((docs, terms))
        self.doc_ids, self.docs, self.scores = doc_ids, docs[order], scores[order]
        self.first = np.searchsorted(terms[order], np.arange(n_terms + 1))
        length = np.diff(self.first)
        self.highest = np.zeros(n_terms, np.int64)
        held = length > 0
        if held.any():
            self.highest[held] = np.maximum.reduceat(self.scores, self.first[:-1][held])
        self._pair_maxima(np.argsort(-length, kind="stable")[:PAIR_TERMS])

    def _pair_maxima(self, common: np.ndarray) -> None:
        """Highest score that one document reaches with two common terms, or with one of them alone."""
        self.place = np.full(len(self.highest), -1)
        self.place[common] = np.arange(len(common))
        table = np.zeros((len(common), len(self.doc_ids)), np.int64)
        for i, term in enumerate(common):
            docs, scores = self.list_of(term)
            table[i, docs] = scores
        self.joint = np.empty((len(common), len(common)), np.int64)
        for i, term in enumerate(common):
            docs, scores = self.list_of(term)
            with_both = (table[:, docs] + scores).max(1) if len(docs) else 0
            self.joint[i] = np.maximum(with_both, self.highest[common])

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term + 1])
        return self.docs[part], self.scores[part]

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """For every i, the most that a document can score with the first i ``terms``."""
        each, place = self.highest[terms], self.place[terms]
        out = np.zeros(len(terms) + 1, np.int64)
        for i in range(1, len(terms) + 1):
            out[i] = out[i - 1] + each[i - 1]
            if i > 1 and place[i - 1] >= 0 and place[i - 2] >= 0:
                out[i] = min(out[i], out[i - 2] + self.joint[place[i - 1], place[i - 2]])
        return np.maximum.accumulate(out)

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` (and above 0) with ``terms``, and their scores."""
        terms = terms[self.highest[terms] > 0]
        terms = terms[np.argsort(self.highest[terms], kind="stable")]
        bounds = self.bounds(terms)
        if bounds[-1] < least or not len(terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        cheap = min(int(np.searchsorted(bounds, least)), len(terms)) - 1 if least > 0 else 0
        cheap = max(cheap, 0)
        total = np.zeros(len(self.doc_ids), np.int64)
        for term in terms[cheap:]:
            docs, scores = self.list_of(term)
            total[docs] += scores
        near = np.flatnonzero((total > 0) & (total + bounds[cheap] >= least))
        total = total[near]
        for i in range(cheap - 1, -1, -1):
            docs, scores = self.list_of(terms[i])
            at = np.minimum(np.searchsorted(docs, near), len(docs) - 1)
            total += np.where(docs[at] == near, scores[at], 0)
            open_ = total + bounds[i] >= least
            near, total = near[open_], total[open_]
        good = total >= max(least, 1)
        return self.doc_ids[near[good]], total[good]


def _best(items, weights, n_docs: int, n_words: int, k: int):
    """The ``k`` best documents of this task for every item."""
    def run(batches):
        weight, queries = weights.value, items.value
        found = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i in queries}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, n, terms, counts = (c for c in batch.slice(start, BLOCK_ROWS).columns)
                length = np.diff(terms.offsets.to_numpy())
                docs = np.repeat(np.arange(len(ids)), length)
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * n.to_numpy() * n_docs // n_words
                scores = weight[term] * (1_000_000_000 * tf // (1000 * tf + SATURATION * m[docs]))
                block = Block(ids.to_numpy(), docs, term, scores, len(weight))
                for item, wanted in queries.items():
                    old_ids, old = found[item]
                    new_ids, new = block.search(wanted, int(old[-1]) if len(old) == k else 0)
                    if len(new):
                        all_ids, all_scores = np.concatenate([old_ids, new_ids]), np.concatenate([old, new])
                        top = np.lexsort((all_ids, -all_scores))[:k]
                        found[item] = all_ids[top], all_scores[top]
        each = [len(ids) for ids, _ in found.values()]
        if sum(each):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(found), np.int64), each)), pa.array(np.concatenate([x for x, _ in found.values()])),
                 pa.array(np.concatenate([x for _, x in found.values()]))], names=["item_id", "doc_id", "score"])
    return run


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = 50, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` documents with the highest keyword score for every item.

    ``items`` needs ``item_id`` (bigint) and ``text``, ``docs`` needs ``doc_id`` (bigint) and ``text``;
    other columns are ignored.  Terms are runs of ASCII letters and digits and of all characters
    beyond ASCII; ``A-Z`` count as ``a-z``.  A term counts more the fewer documents hold it, and its repeats count
    less and less, in long documents later.  All arithmetic after the term weights is in whole numbers.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank the smaller
    ``doc_id`` first.  Documents without a common term aren't returned, so an item may have fewer rows or none.
    Rows that share an ``item_id`` are one item with the terms of all.  Null texts have no terms.  Rows
    without an id take no part, though their texts count towards the weights.  Rows that repeat a ``doc_id`` are separate results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    terms = stored(items.where("item_id is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
                   .mapInArrow(_item_terms, "item_id bigint, term bigint").distinct(), "item-terms")
    passes = max(1, math.ceil(16 * terms.count() / item_bytes))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = None
    for part in range(passes):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow()
        best = _ranked_part(own, texts, k)
        if best is not None:
            found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _ranked_part(terms: pa.Table, texts: DataFrame, k: int) -> DataFrame | None:
    """The best documents of every task for the items of one pass; None without any term."""
    spark = texts.sparkSession
    known, at = np.unique(terms["term"].to_numpy().view(np.uint64), return_inverse=True)
    if not len(known):
        return None
    item = terms["item_id"].to_numpy()
    order = np.argsort(item, kind="stable")
    ids, first = np.unique(item[order], return_index=True)
    queries = dict(zip(ids.tolist(), np.split(at[order], first[1:])))
    held = stored(texts.mapInArrow(_occurrences(spark.sparkContext.broadcast(known)),
                                   "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"), "term-counts")
    sizes = held.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    holders = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(known))
    df[holders["term"].to_numpy()] = holders["count"].to_numpy()
    if not sizes["docs"]:
        return None
    weights = np.floor(1000 * np.log((2.0 * sizes["docs"] + 2) / (2 * df + 1))).astype(np.int64)
    share = spark.sparkContext.broadcast
    return held.where("doc_id is not null").mapInArrow(
        _best(share(queries), share(weights), sizes["docs"], sizes["words"], k), "item_id bigint, doc_id bigint, score bigint")


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents nearest to every benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
