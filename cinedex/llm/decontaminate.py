"""Find benchmark items inside documents.

Items and documents are sequences of five-word shingles.  A window of a document has the length
of an item.  Its SimHash fingerprint is compared with the item's by a multi-index: fingerprints
are cut into blocks, and two that differ in at most ``RADIUS`` bits differ in at most
``RADIUS // BLOCKS`` bits in one block, so looking every block up in a table of near values finds
all of them.  The candidates are then compared exactly, by weighted shingle similarity (the sum
of the smaller counts over the sum of the larger ones).

A window can only reach the threshold if that share of its shingles occurs in the benchmark at
all, so only such windows are fingerprinted.

A document with fewer shingles than an item is one window by itself.  It is compared with every
such item that holds enough of its shingles, without fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.text_arrays import SHINGLE_WORDS, mix, shingles, hash_spans, split_words, text_slices
from cinedex.session import read_table, ship_package

#: Fingerprints have 128 bits.  Texts of similarity 0.8 differ in 19 bits on average; fewer than one
#: in 500 such pairs differ in more than the radius.
RADIUS = 31
BLOCKS = 8
#: Items that one pass over the documents carries; a larger benchmark takes more passes.
ITEMS_PER_PASS = 2_000

_BLOCK_BITS = 16
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                  for bits in combinations(range(_BLOCK_BITS), n)], np.uint16)


def fingerprints(sequence: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each window of ``size`` shingles, as eight 16-bit blocks per row."""
    both = np.stack([mix(sequence), mix(sequence ^ np.uint64(0x9E3779B97F4A7C15))], 1)
    bits = np.unpackbits(both.view(np.uint8), axis=1, bitorder="little")
    sums = np.zeros((len(sequence) + 1, bits.shape[1]), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1, bitorder="little").view(np.uint16)


class ItemIndex:
    """The items of one pass: known shingles, fingerprints, and per block the items near each value."""

    def __init__(self, ids: list[int | None], sequences: list[np.ndarray]):
        self.ids, self.sequences = ids, sequences
        self.sizes = np.array([len(s) for s in sequences], np.int64)
        held = np.concatenate(sequences) if sequences else np.empty(0, np.uint64)
        order = np.argsort(held, kind="stable")
        self.held, self.holders = held[order], np.repeat(np.arange(len(sequences)), self.sizes)[order]
        self.known = np.unique(held)
        self.prints = (np.concatenate([fingerprints(s, np.zeros(1, np.int64), len(s)) for s in sequences])
                       if sequences else np.empty((0, BLOCKS), np.uint16))
        self.tables = []
        for block in range(BLOCKS):
            values = (self.prints[:, block, None] ^ _NEAR).ravel()
            order = np.argsort(values, kind="stable")
            self.tables.append((np.searchsorted(values[order], np.arange((1 << _BLOCK_BITS) + 1)), order // len(_NEAR)))

    def near(self, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs within the radius, for items of ``size`` shingles."""
        found = []
        for block, (bounds, items) in enumerate(self.tables):
            low, high = bounds[windows[:, block]], bounds[windows[:, block].astype(np.int64) + 1]
            each = high - low
            window = np.repeat(np.arange(len(windows)), each)
            item = items[np.repeat(low - (np.cumsum(each) - each), each) + np.arange(each.sum())]
            fits = self.sizes[item] == size
            found.append(window[fits] * len(self.ids) + item[fits])
        pairs = np.unique(np.concatenate(found))
        window, item = pairs // max(1, len(self.ids)), pairs % max(1, len(self.ids))
        close = np.bitwise_count(windows[window] ^ self.prints[item]).sum(1) <= RADIUS
        return window[close], item[close]

    def longer(self, document: np.ndarray, threshold: float) -> np.ndarray:
        """Items with more shingles than ``document`` that hold enough of its shingles to be similar."""
        values = np.unique(document)
        low, high = np.searchsorted(self.held, values), np.searchsorted(self.held, values, "right")
        each = high - low
        items = self.holders[np.repeat(low - (np.cumsum(each) - each), each) + np.arange(each.sum())]
        shared = np.bincount(items, minlength=len(self.ids))
        return np.flatnonzero((self.sizes > len(document)) & (shared >= threshold * self.sizes))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger shingle counts of two sequences."""
    values, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    own = np.zeros(len(values), np.int64)
    np.add.at(own, np.searchsorted(values, a), 1)
    return np.minimum(own, counts - own).sum() / np.maximum(own, counts - own).sum()


def _matches(index: ItemIndex, sequence: np.ndarray, known: np.ndarray, threshold: float):
    """Best window of every item in one document: {item: (similarity, first word)}."""
    best = {}
    before = np.concatenate([[0], np.cumsum(known)])
    if before[-1] >= threshold * (len(sequence) + 1):
        for item in index.longer(sequence, threshold).tolist():
            score = weighted_similarity(sequence, index.sequences[item])
            if score >= threshold:
                best[item] = score, 0
    for size in np.unique(index.sizes):
        if size > len(sequence):
            break
        starts = np.flatnonzero(before[size:] - before[:-size] >= threshold * size)
        # Windows are fingerprinted a stretch at a time, which bounds the memory of very long texts.
        for cut in np.split(starts, np.flatnonzero(np.diff(starts) > 4096) + 1):
            for part in range(0, len(cut), 65536):
                own = cut[part:part + 65536]
                if not len(own):
                    continue
                low = own[0]
                windows, items = index.near(fingerprints(sequence[low:own[-1] + size], own - low, int(size)), size)
                for start, item in zip(own[windows].tolist(), items.tolist()):
                    if best.get(item, (0,))[0] < 1:
                        score = weighted_similarity(sequence[start:start + size], index.sequences[item])
                        if score >= threshold and score > best.get(item, (0,))[0]:
                            best[item] = score, start
    return best


def _search(shared, threshold):
    def run(batches):
        index = shared.value
        smallest = index.sizes.min() if len(index.sizes) else 0
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                starts, ends, first = split_words(data, offsets)
                values, at = shingles(hash_spans(data, starts, ends), first)
                if not len(values) or not len(index.known):
                    continue
                place = np.minimum(np.searchsorted(index.known, values), len(index.known) - 1)
                known = index.known[place] == values
                ids, out = batch.column(0), []
                hits = np.add.reduceat(np.append(known, False), at[:-1]) * (np.diff(at) > 0)
                for i in np.flatnonzero(hits >= threshold * smallest):
                    own = slice(at[i], at[i + 1])
                    for item, (score, start) in _matches(index, values[own], known[own], threshold).items():
                        out.append((ids[row + int(i)].as_py(), index.ids[item], score, start,
                                    min(int(index.sizes[item]), int(at[i + 1] - at[i])) + SHINGLE_WORDS - 1))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        names=["doc_id", "item_id", "similarity", "first_word", "n_words"])
    return run


def _sequence(text: str) -> np.ndarray:
    _, offsets, data = next(text_slices(pa.array([text])))
    starts, ends, first = split_words(data, offsets)
    return shingles(hash_spans(data, starts, ends), first)[0] if len(starts) >= SHINGLE_WORDS else np.empty(0, np.uint64)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                      items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Documents that contain a benchmark item, or a passage of its length that is similar enough.

    A document shorter than an item is compared with it as a whole.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Returns one row
    per document row and item: ``doc_id``, ``item_id``, ``similarity`` (at least ``threshold``),
    ``first_word`` and ``n_words`` of the best window.  Case and white space don't matter.  Null
    texts match nothing.  Items of fewer than five words are skipped, since any text may contain
    them.  Items with equal ids are separate; so are those with a null id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).dropna(subset=["text"])
    passes = max(1, -(-items.count() // items_per_pass))
    found = spark.createDataFrame([], schema)
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).orderBy("item_id", "text").collect()
        sequences = [(r["item_id"], s) for r in own if len(s := _sequence(r["text"]))]
        index = ItemIndex([i for i, _ in sequences], [s for _, s in sequences])
        found = found.union(texts.mapInArrow(_search(spark.sparkContext.broadcast(index), threshold), schema))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    found = benchmark_matches(docs, benchmark, threshold).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
