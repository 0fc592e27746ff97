"""Similar documents by word shingles: an exact set-similarity join with combined-token prefixes.

Two documents link when the Jaccard similarity of their sets of five-word shingles reaches a
threshold.  Shingles have one global order, rare ones first.  A document publishes keys for
the shortest prefix of that order that every similar document must share a key with:

* a rare shingle is a key by itself;
* frequent shingles are dealt into many small classes and only *pairs* of one class are keys.
  A class then hides one shared shingle, so the prefix is extended by one for each class used.

Documents that share a key are compared on their full sets.  Within a key, documents are first
compared with one common partner; only documents that this leaves in different components are
compared with each other, so a large group of copies costs one comparison per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.components import connected_components, links_by_key, with_company
from cinedex.llm.steps import shuffle_space_freed, stored
from cinedex.llm.text_arrays import distinct_in_rows, mix, text_shingles, text_slices
from cinedex.session import read_table, ship_package

#: Share of documents from which a shingle counts as frequent, and the least number of them.
FREQUENT_SHARE = 1e-4
_LEAST_FREQUENT = 5
#: Shingles are counted in this many cells, which keeps the counts' error at a fraction of the
#: threshold however many documents there are.  One bit per cell is all that is broadcast (4 MB).
_CELLS = 1 << 25
_SEGMENT = 1 << 15
#: Sets below this size use every shingle as a key by itself.
_SMALL_SET = 8
#: Bits of a set's parity sketch.
_SKETCH_BITS = 4096


def _summaries(batches):
    """Set size and digest of every document."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            values, at = distinct_in_rows(*text_shingles(data, offsets))
            sums = [np.cumsum(np.append(np.uint64(0), v), dtype=np.uint64)
                    for v in (mix(values), mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
            low, high = [(s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(at)), pa.array(low), pa.array(high)],
                names=["doc_id", "n_shingles", "low", "high"])


def _cell(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(20)) & np.uint64(_CELLS - 1)


def _cell_counts(batches):
    """How many distinct sets of this task touch each cell, as used cells by segment."""
    counts, done = np.zeros(_CELLS, np.uint8), set()
    for batch in batches:
        for _, offsets, data in text_slices(batch.column(1)):
            values, at = distinct_in_rows(*text_shingles(data, offsets))
            fresh = np.zeros(len(at) - 1, bool)
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                digest = hash(values[a:b].tobytes())
                fresh[i] = digest not in done
                done.add(digest)
            cells, seen = np.unique(_cell(values[np.repeat(fresh, np.diff(at))]), return_counts=True)
            counts[cells] += np.minimum(seen, 255 - counts[cells]).astype(np.uint8)
    used = np.flatnonzero(counts)
    bounds = np.searchsorted(used, np.arange(0, _CELLS + 1, _SEGMENT))
    low, amounts = (used % _SEGMENT).astype(np.uint16), counts[used]
    for i in range(0, len(bounds) - 1, 64):
        parts = range(i, min(i + 64, len(bounds) - 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([low[bounds[p]:bounds[p + 1]].tobytes() for p in parts]),
             pa.array([amounts[bounds[p]:bounds[p + 1]].tobytes() for p in parts])], names=["segment", "cells", "counts"])


def _frequent_bits(least):
    """Add up the counts of whole segments and mark the cells that reach ``least``."""
    def run(batches):
        totals = {}
        for batch in batches:
            for segment, cells, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                total = totals.setdefault(segment, np.zeros(_SEGMENT, np.uint32))
                total[np.frombuffer(cells.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()),
             pa.array([np.packbits(t >= least, bitorder="little").tobytes() for t in totals.values()], pa.binary())],
            names=["segment", "bits"])
    return run


def _frequent_cells(texts: DataFrame, least: float) -> np.ndarray:
    found = (texts.mapInArrow(_cell_counts, "segment int, cells binary, counts binary").repartition("segment")
             .mapInArrow(_frequent_bits(least), "segment int, bits binary"))
    with shuffle_space_freed(texts.sparkSession):
        found = found.toArrow()
    bits = np.zeros((_CELLS // _SEGMENT, _SEGMENT // 8), np.uint8)
    for segment, row in zip(found["segment"].to_pylist(), found["bits"].to_pylist()):
        bits[segment] = np.frombuffer(row, np.uint8)
    return bits.ravel()


def _most_missing(n: int, percent: int) -> int:
    """How many of ``n`` shingles a similar document may lack."""
    return n - -(-percent * n // 100)


def _pair_keys(frequent: np.ndarray, needed: int, level: int) -> np.ndarray:
    """Keys of pairs within classes, from the prefix that leaves ``needed`` guaranteed ones."""
    classes = np.uint64((1 << level) // 4)
    of = mix(frequent ^ np.uint64(0x5851F42D4C957F2D)) % classes
    order = np.argsort(of, kind="stable")
    again = np.zeros(len(of), bool)
    again[order[1:]] = of[order[1:]] == of[order[:-1]]
    stop = int(np.searchsorted(np.cumsum(again), needed)) + 1
    order = order[order < stop]
    values, of = frequent[order], of[order]
    keys, gap = [], 1
    while gap < len(of) and (same := of[gap:] == of[:-gap]).any():
        keys.append(mix(values[:-gap][same] * np.uint64(3) + values[gap:][same] + np.uint64(level)))
        gap += 1
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def prefix_keys(values: np.ndarray, is_frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one document: any two documents whose similarity reaches ``percent`` share one."""
    n = len(values)
    needed = _most_missing(n, percent) + 1
    rare = values[~is_frequent]
    if len(rare) >= needed:
        return rare[:needed]
    # Classes depend on the set size, so sets near the lower end of a size band also use the band below.
    level = n.bit_length() - 1
    keys = [rare]
    for band in {level, (max(1, -(-percent * n // 100))).bit_length() - 1}:
        if 1 << band < _SMALL_SET:
            keys.append(values[is_frequent][:needed - len(rare)])
        else:
            keys.append(_pair_keys(values[is_frequent], needed - len(rare), band))
    return np.unique(np.concatenate(keys))


def _keys(frequent, percent):
    """Keys of every distinct document, with its set size and ``odd``.

    Documents that meet at a key of frequent shingles have published all their rare ones.  Unless
    they also meet there, those are in one of the sets only: ``odd`` counts them, and is 0 at rare keys.
    """
    def run(batches):
        common, done = frequent.value, set()
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                values, at = distinct_in_rows(*text_shingles(data, offsets))
                cells = _cell(values)
                often = (common[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                ids = batch.column(0).slice(row, len(offsets) - 1)
                # Filled first: a null among them would turn all ids into floats, which round large ones.
                missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                keys, owners, sizes, odd = [], [], [], []
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    if a == b or missing[i]:
                        continue
                    digest = hash(values[a:b].tobytes())
                    if digest in done:  # a copy of a document that this task has published
                        continue
                    done.add(digest)
                    keys.append(prefix_keys(values[a:b], often[a:b], percent))
                    rare = values[a:b][~often[a:b]]
                    odd.append(np.where(np.isin(keys[-1], rare), 0, len(rare)).astype(np.int32))
                    owners.append(ids[i])
                    sizes.append(b - a)
                if keys:
                    each = [len(k) for k in keys]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)),
                         pa.array(np.repeat(np.array(owners, np.int64), each)),
                         pa.array(np.repeat(np.array(sizes, np.int32), each)),
                         pa.array(np.concatenate(odd))], names=["key", "doc_id", "n", "odd"])
    return run


def _sets(batches):
    """Each document's shingles and their parity sketch.

    A bit tells whether an odd number of shingles falls on it, so two sketches differ in at most
    as many bits as the sets differ in shingles.
    """
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            values, at = distinct_in_rows(*text_shingles(data, offsets))
            rows = len(offsets) - 1
            bit = np.repeat(np.arange(rows), np.diff(at)) * _SKETCH_BITS + (values % np.uint64(_SKETCH_BITS)).astype(np.int64)
            odd = np.bincount(bit, minlength=rows * _SKETCH_BITS) & 1
            sketch = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, rows),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * (_SKETCH_BITS // 64), pa.int32()), pa.array(sketch))],
                names=["doc_id", "shingles", "sketch"])


def _beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with ``column`` of both documents as ``x`` and ``y``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col(column).alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col(column).alias("y"))
    return pairs.join(left, "a").join(right, "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: by sketch, which only drops others, then by the sets."""
    differ = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    # Sets of n and m shingles with similarity p / 100 differ in (n + m) * (100 - p) / (100 + p) shingles.
    near = stored(_beside(pairs, sets, "sketch").withColumn("differ", differ)
                  .where(f"differ * {100 + percent} <= (n.size + m.size) * {100 - percent}").select("a", "b"), "near-pairs")
    both = F.size(F.array_intersect("x", "y"))
    return (_beside(near, sets, "shingles").withColumn("both", both)
            .where(f"100 * both >= {percent} * (size(x) + size(y) - both)").select("a", "b"))


def jaccard_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` (distinct shingles) and ``component_id``, the smallest linked
    ``doc_id``, once per input row.  Null, empty and blank texts have no shingles and stay
    alone.  Rows that repeat a ``doc_id`` count as one document; a null ``doc_id`` stays null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    documents = stored(texts.mapInArrow(
        _summaries, "doc_id bigint, n_shingles bigint, low bigint, high bigint"), "shingle-summaries")
    least = max(_LEAST_FREQUENT, FREQUENT_SHARE * documents.count())
    common = spark.sparkContext.broadcast(_frequent_cells(texts, least))

    copies = (documents.where("n_shingles > 0").groupBy("n_shingles", "low", "high")
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    first = stored(documents.join(copies, ["n_shingles", "low", "high"], "left")
                   .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")

    keys = texts.mapInArrow(_keys(common, percent), "key bigint, doc_id bigint, n int, odd int")
    moved = first.where("doc_id <> first_id").select("doc_id", "first_id").distinct()
    shared = stored(with_company(keys, "doc_id"), "shared-keys")
    shared = (shared.join(moved, "doc_id", "left")
              .select("key", F.coalesce("first_id", "doc_id").alias("doc_id"), "n", "odd").distinct())
    shared = stored(with_company(shared, "doc_id"), "shared-keys")

    members = shared.select("doc_id").distinct()
    sets = stored(texts.join(members, "doc_id", "left_semi").mapInArrow(
        _sets, "doc_id bigint, shingles array<bigint>, sketch array<bigint>"), "shingle-sets")

    copies = moved.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    # The most that two sets can share, without the shingles that only one of them has, must be enough.
    close = (f"100 * least(n.size, m.size) >= {percent} * greatest(n.size, m.size) and "
             f"{100 + percent} * least(n.size - n.odd, m.size - m.odd) >= {percent} * (n.size + m.size)")
    nodes = shared.select("key", F.col("doc_id").alias("node"), F.struct(F.col("n").alias("size"), "odd").alias("n"), "odd")
    found = connected_components(copies.union(
        links_by_key(nodes, close, lambda pairs: _similar(pairs, sets, percent))))
    return (first.join(found, first["doc_id"] == found["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def jaccard_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of every document."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))
