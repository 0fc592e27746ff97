"""Dot-product scoring and exact top-k neighbours.

Vectors are packed into blocks, one row per block, and every pair of a seed block and an
item block is scored in a task as one matrix product.  Blocks meet by a cross join, which
reads the packed tables and shuffles nothing.  Spark broadcasts the seed blocks if they fit
under ``broadcast_bytes`` (counted first); otherwise each task takes a share of either side.

A task keeps the best ``k`` items of each of its seeds as blocks go by.  Single precision
finds the few items that may still enter the list, with a margin for its rounding error;
those are scored again in double precision.  The final ranking is a per-seed ``row_number``
over the lists of the tasks.  Ties are broken by the item order columns, so results do not
depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cinedex.session import materialize, ship_package, spread

SCORE_DECIMALS = 6
DEFAULT_BROADCAST_BYTES = 64 << 20
#: Bytes of vectors in a block, and in the item blocks that a task reads.
_BLOCK_BYTES = 8 << 20
_SHARE_BYTES = 128 << 20
#: Rows that look for their clusters at a time.
_PROBING_ROWS = 512


def _matrix(vectors: pa.Array, dim: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors into an n x dim float64 matrix (zero padded) and a validity mask.

    A vector is an array of numbers or a sparse ``{size, indices, values}`` record.  ``dim`` defaults
    to the longest one; components beyond it are cut off.
    """
    valid = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    vectors = vectors.drop_null()
    if pa.types.is_struct(vectors.type):
        longest = max(vectors.field("size").to_pylist(), default=0)
        cols, vectors = vectors.field("indices").flatten().to_numpy(), vectors.field("values")
        lengths = vectors.value_lengths().to_numpy()
    else:
        lengths = vectors.value_lengths().to_numpy().astype(np.int64)
        longest = int(lengths.max(initial=0))
        cols = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(valid), longest if dim is None else dim))
    rows, values = np.repeat(np.flatnonzero(valid), lengths), vectors.flatten().to_numpy(zero_copy_only=False)
    keep = cols < out.shape[1]
    out[rows[keep], cols[keep]] = values[keep]
    return out, valid & ~np.isnan(out).any(axis=1)


def _vector_length(df: DataFrame, vector: str) -> Column:
    """The dimension of a vector column: array size, or the sparse record's size."""
    if isinstance(df.schema[vector].dataType, StructType):
        return F.col(vector).getField("size")
    return F.size(vector)


def _half_up(x: np.ndarray, decimals: int) -> np.ndarray:
    scale = 10.0 ** decimals
    return np.sign(x) * np.floor(np.abs(x) * scale + 0.5) / scale


def _columns(rows: pa.StructArray, names: Sequence[str]) -> dict[str, np.ndarray]:
    table = pa.Table.from_arrays([rows.field(c) for c in names], names=list(names))
    return {c: v.to_numpy() for c, v in table.to_pandas().items()}


def _each(seeds: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a seed and an item."""
    return np.repeat(seeds, len(items)), np.tile(items, len(seeds))


def _true_places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for flags of which few are true: looks at eight at a time."""
    flags = flags.ravel()
    whole = len(flags) // 8 * 8
    eights = np.flatnonzero(flags[:whole].view(np.uint64))
    near = (eights[:, None] * 8 + np.arange(8)).ravel()
    return np.concatenate([near[flags[near]], whole + np.flatnonzero(flags[whole:])])


def _reaching(scores: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Flat places of the scores that reach the least one of their row.

    Most rows have none, which their highest score tells.  A highest score that is not a number rules nothing out.
    """
    rows = np.flatnonzero(~(scores.max(axis=1, keepdims=True) < least))
    row, column = np.divmod(_true_places(scores[rows] >= least[rows]), scores.shape[1])
    return rows[row] * scores.shape[1] + column


class _Best:
    """The best ``k`` items of each seed of a block, among the item blocks added so far.

    Scores count as equal if they agree to six decimals; then the smaller item order wins.  A null vector scores
    null, after every real score.
    """

    #: Seeds and items in a tile of scores, which stays in the processor's cache.
    TILE = (256, 512)

    def __init__(self, seeds: pa.StructArray, vector: str, k: int, seed_cols: Sequence[str], item_cols: Sequence[str],
                 item_order: Sequence[str], exclude: Sequence[tuple[str, str]]):
        self.k, self.item_cols, self.item_order, self.exclude = k, list(item_cols), list(item_order), exclude
        self.matrix, self.valid = _matrix(seeds.field(vector))
        self.norms = np.sqrt(np.einsum("sd,sd->s", self.matrix, self.matrix))
        self.seeds = _columns(seeds, list(dict.fromkeys([*seed_cols, *[a for a, _ in exclude]])))
        self.seed_cols = list(seed_cols)
        self.held: dict[str, np.ndarray] | None = None
        self.least = np.full(len(seeds), -np.inf)      # rounded score of the last item of a full list

    def add(self, items: pa.StructArray, vector: str) -> None:
        matrix, valid = _matrix(items.field(vector), self.matrix.shape[1])
        columns = _columns(items, list(dict.fromkeys([*self.item_cols, *self.item_order, *[b for _, b in self.exclude]])))
        order = np.lexsort([columns[c] for c in reversed(self.item_order)])
        spare = self.k + self._repeats(columns, order)
        filled, empty = order[valid[order]][:spare], order[~valid[order]][:spare]
        # Null and zero seeds score alike with every item, so item order alone decides.
        for seeds, first in ((~self.valid, order[:spare]), (self.valid & (self.norms == 0), filled)):
            self._merge(*_each(np.flatnonzero(seeds), first), matrix, valid, columns)
        for seed, item in self._close(matrix, columns, np.flatnonzero(valid)):
            self._merge(seed, item, matrix, valid, columns)
        # Null items only fill up the lists that real scores left open.
        self._merge(*_each(np.flatnonzero(self.valid & np.isinf(self.least)), empty), matrix, valid, columns)

    def _repeats(self, columns: dict[str, np.ndarray], rows: np.ndarray) -> int:
        """The most items among ``rows`` that one seed may exclude."""
        if not self.exclude or not len(rows):
            return 0
        return int(pd.DataFrame({b: columns[b][rows] for _, b in self.exclude}).value_counts(dropna=False).max())

    def _close(self, matrix, columns, rows):
        """Pairs whose score may reach a seed's list.

        No product exceeds that of the two lengths.  So items go from long to short, and each tile of
        seeds stops at the items that are too short for its lists.
        """
        seeds = np.flatnonzero(self.valid & (self.norms > 0))
        if not len(rows) or not len(seeds):
            return
        lengths = np.sqrt(np.einsum("id,id->i", matrix[rows], matrix[rows]))
        order = np.argsort(-lengths, kind="stable")
        rows, lengths = rows[order], lengths[order]
        longest = float(lengths.max())
        small = np.float32 if 1e-15 < longest < 1e15 and self.norms[seeds].max() < 1e15 else np.float64
        items = np.ascontiguousarray(matrix[rows].astype(small))
        spare = self.k + self._repeats(columns, rows[:2048])
        # What rounding can change in a sum of products, and half of the last decimal.
        slack = (matrix.shape[1] + 4) * float(np.finfo(small).eps) * longest
        margin = 1e-6 + slack * self.norms[seeds]
        least = self.least[seeds] - margin
        new = np.flatnonzero(np.isinf(self.least[seeds]))
        for s in range(0, len(new) if len(rows) > spare else 0, self.TILE[0]):
            of = new[s:s + self.TILE[0]]
            first = self.matrix[seeds[of]].astype(small) @ items[:2048].T
            least[of] = np.partition(first, -spare, axis=1)[:, -spare] - 2 * margin[of]
        shortest = least / self.norms[seeds]
        order = np.argsort(shortest, kind="stable")
        seeds, shortest = seeds[order], shortest[order]
        least = np.nextafter(least[order].astype(small), small(-np.inf))[:, None]
        found_seeds, found_items, n = [], [], 0
        for s in range(0, len(seeds), self.TILE[0]):
            of = seeds[s:s + self.TILE[0]]
            block = self.matrix[of].astype(small)
            enough = int(np.searchsorted(-lengths, -shortest[s], side="right"))
            for i in range(0, enough, self.TILE[1]):
                part = items[i:min(i + self.TILE[1], enough)]
                hit = _reaching(block @ part.T, least[s:s + self.TILE[0]])
                if len(hit):
                    found_seeds.append(of[hit // len(part)])
                    found_items.append(rows[i + hit % len(part)])
                    n += len(hit)
            if n > 1_000_000:
                yield np.concatenate(found_seeds), np.concatenate(found_items)
                found_seeds, found_items, n = [], [], 0
        if n:
            yield np.concatenate(found_seeds), np.concatenate(found_items)

    def _merge(self, seed, item, matrix, valid, columns) -> None:
        keep = np.ones(len(seed), dtype=bool)
        if self.exclude:        # an item is excluded for a seed when every exclusion pair matches
            keep = ~np.logical_and.reduce([self.seeds[a][seed] == columns[b][item] for a, b in self.exclude])
        seed, item = seed[keep], item[keep]
        if not len(seed):
            return
        step = max(1, _BLOCK_BYTES // (8 * max(1, matrix.shape[1])))        # pairs copied at a time
        score = np.concatenate([np.einsum("pd,pd->p", self.matrix[seed[i:i + step]], matrix[item[i:i + step]])
                                for i in range(0, len(seed), step)])
        score = np.where(self.valid[seed] & valid[item], score, np.nan)
        rows = {"__seed": seed, "__score": score, **{c: columns[c][item] for c in dict.fromkeys([*self.item_cols, *self.item_order])}}
        rest = None
        if self.held is not None:
            touched = np.zeros(len(self.least), dtype=bool)
            touched[seed] = True
            again = touched[self.held["__seed"]]
            rest = {c: v[~again] for c, v in self.held.items()}
            rows = {c: np.concatenate([self.held[c][again], v]) for c, v in rows.items()}
        key = np.where(np.isnan(rows["__score"]), -np.inf, _half_up(rows["__score"], SCORE_DECIMALS))
        order = np.lexsort([*[rows[c] for c in reversed(self.item_order)], -key, rows["__seed"]])
        of = rows["__seed"][order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        last = order[place == self.k - 1]
        self.least[rows["__seed"][last]] = key[last]
        best = order[place < self.k]
        rows = {c: v[best] for c, v in rows.items()}
        self.held = rows if rest is None else {c: np.concatenate([rest[c], v]) for c, v in rows.items()}

    def table(self) -> pd.DataFrame:
        """``(seed_cols, item_cols, score)`` of all lists."""
        if self.held is None:
            return pd.DataFrame({c: [] for c in [*self.seed_cols, *self.item_cols, "score"]})
        return pd.DataFrame({**{c: self.seeds[c][self.held["__seed"]] for c in self.seed_cols},
                             **{c: self.held[c] for c in self.item_cols}, "score": self.held["__score"]})


def _out_schema(seeds: DataFrame, items: DataFrame, seed_cols, item_cols) -> StructType:
    fields = [seeds.schema[c] for c in seed_cols] + [items.schema[c] for c in item_cols]
    return StructType([StructField(f.name, f.dataType, True) for f in fields]
                      + [StructField("score", DoubleType(), True)])


def _packed(df: DataFrame, name: str, rows: int) -> DataFrame:
    """``df`` in blocks of up to ``rows`` rows: ``name`` holds a block's rows, ``<name>_id`` tells blocks apart."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows).to_struct_array()
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)], names=[name])

    blocks = df.mapInArrow(pack, StructType([StructField(name, ArrayType(df.schema))]))
    return blocks.withColumn(f"{name}_id", F.monotonically_increasing_id())


def _stored_blocks(df: DataFrame, name: str, rows: int, parts: int) -> DataFrame:
    """The packed blocks of ``df`` as a written table in ``parts`` partitions, to be read many times."""
    return materialize(_packed(df.repartition(parts), name, rows), f"{name}-blocks").coalesce(parts)


def _block_rows(n: int, dim: int, cores: int) -> int:
    """Rows in a block: few enough for its bytes, and for every core to get some blocks."""
    return max(1, min(_BLOCK_BYTES // (8 * dim), max(512, math.ceil(n / (4 * cores)))))


def top_k_candidates(seeds: DataFrame, items: DataFrame, *, vector: str, k: int,
                     seed_cols: Sequence[str], item_cols: Sequence[str],
                     item_order: Sequence[str] | None = None,
                     exclude: Sequence[tuple[str, str]] = (),
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per seed, up to ``k`` best items per task: ``(seed_cols, item_cols, score)``.

    ``exclude`` pairs (seed column, item column) drop an item for a seed when every
    pair holds equal values (e.g. the seed's own item, by all its key columns).  A null vector scores null and ranks
    after every real score.  Use
    :func:`rank_candidates` to turn candidates into the exact top-k.
    """
    spark = seeds.sparkSession
    ship_package(spark)
    seed_cols, item_cols = list(seed_cols), list(item_cols)
    item_order = list(item_order or item_cols)
    seeds = seeds.select(*dict.fromkeys([*seed_cols, *[a for a, _ in exclude], vector]))
    items = items.select(*dict.fromkeys([*item_cols, *item_order, *[b for _, b in exclude], vector]))
    schema = _out_schema(seeds, items, seed_cols, item_cols)

    n_seeds, dim = seeds.agg(F.count(F.lit(1)), F.max(_vector_length(seeds, vector))).first()
    n_items, dim = items.count(), max(int(dim or 0), 1)
    if n_seeds == 0 or n_items == 0:
        return spark.createDataFrame([], schema)
    cores = spark.sparkContext.defaultParallelism
    seed_rows, item_rows = _block_rows(n_seeds, dim, cores), _block_rows(n_items, dim, cores)
    if n_seeds * dim * 8 <= broadcast_bytes:
        # Every task meets all seeds, so cores get their share by partitions: large blocks mean fewer copies.
        seed_rows = item_rows = max(1, _BLOCK_BYTES // (8 * dim))
        seed_blocks = F.broadcast(_packed(seeds.repartition(1), "seeds", seed_rows))
        item_blocks = _packed(spread(items) if n_seeds * n_items > 10 ** 9 else items, "items", item_rows)
    else:
        seed_blocks = _stored_blocks(seeds, "seeds", seed_rows, min(4 * cores, math.ceil(n_seeds / seed_rows)))
        seed_blocks = seed_blocks.hint("shuffle_replicate_nl")
        item_blocks = _stored_blocks(items, "items", item_rows, math.ceil(n_items * dim * 8 / _SHARE_BYTES))
    arrow_schema = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, _Best] = {}
        for batch in batches:
            ids, seed_block, item_block = (batch.column(c) for c in ("seeds_id", "seeds", "items"))
            for row, block in enumerate(ids.to_pylist()):
                if block not in best:
                    while best and sum(b.matrix.nbytes for b in best.values()) >= DEFAULT_BROADCAST_BYTES:
                        yield from _batches(best.pop(next(iter(best))).table(), arrow_schema)
                    best[block] = _Best(seed_block[row].values, vector, k, seed_cols, item_cols, item_order, exclude)
                best[block].add(item_block[row].values, vector)
        for block in best.values():
            yield from _batches(block.table(), arrow_schema)

    return seed_blocks.crossJoin(item_blocks.drop("items_id")).mapInArrow(score, schema)


def _batches(table: pd.DataFrame, schema: pa.Schema) -> list[pa.RecordBatch]:
    return pa.Table.from_pandas(table, schema, preserve_index=False).to_batches(max_chunksize=100_000)


def rank_candidates(cands: DataFrame, *, seed_cols: Sequence[str], order: Sequence[str],
                    k: int, decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Exact top-k per seed: score rounded half up, then descending score, then ``order``."""
    scored = cands.withColumn("score", F.round("score", decimals))
    w = Window.partitionBy(*seed_cols).orderBy(F.desc("score"), *[F.asc(c) for c in order])
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_neighbours(seeds: DataFrame, items: DataFrame, *, vector: str, k: int,
                     seed_cols: Sequence[str], item_cols: Sequence[str],
                     item_order: Sequence[str] | None = None,
                     exclude: Sequence[tuple[str, str]] = (), skip_first: bool = False,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Exact top-k items per seed by rounded dot product, ranks 1..k.

    ``skip_first`` ranks k + 1 items and drops the first, whatever it is.
    """
    item_order = list(item_order or item_cols)
    kk = k + 1 if skip_first else k
    cands = top_k_candidates(seeds, items, vector=vector, k=kk, seed_cols=seed_cols,
                             item_cols=item_cols, item_order=item_order, exclude=exclude,
                             broadcast_bytes=broadcast_bytes)
    ranked = rank_candidates(cands, seed_cols=seed_cols, order=item_order, k=kk)
    if skip_first:
        ranked = ranked.where(F.col("rank") > 1).withColumn("rank", F.col("rank") - 1)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def unit_vectors(c: Column | str) -> Column:
    """Scale an ``array<double>`` to unit length; a zero vector stays zero."""
    v = F.col(c) if isinstance(c, str) else c
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(v, lambda x: x / norm)).otherwise(v)


def all_pair_scores(df: DataFrame, *, key: str, vector: str, block_rows: int = 2048,
                    left: str = "vec_a", right: str = "vec_b") -> DataFrame:
    """The dot product of every ordered pair of rows, ``(left, right, score)``.

    The output has N^2 rows by definition.  Rows are packed into blocks and written once; each pair
    of blocks is one matrix product, given out a slice at a time.  Vectors are never copied
    for the pairs, so disk space grows with the rows.  Null vectors give null scores; vectors
    of different lengths are compared over the shorter length.
    """
    ship_package(df.sparkSession)
    parts = max(1, min(4 * df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / block_rows)))
    blocks = _stored_blocks(df.select(F.col(key).alias("k"), F.col(vector).alias("v")), "rows", block_rows, parts).select("rows")
    schema = StructType([StructField(c, df.schema[key].dataType) for c in (left, right)] + [StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in ((a.values, b.values) for batch in batches for a, b in zip(batch.column(0), batch.column(1))):
            am, aok = _matrix(a.field("v"))
            bm, bok = _matrix(b.field("v"), am.shape[1])
            step = max(1, 200_000 // len(b))
            for i in range(0, len(a), step):
                rows = np.arange(i, min(i + step, len(a)))
                known = aok[rows, None] & bok
                yield pa.RecordBatch.from_arrays(
                    [a.field("k").take(pa.array(np.repeat(rows, len(b)))), b.field("k").take(pa.array(np.tile(np.arange(len(b)), len(rows)))),
                     pa.array((am[rows] @ bm.T).ravel(), mask=~known.ravel())], names=[left, right, "score"])

    return (blocks.withColumnRenamed("rows", "a").hint("shuffle_replicate_nl").crossJoin(blocks.withColumnRenamed("rows", "b"))
            .mapInArrow(score, schema))


def _probes(rows: pd.DataFrame, centres: np.ndarray, n_probes: int) -> Iterator[pd.DataFrame]:
    """Each row once for each of the ``n_probes`` clusters ``__c`` whose centres give it the highest products, a few rows at a time."""
    for start in range(0, len(rows), _PROBING_ROWS):
        part = rows.iloc[start:start + _PROBING_ROWS]
        best = np.argsort(-(np.stack(part["__v"].to_numpy()) @ centres.T), axis=1)[:, :n_probes]
        out = part.iloc[np.repeat(np.arange(len(part)), best.shape[1])].reset_index(drop=True)
        out["__c"] = best.ravel().astype(np.int32)
        yield out


def approx_top_k_neighbours(items: DataFrame, *, vector: str, k: int, key_cols: Sequence[str],
                            n_clusters: int | None = None, n_probes: int = 24,
                            max_block: int = 20_000, seed: int = 0) -> DataFrame:
    """Approximate top-k other items per item by dot product (inverted-file search).

    Raw dot products favour long vectors.  So each vector x gets one more coordinate,
    ``sqrt(M^2 - |x|^2)`` with M the largest norm: all are then equally long, and the items
    with the highest dot products are the nearest ones.  These are clustered with Spark ML
    k-means into ``n_clusters`` (default: the square root of the item count), and each item is
    scored exactly against the members of the ``n_probes`` clusters whose centres give it the
    highest dot products.  The number of probes is fixed, so an item meets a share of the
    table that shrinks as the table grows.

    A cluster larger than ``max_block`` is split into sub-blocks by hash and its probing items
    are replicated to each sub-block; a cluster probed by more than ``max_block`` items splits
    its probers the same way, so no group grows with a hot cluster.  Returned scores are
    exact; only recall is approximate.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    ship_package(items.sparkSession)
    key_cols = list(key_cols)
    base = items.select(*key_cols, F.col(vector).alias("__v"))
    square = F.aggregate("__v", F.lit(0.0), lambda acc, x: acc + x * x)
    n_items, longest = base.agg(F.count(F.lit(1)), F.max(square)).first()
    n_clusters = n_clusters or max(2, int(round(math.sqrt(max(n_items, 1)))))
    n_probes = min(n_clusters, n_probes)
    km = KMeans(k=n_clusters, seed=seed, maxIter=20, featuresCol="__f", predictionCol="__c")
    rest = F.sqrt(F.greatest(F.lit(longest) - square, F.lit(0.0)))
    feats = base.withColumn("__f", array_to_vector(F.concat("__v", F.array(rest))))
    model = km.fit(feats)
    centres = np.array([np.asarray(c, dtype=np.float64)[:-1] for c in model.clusterCenters()])
    assigned = model.transform(feats).select(*key_cols, "__v", F.col("__c").cast("int").alias("__c"))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from _probes(pdf, centres, n_probes)

    probe_schema = assigned.select(*key_cols, "__v", "__c").schema
    probes = assigned.select(*key_cols, "__v").mapInPandas(probe, probe_schema)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("__c").agg(F.ceil(F.count(F.lit(1)) / max_block).cast("int").alias(name))

    # both sides of a cluster are split by size, and each part meets every part of the other side
    parts = materialize(blocks(assigned, "__ns").join(blocks(probes, "__nq"), "__c"), "cluster-parts")
    own_part = F.xxhash64(*key_cols)
    items_b = assigned.join(parts, "__c").select(
        *[F.col(c).alias(f"__i_{c}") for c in key_cols], F.col("__v").alias("__i___v"), "__c",
        F.pmod(own_part, "__ns").cast("int").alias("__s"),
        F.explode(F.sequence(F.lit(0), F.col("__nq") - 1)).alias("__q"))
    seeds = probes.join(parts, "__c").select(
        *[F.col(c).alias(f"__q_{c}") for c in key_cols], F.col("__v").alias("__q___v"), "__c",
        F.explode(F.sequence(F.lit(0), F.col("__ns") - 1)).alias("__s"),
        F.pmod(own_part, "__nq").cast("int").alias("__q"))
    q_cols = [f"__q_{c}" for c in key_cols]
    i_cols = [f"__i_{c}" for c in key_cols]
    schema = StructType([StructField(f"__q_{c}", items.schema[c].dataType) for c in key_cols]
                        + [StructField(f"__i_{c}", items.schema[c].dataType) for c in key_cols]
                        + [StructField("score", DoubleType())])

    arrow_schema = to_arrow_schema(schema)

    def block(q: pa.Table, it: pa.Table) -> pa.Table:
        if not q.num_rows or not it.num_rows:
            return arrow_schema.empty_table()
        q, it = (x.combine_chunks().to_batches()[0].to_struct_array() for x in (q, it))
        best = _Best(q, "__q___v", k, q_cols, i_cols, i_cols, list(zip(q_cols, i_cols)))
        best.add(it, "__i___v")
        return pa.Table.from_pandas(best.table(), arrow_schema, preserve_index=False)

    cands = (seeds.groupBy("__c", "__s", "__q").cogroup(items_b.groupBy("__c", "__s", "__q"))
             .applyInArrow(block, schema))
    ranked = rank_candidates(cands, seed_cols=q_cols,
                             order=i_cols, k=k)
    return ranked.select(*[F.col(f"__q_{c}").alias(f"seed_{c}") for c in key_cols], "rank",
                         "score", *[F.col(f"__i_{c}").alias(f"neighbour_{c}") for c in key_cols])
