"""Near-duplicate documents by a chosen-path set-similarity join.

Every distinct set of two-word shingles is reduced to its minwise tokens under many hash
functions.  A tree sends each set from node to node: at every level the set follows one of its
minwise tokens, so two sets of similarity ``s`` stay together with probability ``s`` a level, and
unrelated ones part at once.  Independent trees are repeated until a similar pair stays together
in one of them with a chance of all but ``MISSED``; deeper levels take more trees.

* In a small node all sets that aren't connected yet are compared with each other.
* In a large one, every set is compared with one member, which joins most of a group of copies.
  What this leaves apart goes on to the next level.

For sets that go on, the shingles that none of the others has are counted.  No other set shares them, so
they bound every similarity: heavily edited copies resemble nothing and cost no comparison, and the
set with the fewest becomes the member that others are compared with.  "Small" counts only sets
that may still join the node's main group.  Pairs are first compared by their minwise tokens and
confirmed on the full sets.  What the last level leaves apart within a large group is compared set by
set inside the join, which returns links only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.components import connected_components
from cinedex.llm.steps import stored
from cinedex.llm.text_arrays import distinct_in_rows, hash_spans, mix, shingles, split_words, text_slices
from cinedex.session import read_table, ship_package

#: Words in a shingle.
SHINGLE_WORDS = 2
#: Chance that a pair at the threshold stays together in no tree of a level.
MISSED = 1e-5
#: Minwise tokens of a set.
TOKENS = 128
#: Levels before the first comparison, and the level whose groups are compared in full.
FIRST_LEVEL, LAST_LEVEL = 2, 4
#: Tasks that share the comparisons of one group.
GROUP_PARTS = 32
#: Sets outside its main group up to which a node is compared exhaustively.
SMALL_NODE = 32

_FACTORS = np.random.default_rng(12).integers(1, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _text_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = split_words(data, offsets)
    return distinct_in_rows(*shingles(hash_spans(data, starts, ends), first, SHINGLE_WORDS))


def _summaries(batches):
    """Set size, digest and minwise tokens of every document."""
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            values, at = _text_sets(data, offsets)
            sums = [np.cumsum(np.append(np.uint64(0), v), dtype=np.uint64)
                    for v in (mix(values), mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
            low, high = [(s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums]
            tokens = np.zeros((len(offsets) - 1, TOKENS), np.uint32)
            filled = np.flatnonzero(np.diff(at))
            for i, factor in enumerate(_FACTORS if len(filled) else ()):
                tokens[filled, i] = np.minimum.reduceat(values * factor, at[filled]) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1), pa.array(np.diff(at)), pa.array(low), pa.array(high),
                 _rows_of_bytes(tokens)], names=["doc_id", "n_shingles", "low", "high", "tokens"])


def _rows_of_bytes(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(pa.binary(), len(matrix), [
        None, pa.py_buffer(np.arange(len(matrix) + 1, dtype=np.int32) * width), pa.py_buffer(np.ascontiguousarray(matrix))])


def _matrix(column: pa.Array, kind) -> np.ndarray:
    """The fixed-length byte strings of a column as rows of numbers."""
    width = TOKENS * np.dtype(kind).itemsize
    return np.frombuffer(column.buffers()[2], kind, offset=column.offset * width, count=len(column) * TOKENS).reshape(-1, TOKENS)


def _first_bytes(batches):
    """One byte of every token, enough to estimate how many two sets share."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _rows_of_bytes(_matrix(batch.column(2), np.uint32).astype(np.uint8))],
                names=["node", "n", "tokens", "brief"])


def trees_of_level(level: int, percent: int) -> int:
    """Trees that keep a pair at the threshold together on ``level`` levels, but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** level))


def _paths(level: int, trees: int):
    """The place that every set has reached in each tree."""
    picks = [np.random.default_rng(tree).permutation(TOKENS)[:level] for tree in range(trees)]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = _matrix(batch.column(3), np.uint32).astype(np.uint64)
            for tree, chosen in enumerate(picks):
                place = np.full(len(tokens), tree + 1, np.uint64)
                for i in chosen:
                    place = mix(place ^ (tokens[:, i] + np.uint64(int(i) << 32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place.view(np.int64)), *(batch.column(i) for i in (0, 1, 2, 4))],
                    names=["place", "node", "n", "label", "own"])
    return run


def _alike(percent: int):
    """Pairs whose tokens agree often enough; below this a similar pair is out by six standard deviations."""
    share = percent / 100
    least = TOKENS * share - 6 * math.sqrt(TOKENS * share * (1 - share))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                same = (_matrix(batch.column(2), np.uint8) == _matrix(batch.column(3), np.uint8)).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(same >= least))
    return run


def _full_sets(batches):
    """The set of every document; a row that repeats id and text gives none."""
    done = set()
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1)):
            values, at = _text_sets(data, offsets)
            ids, fresh = batch.column(0).slice(row, len(offsets) - 1), []
            for node, a, b in zip(ids.to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                known = len(done)
                done.add((node, hash(values[a:b].tobytes())))
                fresh.append(len(done) > known)
            sets = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, sets], names=["node", "shingles"]).filter(pa.array(fresh))


def _of_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with ``column`` of both sets."""
    return (pairs.join(table.select(F.col("node").alias("a"), F.col(column).alias("x")), "a")
            .join(table.select(F.col("node").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y"))


def _near(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by their minwise tokens."""
    return stored(_of_both(pairs, nodes, "brief").mapInArrow(_alike(percent), "a bigint, b bigint"), "near-pairs")


def _confirmed(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar on their full sets."""
    return stored(_of_both(near, sets, "shingles").where(_similar(percent, "x", "y")).select("a", "b"), "links")


def _similar(percent: int, x: str, y: str) -> str:
    """100 * intersection >= percent * union, with the union as both sizes less the intersection."""
    return f"{100 + percent} * size(array_intersect({x}, {y})) >= {percent} * (size({x}) + size({y}))"


def _own_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """How many shingles of each set no other of the ``members`` has (sets without any are left out)."""
    return (sets.join(members.select("node"), "node", "left_semi")
            .select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
            .groupBy("node").agg(F.count("*").alias("own")))


def _may_link(percent: int, other: str) -> str:
    """Whether two sets can be similar by their sizes and what they share with others at all."""
    shared = f"least(n - own, {other}.n - {other}.own)"
    return (f"(100 * least(n, {other}.n) >= {percent} * greatest(n, {other}.n)"
            f" and {100 + percent} * {shared} >= {percent} * (n + {other}.n))")


def _shared_places(nodes: DataFrame, level: int, percent: int) -> DataFrame:
    """Places that sets of different labels have reached, each set beside one ``guide`` of the place."""
    places = nodes.select("node", "n", "label", "tokens", "own").mapInArrow(
        _paths(level, trees_of_level(level, percent)), "place bigint, node bigint, n bigint, label bigint, own bigint")
    guides = places.groupBy("place").agg(
        F.min(F.struct("own", F.xxhash64("place", "node").alias("h"), "node", "n", "label")).alias("guide"),
        F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return places.join(guides.select("place", "guide"), "place")


def _sized(shared: DataFrame, percent: int) -> DataFrame:
    """Adds ``small``: whether few sets of the place may still join its guide's label."""
    may_join = F.count_if(F.expr(f"label <> guide.label and {_may_link(percent, 'guide')}"))
    others = shared.groupBy("place").agg(may_join.alias("others"))
    return shared.join(others, "place").withColumn("small", F.col("others") <= SMALL_NODE).drop("others")


def _pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of different labels: in small places each set with all outside the guide's label, in others with the guide."""
    one = F.struct("node", "n", "own", "label").alias("p")
    here = shared.select("place", "small", "guide", "node", "n", "own", "label")
    others = here.where("small and label <> guide.label").select("place", one)
    apart = f"label <> p.label and {_may_link(percent, 'p')}"
    found = (here.where("small").join(others, "place").where(apart).select("node", "p.node")
             .union(here.where("not small").withColumn("p", F.col("guide")).where(apart).select("node", "p.node"))).toDF("x", "y")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _links_in_groups(active: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different labels that share a place of the last level.

    Sets that places connect form a group.  Those outside its main label are compared with all.
    """
    shared = _shared_places(active, LAST_LEVEL, percent)
    groups = connected_components(shared.select(F.col("node").alias("a"), F.col("guide.node").alias("b")))
    heads = groups.select(F.col("component").alias("node"), "component").distinct()
    members = active.select("node", "n", "own", "label").join(groups.union(heads), "node")
    main = members.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", "count").alias("main"))
    members = stored(members.join(main, "component").join(sets, "node"), "group-members")
    parts = F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))).alias("part")
    others = members.where("label <> main").select("component", parts, F.struct("node", "n", "own", "label", "shingles").alias("p"))
    found = (members.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(GROUP_PARTS)).cast("int")).join(others, ["component", "part"])
             .where(f"label <> p.label and (label = main or node < p.node) and {_may_link(percent, 'p')}")
             .where(_similar(percent, "shingles", "p.shingles")))
    return stored(found.select(F.col("node").alias("a"), F.col("p.node").alias("b")), "links")


def similar_links(nodes: DataFrame, texts: DataFrame, percent: int = 80) -> DataFrame:
    """Links (a, b) that connect what the similar pairs of ``nodes`` connect.

    ``nodes`` has ``node``, its set's size ``n`` and its ``tokens`` and ``brief``.
    """
    links, own, sets = None, None, None
    active = nodes.withColumn("label", F.col("node")).withColumn("own", F.lit(0).cast("bigint"))
    for level in range(FIRST_LEVEL, LAST_LEVEL):
        shared = stored(_sized(stored(_shared_places(active, level, percent), "shared-places"), percent), "sized-places")
        near, large = _near(_pairs(shared, percent), nodes, percent), shared.where("not small").select("place", "node")
        if sets is None:  # Later levels only split these places, so their sets are among these.
            members = near.select(F.explode(F.array("a", "b")).alias("doc_id")).union(large.select("node")).distinct()
            sets = stored(texts.join(members, "doc_id", "left_semi").mapInArrow(_full_sets, "node bigint, shingles array<bigint>"), "full-sets")
        found = _confirmed(near, sets, percent)
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links
        labels = connected_components(links)
        large = (large.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
                 .select("place", "node", "label"))
        apart = large.groupBy("place").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        open_nodes = stored(large.join(apart.select("place"), "place", "left_semi").select("node", "label").distinct(), "open-labels")
        if own is None:
            own = stored(_own_shingles(open_nodes, sets), "own-shingles")
        active = stored(nodes.join(open_nodes, "node").join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0))), "open-nodes")
    return links.union(_links_in_groups(active, sets, percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of two-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.  ``A-Z`` count as
    ``a-z``.  Returns, once per input row, ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest linked ``doc_id``) and ``kept``, which holds for the row to keep of
    each group.  Null, empty and blank texts have no shingles and stay alone.  Exact copies are
    one set.  Rows that repeat a ``doc_id`` are one document, linked to what any of them is
    linked to.  A row without a ``doc_id`` is linked with nothing: its component is null, and it is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    documents = stored(texts.mapInArrow(
        _summaries, "doc_id bigint, n_shingles bigint, low bigint, high bigint, tokens binary")
        .withColumn("row", F.monotonically_increasing_id()), "set-summaries")
    digest = ["n_shingles", "low", "high"]
    sets = stored(documents.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.max("doc_id").alias("last"))
        .select(*digest, "first.*", "last"), "distinct-sets")
    nodes = stored(documents.join(sets.select("row", F.col("doc_id").alias("node")), "row")
                   .select("node", F.col("n_shingles").alias("n"), "tokens")
                   .mapInArrow(_first_bytes, "node bigint, n bigint, tokens binary, brief binary"), "nodes")
    links = similar_links(nodes, texts, percent)
    copies = (documents.join(sets.where("doc_id < last").select(*digest, F.col("doc_id").alias("b")), digest)
              .select(F.col("doc_id").alias("a"), "b").where("a > b"))
    found = connected_components(links.union(copies))
    return (documents.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count, component and keep flag of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
