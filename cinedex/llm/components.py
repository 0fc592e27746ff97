"""Links between rows that share keys, and the connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cinedex.llm.steps import stored
from cinedex.session import ship_package

#: Keys kept beside a node to tell at which of their common keys two nodes are paired.
_FEW_KEYS = 16


#: Links that a task holds before it reduces them to one link per node.
_HELD_LINKS = 1 << 22


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the links (a, b) but the smallest of each component, with that smallest id."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        apart = root[u] != root[v]
        if not apart.any():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        u, v = u[apart], v[apart]
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while (root[root] != root).any():
            root = root[root]


def _forest(batches):
    """One link per node, to the smallest id that this task's links lead to.

    ``moved`` marks links of nodes that had no link of their own here; they belong to another task.
    """
    own, a, b, held = [], [], [], 0
    for batch in batches:
        x, y = (batch.column(i).to_numpy() for i in (0, 1))
        own.append(np.unique(x))
        a.append(x)
        b.append(y)
        held += len(x)
        if held > _HELD_LINKS:
            a, b = ([part] for part in _roots(np.concatenate(a), np.concatenate(b)))
            own, held = [np.unique(np.concatenate(own))], len(a[0])
    if a:
        node, root = _roots(np.concatenate(a), np.concatenate(b))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node), pa.array(root), pa.array(~np.isin(node, np.concatenate(own)))], names=["a", "b", "moved"])


def _stored_and_counted(links: DataFrame) -> tuple[DataFrame, int]:
    """Write the links and tell how many of them are marked ``moved``."""
    seen = Observation()
    links = stored(links.observe(seen, F.count_if("moved").alias("moved")), "links")
    return links, seen.get["moved"]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats, self-links and nulls
    don't matter.  Returns (node, component) for nodes with at least one link to another node,
    apart from the smallest node of each component.

    Every task first reduces its links to one per node, so a hub's links never meet in one task.
    Links are then dealt by node and reduced again until every node has a single link to a
    smaller one, and these chains are followed in steps that double in length.
    """
    ship_package(links.sparkSession)
    schema = "a bigint, b bigint, moved boolean"
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).mapInArrow(_forest, schema)
    moved = 1
    while moved:
        links, moved = _stored_and_counted(links.select("a", "b").repartition("a").mapInArrow(_forest, schema))
    moved = 1
    while moved:
        after = links.select(F.col("a").alias("b"), F.col("b").alias("next"))
        links, moved = _stored_and_counted(links.drop("moved").join(after, "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"), F.isnotnull("next").alias("moved")))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def with_company(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose ``key`` has more than one value of ``column``."""
    by_key = Window.partitionBy("key")
    return (rows.withColumn("low", F.min(column).over(by_key)).withColumn("high", F.max(column).over(by_key))
            .where("low < high").drop("low", "high"))


def links_by_key(shared: DataFrame, close: str, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Enough links (a, b) to connect all nodes that similar nodes sharing a key connect.

    ``shared`` has ``key``, ``node`` and the node's size or profile ``n``.  ``close`` is a condition on
    two of them, ``n`` and ``m``, that all similar nodes meet; ``similar`` keeps the similar ones of the pairs (a, b, n, m) and returns (a, b).
    An optional column ``odd`` ranks nodes as partners: one with little of its own resembles all
    members of its group, while two edited copies may resemble the original but not each other.
    Every node is first compared with one partner of its key, in two rounds with different
    partners.  Only nodes that this leaves apart are then compared with each other, so a large
    group of copies costs a few comparisons per member and no link between groups is lost.
    """
    place, links = shared.withColumn("label", F.col("node")), None
    for choose in (F.min, F.max, None):
        pairs = (_pairs_with_hub(place, choose, close) if choose else _pairs_across(place, close)).select(
            F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"), "n", "m").dropDuplicates(["a", "b"])
        found = stored(similar(pairs), "similar")
        links = found if links is None else links.union(found)
        if choose is None:
            break
        place = stored(_unsettled(place, links), "open-keys")
        if place.isEmpty():
            break
    return links


def _pairs_with_hub(place: DataFrame, choose, close: str) -> DataFrame:
    """Every node beside one partner of its key; a node prefers the same partner in all keys."""
    rank = [c for c in place.columns if c == "odd"]
    hub = choose(F.struct(*rank, F.xxhash64("node").alias("h"), "node", F.col("n").alias("m"),
                          F.col("label").alias("other"))).over(Window.partitionBy("key"))
    return place.withColumn("hub", hub).select(
        "n", "node", "label", "hub.m", "hub.other", F.col("hub.node").alias("hub")).where("label <> other").where(close)


def _pairs_across(place: DataFrame, close: str) -> DataFrame:
    """Nodes of one key that still have different labels.

    Nodes with the key's main label are never set against each other.  Similar nodes share many
    keys: a pair is made at one key only where the few keys kept beside each node show one.  A
    node's ``n`` may differ between its keys, so each ``n`` has its own few.
    """
    main = (place.groupBy("key", "label").agg(F.count("*").alias("nodes"))
            .groupBy("key").agg(F.max_by("label", "nodes").alias("main")))
    few = place.groupBy("node", "n").agg(F.array(*[
        F.min(F.when(F.pmod("key", F.lit(_FEW_KEYS)) == i, F.col("key"))) for i in range(_FEW_KEYS)]).alias("few"))
    place = stored(place.join(main, "key").join(few, ["node", "n"]), "open-keys")
    other = place.select("key", F.col("node").alias("hub"), F.col("n").alias("m"), F.col("label").alias("other"),
                         F.col("few").alias("other_few"))
    once = F.coalesce(F.array_min(F.array_intersect("few", "other_few")), "key") == F.col("key")
    return (place.where("label <> main").join(other, "key")
            .where("label < other or label > other and other = main").where(close).where(once))


def _unsettled(place: DataFrame, links: DataFrame) -> DataFrame:
    """Label nodes by the components of the links found, and keep the keys whose nodes differ in label."""
    return with_company(place.drop("label").join(connected_components(links), "node", "left")
                        .withColumn("label", F.coalesce("component", "node")).drop("component"), "label")
