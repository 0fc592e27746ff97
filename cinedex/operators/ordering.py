"""Order-dependent operators: keep-first dedupe, global ordinals, top-k per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def dedupe_keep_first(df: DataFrame, key: Sequence[str] | None, order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is first by ``order``; null keys form one group.

    ``key=None`` uses every column but the order columns.  The first row is found by a
    grouped ``min`` over a struct led by the order columns; the aggregate is partial,
    so a key holding a large share of all rows is reduced on the map side before the
    shuffle, and no join back is needed.  ``order`` must identify rows uniquely.
    """
    order = list(order)
    if key is None:
        key = [c for c in df.columns if c not in order]
        firsts = df.groupBy(*_cols(key)).agg(
            F.min(F.struct(*_cols(order))).alias("__first"))
        return firsts.select(
            *[F.col(f"__first.`{o}`").alias(o) if o in order else F.col(f"`{o}`")
              for o in df.columns])
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in order]
    firsts = df.groupBy(*_cols(key)).agg(
        F.min(F.struct(*_cols(order), *_cols(rest))).alias("__first"))
    return firsts.select(*[F.col(f"`{c}`") if c in key else F.col(f"__first.`{c}`").alias(c)
                           for c in df.columns])


def row_ordinal(df: DataFrame, order: str | Sequence[str], name: str = "ordinal",
                rows_per_bucket: int = 200_000) -> DataFrame:
    """Number rows 0..N-1 by ``order``: the count of rows that sort before.

    Rows are range-partitioned on all order columns (Spark samples the boundaries, and
    equal keys always land in the same range), ranked inside each range, and shifted
    by the row count of all earlier ranges.  The range of each row is written once
    before counting, so counts and ranks see the same assignment; no window spans the
    whole table and each range holds about ``rows_per_bucket`` rows.
    """
    from cinedex.session import materialize

    orders = [order] if isinstance(order, str) else list(order)
    n = df.count()
    n_ranges = max(1, min(100_000, math.ceil(n / rows_per_bucket)))
    ranged = df.repartitionByRange(n_ranges, *_cols(orders)).withColumn(
        "__b", F.spark_partition_id())
    ranged = materialize(ranged, "ordinal-ranges")
    sizes = ranged.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__b", (F.sum("__n").over(Window.orderBy("__b")) - F.col("__n")).alias("__off"))
    ranked = ranged.withColumn("__r", F.rank().over(
        Window.partitionBy("__b").orderBy(*_cols(orders))) - 1)
    out = ranked.join(F.broadcast(offsets), "__b").withColumn(
        name, (F.col("__off") + F.col("__r")).cast("long"))
    return out.drop("__b", "__r", "__off")
