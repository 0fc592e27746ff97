"""Stacking tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_aligned(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL in the left table's column order; the right's extra columns drop.

    A left column missing from the right raises.
    """
    missing = [c for c in left.columns if c not in right.columns]
    if missing:
        raise ValueError(f"right table lacks columns {missing}")
    return left.unionByName(right.select([F.col(f"`{c}`") for c in left.columns]))


def union_many(frames: Sequence[DataFrame], rank_col: str = "source_rank") -> DataFrame:
    """Append tables by column name, tagging rows with their input's position.

    Columns follow first appearance across inputs; a column an input lacks is null in
    its rows.  Nothing is deduplicated.  Names match exactly: two that differ only in
    case are two columns, which needs ``spark.sql.caseSensitive`` and raises without it.
    """
    names = {c for f in frames for c in f.columns}
    if len({c.lower() for c in names}) < len(names) and \
            frames[0].sparkSession.conf.get("spark.sql.caseSensitive") != "true":
        raise ValueError("columns differ only in case; set spark.sql.caseSensitive to keep both")
    out = None
    for i, f in enumerate(frames):
        tagged = f.withColumn(rank_col, F.lit(i).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_many needs at least one table")
    cols = [c for c in out.columns if c != rank_col] + [rank_col]
    return out.select([F.col(f"`{c}`") for c in cols])
