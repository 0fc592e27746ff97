"""Global means and mean imputation, planned as scalar subqueries.

A mean is one partial/final aggregate over the table; the value is inlined into the
consuming projection as a scalar subquery, so nothing is collected to the driver and
the fill stays one lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_means(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """One row holding ``avg`` of each expression (nulls ignored; no value gives null)."""
    return df.agg(*[F.avg(F.col(e) if isinstance(e, str) else e).alias(name)
                    for name, e in columns.items()])


def mean_of(df: DataFrame, expr: Column | str) -> Column:
    """The mean of ``expr`` over ``df`` as a scalar-subquery column."""
    e = F.col(expr) if isinstance(expr, str) else expr
    return df.select(F.avg(e)).scalar()


def impute_mean(df: DataFrame, column: str, cast: str | None = None) -> DataFrame:
    """Fill nulls of ``column`` with its mean over all rows, cast to ``cast`` if given.

    A column with no value at all stays null.
    """
    m = mean_of(df, column)
    if cast:
        m = m.cast(cast)
    return df.withColumn(column, F.coalesce(F.col(column), m))
