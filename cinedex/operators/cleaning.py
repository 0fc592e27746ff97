"""Row and column cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = False) -> DataFrame:
    """Remove columns by exact name; absent names are ignored unless ``strict``."""
    names = list(names)
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if strict and missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select([F.col(f"`{c}`") for c in df.columns if c not in set(names)])


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from the table are ignored."""
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the given columns by constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN in a floating column) in ``subset``, or any column.

    Texts that mean missing (``N/A``, ``[]``, ``--``, the empty string) are values.
    """
    cols = list(df.columns if subset is None else subset)
    if not cols:
        return df
    cond = None
    for c in cols:
        m = _missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


def filter_allowed_values(df: DataFrame, column: str = "Type",
                          allowed: Iterable[str] = ("Movie", "Series")) -> DataFrame:
    """Keep rows whose ``column`` equals an allowed value exactly (case-sensitive)."""
    return df.where(F.col(column).isin(list(allowed)))
