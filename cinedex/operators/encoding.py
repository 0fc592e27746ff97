"""Categorical encoders: one-hot over learned categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class OneHotEncoding:
    """Sorted categories learned from a column; encodes rows as 0/1 indicators."""

    categories: list[str]

    def transform(self, df: DataFrame, column: str, out_col: str) -> DataFrame:
        """``out_col``: ``array<double>``, 1.0 where the value equals a category exactly.

        Unseen values and nulls give all zeros; no category is dropped.
        """
        cats = F.array(*[F.lit(c) for c in self.categories]).cast("array<string>")
        value = F.col(column)
        return df.withColumn(out_col, F.transform(
            cats, lambda c: F.when(value == c, F.lit(1.0)).otherwise(F.lit(0.0))))

    def column_names(self, column: str) -> list[str]:
        """``<column>_<category>`` per category.

        Column names ignore case, so of categories that differ only in case the later ones
        get a number: ``Runtime_2H``, ``Runtime_2h_2``.
        """
        names, taken = [], {f"{column}_{c}".lower() for c in self.categories}
        used: set[str] = set()
        for category in self.categories:
            name, n = f"{column}_{category}", 1
            while name.lower() in used or (n > 1 and name.lower() in taken):
                n += 1
                name = f"{column}_{category}_{n}"
            used.add(name.lower())
            names.append(name)
        return names

    def columns(self, df: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` by one double column per category (see ``column_names``)."""
        value = F.col(column)
        return df.withColumns({n: F.when(value == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0))
                               for n, c in zip(self.column_names(column), self.categories)}).drop(column)


def one_hot_fit(df: DataFrame, column: str) -> OneHotEncoding:
    """Learn the distinct non-null values of ``column``, sorted by code point.

    The distinct set is aggregated in Spark.  The categories reach the driver because they
    become the columns of the encoded table, so use it on columns of labels, not of free text.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct().collect()
    return OneHotEncoding(sorted(r["v"] for r in values))
