"""Time-zone normalisation of every timestamp column of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def timestamps_to_utc(df: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Read each timestamp column as wall-clock time in ``source_tz`` and store UTC.

    Zone-less (``timestamp_ntz``) columns become the UTC wall-clock time of that
    instant; session-zoned timestamps are shifted the same way.  A local time skipped
    by a daylight-saving change uses the offset before it, a repeated one the earlier
    instant.  Other columns are untouched; with ``source_tz='UTC'`` nothing changes.
    """
    changes = {}
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, TimestampNTZType):
            changes[name] = F.convert_timezone(F.lit(source_tz), F.lit("UTC"), F.col(name))
        elif isinstance(field.dataType, TimestampType):
            changes[name] = F.to_utc_timestamp(F.col(name), source_tz)
    return df.withColumns(changes) if changes else df
