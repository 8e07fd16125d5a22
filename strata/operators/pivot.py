"""A fixed-list pivot built from conditional sums.

``DataFrame.pivot`` without a value list runs a discovery job, and both
``pivot().count()`` and SQL ``PIVOT`` give NULL for empty cells.  Conditional
sums need one aggregation, give 0 for empty cells, and keep rows whose values
are all outside the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_sums(
    df: DataFrame,
    row_key: str,
    pivot_col: str,
    values: Sequence[str],
    labels: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """One row per ``row_key``; column ``labels[i]`` sums ``weight`` (default 1)
    over rows whose ``pivot_col`` equals ``values[i]`` exactly, 0 when none."""
    w = F.lit(1) if weight is None else weight
    aggs = [
        F.coalesce(F.sum(F.when(F.col(pivot_col) == v, w).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias(label)
        for v, label in zip(values, labels, strict=True)
    ]
    return df.groupBy(row_key).agg(*aggs)
