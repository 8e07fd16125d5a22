"""Top-n reports with a fixed position column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10, rank_col: str = "rank_no") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of ``n`` rows per partition, so nothing but ``n`` rows per task
    reaches the final step; the numbering then runs over those ``n`` rows.
    ``order`` must be a total order for the result to be fixed.
    """
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)
