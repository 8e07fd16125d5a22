"""Gaps between neighbouring counts in a ranking.

Rows are ordered by the measure ascending, then the key ascending with NULL
last.  ``delta_next`` is the next row's measure minus this row's (NULL on the
last row) and ``delta_prev`` is this row's measure minus the previous row's
(NULL on the first).

A plain ``lead``/``lag`` window with no partition moves every key into one
task.  Within a run of equal measures every gap is 0 except at the two ends of
the run, so only the distinct measures need ordering: group by the measure,
keep the first and last key of each run, order that small table, and join it
back on the measure.  For counts the table is small by construction: k
distinct counts need at least 1 + 2 + … + k rows, so k <= sqrt(2 * rows).
The join is left to adaptive execution, which broadcasts the run table once it
has measured it and falls back to a shuffle join (with skew splitting of the
many keys that share a count) when it is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_deltas(df: DataFrame, key: str, measure: str = "n") -> DataFrame:
    """Add ``delta_next`` and ``delta_prev`` to a frame with one row per key.

    ``key`` must be unique in ``df`` (it is the grouping key of a count).
    """
    order_key = F.struct(F.col(key).isNull().alias("k_null"), F.col(key).alias("k"))
    runs = df.groupBy(measure).agg(
        F.min(order_key).alias("__first"),
        F.max(order_key).alias("__last"),
    )
    # One row per distinct measure; its ordering window is over that small table.
    w = Window.orderBy(F.col(measure).asc())
    runs = runs.select(
        measure,
        F.col("__first.k").alias("__first_key"),
        F.col("__first.k_null").alias("__first_null"),
        F.col("__last.k").alias("__last_key"),
        F.col("__last.k_null").alias("__last_null"),
        (F.lead(measure).over(w) - F.col(measure)).alias("__gap_next"),
        (F.col(measure) - F.lag(measure).over(w)).alias("__gap_prev"),
    )
    joined = df.join(runs, on=measure, how="inner")
    is_first = F.col(key).eqNullSafe(F.col("__first_key")) & (F.col(key).isNull() == F.col("__first_null"))
    is_last = F.col(key).eqNullSafe(F.col("__last_key")) & (F.col(key).isNull() == F.col("__last_null"))
    return joined.select(
        *df.columns,
        F.when(is_last, F.col("__gap_next")).otherwise(F.lit(0)).cast("bigint").alias("delta_next"),
        F.when(is_first, F.col("__gap_prev")).otherwise(F.lit(0)).cast("bigint").alias("delta_prev"),
    )


def window_deltas(df: DataFrame, key: str, measure: str = "n") -> DataFrame:
    """The same gaps with a plain global window; for small inputs and as a check."""
    w = Window.orderBy(F.col(measure).asc(), F.col(key).asc_nulls_last())
    return df.select(
        *df.columns,
        (F.lead(measure).over(w) - F.col(measure)).cast("bigint").alias("delta_next"),
        (F.col(measure) - F.lag(measure).over(w)).cast("bigint").alias("delta_prev"),
    )
