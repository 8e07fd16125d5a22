"""Deliveries and the distinct-row rules of promotion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delivery_of(filename: Column | str = "filename") -> Column:
    """The delivery of a staged row: its filename up to the last ``/``.

    Files of one dataset under one date folder form one delivery.
    """
    col = F.col(filename) if isinstance(filename, str) else filename
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)


def join_deliveries(rows: DataFrame, deliveries: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with a table that has one short row per delivery.

    One delivery can hold most of a table, so rows are never gathered by it:
    the deliveries are sent to the rows.
    """
    return rows.join(F.broadcast(deliveries), "delivery", how)


def dataset_of(path: Column | str = "filename") -> Column:
    """The first ``/``-separated segment of a landed or staged path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.split_part(col, F.lit("/"), F.lit(1))


def distinct_per_delivery(df: DataFrame, columns: Sequence[str], keep_delivery: bool = False) -> DataFrame:
    """Warehouse rows: repeated rows inside one delivery kept once, NULL equal
    to NULL; rows repeated across deliveries stay repeated.

    The distinct runs on (delivery, row), so a hot business value is spread
    over the whole cluster by its other columns.
    """
    out = df.select(delivery_of("filename").alias("delivery"), *columns).distinct()
    return out if keep_delivery else out.drop("delivery")


def distinct_overall(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct business row once over all deliveries, NULL equal to NULL."""
    return df.select(*columns).distinct()
