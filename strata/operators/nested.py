"""Generic helpers for nested documents: explode child arrays, flatten structs.

These turn any parsed JSON frame into the flat, positional shape of a landed
CSV file: one row per array element tagged with its parent's columns, nested
objects as dotted column names such as ``stat.name``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def explode_children(df: DataFrame, array_col: str, parent_cols: Sequence[str]) -> DataFrame:
    """One row per element of ``array_col`` with the parent's columns.

    Struct elements become columns (``inline``); an empty or NULL array gives
    no rows.
    """
    element = df.schema[array_col].dataType.elementType
    if isinstance(element, T.StructType):
        return df.select(*parent_cols, F.inline(F.col(array_col)))
    return df.select(*parent_cols, F.explode(F.col(array_col)).alias(array_col))


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaves(field.dataType, path))
        else:
            out.append(path)
    return out


def _path_col(path: tuple[str, ...]) -> Column:
    col = F.col(f"`{path[0]}`")
    for name in path[1:]:
        col = col.getField(name)
    return col


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct columns as flat columns named by their path (``stat.name``).

    The result is one projection, so nothing is materialised; refer to the
    dotted names with back-quotes.
    """
    return df.select(*[_path_col(p).alias(sep.join(p)) for p in _leaves(df.schema)])


def rename_drop(df: DataFrame, renames: Mapping[str, str] | None = None, drops: Sequence[str] = ()) -> DataFrame:
    """Rename columns, then drop the unneeded ones."""
    out = df.withColumnsRenamed(dict(renames or {}))
    return out.drop(*drops) if drops else out


def union_chunks(chunks: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns are NULL."""
    if not chunks:
        raise ValueError("no frames to concatenate")
    out = chunks[0]
    for chunk in chunks[1:]:
        out = out.unionByName(chunk, allowMissingColumns=True)
    return out
