"""Casts of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_number(value: Column | str) -> Column:
    """Text read as a decimal and rounded half away from zero; NULL if not a number.

    Outer spaces are allowed.  ``'45'`` and ``'45.0'`` give 45, ``'45.5'``
    gives 46 and ``'-45.5'`` gives -46.
    """
    return F.trim(_c(value)).try_cast("decimal(38,0)").try_cast("bigint")


def is_bad_number(value: Column | str) -> Column:
    """True for non-NULL text that ``decimal_number`` cannot read."""
    v = _c(value)
    return v.isNotNull() & decimal_number(v).isNull()


def whole_number(value: Column | str, what: str = "value") -> Column:
    """``decimal_number`` that fails the job on non-numeric text.

    NULL stays NULL.  Any other text that is not a number raises an error
    naming the offending text, so a bad delivery never reaches a table.
    """
    v = _c(value)
    return F.when(
        is_bad_number(v),
        F.raise_error(F.concat(F.lit(f"non-numeric {what}: '"), v, F.lit("'"))).cast("bigint"),
    ).otherwise(decimal_number(v))


def integer_text(value: Column | str) -> Column:
    """Text made only of an optional sign and digits, as a BIGINT; else NULL."""
    v = _c(value)
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))
