"""UTC calendar parts of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_second(ts: Column | str) -> Column:
    """A TIMESTAMP cut down to its whole UTC second."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND)))
