"""Splitting one CSV line into its fields, inside the JVM.

A field is either a double-quoted run, in which commas are data and a doubled
quote stands for one quote, or any run of characters up to the next comma.
A quoted run followed by more text is not a quoted field and is kept as written.
The line is read with one comma put in front of it, so that every field is
exactly one match of "a comma, then a field": empty fields are kept (``,3``
has two fields) and no field is invented at the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*)'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def raw_csv_fields(line: Column | str) -> Column:
    """The fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(FIELD_PATTERN), 1)


def csv_field_count(line: Column | str) -> Column:
    """How many fields the line holds."""
    return F.size(raw_csv_fields(line))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def csv_fields(line: Column | str) -> Column:
    """The fields of a line as values: quotes removed, empty fields NULL.

    Nothing is trimmed and text such as ``NA`` stays text.
    """
    return F.transform(raw_csv_fields(line), _unquote)
