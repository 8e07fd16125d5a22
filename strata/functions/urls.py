"""Resource ids taken from REST URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numbers import integer_text


def url_id(url: Column | str) -> Column:
    """The second-to-last ``/``-separated piece of a URL, as text.

    Resource URLs end in ``/<id>/``, so ``…/item/25/`` gives ``25`` and
    ``…/category/3/?offset=0&limit=2000`` gives ``3``.  A URL without the
    trailing slash gives its parent segment (``…/v2/cohort`` gives ``v2``).
    """
    return F.split_part(F.col(url) if isinstance(url, str) else url, F.lit("/"), F.lit(-2))


def url_id_number(url: Column | str) -> Column:
    """``url_id`` as a whole number, NULL when that piece is not all digits."""
    return integer_text(url_id(url))
