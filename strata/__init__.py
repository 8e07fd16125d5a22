"""strata: a Spark-native ELT toolkit for catalogue REST data.

The package turns a log of REST responses into flat link tables, lands them as
CSV, loads landed files into audited staging tables, promotes staged rows into
typed warehouse tables and builds reporting marts on top of them.  Every step
is a DataFrame or Structured Streaming job; no table's rows pass through the
driver, which only reads small bookkeeping such as batch ids.

Layout:

* ``functions``  column expressions (URL ids, number casts, CSV field split, JSON envelopes)
* ``operators``  DataFrame -> DataFrame building blocks (deltas, pivots, dedup, ranking)
* ``sources``    the response log, the landing area and the REST source
* ``plans``      the queries: extraction, landing, promotion, marts and audits
* ``streaming``  incremental versions driven by Structured Streaming
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
