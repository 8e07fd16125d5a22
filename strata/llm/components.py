"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; self-links and NULL ends are
    ignored.  Returns ``node, component`` for every linked node that is not
    itself the smallest of its component; no links give no rows.

    Each round points all larger ends of a node's links at its smallest
    neighbour, then links the smaller ends among themselves in the same way, so
    the number of rounds grows with the logarithm of the longest path.  Smallest
    neighbours are aggregated before the join, whose large side Spark may split,
    so a node with a large share of all links is no bottleneck.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "links")
    while not _settled(pairs):
        raised = (
            pairs.join(_smallest(pairs).withColumnRenamed("a", "b"), "b", "left")
            .select("a", F.coalesce("least", "b").alias("b"))
            .distinct()
        )
        raised = stored(raised, "links")
        met = raised.join(_smallest(raised), "a")
        ends = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        pairs = stored(met.select(ends.alias("p")).select("p.*").where("a <> b").distinct(), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("least"))


def _settled(pairs: DataFrame) -> bool:
    """Whether every node has one link at most, and leads to a node that has none."""
    upper = pairs.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("links"))
    lower = pairs.select(F.col("b").alias("node"), F.lit(1).alias("links")).distinct()
    return upper.unionByName(lower).groupBy("node").agg(F.sum("links").alias("links")).where("links > 1").count() == 0
