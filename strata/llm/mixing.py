"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Whole passes over the source come first;
what is left of the budget goes to the documents with the smallest random keys,
which are exponential with a rate equal to the document's quality weight, so
better documents tend to come first (Efraimidis and Spirakis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import free_name, stored
from strata.session import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix over words of all documents.
SHARE = 1.5
#: A source is read at most this many times.
PASSES = 2
#: Documents of one source whose keys are sorted together, about.
SLICE = 2000


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 1 and 2, higher for texts with fewer symbols and capitals."""
    odd = F.length(text) - F.length(F.translate(text, "#*$%&|<>!ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return F.coalesce(2 - F.least(F.lit(1.0), 4 * odd / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share out the words of the mix over the sources.

    ``sizes`` has ``source, size, n``, one row per source.  Sources in code
    point order, NULL last, weigh 3, 1, 2, repeating.  A target stops at
    ``PASSES`` times its source's size, and the excess goes to the others by
    weight.  All capped sources have the smallest caps per weight, so the final
    word count per unit of weight follows from running sums in that order.  The
    windows run over one row per source, not over documents.
    """
    named = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", PASSES * F.col("size"))
    level = F.col("cap") / F.col("weight")
    full_first = Window.orderBy(level, F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = SHARE * F.sum("size").over(everything)
    capped = F.coalesce(F.sum("cap").over(full_first), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_first), F.lit(0))
    rows = rows.withColumn("level", level).withColumn("rate", (budget - capped) / open_weight)
    # The first source that stays under its cap sets the rate for all from there on; of sources
    # with one level, it is the last, before which the fewest words are left.
    lowest = F.min(F.when(F.col("rate") <= F.col("level"), F.struct("level", (-F.col("rate")).alias("fall")))).over(everything)
    rate = -lowest["fall"]
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.col("weight") * rate, F.col("cap").cast("double")))
    return rows.select("source", F.col("size").alias("source_size"), "n", target.alias("target"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how many words of each document the mix takes.

    One row per input row: ``id, source, size, source_size, target, taken``.
    ``taken`` counts repeats: a document in ``p`` whole passes gives ``p`` times
    its size, plus its size again if it is among those chosen for the rest.  The
    last chosen document is taken in part, so each source meets its target to
    the word.  NULL and empty texts have size 0 and give nothing; a source
    without words has target 0.  An empty table gives no rows.

    Keys depend only on the id, the text and the seed, so reruns agree.  Rows
    that repeat both share a key and are taken in an arbitrary order, which
    changes nothing as they are alike.

    A source's documents are cut into many slices by key before sorting; sums
    per slice give each slice its start, so no task sorts a whole source.
    """
    text = F.col(text_column)
    draw = F.pmod(F.xxhash64(F.col(id_column), text, F.lit(8)), F.lit(1 << 52))
    key = -F.log((draw + 0.5) / float(1 << 52)) / quality_weight(text)
    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text).alias("size"), key.alias("key")), "mix")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))), "targets")
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    placed = rows.alias("s").join(targets.alias("t"), same).select("s.*", "t.source_size", "t.target", "t.n")
    # Keys are close to exponential with a rate of 1 to 2, so this spreads them almost evenly.
    placed = placed.withColumn("slice", F.floor((1 - F.exp(-1.8 * F.col("key"))) * F.ceil(F.col("n") / SLICE)))
    sums = placed.groupBy("source", "slice").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select("source", "slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    both = F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("s.slice") == F.col("b.slice"))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    chosen = F.greatest(F.lit(0), F.least("size", rest - F.col("begin") - F.col("inside")))
    taken = (passes * F.col("size") + chosen).cast("long")
    return ordered.alias("s").join(begins.alias("b"), both).select("id", "s.source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents that the mix takes, with ``taken_words``, the words to read of each.

    A document taken more than once stays one row; its ``taken_words`` exceed
    its size.  All columns are kept.
    """
    row, taken = free_name(docs, "row"), free_name(docs, "taken_words")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    shares = mix(rows, row, text_column, source_column).where("taken > 0").select(F.col("id").alias(row), F.col("taken").alias(taken))
    return rows.join(shares, row).drop(row)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` by source."""
    return mix(read_table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
