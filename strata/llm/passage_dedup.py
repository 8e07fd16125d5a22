"""Repeated passages across documents, by content-defined chunking.

A gear hash rolls over the text and depends on its last few bytes only.  A
chunk starts at every word where this hash is smallest among its neighbours, so
the same passage is cut the same way wherever it stands, whatever was inserted
before it.  Chunks with equal digests are repeats, in several documents or in
one, and neighbouring ones are joined to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import free_name, stored
from strata.session import read_table

#: Bytes the rolling hash depends on.
MEMORY = 16
#: A chunk starts where the hash is smallest among this many words on both sides.
NEAR = 3
#: Repeated chunks in a row count as a passage from this many words on.  The
#: ends of a passage lie in chunks that hold other text too, so a passage of 50
#: words gives somewhat fewer.
LEAST_WORDS = 22
#: Bytes of text cut at once; a longer document is cut by itself.
PIECE = 1 << 20
GEAR = np.random.default_rng(9).integers(0, 1 << 63, 256, dtype=np.uint64)
GEAR[0] = 0


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last ``MEMORY`` bytes, each shifted by its distance."""
    rolling = GEAR[raw]
    reach = 1
    while reach < MEMORY:
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint64(reach))
        reach *= 2
    return rolling


def chunk_starts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Numbers of the words that start a chunk, for each text given as words."""
    gap = bytes(MEMORY)  # keeps one text out of the next one's hashes
    joined = np.frombuffer(gap + gap.join(b" ".join(words) + b" " for words in texts), np.uint8)
    rolling = gear_hashes(joined)
    counts = np.array([len(words) for words in texts])
    lengths = np.array([len(w) + 1 for words in texts for w in words], np.int64)
    skip = np.repeat(np.arange(1, len(texts) + 1) * MEMORY, counts)
    begins = np.cumsum(lengths) - lengths + skip
    # Where a text has no words, its lone space still takes a byte.
    begins += np.repeat(np.cumsum(counts == 0), counts)
    place = np.arange(len(lengths)) + np.repeat(np.arange(len(texts)) * NEAR, counts) + NEAR
    values = np.full(len(lengths) + (len(texts) + 2) * NEAR, np.iinfo(np.uint64).max)
    values[place] = rolling[begins - 1]
    least = values.copy()
    for k in range(1, NEAR + 1):
        least[k:] = np.minimum(least[k:], values[:-k])
        least[:-k] = np.minimum(least[:-k], values[k:])
    lowest = (values == least)[place]
    ends = np.cumsum(counts)
    return [np.union1d([0], np.flatnonzero(lowest[e - n : e])) if n else np.empty(0, np.int64) for n, e in zip(counts, ends, strict=True)]


def chunks(docs: DataFrame, row_column: str, id_column: str, text_column: str) -> DataFrame:
    """All chunks: ``row, id, start, stop`` (in words, stop exclusive) and ``digest``."""
    source = docs.select(F.col(row_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size, texts = 0, 0, []
            for i in range(batch.num_rows):
                raw = batch.column(2)[i].as_py() or b""
                texts.append(raw.split())
                size += len(raw)
                if size < PIECE and i + 1 < batch.num_rows:
                    continue
                of, start, stop, digest = [], [], [], []
                for k, (words, firsts) in enumerate(zip(texts, chunk_starts(texts), strict=True)):
                    bounds = [*firsts.tolist(), len(words)]
                    start += bounds[:-1]
                    stop += bounds[1:]
                    of += [begin + k] * len(firsts)
                    digest += [xxhash.xxh3_64_digest(b" ".join(words[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)]
                rows = pa.array(of, pa.int64())
                digests = pa.array(np.frombuffer(b"".join(digest), np.int64))
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), digests]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "start", "stop", "digest"])
                begin, size, texts = i + 1, 0, []

    return source.mapInArrow(cut, f"row long, id {source.schema['id'].dataType.simpleString()}, start int, stop int, digest long")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """Find the passages that occur more than once, in several documents or in one.

    One row per passage and document: the id, ``start`` and ``stop`` in words
    (stop exclusive), ``n_words``, ``n_repeated`` (those of its words that an
    earlier document or an earlier part of this one has too), ``first_id`` (the
    smallest id that shares part of it) and ``spare``, the stretches to remove so
    that each chunk stays in its first place only.  Places rank by id, NULL last,
    then by row and start.

    Equal chunks are first reduced to one row per digest.  NULL, empty and
    unshared texts give no rows; rows that repeat an id are documents of their
    own.  ``row_column`` names a unique long per row, if there is one.
    """
    if row_column is None:
        row_column = free_name(docs, "row")
        docs = docs.withColumn(row_column, F.monotonically_increasing_id())
    cut = stored(chunks(docs, row_column, id_column, text_column), "chunks")
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "start")
    shared = cut.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select("digest", F.col("first.row").alias("first_row"), F.col("first.start").alias("first_start"), F.col("first.id").alias("first_id"))
    found = cut.join(stored(shared, "digests"), "digest")
    ordered = Window.partitionBy("row").orderBy("start")
    fresh = F.coalesce(F.col("start") != F.lag("stop").over(ordered), F.lit(True))
    runs = found.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(ordered))
    spare = F.when((F.col("row") != F.col("first_row")) | (F.col("start") != F.col("first_start")), F.struct("start", "stop"))
    passages = runs.groupBy("row", "run").agg(
        F.first("id").alias(id_column),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min("first_id").alias("first_id"),
        F.sort_array(F.collect_list(spare)).alias("spare"),
    )
    words = F.col("stop") - F.col("start")
    repeated = F.aggregate("spare", F.lit(0), lambda n, s: n + s["stop"] - s["start"])
    return passages.where(words >= LEAST_WORDS).select("row", id_column, "start", "stop", words.alias("n_words"), repeated.alias("n_repeated"), "first_id", "spare")


def cut_words(text: Column, spans: Column) -> Column:
    """Remove stretches of words, given as ``start, stop``, with the space after them."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        import re

        out = []
        for value, stretches in zip(texts, removed, strict=True):
            if value is not None and stretches is not None and len(stretches):
                begins = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", value)] + [len(value)]
                parts, at = [], 0
                for s in stretches:
                    parts.append(value[at : begins[s["start"]]])
                    at = begins[s["stop"]]
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pd.Series(out, dtype=object)

    return without(text, spans)


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with each repeated passage left in its first place only.

    All rows and columns stay; a document that holds nothing of its own ends up
    with an empty text.
    """
    row, spare = free_name(docs, "row"), free_name(docs, "spare")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    passages = repeated_passages(rows, id_column, text_column, row).where("n_repeated > 0")
    spans = passages.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.flatten(F.collect_list("spare"))).alias(spare))
    joined = rows.join(spans, row, "left")
    return joined.withColumn(text_column, cut_words(joined[text_column], joined[spare])).select(*[F.col(f"`{c}`") for c in docs.columns])


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that ``documents`` repeat, one row per passage and document."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("row", "spare")
