"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set, so similar texts get fingerprints that differ in few bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import hamming
from strata.llm.components import connected_components
from strata.llm.storage import free_name, stored
from strata.session import read_table

#: Seed of the shingle hash.
SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Vantage fingerprints are chosen from this many for each shard, taken in hash order.
SAMPLE = 64
#: Fingerprints that a shard owns at least, about.
SHARD = 8192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) words of ``text``, as a signed 64-bit number.

    Words are runs without ASCII white space.  Fewer words than a shingle count
    as one shingle; no words (also NULL) give 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), COUNTED):
        spans = zip(starts[i : i + COUNTED].tolist(), ends[i : i + COUNTED].tolist(), strict=True)
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], SEED) for s, e in spans])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def linked_groups(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one long column ``fingerprint`` without repeats.
    Returns ``fingerprint, root`` for those that reach a smaller one.

    A vantage-point tree, built from a sample, deals the fingerprints out to
    shards; those near a border also visit the shards across it.  Shards and
    sample grow with the square root of the count, so that visits stay rare and
    the driver holds little (4 MB for ten billion fingerprints).  Each
    shard searches its own tree and reports one link per linked fingerprint
    rather than all pairs, and the links are then joined across shards.
    """
    count = fingerprints.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / max(SHARD, 8 * math.isqrt(count)))))
    sample = fingerprints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(max(SHARD, SAMPLE << depth)).collect()
    tree = hamming.build_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth) if count else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, group, own in hamming.route(values, tree, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(group), shard)), pa.array(group.view(np.int64)), pa.array(own)], ["shard", "fingerprint", "own"])

    def search(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy()
        order = np.argsort(values)
        values = values[order]
        first = hamming.local_groups(values.view(np.uint64), table["own"].to_numpy()[order], max_bits)
        linked = first != np.arange(len(values))
        return pa.table({"a": values[linked], "b": values[first[linked]]})

    dealt = fingerprints.mapInArrow(deal, "shard long, fingerprint long, own boolean")
    links = dealt.groupBy("shard").applyInArrow(search, "a long, b long")
    return connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint every document and name the group it is linked to.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id among all documents reachable over links,
    itself included.  Documents without words share fingerprint zero.  NULL ids
    are never the smallest; a group of only NULL ids has component NULL.
    Repeated rows stay repeated, other columns are ignored, and an empty table
    gives no rows.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle).alias("fingerprint")), "simhash")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash")
    linked = nodes.join(linked_groups(nodes.select("fingerprint"), max_bits), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    named = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select(F.col("id").alias(id_column), shown, "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each linked group: that with the smallest id.

    Documents without words form one group.  Of rows that repeat the smallest
    id, one stays; NULL ids stay only in groups without any other.  All columns
    are kept as they are.
    """
    row, mark = free_name(docs, "row"), free_name(docs, "fingerprint")
    marked = stored(docs.withColumn(row, F.monotonically_increasing_id()).withColumn(mark, fingerprint_column(F.col(text_column), shingle)), "simhash")
    rows = marked.select(F.col(row).alias("row"), F.col(mark).alias("fingerprint"), F.col(id_column).alias("id"))
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min(rank).alias("least"), F.count("*").alias("n")), "simhash")
    linked = nodes.join(linked_groups(nodes.select("fingerprint"), max_bits), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("least").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    kept = linked.join(groups.select("root", F.col("kept.row").alias("kept")), "root").select("fingerprint", "kept")
    extra = stored(rows.join(kept, "fingerprint").where("row <> kept").select(F.col("row").alias(row)), "simhash")
    return marked.join(extra, row, "left_anti").select(*[marked[f"`{c}`"] for c in docs.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
