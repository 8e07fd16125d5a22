"""Positional inverted index over documents, and phrase search in it.

The index is a table.  Documents are packed into shards of a few megabytes; for
each shard there is one row per term with all its positions, and one row per
document with the stretch of positions it covers.  Phrases are found shard by
shard: from the positions of a phrase's rarest term, the phrase's start is
derived, and the lists of the other terms, shifted by their offsets, are
intersected with these starts in order of rarity.

Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
case, kept as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import free_name, stored, stored_for_now
from strata.llm.word_hashes import byte_set, hash_words
from strata.session import read_table

#: Bytes of text in a shard, about; a longer document has a shard of its own.
SHARD_BYTES = 2 << 20
#: Marks the rows that describe documents instead of terms.
DOCUMENT = 0
#: Words of a phrase item sent to the executors as one row; longer items are cut into overlapping rows.
ITEM_WORDS = 2000
#: Phrase words searched for in one pass over the index, about: 4 MB of hashes.
BLOCK_WORDS = 500_000
#: Candidate starts held in memory at once.
CANDIDATES = 1 << 20

IS_WORD = byte_set(*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256))


def terms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each term of a text, in order."""
    return hash_words(np.frombuffer(text.lower(), np.uint8), IS_WORD)[:2]


def _shard_rows(shard: int, ids: pa.Array, texts: list[bytes], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The term rows and document rows of one shard."""
    value, first = terms(b"\n".join(texts))
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    edges = np.searchsorted(first, begins)
    counts = np.diff(edges)
    position = np.arange(len(value)) + np.repeat(np.arange(len(texts)), counts)  # a free position parts documents
    order = np.argsort(value, kind="stable")
    value, position = value[order], position[order]
    heads = np.flatnonzero(np.diff(value, prepend=np.uint64(0)))
    lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(value)).astype(np.int32)), pa.array(position.astype(np.int32)))
    n, blank = len(heads), pa.nulls(len(heads), ids.type)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, shard)), pa.array(value[heads].view(np.int64)), lists, blank, pa.nulls(n, pa.int64())], schema=schema)
    starts = pa.array((edges[:-1] + np.arange(len(texts))).astype(np.int32))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1).astype(np.int32)), starts)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(texts), shard)), pa.array(np.full(len(texts), DOCUMENT)), lists, ids, pa.array(counts)], schema=schema)


def build_index(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Index all documents: ``shard, term, positions, id, n_words``.

    Document rows have term 0, their first position, id and word count; the
    last two are NULL for terms.  NULL texts have no words.  Repeated rows are
    separate documents.  Store the result before searching it more than once.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0)
            schema = pa.schema([("shard", pa.int64()), ("term", pa.int64()), ("positions", pa.list_(pa.int32())), ("id", ids.type), ("n_words", pa.int64())])
            begin, size, texts = 0, 0, []
            for i in range(batch.num_rows):
                texts.append(batch.column(1)[i].as_py() or b"")
                size += len(texts[-1])
                if size >= SHARD_BYTES or i + 1 == batch.num_rows:
                    yield from _shard_rows(shard, ids.slice(begin, i + 1 - begin), texts, schema)
                    shard, begin, size, texts = shard + 1, i + 1, 0, []

    return source.mapInArrow(index, f"shard long, term long, positions array<int>, id {source.schema['id'].dataType.simpleString()}, n_words long")


def phrase_items(items: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Hash the words of every item: ``item string, words array<long>``.

    Items without words are dropped; long ones become several rows that overlap
    so that each window of ``window`` words lies whole in one of them.
    """
    source = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = terms(text or b"")[0].view(np.int64)
                for i in range(0, max(1, len(words) - window + 1) if len(words) else 0, ITEM_WORDS - window + 1):
                    names.append(name)
                    rows.append(words[i : i + ITEM_WORDS])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(rows, pa.list_(pa.int64()))], ["item", "words"])

    return source.mapInArrow(cut, "item string, words array<long>")


class Phrases:
    """Distinct windows of a bounded block of items, ready to be searched for."""

    def __init__(self, rows: list[tuple[str | None, list[int]]], window: int):
        found: dict[tuple, set] = {}
        for item, words in rows:
            for i in range(max(1, len(words) - window + 1)):
                found.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.items = list(found.values())
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.vocabulary = np.unique(np.array([t for w in found for t in w], np.int64))
        self.words = np.full((len(found), window), -1, np.int64)
        for i, w in enumerate(found):
            self.words[i, : len(w)] = np.searchsorted(self.vocabulary, w)

    def search(self, keys: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase, start position) of matches in one shard.

        ``keys`` are the shard's postings, sorted: term number << 32 | position.
        """
        if not len(self.words):
            return
        begin = np.searchsorted(keys, np.arange(len(self.vocabulary) + 1, dtype=np.int64) << 32)
        counts = np.where(self.words >= 0, np.diff(begin)[self.words], np.iinfo(np.int64).max)
        by_rarity = np.argsort(counts, axis=1, kind="stable")
        rarest = np.take_along_axis(counts, by_rarity[:, :1], axis=1)[:, 0]
        live = np.flatnonzero(rarest)
        total = np.cumsum(rarest[live])
        while len(live):
            n = max(1, int(np.searchsorted(total, CANDIDATES, "right")))
            some, live, total = live[:n], live[n:], total[n:] - total[n - 1]
            phrase = np.repeat(some, rarest[some])
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(rarest[some]) - rarest[some], rarest[some])
            offset = by_rarity[phrase, 0]
            start = (keys[begin[self.words[phrase, offset]] + within] & 0xFFFFFFFF) - offset
            for k in range(1, self.words.shape[1]):
                offset = by_rarity[phrase, k]
                wanted = (self.words[phrase, offset] << 32) + start + offset
                at = np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)
                there = (keys[at] >= wanted - slop) & (keys[at] <= wanted + slop)
                there |= self.lengths[phrase] <= k  # a shorter phrase has no such term
                phrase, start = phrase[there], start[there]
            yield phrase, start


def find_phrases(index: DataFrame, items: DataFrame, id_column: str, text_column: str, window: int = 10, slop: int = 0) -> DataFrame:
    """Find every window of ``window`` consecutive item words in the indexed documents.

    An item of fewer words is one window.  With ``slop`` 0 the words must match
    as an exact phrase; otherwise each may lie up to ``slop`` words from its
    place.  Returns one row per document, ``id, n_words, matches``, where
    ``matches`` lists ``item, start, stop`` in words (stop exclusive), ordered
    and with overlapping windows of an item merged.

    The items are searched for in blocks of bounded size, one pass each.
    """
    spark = index.sparkSession
    rows = stored(phrase_items(items, id_column, text_column, window), "phrases")
    total = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    block = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    id_type = index.schema["id"].dataType.simpleString()
    found = None
    for i in range(blocks):
        phrases = Phrases([(r.item, r.words) for r in rows.where(block == i).collect()], window)
        vocabulary = spark.createDataFrame([(DOCUMENT,), *((int(t),) for t in phrases.vocabulary)], "term long")
        kept = index.join(F.broadcast(vocabulary), "term", "left_semi")
        part = kept.groupBy("shard").applyInArrow(_searcher(phrases, slop), f"shard long, place int, id {id_type}, n_words long, matches array<struct<item:string,start:int,stop:int>>")
        if blocks > 1:  # a stored result needs the block's phrases no longer
            part = stored(part, "found")
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("shard", "place").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
    return found.select("id", "n_words", "matches")


def _searcher(phrases: Phrases, slop: int):
    """The function that searches one shard's rows for a block of phrases."""

    def search(shard: pa.Table) -> pa.Table:
        term = shard["term"].to_numpy()
        is_doc = term == DOCUMENT
        docs = shard.filter(pa.array(is_doc)).combine_chunks()
        postings = shard.filter(pa.array(~is_doc)).combine_chunks()
        lists = postings["positions"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.empty(0, np.int64)
        number = np.searchsorted(phrases.vocabulary, term[~is_doc])
        keys = (np.repeat(number, sizes) << 32) | lists.flatten().to_numpy().astype(np.int64)
        keys.sort()
        order = np.argsort(docs["positions"].combine_chunks().flatten().to_numpy(), kind="stable")
        # An empty document shares no position: the free one after it parts it from the next.
        docs = docs.take(pa.array(order))
        first = docs["positions"].combine_chunks().flatten().to_numpy()
        words = docs["n_words"].to_numpy()
        spans: dict[int, dict] = {}
        for phrase, start in phrases.search(keys, slop) if len(keys) else ():
            stop = start + phrases.lengths[phrase]
            doc = np.searchsorted(first, start, "right") - 1
            whole = (doc >= 0) & (stop <= first[doc] + words[doc])
            for p, d, a, b in zip(phrase[whole].tolist(), doc[whole].tolist(), (start - first[doc])[whole].tolist(), (stop - first[doc])[whole].tolist(), strict=True):
                for item in phrases.items[p]:
                    spans.setdefault(d, {}).setdefault(item, []).append((a, b))
        matches = [_merged(spans[d]) if d in spans else [] for d in range(len(first))]
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.table({"shard": docs["shard"], "place": pa.array(np.arange(len(first)), pa.int32()), "id": docs["id"], "n_words": docs["n_words"], "matches": pa.array(matches, kind)})

    return search


def _merged(by_item: dict[str | None, list[tuple[int, int]]]) -> list[dict]:
    """Each item's windows with overlapping ones joined."""
    out = []
    for item, spans in sorted(by_item.items(), key=lambda x: (x[0] is not None, x[0])):
        last = None
        for start, stop in sorted(spans):
            if last and start <= last["stop"]:
                last["stop"] = max(last["stop"], stop)
            else:
                out.append(last := {"item": item, "start": start, "stop": stop})
    return out


def covered_words(matches: str = "matches"):
    """Number of words that lie in at least one match."""
    spans = F.sort_array(F.transform(matches, lambda m: F.struct(m.start.alias("start"), m.stop.alias("stop"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(seen, span):
        fresh = F.greatest(F.lit(0), span.stop - F.greatest(span.start, seen.upto))
        return F.struct((seen.n + fresh).alias("n"), F.greatest(seen.upto, span.stop).alias("upto"))

    return F.aggregate(spans, start, add, lambda seen: seen.n.cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Which benchmark items each document repeats, in runs of ten words.

    One row per document: the id, ``n_words``, ``n_hit`` (words inside any
    match), ``matches``.  Empty and NULL texts have no words and no matches; an
    empty benchmark matches nothing.  Benchmark rows with one id are one item,
    as are all with a NULL id.  Other columns are ignored.
    """
    index = stored(build_index(docs, id_column, text_column), "index")
    found = find_phrases(index, benchmark, item_column, item_text_column)
    return found.select(F.col("id").alias(id_column), "n_words", covered_words().alias("n_hit"), "matches")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Drop the documents that repeat ten words in a row, or a whole shorter item, of the benchmark."""
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    with stored_for_now(build_index(rows, row, text_column), "index") as index:
        found = find_phrases(index, benchmark, "item_id", "text")
        hit = stored(found.where(F.size("matches") > 0).select(F.col("id").alias(row)), "contaminated")
    return rows.join(hit, row, "left_anti").select(*[rows[f"`{c}`"] for c in docs.columns])


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all ``documents``, with a digest of the items found.

    ``items_sha256`` is taken over the item ids in string order, joined by
    commas; without any it is that of the empty string.
    """
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item"]))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
