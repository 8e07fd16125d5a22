"""Ranked search for the words of many queries at once, by hashed max-sketches.

A word's impact on a document grows with its occurrences and shrinks with the
document's length.  Each document folds the impacts of its words into a sketch
of fixed width: every cell keeps the largest impact of the words hashed to it.
Looking up a query's words in the sketch therefore gives an upper bound of the
document's score.  Documents are scored exactly in descending order of their
bounds, until no bound reaches the lowest score still in the result.

The sketches live only as long as the texts they belong to are in memory, so
the documents are read twice, once for the statistics and once for the search,
and nothing of their size is written or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.word_hashes import byte_set, hash_words
from strata.session import read_table

IS_WORD = byte_set(*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256))
#: Documents sketched together; their number must fit into the bits that ``TERM_BITS`` leave.
DOCS = 256
#: A word is known by this many bits of its hash.
TERM_BITS = 56
#: Bytes of text sketched together, about; a longer document is sketched by itself.
PIECE = 4 << 20
#: Cells of a sketch, as a power of two.
CELL_BITS = 12
#: Query words searched for in one pass over the documents, about.
BLOCK_TERMS = 500_000


def terms(text: bytes) -> np.ndarray:
    """The words of a text (letters, digits and non-ASCII characters, A-Z in lower case) as 56-bit numbers."""
    return hash_words(np.frombuffer(text.lower(), np.uint8), IS_WORD)[0] >> np.uint64(64 - TERM_BITS)


class Texts:
    """The distinct words of up to ``DOCS`` texts with their counts, ordered by text and word."""

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
        value, start, _ = hash_words(raw, IS_WORD)
        edges = np.searchsorted(start, np.cumsum([0] + [len(t) + 1 for t in texts]))
        self.lengths = np.diff(edges)
        keys = np.repeat(np.arange(len(texts), dtype=np.uint64), self.lengths) << np.uint64(TERM_BITS) | value >> np.uint64(64 - TERM_BITS)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys = keys[first]
        self.counts = np.diff(first, append=len(keys))
        self.doc = (self.keys >> np.uint64(TERM_BITS)).astype(np.int64)
        self.terms = self.keys & np.uint64((1 << TERM_BITS) - 1)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Texts]]:
    """Ids and words of the documents, a bounded number at a time."""
    for batch in batches:
        begin, size, texts = 0, 0, []
        for i in range(batch.num_rows):
            texts.append(batch.column(1)[i].as_py() or b"")
            size += len(texts[-1])
            if size >= PIECE or len(texts) == DOCS or i + 1 == batch.num_rows:
                yield batch.column(0).slice(begin, len(texts)), Texts(texts)
                begin, size, texts = i + 1, 0, []


def _statistics(source: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, words in all, and how many documents hold each word of the sorted ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(len(vocabulary) + 1, np.int64), 0, 0
        for _, texts in _pieces(batches):
            documents += int(np.count_nonzero(texts.lengths))
            words += int(texts.lengths.sum())
            place = np.searchsorted(vocabulary, texts.terms)
            known = np.append(vocabulary, ~np.uint64(0))[place] == texts.terms
            holding += np.bincount(place[known], minlength=len(holding))
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found.tolist()]), pa.array([documents, words, *holding[found].tolist()])], ["what", "n"])

    sums = dict(source.mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(vocabulary))], np.int64)


class Queries:
    """The weighted words of a bounded block of queries."""

    def __init__(self, words: list[np.ndarray], weights: list[np.ndarray], documents: int, total: int):
        self.begin = np.cumsum([0] + [len(w) for w in words])
        self.terms = np.concatenate(words)
        self.weights = np.concatenate(weights)
        self.cells = (self.terms >> np.uint64(TERM_BITS - CELL_BITS)).astype(np.int64)
        self.documents, self.total = documents, total

    def impacts(self, texts: Texts) -> np.ndarray:
        """What each distinct word of the texts would add to a score per unit of weight."""
        length = np.array([50 + 50 * n * self.documents // self.total for n in texts.lengths.tolist()], np.int64)
        return 1_000_000_000 * texts.counts // (1000 * texts.counts + 20 * length[texts.doc])

    def bounds(self, texts: Texts, impacts: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores, one row per query, from the sketches of the texts."""
        cell = (texts.terms >> np.uint64(TERM_BITS - CELL_BITS)).astype(np.int64)
        place = cell * len(texts.lengths) + texts.doc
        first = np.flatnonzero(np.diff(place, prepend=-1))
        sketches = np.zeros((1 << CELL_BITS, len(texts.lengths)), np.int64)
        sketches.ravel()[place[first]] = np.maximum.reduceat(impacts, first)
        out = np.empty((len(self.begin) - 1, len(texts.lengths)), np.int64)
        for i in range(len(out)):
            at = slice(self.begin[i], self.begin[i + 1])
            out[i] = self.weights[at] @ sketches[self.cells[at]]
        return out

    def scores(self, texts: Texts, impacts: np.ndarray, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Exact scores of some pairs of a query and a text."""
        size = self.begin[query + 1] - self.begin[query]
        pair = np.repeat(np.arange(len(query)), size)
        word = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + self.begin[query][pair]
        wanted = doc[pair].astype(np.uint64) << np.uint64(TERM_BITS) | self.terms[word]
        place = np.minimum(np.searchsorted(texts.keys, wanted), len(texts.keys) - 1)
        added = np.where(texts.keys[place] == wanted, impacts[place] * self.weights[word], 0)
        return np.add.reduceat(added, np.cumsum(size) - size)


def _searcher(queries: Queries, names: pa.Array, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that finds the ``best`` documents of each query among those of one task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, least = None, np.ones(len(names), np.int64)
        for ids, texts in _pieces(batches):
            if not len(texts.keys):
                continue
            impacts = queries.impacts(texts)
            bounds = queries.bounds(texts, impacts)
            by_bound = np.argsort(-bounds, axis=1, kind="stable")
            begin = 0
            while begin < bounds.shape[1]:
                some = by_bound[:, begin : begin + best]
                query, column = np.nonzero(np.take_along_axis(bounds, some, axis=1) >= least[:, None])
                if not len(query):
                    break
                doc = some[query, column]
                score = queries.scores(texts, impacts, query, doc)
                good = score >= least[query]
                found = pa.table({"query": query[good], "score": score[good], "id": ids.take(pa.array(doc[good]))})
                result = _best(found if result is None else pa.concat_tables([result, found]), best)
                kept, count = result["query"].to_numpy(), np.bincount(result["query"].to_numpy(), minlength=len(names))
                full = np.flatnonzero(count == best)
                least[full] = result["score"].to_numpy()[np.searchsorted(kept, full, "right") - 1]
                begin += best
        if result is not None:
            for batch in result.combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays([names.take(batch["query"]), batch["id"], batch["score"]], ["item", "id", "score"])

    return search


def _best(found: pa.Table, best: int) -> pa.Table:
    """The first rows of each query by descending score, then by id."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < best))


def query_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The distinct words of each item: ``item, terms``.  Rows with one id (also NULL) are one item."""
    source = items.select(F.col(id_column).alias("item"), F.col(text_column).cast("binary").alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.unique(terms(text or b"")).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.int64()))], ["item", "terms"])

    rows = source.mapInArrow(split, f"item {source.schema['item'].dataType.simpleString()}, terms array<long>")
    return rows.groupBy("item").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms")).where(F.size("terms") > 0)


def search(docs: DataFrame, items: DataFrame, best: int = 50, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find the ``best`` documents for every item: ``item_column, rank, id_column, score``.

    With N documents that have words, L words in all, a document of n words has
    the length ``m = 50 + 50 * n * N div L``.  A word that ``df`` documents hold weighs
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and, with ``tf`` occurrences,
    adds ``w * (1000000000 * tf div (1000 * tf + 20 * m))`` to the score.  Only
    scores above 0 count; equal ones rank by id, NULL last.

    NULL and empty texts have no words, as documents and as items, and give no
    rows; neither does an empty table.  Repeated documents rank one after the
    other.  Other columns are ignored.  Items are searched for in blocks, each in
    one pass, so they may be many.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    wanted = stored(query_terms(items, item_column, item_text_column), "queries")
    total = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_TERMS))
    item_type, id_type = (f.dataType.simpleString() for f in (wanted.schema["item"], source.schema["id"]))
    schema = f"item {item_type}, id {id_type}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).toArrow()
        if not rows.num_rows:
            continue
        words = [np.array(t, np.uint64) for t in rows["terms"].to_pylist()]
        vocabulary = np.unique(np.concatenate(words))
        documents, length, holding = _statistics(source, vocabulary)
        if not length:
            continue
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        queries = Queries(words, [weight[np.searchsorted(vocabulary, w)] for w in words], documents, length)
        part = source.mapInArrow(_searcher(queries, rows["item"].combine_chunks(), best), schema)
        found = part if blocks == 1 else found.unionByName(stored(part, "found"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 ``documents`` that match each ``benchmark`` item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
