"""Phrases that occur more often than their parts suggest, by the stripes pattern.

Phrases are counted length by length.  Every prefix keys a stripe: a counter of
the words that follow it.  Each task builds the stripes of its texts, and stripes
of the same prefix are then added up word by word.  The merged stripes hold all
that is needed: the extensions of a prefix, the totals of shorter phrases, and
the largest count among the phrases that contain a phrase.

A phrase is at most as frequent as its parts, so longer phrases are only counted
where both of their shorter parts are frequent.  This changes no count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.word_hashes import byte_set, hash_words
from strata.session import read_table

#: Phrases never reach over one of these.
BREAK = re.compile(rb"[.,;:!?\n-\r]")
IS_BREAK = byte_set(*b".,;:!?\n\x0b\x0c\r")
IS_WORD = ~(IS_BREAK | byte_set(*b" \t"))
#: Bytes of text counted at once; a stretch without breaks is never cut.
PIECE = 8 << 20
#: Words whose stripes are merged in one group, about.
SHARD_WORDS = 2_000_000
#: Bits of the table that tells frequent phrases; with more phrases it lets some rare ones through, which are dropped later.
KNOWN_BITS = 26
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
STRIPES = "shard int, prefix array<long>, entries array<int>, next array<long>, n array<int>"


def _chained(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases, from those of their prefixes and last words."""
    value = (prefix ^ (prefix >> np.uint64(32))) * MULTIPLIER + word
    return value ^ (value >> np.uint64(29))


class Words:
    """The words of some texts in order, each with a key that also depends on the language."""

    def __init__(self, languages: list[str], texts: list[bytes]):
        self.raw = np.frombuffer(b"\n".join(texts), np.uint8)
        self.languages = languages
        value, self.start, self.stop = hash_words(self.raw, IS_WORD)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, self.start, "right")
        seeds = {name: xxhash.xxh64_intdigest(name.encode()) for name in set(languages)}
        self.key = _chained(np.array([seeds[name] for name in languages], np.uint64)[self.text], value)
        breaks = np.cumsum(IS_BREAK[self.raw], dtype=np.int32)
        #: Whether the next word follows without a break.
        self.goes_on = np.append(breaks[self.start[1:]] == breaks[self.stop[:-1] - 1], False)[: len(self.key)]

    def phrases(self, length: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix key and last word of every phrase of ``length`` words whose two parts of one word less are known."""
        count, key = len(self.key) - length + 1, self.key
        if count <= 0:
            return key[:0], key[:0]
        for i in range(1, length - 1):
            key = _chained(key[:-1], self.key[i:])
        frequent = _is_known(known, key)
        whole = np.logical_and.reduce([self.goes_on[i : i + count] for i in range(length - 1)])
        at = np.flatnonzero(whole & frequent[:-1] & frequent[1:])
        return key[at], self.key[at + length - 1]


def _is_known(known: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key >> np.uint64(64 - KNOWN_BITS)
    return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _known_table(keys: DataFrame) -> np.ndarray:
    """One bit per hash bucket, set where ``keys`` has one: 8 MB, however many keys there are."""
    place = F.shiftrightunsigned("key", 64 - KNOWN_BITS)
    parts = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits"))
    table = np.zeros(1 << (KNOWN_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        table[part * len(bits) : (part + 1) * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """Lower-cased texts in portions of bounded size; long ones are cut at breaks, where no phrase is lost."""
    languages, texts, size = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text, at = (text.as_py() or b"").lower(), 0
            while at < len(text):
                cut = BREAK.search(text, at + PIECE - size)
                end = cut.end() if cut else len(text)
                languages.append(name)
                texts.append(text[at:end])
                size, at = size + end - at, end
                if size >= PIECE:
                    yield Words(languages, texts)
                    languages, texts, size = [], [], 0
    if texts:
        yield Words(languages, texts)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word: ``lang, word, key, n``; ``texts`` has ``lang`` and ``text`` (binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _pieces(batches):
            order = np.argsort(words.key)
            first = _runs(words.key[order])
            n = np.diff(first, append=len(order))
            first = order[first]
            names = [words.languages[t] for t in words.text[first].tolist()]
            spans = [words.raw[a:b].tobytes() for a, b in zip(words.start[first].tolist(), words.stop[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(spans, pa.binary()).cast(pa.string()), pa.array(words.key[first].view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])

    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def merged_stripes(texts: DataFrame, length: int, known: np.ndarray, common: np.ndarray, shards: int, least: int) -> DataFrame:
    """Phrases of ``length`` words with at least ``least`` occurrences: ``key, prefix, next, n``.

    Stripes are dealt to ``shards`` groups by prefix.  Those of ``common``
    prefixes (sorted), which would be too long for one group, are dealt by next
    word instead, so that each group merges its share of them.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _pieces(batches):
            prefix, following = words.phrases(length, known)
            order = np.lexsort((following, prefix))
            prefix, following = prefix[order], following[order]
            first = _runs(prefix, following)
            n = np.diff(first, append=len(order))
            prefix, following = prefix[first], following[first]
            wide = np.isin(prefix, common)
            shard = (np.where(wide, _chained(prefix, following), prefix * MULTIPLIER) >> np.uint64(33)).astype(np.int64) % shards
            order = np.argsort(shard, kind="stable")
            shard, prefix, following, n = shard[order], prefix[order], following[order], n[order]
            stripe = _runs(shard, prefix)
            group = _runs(shard)
            entries = np.diff(stripe, append=len(shard))
            by_stripe = np.append(np.searchsorted(stripe, group), len(stripe)).astype(np.int32)
            by_entry = np.append(group, len(shard)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard[group].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(by_stripe), pa.array(prefix[stripe].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(by_stripe), pa.array(entries.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(by_entry), pa.array(following.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(by_entry), pa.array(n.astype(np.int32))),
                ],
                ["shard", "prefix", "entries", "next", "n"],
            )

    def merge(shard: pa.Table) -> pa.Table:
        flat = {name: pc.list_flatten(shard[name]).to_numpy() for name in ("prefix", "entries", "next", "n")}
        prefix, following = np.repeat(flat["prefix"], flat["entries"]), flat["next"]
        order = np.lexsort((following, prefix))
        prefix, following = prefix[order], following[order]
        first = _runs(prefix, following)
        n = np.add.reduceat(flat["n"][order], first, dtype=np.int64) if len(first) else flat["n"].astype(np.int64)
        first, n = first[n >= least], n[n >= least]
        prefix, following = prefix[first], following[first]
        key = _chained(prefix.view(np.uint64), following.view(np.uint64)).view(np.int64)
        return pa.table({"key": key, "prefix": prefix, "next": following, "n": n})

    return texts.mapInArrow(build, STRIPES).groupBy("shard").applyInArrow(merge, "key long, prefix long, next long, n long")


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, and the word count of each language.

    A phrase row has ``lang, words`` (their keys), ``phrase`` (the words joined by spaces) and ``n``.
    """
    counted = stored(count_words(texts), "words")
    totals = stored(counted.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    total = totals.agg(F.sum("total")).first()[0] or 0
    shards = max(256, total // SHARD_WORDS)
    words = counted.where(F.col("n") >= least)
    level = words.select("lang", F.array("key").alias("words"), F.col("word").alias("phrase"), "key", "n")
    levels = [level]
    for length in range(2, longest + 1):
        # Fewer than ``shards`` prefixes can have more than their share of all words.
        common = [r.key for r in level.where(F.col("n") > total // shards).select("key").collect()]
        found = merged_stripes(texts, length, _known_table(level), np.sort(np.array(common, np.int64).view(np.uint64)), shards, least)
        prefixes = level.select(F.col("key").alias("prefix"), "lang", "words", "phrase")
        named = found.join(prefixes, "prefix").join(words.select(F.col("key").alias("next"), "word"), "next")
        level = stored(named.select("lang", F.array_append("words", F.col("next")).alias("words"), F.concat_ws(" ", "phrase", "word").alias("phrase"), "key", "n"), "phrases")
        levels.append(level)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.drop("key"), totals


def collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", longest: int = 4, least: int = 30, contained: int = 80) -> DataFrame:
    """Score the phrases of two to ``longest`` words that occur at least ``least`` times in their language.

    One row per phrase: ``lang, phrase, a`` (its occurrences), ``l, r, n`` and
    ``score``.  Cut in two, a phrase scores ``2000000 * a / (l + r)``, rounded
    down, where ``l`` and ``r`` count the occurrences of the first and the second
    part; the cut with the lowest score counts, the earliest of equal ones.
    ``n`` is the number of words in the language.  Phrases are left out if a
    longer frequent phrase around them has ``contained`` per cent of their
    occurrences or more.

    Words are runs without spaces and tabs, with A-Z in lower case; phrases do not reach over
    ``. , ; : ! ?`` or line breaks.  A NULL language is ``und``; NULL and empty
    texts have no words.  Rows that repeat count again, other columns are
    ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).cast("binary").alias("text"))
    phrases, totals = frequent_phrases(texts, longest, least)
    size = F.size("words")
    # The largest count among longer phrases is found one word longer: any phrase around those is rarer still.
    inner = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words")
    around = phrases.where(size > 2).select(inner, "n").groupBy("words").agg(F.max("n").alias("around"))
    kept = phrases.where(size > 1).join(around, "words", "left").where(F.coalesce(100 * F.col("around") < contained * F.col("n"), F.lit(True)))
    cuts = kept.select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    first = phrases.select(F.col("words").alias("first"), F.col("n").alias("l"))
    second = phrases.select(F.col("words").alias("second"), F.col("n").alias("r"))
    cuts = cuts.withColumn("first", F.slice("words", 1, F.col("k"))).withColumn("second", F.slice("words", F.col("k") + 1, size - F.col("k")))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)").alias("score")
    scored = cuts.join(first, "first").join(second, "second").select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of ``documents`` that score highest in each language."""
    found = collocations(read_table(spark, folder, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where("rank <= 2000")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
