"""Encode texts as subword tokens by byte-pair merges, and decode them again.

Merging pairs one after the other is slow, so tokens are proposed and verified
instead.  The longest tokens that match, taken from left to right, are proposed
for all new words at once.  A sequence is what merging would give exactly if no
merge crosses the border of any two neighbours, which is checked for all pairs
at once.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

#: Bytes of text encoded together, about; a longer text is encoded by itself.
PIECE = 1 << 20
#: Words whose tokens are remembered before all are forgotten.
REMEMBERED = 1 << 18
#: Longer words are merged one by one.
SHORT = 32
NEVER = np.iinfo(np.int64).max
#: Added to the last byte of a word, so that it differs from the same byte elsewhere.
LAST = 256


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the others for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The tokens and merges of a ``tokenizer.json`` file whose tokens mark the ends of words.

    The file must ask for normal form C, lower case and a split by one pattern,
    followed by byte-level pair merging without a decoder; others raise ``ValueError``.
    """

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, self.suffix = data["model"], data["model"].get("end_of_word_suffix")
        steps = [s["type"] for s in (data["normalizer"] or {}).get("normalizers", [])]
        splits = [s for s in (data["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
        if model["type"] != "BPE" or not self.suffix or steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or data["decoder"]:
            raise ValueError("the vocabulary is not a lower-case BPE vocabulary with word ends")
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        vocabulary = model["vocab"]
        names = {i: t for t, i in (vocabulary | self.added).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self._read_merges(vocabulary, [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        self.known: dict[str, int] = {}
        self.forget()

    def _read_merges(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        size = len(self.names)
        #: The place in the list of merges that made a token (-1: a single byte), and its two parts.
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        spelled: dict[int, str] = {}
        for letter, byte in _byte_letters().items():
            spelled[vocabulary[letter]] = chr(byte)
            spelled[vocabulary[letter + self.suffix]] = chr(byte + LAST)
        self.first = {s: i for i, s in spelled.items()}
        self.base = np.array([self.first[chr(symbol)] for symbol in range(2 * LAST)])
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.rank[whole] >= 0 or max(self.rank[left], self.rank[right]) >= rank or not {left, right} <= spelled.keys():
                raise ValueError("the merges are not in the order in which tokens arise")
            self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
            self.merge[left, right] = rank, whole
            spelled[whole] = spelled[left] + spelled[right]
        made = np.flatnonzero(self.rank >= 0)
        pairs = self.left[made] << 32 | self.right[made]
        order = np.argsort(pairs)
        self.pairs, self.pair_rank, self.pair_whole = np.append(pairs[order], NEVER), np.append(self.rank[made][order], NEVER), np.append(made[order], 0)
        # A token that merging never gives, even for its own text, must not be proposed.
        made = made[np.argsort(self.rank[made])]
        reached = self.fits(self.left[made], self.right[made], self.rank[made])
        usable = dict.fromkeys(spelled, True)
        for token, good in zip(made.tolist(), reached.tolist(), strict=True):
            usable[token] = good and usable[int(self.left[token])] and usable[int(self.right[token])]
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in spelled.items():
            if usable[token]:
                self.tokens.add_word(text, token)
        self.tokens.make_automaton()

    def fits(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge (earlier than ``before``) joins the end of token ``a`` to the start of token ``b``.

        The two tokens are taken apart at their border, last merge first.  The
        parts that meet there at some moment must not have a merge of their own
        that comes before the one that joined them to their tokens.
        """
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if before is None else before.copy()
        while len(at):
            pair = a << 32 | b
            place = np.searchsorted(self.pairs, pair)
            crossed = (self.pairs[place] == pair) & (self.pair_rank[place] < limit)
            good[at[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~crossed & (np.maximum(rank_a, rank_b) >= 0)
            at, a, b, rank_a, rank_b = at[go], a[go], b[go], rank_a[go], rank_b[go]
            of_a = rank_a > rank_b
            # Of equal merges the leftmost goes first: one across the border before one inside b.
            limit = np.where(of_a, rank_a, rank_b + 1)
            a, b = np.where(of_a, self.right[a], a), np.where(of_a, b, self.left[b])
        return good

    def merged(self, symbols: str) -> list[int]:
        """Tokens of one word by merging its best-ranked pair, leftmost first, as long as there is one."""
        tokens = [self.first[s] for s in symbols]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue = [(*self.merge[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:], strict=False)) if pair in self.merge]
        queue = [(rank, i, whole, a, b) for rank, whole, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, whole, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue  # one of the two has been merged since
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens) and (found := self.merge.get((tokens[k], tokens[after[k]]))):
                    heapq.heappush(queue, (found[0], k, found[1], tokens[k], tokens[after[k]]))
        return [t for t in tokens if t >= 0]

    def merged_together(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`merged` for many short words, given one after the other: each round does one merge in every word.

        Returns the tokens of all words and their number by word.
        """
        tokens, word = self.base[symbols], np.repeat(np.arange(len(sizes)), sizes)
        done, of = [], []
        while len(tokens):
            pair = np.append(np.where(word[1:] == word[:-1], tokens[:-1] << 32 | tokens[1:], -1), -1)
            place = np.searchsorted(self.pairs, pair)
            rank = np.where(self.pairs[place] == pair, self.pair_rank[place], NEVER >> 32)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), begins)
            ready = best >> 32 == NEVER >> 32
            at = best[~ready] & 0xFFFFFFFF
            tokens[at] = self.pair_whole[place[at]]
            over = np.repeat(ready, np.diff(begins, append=len(word)))
            done.append(tokens[over])
            of.append(word[over])
            over[at + 1] = True
            tokens, word = tokens[~over], word[~over]
        order = np.argsort(np.concatenate(of), kind="stable")
        return np.concatenate(done)[order], np.bincount(np.concatenate(of), minlength=len(sizes))

    def forget(self) -> None:
        """Drop the tokens remembered for words; those added to the vocabulary by name stay."""
        self.known = {name: i for i, name in enumerate(self.added)}
        self.flat = np.array(list(self.added.values()), np.int32)
        self.sizes = np.ones(len(self.added), np.int64)

    def learn(self, words: list[str]) -> None:
        """Find and remember the tokens of new words."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(r) for r in raw])
        symbols = np.frombuffer(b"".join(raw), np.uint8).astype("<u2")
        symbols[ends - 1] += LAST
        text = symbols.tobytes().decode("utf-16-le")
        found = np.array(list(self.tokens.iter_long(text)), np.int64).reshape(-1, 2)
        word, tokens = np.searchsorted(ends, found[:, 0], "right"), found[:, 1]
        inside = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.zeros(len(words), bool)
        wrong[word[inside[~self.fits(tokens[inside], tokens[inside + 1])]]] = True
        lengths = np.diff(ends, prepend=0)
        short = wrong & (lengths <= SHORT)
        parts, of = [tokens[~wrong[word]]], [word[~wrong[word]]]
        if short.any():
            exact, sizes = self.merged_together(symbols[np.repeat(short, lengths)], lengths[short])
            parts.append(exact)
            of.append(np.repeat(np.flatnonzero(short), sizes))
        for w in np.flatnonzero(wrong & ~short).tolist():
            parts.append(self.merged(text[ends[w] - lengths[w] : ends[w]]))
            of.append(np.full(len(parts[-1]), w))
        of = np.concatenate(of)
        self.flat = np.concatenate([self.flat, np.concatenate(parts)[np.argsort(of, kind="stable")]]).astype(np.int32)
        self.sizes = np.concatenate([self.sizes, np.bincount(of, minlength=len(words))])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    def words(self, text: str) -> list[str]:
        """The words of a text, and the names of added tokens where they stand in it."""
        out, at = [], 0
        for found in self.added_pattern.finditer(text):
            out += self._words(text[at : found.start()])
            out.append(found[0])
            at = found.end()
        return out + self._words(text[at:])

    def _words(self, text: str) -> list[str]:
        # Sigma has two small forms; lower() would choose by its place in the word.
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; NULL has none."""
        words = [self.words(t) if t else [] for t in texts]
        together = [w for some in words for w in some]
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := [w for w in dict.fromkeys(together) if w not in self.known]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, together), np.int64, len(together))
        sizes = self.sizes[number]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        begins = np.cumsum(self.sizes) - self.sizes
        tokens = self.flat[np.arange(ends[-1]) + np.repeat(begins[number] - ends[:-1], sizes)]
        edges = ends[np.cumsum([0] + [len(some) for some in words])]
        return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(tokens))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The names of each row's tokens, joined by spaces."""
        names = pa.ListArray.from_arrays(tokens.offsets, self.names.take(tokens.values))
        return pc.binary_join(names, " ")


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def default_vocabulary() -> str:
    """Path of the word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pieces(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in portions of bounded size, with the place of each portion's first."""
    begin, size, texts = 0, 0, []
    for i in range(len(column)):
        texts.append(column[i].as_py())
        size += len(texts[-1] or "")
        if size >= PIECE or i + 1 == len(column):
            yield begin, texts
            begin, size, texts = i + 1, 0, []


def encoded(docs: DataFrame, path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The tokens of every text: the id and ``tokens``, an array of token ids.

    Names of special tokens in a text become these tokens.  NULL and empty texts
    have no tokens, long ones are encoded whole, repeated rows stay repeated,
    other columns are ignored, and an empty table gives no rows.
    """
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        definition = file.read()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in _pieces(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), _vocabulary(definition).encode(texts)], ["id", "tokens"])

    return source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, tokens array<int>").withColumnRenamed("id", id_column)


def token_digests_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: token count and digests of the ids and of the decoded text.

    The ids are digested as little-endian 32-bit numbers, the text as UTF-8.
    """
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        definition = file.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(1)
            values, edges = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            ids = [hashlib.sha256(values[a:b].astype("<i4").tobytes()).hexdigest() for a, b in zip(edges, edges[1:], strict=False)]
            texts = [hashlib.sha256(t.as_buffer()).hexdigest() for t in _vocabulary(definition).decode(tokens).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(edges).astype(np.int64)), pa.array(ids), pa.array(texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    tokens = encoded(read_table(spark, folder, "documents"), path)
    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
