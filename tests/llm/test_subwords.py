"""Subword tokens against the tokenizers library, which merges every word."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from strata.llm import subwords

RNG = random.Random(13)
PARTS = ["th", "e", "an", "ing", "aa", "a", "ab", "re", "é", "é", "ß", "İ", "Σ", "<|endoftext|>", "<|start", " ", " ", "\n", "'s", "'LL", "12", "½", "!!", "日本", "😀", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(subwords.default_vocabulary())


@pytest.fixture(scope="module")
def vocabulary():
    with open(subwords.default_vocabulary(), encoding="utf-8") as file:
        return subwords.Vocabulary(file.read())


def test_tokens_equal_those_of_merging(library, vocabulary):
    texts = ["".join(RNG.choices(PARTS, k=RNG.randint(0, 25))) for _ in range(5000)]
    texts += ["".join(RNG.choices("aeinrst", k=RNG.randint(0, 50))) for _ in range(5000)] + ["a" * 3001, "ab" * 2000]
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    tokens = vocabulary.encode(texts)
    assert tokens.to_pylist() == wanted
    assert vocabulary.decode(tokens).to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in wanted]


def test_one_word_merges_alike_alone_and_together(library, vocabulary):
    for word in ["international", "aaaaaaa", "thththe", "x"]:
        marked = word[:-1] + chr(ord(word[-1]) + subwords.LAST)
        assert vocabulary.merged(marked) == library.encode(word, add_special_tokens=False).ids


def test_forgotten_words_are_learnt_again(vocabulary, monkeypatch):
    before = vocabulary.encode(["one two three", "four"]).to_pylist()
    monkeypatch.setattr(subwords, "REMEMBERED", 0)
    assert vocabulary.encode(["one two three", "four"]).to_pylist() == before


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="word ends"):
        subwords.Vocabulary('{"model": {"type": "BPE", "vocab": {}, "merges": []}, "normalizer": null, "pre_tokenizer": null, "decoder": null}')


def test_tokens_of_a_table(spark, library, tmp_path):
    #: Empty, long and repeated rows, a NULL text and id, and a column that clashes with the result's.
    rows = [(1, "Hello, world!", 1), (2, None, 1), (3, "", 1), (None, "x" * 500 + " " + "the end. " * 20_000, 1), (1, "Hello, world!", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    found = sorted((r.doc_id or 0, r.tokens) for r in subwords.encoded(docs).collect())
    assert found == sorted((i or 0, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows)
    assert subwords.encoded(docs.where("false")).count() == 0

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in subwords.token_digests_job(spark, str(tmp_path)).where("doc_id = 1").collect():
        ids = library.encode("Hello, world!", add_special_tokens=False).ids
        digest = hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        text = hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest, text)
