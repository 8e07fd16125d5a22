"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import collections
import random
import re

import pytest

from strata.llm import collocations

RNG = random.Random(12)
WORDS = ["the", "The", "of", "new", "york", "city", "é", "a-b", "#"]


def prose(n: int) -> str:
    return "".join(w + RNG.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in RNG.choices(WORDS, k=n))


#: Long, empty and repeated texts, NULL languages, and a column that clashes with internal names.
ROWS = [(RNG.choice(["en", "fr", None, "und"]), prose(RNG.randint(0, 60)), i) for i in range(200)]
ROWS += [("en", "new york city hall " * 400, 1), ("en", None, 1), ("fr", "", 1), (None, " . ", 1), ("de", "one two", 2)]


def mined_by_hand(least: int) -> dict:
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text, _ in ROWS:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    around = collections.Counter()
    for (lang, p), n in counts.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                if n >= least:
                    around[lang, p[i : i + k]] = max(around[lang, p[i : i + k]], n)
    out = {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least and 100 * around[lang, p] < 80 * a:
            score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
            out[lang, " ".join(p)] = (a, counts[lang, p[:k]], counts[lang, p[k:]], totals[lang], score)
    return out


@pytest.mark.parametrize(("least", "piece"), [(1, 8 << 20), (30, 500)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, piece):
    monkeypatch.setattr(collocations, "PIECE", piece)
    docs = spark.createDataFrame(ROWS, "lang string, text string, n int").repartition(3)
    found = collocations.collocations(docs, least=least).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == mined_by_hand(least)
    assert len(found) == len(mined_by_hand(least))


def test_common_prefixes_are_dealt_by_next_word(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 20)
    docs = spark.createDataFrame(ROWS, "lang string, text string, n int")
    found = {(r.lang, r.phrase): r.a for r in collocations.collocations(docs, least=5).collect()}
    assert found == {k: v[0] for k, v in mined_by_hand(5).items()}


def test_an_empty_table_gives_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
