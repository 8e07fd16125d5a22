"""Ranked search against scores worked out word by word."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from strata.llm import lexical_search

RNG = random.Random(11)
WORDS = [f"w{i}" for i in range(60)] + ["é", "Ü", "X9"]


def prose(n: int) -> str:
    return RNG.choice(" -,").join(RNG.choices(WORDS, weights=range(len(WORDS), 0, -1), k=n))


#: Long, empty and repeated texts, repeated rows, NULL ids, and a column that clashes with internal names.
DOCS = [(i, prose(RNG.randint(0, 80)), i) for i in range(700)]
DOCS += [(700, None, 1), (701, "", 1), (702, " -- ", 1), (703, prose(40_000), 1), (None, DOCS[3][1], 1), (3, DOCS[3][1], 1)]
DOCS += [(i, DOCS[5][1], 2) for i in range(800, 900)]
ITEMS = [(1, "w1 W2 w59 w59"), (1, "é"), (2, prose(30)), (None, "X9-x9"), (4, None), (5, "unheard of"), (6, DOCS[5][1])]


def split(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def scored_by_hand(best: int) -> list[tuple]:
    counts = [(i, collections.Counter(split(t))) for i, t, _ in DOCS]
    documents, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    items = collections.defaultdict(set)
    for item, text in ITEMS:
        items[item].update(split(text))
    out = []
    for item, terms in items.items():
        rows = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * documents // total
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in terms}
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0:
                rows.append((-score, doc is None, doc, item))
        out += [(item, rank, doc, -score) for rank, (score, _, doc, _) in enumerate(sorted(rows)[:best], 1)]
    return out


@pytest.mark.parametrize("best", [3, 50])
def test_search_equals_scoring_every_document(spark, best):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = [tuple(r) for r in lexical_search.search(docs, items, best).collect()]
    assert collections.Counter(found) == collections.Counter(scored_by_hand(best))


def test_blocks_of_queries_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score int")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = [tuple(r) for r in lexical_search.search(docs, items, 10).collect()]
    assert collections.Counter(found) == collections.Counter(scored_by_hand(10))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame(DOCS[:5], "doc_id long, text string, score int")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
