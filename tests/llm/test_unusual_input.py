"""Input that once hung, crashed or miscounted: ties, damaged schemas, broken pages and very long lines."""

from __future__ import annotations

import json
import random
import time

import pytest

from strata.llm import html_text, line_cleaning, mixing, passage_dedup, phrase_index, simhash, tool_calls

WEIGHTS = (3, 1, 2)


def shared_out(sizes: list[int]) -> list[float]:
    """Targets by a plain loop: give by weight, stop the full sources, share their excess again."""
    weights = [WEIGHTS[i % 3] for i in range(len(sizes))]
    targets, left, still = [0.0] * len(sizes), 1.5 * sum(sizes), set(range(len(sizes)))
    while still:
        rate = left / sum(weights[i] for i in still)
        full = {i for i in still if weights[i] * rate > 2 * sizes[i]}
        for i in full or still:
            targets[i] = 2.0 * sizes[i] if full else weights[i] * rate
        if not full:
            break
        left -= sum(targets[i] for i in full)
        still -= full
    return targets


def test_targets_equal_a_plain_loop_also_on_ties(spark):
    rng = random.Random(5)
    cases = [[300, 100, 200], [30, 10, 20, 30, 10, 20], [0, 0], [7]] + [[rng.choice([0, 10, 20, 30, 300]) for _ in range(rng.randint(1, 7))] for _ in range(12)]
    for sizes in cases:
        rows = spark.createDataFrame([(f"s{i}", size, 1) for i, size in enumerate(sizes)], "source string, size long, n long")
        found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(shared_out(sizes)), sizes


def test_long_lines_of_symbols_take_little_time(spark):
    texts = ["#" * 300_000 + "a", "?" * 300_000 + "a", "word## " * 200 + "#" * 99]
    began = time.monotonic()
    rows = line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert time.monotonic() - began < 30
    assert {r.doc_id: r.cleaned == "" for r in rows} == {0: False, 1: False, 2: True}


def test_notices_are_known_in_four_languages(spark):
    notices = ["All rights reserved", "Tous droits réservés", "Alle Rechte vorbehalten", "Todos los derechos reservados"]
    rows = line_cleaning.clean_lines(spark.createDataFrame([(1, "\n".join([*notices, "A line of text"]))], "doc_id long, text string"))
    assert rows.first().cleaned == "A line of text"


def test_broken_pages_take_little_time():
    weights = html_text.default_weights()
    began = time.monotonic()
    for page in ("<a " * 20_000, "<div>" * 20_000 + "text", "<div><p>a</p>" * 20_000, '<a href="x' * 20_000, "<script " * 20_000):
        html_text.main_text(page, weights)
    assert time.monotonic() - began < 10


def test_headings_and_sections_of_an_article_stay_whatever_their_ids():
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h2 id='search-history'>How it was searched</h2><p>Some words of text.</p>"
        "<section id=related-work><h2 id=related-work>Other work</h2><p>More words of text.</p></section>"
        "<div id=comments><p>Nice one!</p></div></article><div class='fusszeile'>Impressum und Kontakt</div></body>"
    )
    wanted = "How it was searched\n\nSome words of text.\n\nOther work\n\nMore words of text."
    assert html_text.main_text(page, html_text.default_weights()) == wanted


def test_damaged_schemas_and_arguments_are_faults():
    for arguments, schema, fault in (
        ("[" * 100_000, "{}", "not JSON"),
        ("NaN", "{}", "not JSON"),
        ("1e999", "{}", "not JSON"),
        (None, "{}", "not JSON"),
        ("1", '{"type": "whole"}', "damaged schema"),
        ("1", '{"multipleOf": 0}', "damaged schema"),
        ("1", '{"minimum": "0"}', "damaged schema"),
        ("1", "[1]", "damaged schema"),
        ("1", "{", "damaged schema"),
        ("1" + "0" * 400, '{"multipleOf": 7}', "$: not a multiple of 7"),
        ("0.3", '{"multipleOf": 0.1}', None),
    ):
        assert tool_calls._argument_errors(arguments, schema) == fault, (arguments or "")[:20]
    for arguments in ("[" * 100_000, "NaN"):
        message = tool_calls._message("assistant", None, json.dumps([{"id": "a", "arguments": arguments}]), None)
        assert json.loads(message)["tool_calls"][0]["arguments"] == arguments


def test_passages_repeated_within_a_document_are_found_and_cut(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    twice, other = prose(80), prose(100)
    docs = spark.createDataFrame([(1, " ".join([prose(40), twice, prose(40), twice, prose(40)])), (2, other)], "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).orderBy("start").collect()
    assert [(r.doc_id, r.n_repeated > 0) for r in found] == [(1, False), (1, True)]
    cut = {r.doc_id: len(r.text.split()) for r in passage_dedup.without_repeated_passages(docs).collect()}
    assert cut[2] == 100 and 200 <= cut[1] <= 230


def test_very_long_words_are_indexed_in_pieces():
    value, first = phrase_index.terms(b"one " + b"x" * 1_000_000 + b" two " + b"x" * 1_000_000)
    assert len(value) == 4 and value[1] == value[3] and list(first) == [0, 4, 1_000_005, 1_000_009]


def test_one_fingerprint_alone_has_no_links(spark):
    assert simhash.linked_groups(spark.createDataFrame([(5,)], "fingerprint long")).count() == 0
