"""The corpus pipeline as a whole, and the operators on tables without rows or with NULLs only."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from strata.llm import html_text, line_cleaning, secret_scan, tool_calls, web_archive

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long, row long"
RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(3, 8))) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n)) + "."


def write_tables(spark, folder, docs, items, labels) -> str:
    documents = spark.createDataFrame([(i, t, s, "en", None if t is None else len(t), 0) for i, t, s in docs], DOCUMENTS)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_drops_copies_leaks_and_junk_and_masks_secrets(spark, tmp_path):
    good = {i: prose(120) for i in range(40)}
    junk = {i: " ".join(f"{w.upper()}###!!!" for w in RNG.choices(WORDS, k=120)) for i in range(100, 140)}
    leak = prose(14)
    # The password is made up for the test.
    extra = {200: good[3], 201: prose(60) + " " + leak + " " + prose(60), 202: prose(90) + " password=abcdef123456 " + prose(30)}
    docs = [(i, t, "web" if i % 2 else None) for i, t in (good | junk | extra).items()]
    labels = [(i, int(i < 100)) for i in good | junk]
    rows = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [("q1", leak), ("q2", None)], labels))
    assert rows.columns == ["doc_id", "text", "source", "lang", "n_chars", "row", "taken_words"]
    kept = {r.doc_id: r for r in rows.collect()}
    assert not set(kept) & {*junk, 200, 201}
    # Both sources together offer more than the mix takes of the heavier one alone, so most good documents stay.
    assert all(r.text == good[i] for i, r in kept.items() if i in good) and len(kept) > 20
    masked = corpus_pipeline.mask_secrets(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).where("doc_id = 202").first()
    assert "[secret]" in masked.text and "abcdef123456" not in masked.text and masked.n_chars == len(masked.text)


@pytest.mark.parametrize("docs", [[], [(None, None, None)] * 3 + [(1, "", "a")]], ids=["no rows", "only NULLs"])
def test_pipeline_stages_accept_tables_without_text(spark, tmp_path, docs):
    folder = write_tables(spark, tmp_path, docs, [], [])
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, table, folder)
        assert set(table.columns) <= set(out.columns), name
        assert out.count() <= len(docs), name


def test_operators_accept_tables_without_text(spark, tmp_path):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    rows = line_cleaning.clean_lines(docs).collect()
    assert [(r.n_words, r.n_dup_lines, r.kept) for r in rows] == [(0, 0, False)] * 2
    assert [r[0] for r in docs.select(secret_scan.secrets_column(docs.text)).collect()] == [[], []]
    assert line_cleaning.clean_lines(docs.where("false")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(pages, str(tmp_path / "a"))).count() == 0
    assert html_text.main_text("", html_text.default_weights()) == ""
    chat = f"conv_id long, turn long, role string, text string, tool_calls array<{tool_calls.CALL}>, tool_call_id string"
    schemas = spark.createDataFrame([], "name string, schema string")
    assert tool_calls.link_tool_calls(spark.createDataFrame([], chat), schemas).count() == 0
    blank = tool_calls.link_tool_calls(spark.createDataFrame([(None,) * 6] * 2, chat), schemas).collect()
    assert [r.message for r in blank] == ['{"content":null,"role":null}'] * 2
