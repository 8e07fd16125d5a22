"""Nested documents to flat rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.urls import url_id
from strata.operators.nested import explode_children, flatten_records, rename_drop, union_chunks


def test_item_document_flattens_to_the_landed_header(spark):
    # A made-up item document with two metrics and an empty one.
    body = '{"name":"a","stats":[{"base_stat":20,"effort":0,"stat":{"name":"hp","url":"u/1/"}},{"base_stat":25,"effort":1,"stat":{"name":"attack","url":"u/2/"}}]}'
    df = spark.createDataFrame([(body,), ('{"name":"b","stats":[]}',)], "body string").select(
        F.from_json("body", "name string, stats array<struct<base_stat:bigint,effort:bigint,stat:struct<name:string,url:string>>>").alias("d")
    ).select("d.*")
    rows = flatten_records(explode_children(df, "stats", ["name"]))
    assert rows.columns == ["name", "base_stat", "effort", "stat.name", "stat.url"]
    out = rename_drop(rows, {"name": "item"}, ["effort", "stat.url"]).select("base_stat", "`stat.name`", "item")
    assert [tuple(r) for r in out.collect()] == [(20, "hp", "a"), (25, "attack", "a")]


def test_union_by_name_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("x",)], "k string")
    got = sorted(((r.k, r.v) for r in union_chunks([a, a, b]).collect()), key=lambda t: (t[0], t[1] is not None, t[1] or 0))
    assert got == [("x", None), ("x", 1), ("x", 1)]


def test_url_id_needs_the_trailing_slash(spark):
    df = spark.createDataFrame([("https://h/v2/a/25/",), ("https://h/v2/a/25",), ("https://h/v2/tag/3/?offset=0&limit=2000",)], "u string")
    assert [r.i for r in df.select(url_id("u").alias("i")).collect()] == ["25", "a", "3"]
