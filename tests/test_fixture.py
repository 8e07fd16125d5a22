"""A small hand-made catalogue with known answers, and the edge cases of each rule."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.numbers import whole_number
from strata.functions.payloads import ITEM, with_envelope
from strata.operators.dedup import distinct_per_delivery
from strata.operators.deltas import neighbour_deltas, window_deltas
from strata.plans import marts
from strata.plans.promote import inserts_only
from strata.sources.landing import route_files

AUDIT = "'fixture/2026-01-01/f.csv' AS filename, 'LOADER' AS editor, TIMESTAMP '2026-01-01 00:00:00' AS modify_date"


def staged(spark, rows, schema):
    return spark.createDataFrame(rows, schema).selectExpr("*", *AUDIT.split(", "))


@pytest.fixture(scope="module")
def catalogue(spark):
    # A made-up catalogue: six items, five categories, three families in three cohorts.
    ic = [("a", "fire"), ("a", "air"), ("b", "fire"), ("c", "water"), ("d", "fire"), ("d", "water"), ("e", "rock"), ("f", "ice")]
    ifm = [("a", 1), ("b", 1), ("c", 2), ("d", 2), ("e", 3)]
    cf = [("g1", 1), ("g2", 2), ("g9", 3)]
    im = [("20", "hp", "a"), ("25", "attack", "a"), ("30", "hp", "b"), ("30", "attack", "b"), (None, "hp", "c")]
    return {
        "ic": staged(spark, ic, "item_name string, category_name string"),
        "if": staged(spark, ifm, "item_name string, family_id bigint"),
        "cf": staged(spark, cf, "cohort_name string, family_id bigint"),
        "im": staged(spark, im, "value string, metric string, item_name string"),
    }


def test_category_statistics_rows_in_display_order(catalogue):
    got = marts.category_statistics(catalogue["ic"]).orderBy(*marts.statistics_display("category")).collect()
    assert [tuple(r) for r in got] == [
        ("fire", 3, None, 1),
        ("water", 2, 1, 1),
        ("air", 1, 0, None),
        ("ice", 1, 0, 0),
        ("rock", 1, 1, 0),
    ]


def test_top_n_numbers_the_display_order(catalogue):
    got = marts.category_statistics_top10(catalogue["ic"]).collect()
    assert [(r.rank_no, r.category) for r in got] == [(1, "fire"), (2, "water"), (3, "air"), (4, "ice"), (5, "rock")]


def test_metric_ranking_sums_and_puts_null_first(catalogue):
    got = marts.metric_ranking(catalogue["im"]).orderBy(*marts.metric_display()).collect()
    assert [tuple(r) for r in got] == [("c", None), ("b", 60), ("a", 45)]


def test_matrix_keeps_unlisted_cohorts_as_zero_rows(catalogue):
    ic = distinct_per_delivery(catalogue["ic"], ["item_name", "category_name"])
    ifm = distinct_per_delivery(catalogue["if"], ["item_name", "family_id"])
    cf = distinct_per_delivery(catalogue["cf"], ["cohort_name", "family_id"])
    got = marts.weighted_matrix(ic, ifm, cf, ("g1", "g2", "g3"), ("g1", "g2", "g3")).orderBy("category").collect()
    assert [tuple(r) for r in got] == [("air", 1, 0, 0), ("fire", 2, 1, 0), ("rock", 0, 0, 0), ("water", 0, 2, 0)]


def test_gaps_with_a_null_key_sort_it_last(spark):
    keys = spark.createDataFrame([("a",), ("b",), (None,), ("c",), ("c",)], "k string")
    counts = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = {r.k: (r.n, r.delta_next, r.delta_prev) for r in neighbour_deltas(counts, "k").collect()}
    assert got == {"a": (1, 0, None), "b": (1, 0, 0), None: (1, 1, 0), "c": (2, None, 1)}


def test_a_single_group_has_no_neighbours(spark):
    counts = spark.createDataFrame([("only", 7)], "k string, n bigint")
    assert [tuple(r) for r in neighbour_deltas(counts, "k").collect()] == [("only", 7, None, None)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abcdefgh")), st.integers(1, 6)), min_size=1, max_size=40))
def test_gaps_from_distinct_counts_equal_the_plain_window(spark, pairs):
    keyed = {}
    for k, n in pairs:
        keyed[k] = n
    counts = spark.createDataFrame(list(keyed.items()), "k string, n bigint")
    fast = {tuple(r) for r in neighbour_deltas(counts, "k").collect()}
    plain = {tuple(r) for r in window_deltas(counts, "k").collect()}
    assert fast == plain


def test_repeats_inside_a_delivery_count_once_but_across_deliveries_twice(spark):
    # Two made-up deliveries of the same pair; the first has it twice.
    rows = [("x", "t", "item_tags/d1/a.csv"), ("x", "t", "item_tags/d1/b.csv"), ("x", "t", "item_tags/d2/a.csv")]
    df = spark.createDataFrame(rows, "item_name string, tag_name string, filename string")
    assert distinct_per_delivery(df, ["item_name", "tag_name"]).count() == 2


def test_metric_text_casts(spark):
    df = spark.createDataFrame([("45",), ("45.5",), (None,), (" 45.0 ",)], "v string")
    assert [r.n for r in df.select(whole_number("v").alias("n")).collect()] == [45, 46, None, 45]
    with pytest.raises(Exception, match="non-numeric"):
        spark.createDataFrame([("abc",)], "v string").select(whole_number("v")).collect()


def test_response_reasons(spark):
    # Made-up item documents: fine, empty, missing array, truncated, a failed attempt.
    rows = [
        (1, 200, '{"name":"a","stats":[{"base_stat":1,"stat":{"name":"hp"}}]}'),
        (2, 200, '{"name":"b","stats":[]}'),
        (3, 200, '{"name":"c"}'),
        (4, 200, '{"name":"d","stats":[{"base_st'),
        (5, 503, "<html>busy</html>"),
        (6, 200, '{"name":"e","stats":{"base_stat":1}}'),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, status int, body string").selectExpr(
        "*", "'item' AS endpoint", "'detail' AS kind"
    )
    got = {r.response_id: (r.reason, r.n_elements) for r in with_envelope(df, (ITEM,)).collect()}
    assert got == {
        1: ("ok", 1),
        2: ("empty", 0),
        3: ("missing_field", None),
        4: ("malformed", None),
        5: ("failed", None),
        6: ("missing_field", None),
    }


def test_routing_needs_exact_names(spark):
    paths = ["item_tags/d/a.csv", "Item_tags/d/a.csv", "old_item_tags/d/a.csv", "item_tags/d/a.csv.tmp", "item_tags/d/a.CSV"]
    df = spark.createDataFrame([(p, 1, "h", None) for p in paths], "file_path string, line_no bigint, line string, landed_at timestamp")
    got = {r.file_path: r.accepted for r in route_files(df).collect()}
    assert got == {p: p == "item_tags/d/a.csv" for p in paths}


def test_only_insert_changes_pass(spark):
    df = spark.createDataFrame([("INSERT",), ("DELETE",), (None,), ("insert",)], "action string")
    assert [r.action for r in inserts_only(df).collect()] == ["INSERT"]
