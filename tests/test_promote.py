"""Promotion: per-delivery and global distinctness, replays and change reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import promote
from strata.plans.promote import WAREHOUSE, BucketedRows, Promoter, warehouse_rows

PROMOTE_JOBS = {
    name: getattr(promote, f"{name}_job")
    for name in [
        "promote_item_categories",
        "promote_item_tags",
        "promote_item_metrics",
        "promote_cohort_families",
        "promote_item_families",
        "promote_catalog_names",
        "promote_item_tags_global",
        "promote_item_categories_global",
        "promote_item_metrics_global",
        "promote_cohort_families_global",
        "promote_item_families_global",
        "promote_replay_safe",
        "changes_since",
    ]
}


def _staged(spark, rows):
    return spark.createDataFrame(rows, "item_name string, tag_name string, filename string").selectExpr(
        "*", "'LOADER' AS editor", "current_timestamp() AS modify_date"
    )


@pytest.mark.parametrize("mode,expected", [("batch", [("x", "t"), ("x", "t"), ("y", "t")]), ("global", [("x", "t"), ("y", "t")])])
def test_batch_and_global_modes(spark, tmp_path, mode, expected):
    # Deliveries made up for the test: the first repeats x, the second repeats x and adds y.
    first = _staged(spark, [("x", "t", "item_tags/d1/a.csv"), ("x", "t", "item_tags/d1/a.csv")])
    second = _staged(spark, [("x", "t", "item_tags/d2/a.csv"), ("y", "t", "item_tags/d2/a.csv")])
    p = promote.Promoter(spark, str(tmp_path), promote.WAREHOUSE["item_tags"], mode)
    assert p.run(first) == 0
    assert p.run(first) is None
    assert p.run(first.unionByName(second)) == 1
    assert sorted(tuple(r) for r in p.table().collect()) == expected


def test_a_replayed_batch_adds_nothing(spark, tmp_path):
    # A delivery made up for the test, written twice before its commit.
    rows = _staged(spark, [("x", "t", "item_tags/d1/a.csv"), ("y", None, "item_tags/d1/a.csv")])
    p = promote.Promoter(spark, str(tmp_path), promote.WAREHOUSE["item_tags"], "batch")
    p.write_batch(rows, 0)
    p.write_batch(rows, 0)
    p.commit(rows, 0)
    assert sorted(tuple(r) for r in p.table().collect()) == [("x", "t"), ("y", None)]


def test_global_mode_matches_rows_with_a_null_first_column(spark, tmp_path):
    # The same made-up pair with a NULL item arrives in two deliveries.
    first = _staged(spark, [(None, "t", "item_tags/d1/a.csv")])
    second = _staged(spark, [(None, "t", "item_tags/d2/a.csv"), (None, None, "item_tags/d2/a.csv")])
    p = promote.Promoter(spark, str(tmp_path), promote.WAREHOUSE["item_tags"], "global")
    p.run(first)
    p.run(first.unionByName(second))
    got = sorted(((r.item_name, r.tag_name) for r in p.table().collect()), key=lambda t: t[1] or "")
    assert got == [(None, None), (None, "t")]


def test_global_promotion_shuffles_only_the_batch(spark, tmp_path):
    # Item-tag rows made up for the test.
    rows = spark.range(2000).selectExpr("concat('i', id) AS item_name", "nullif(id % 7, 3L) AS tag", "'item_tags/2026-01-01/a.csv' AS filename")
    staged = rows.selectExpr("item_name", "CAST(tag AS STRING) AS tag_name", "filename")
    promoter = Promoter(spark, str(tmp_path), WAREHOUSE["item_tags"], "global")
    promoter.run(staged)
    later = staged.withColumn("filename", F.lit("item_tags/2026-01-02/a.csv")).unionByName(staged.limit(1).selectExpr("'new' AS item_name", "tag_name", "'item_tags/2026-01-02/a.csv' AS filename"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = ["item_name", "tag_name"]
        fresh = BucketedRows(spark, promoter.table_path).not_stored(warehouse_rows(later, promoter.spec, "global"), keys, 1)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(digest") == 1 and "Bucketed: true" in plan, plan
        promoter.run(later)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert promoter.table().count() == 2001
