"""The marts against their reference SQL, on the test tables and odd rows."""

from __future__ import annotations

import pytest

from strata.plans import marts
from tests.conftest import duckdb_rows, folders, sf_dir

MART_JOBS = {
    "category_statistics": marts.category_statistics_job,
    "tag_statistics": marts.tag_statistics_job,
    "metric_ranking": marts.metric_ranking_job,
    "category_cohort_matrix": marts.category_cohort_matrix_job,
    "category_statistics_top10": marts.category_statistics_top10_job,
    "tag_statistics_top10": marts.tag_statistics_top10_job,
    "metric_ranking_top10": marts.metric_ranking_top10_job,
    "category_cohort_matrix_top10": marts.category_cohort_matrix_top10_job,
    "category_statistics_dedup": marts.category_statistics_dedup_job,
    "tag_statistics_dedup": marts.tag_statistics_dedup_job,
    "metric_ranking_latest": marts.metric_ranking_latest_job,
    "category_cohort_matrix_dedup": marts.category_cohort_matrix_dedup_job,
    "matrix_join_losses": marts.matrix_join_losses_job,
    "approx_tag_statistics_top10": marts.approx_tag_statistics_top10_job,
}


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_approx_tag_usage_within_five_percent(spark, folder):
    root = sf_dir(folder)
    exact = dict(
        duckdb_rows(root, "SELECT tag_name, count(DISTINCT item_name) FROM stg_item_tags GROUP BY tag_name")
    )
    got = {r.tag: r.items_est for r in marts.approx_tag_usage_job(spark, root).collect()}
    assert set(got) == set(exact)
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n


def test_approx_tag_usage_sketch_path_on_large_groups(spark):
    from pyspark.sql import functions as F

    # Synthetic rows: seven tags of about 430,000 distinct items each.
    df = spark.range(0, 3_000_000).select(
        (F.col("id") % 7).cast("string").alias("tag_name"), F.col("id").cast("string").alias("item_name")
    )
    for r in marts.approx_tag_usage(df).collect():
        exact = 3_000_000 // 7 + (1 if int(r.tag) < 3_000_000 % 7 else 0)
        assert abs(r.items_est - exact) <= 0.05 * exact
