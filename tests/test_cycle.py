"""Whole cycles: view freshness, ingest then promote, and the full refresh."""

from __future__ import annotations

import pytest

from strata.plans import cycle, dimensions, extract, marts, refresh
from strata.plans.reference_sql import reference_sql
from strata.session import read_table
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
@pytest.mark.parametrize("name", ["mart_view_freshness", "ingest_promote_cycle"])
def test_cycle_job_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    got = getattr(cycle, f"{name}_job")(spark, root)
    assert_same_rows(got, duckdb_rows(root, reference_sql(name)))


def test_refresh_marts_equal_marts_from_documents(spark, tmp_path):
    root = sf_dir("sf0.01")
    responses = read_table(spark, root, "api_responses")
    report = {(r.layer, r.table_name): r.row_count for r in refresh.catalog_refresh(spark, responses, str(tmp_path)).collect()}
    extracted = {
        "stg_item_tags": extract.extract(responses, "item_tags").count(),
        "stg_catalog_names": extract.extract(responses, "listing_names").count(),
        "stg_item_metrics": extract.extract(responses, "item_metrics").count(),
    }
    for table, n in extracted.items():
        assert report[("staging", table)] == n
    # Landed deliveries are one per fetch date, so the matrix from the refreshed
    # warehouse equals the matrix over per-date documents joined directly.
    got = refresh.CatalogRefresh(spark, str(tmp_path)).marts()["category_cohort_matrix"]
    ic = extract.extract(responses, "item_categories").selectExpr("item AS item_name", "category AS category_name", "fetch_date")
    ifm = extract.extract(responses, "item_families").selectExpr("item AS item_name", "family_id", "fetch_date")
    cf = extract.extract(responses, "cohort_families").selectExpr("cohort AS cohort_name", "family_id", "fetch_date")
    want = marts.weighted_matrix(
        ic.distinct().drop("fetch_date"), ifm.distinct().drop("fetch_date"), cf.distinct().drop("fetch_date")
    )
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_published_views_equal_the_dataframe_marts(spark, tmp_path):
    root = sf_dir("sf0.001")
    refresh.catalog_refresh(spark, read_table(spark, root, "api_responses"), str(tmp_path))

    def warehouse(name):
        return spark.read.parquet(str(tmp_path / "warehouse" / name / "table"))

    published = refresh.CatalogRefresh(spark, str(tmp_path)).marts()
    expected = {
        "category_statistics": marts.count_with_gaps(warehouse("item_categories"), "category_name", "category"),
        "tag_statistics": marts.count_with_gaps(warehouse("item_tags"), "tag_name", "tag"),
        "metric_ranking": warehouse("item_metrics").groupBy("item_name").agg({"value": "sum"}),
    }
    for name, want in expected.items():
        assert_same_rows(published[name], [tuple(r) for r in want.collect()])


def test_refreshes_over_one_state_take_only_new_dates(spark, tmp_path):
    responses = read_table(spark, sf_dir("sf0.001"), "api_responses")
    rows = refresh.scheduled_refresh(spark, responses, refresh.FIRST_RUN_UNTIL, str(tmp_path)).collect()
    assert len(rows) == 18
    first, second = ({r.dataset: r for r in rows if r.run_no == n} for n in (1, 2))
    for name, row in second.items():
        kind = "listing_names" if name in extract.LISTING_DATASETS.values() else name
        extracted = extract.extract(responses, kind)
        extracted = extracted.filter(extracted.dataset == name).drop("dataset", "url") if kind != name else extracted
        extracted = extracted.drop("family_name", "family_url")
        assert first[name].staged + row.staged == extracted.count()
        assert row.stored == first[name].stored + row.promoted == extracted.distinct().count()
    state = refresh.CatalogRefresh(spark, str(tmp_path))
    before = state.row_counts()
    state.run(responses)
    assert state.row_counts() == before


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
@pytest.mark.parametrize("name", ["item_dimension", "metric_value_history"])
def test_dimension_job_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    assert_same_rows(getattr(dimensions, f"{name}_job")(spark, root), duckdb_rows(root, reference_sql(name)))
