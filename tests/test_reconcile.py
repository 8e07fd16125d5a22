"""Extraction against staging: lost, altered and unexpected rows are counted by dataset and date."""

from __future__ import annotations

import datetime

import pytest

from strata.plans.reconcile import extraction_reconciliation, extraction_reconciliation_job, staged_rows
from strata.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_reconciliation_equals_its_definition(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(extraction_reconciliation_job(spark, root), duckdb_rows(root, reference_sql("extraction_reconciliation")))


def test_lost_altered_and_unexpected_rows(spark):
    # Rows made up for the test: one is lost, one altered, one repeated, one NULL on both sides, one only staged.
    day, other = datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)
    metrics = [("45.0", "hp", "a"), ("20", "hp", "b"), ("20", "hp", "b"), ("", "hp", "c"), ("7", "hp", "d")]
    staged = spark.createDataFrame(metrics, "value string, metric string, item_name string").selectExpr("*", "'item_metrics/2026-01-01/a.csv' AS filename")
    late = spark.createDataFrame([("1", "hp", "z")], "value string, metric string, item_name string").selectExpr("*", "'item_metrics/2026-01-02/a.csv' AS filename")
    extracted = [("45", "hp", "a"), ("21", "hp", "b"), (None, "hp", "c"), ("7", "hp", "d"), ("9", "hp", "e")]
    left = spark.createDataFrame([("item_metrics", day, *r, None) for r in extracted], "dataset string, folder_date date, f1 string, f2 string, f3 string, f4 string")
    found = extraction_reconciliation(left, staged_rows({"stg_item_metrics": staged.unionByName(late)})).collect()
    assert {r.folder_date: (r.extracted, r.staged, r.missing, r.unexpected) for r in found} == {day: (5, 4, 2, 1), other: (0, 1, 0, 1)}


def test_rows_are_dealt_out_before_they_are_grouped(spark, capsys):
    # Rows made up for the test, the same on both sides.
    rows = spark.createDataFrame([("tags", datetime.date(2026, 1, 1), "a"), ("tags", None, None)], "dataset string, folder_date date, f1 string")
    found = extraction_reconciliation(rows, rows.unionByName(rows))
    found.explain()
    lines = capsys.readouterr().out.splitlines()
    below = [after for line, after in zip(lines, lines[1:]) if "partial_min(was_staged" in line]
    assert len(below) == 1 and "Exchange hashpartitioning(dataset" in below[0]
    assert {(r.folder_date, r.extracted, r.staged, r.missing, r.unexpected) for r in found.collect()} == {
        (datetime.date(2026, 1, 1), 1, 1, 0, 0),
        (None, 1, 1, 0, 0),
    }
