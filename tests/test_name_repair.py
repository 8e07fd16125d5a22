"""Repair of item names against the catalogue's spelling."""

from __future__ import annotations

import json

import pytest

from strata.plans.name_repair import item_name_repair_job, repair_item_names
from strata.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_report_equals_its_definition(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(item_name_repair_job(spark, root), duckdb_rows(root, reference_sql("item_name_repair")))


def responses_of(spark, names):
    """Made-up item documents and one listing that is cut off."""
    rows = [("item", "detail", 200, json.dumps({"id": 1, "name": n, "stats": []})) for n in names]
    rows += [("item", "list", 200, '{"results": [{"name": "cut"}'), ("item", "detail", 500, '{"name": "failed", "stats": []}')]
    return spark.createDataFrame(rows, "endpoint string, kind string, status int, body string")


def test_names_are_repaired_once_and_unclear_ones_stay(spark, tmp_path):
    catalogue = responses_of(spark, ["iron-fox", "café", "Twin", "twin"])
    # Names as someone might have typed them by hand, made up for this test.
    rows = [
        ("iron-fox", "a"), ("iron-fox", None), (" Iron-Fox", "a"), (" Iron-Fox", "a"), (" Iron-Fox", None), (" Iron-Fox", "b"),
        ("cafe\u0301", "a"), ("TWIN", "a"), ("twin", "a"), ("cut", "a"), ("failed", "a"), (None, "a"),
    ]
    staged = spark.createDataFrame([(*r, "f", "E") for r in rows], "item_name string, tag_name string, filename string, editor string")
    report = repair_item_names(spark, {"links": staged}, catalogue, str(tmp_path / "first"))
    assert_same_rows(
        report,
        [
            ("links", " Iron-Fox", "iron-fox", 4, 2), ("links", "cafe\u0301", "café", 1, 0),
            ("links", "TWIN", None, 1, 0), ("links", "cut", None, 1, 0), ("links", "failed", None, 1, 0),
        ],
    )
    fixed = spark.read.parquet(str(tmp_path / "first/staging/links"))
    right = {" Iron-Fox": "iron-fox", "cafe\u0301": "café"}
    assert_same_rows(fixed, [(right.get(name, name), tag, "f", "E") for name, tag in rows])
    assert_same_rows(spark.read.parquet(str(tmp_path / "first/unresolved")), [("TWIN",), ("cut",), ("failed",)])
    again = repair_item_names(spark, {"links": fixed}, catalogue, str(tmp_path / "second"))
    assert again.where("catalogue_name IS NOT NULL").isEmpty()
    assert_same_rows(spark.read.parquet(str(tmp_path / "second/staging/links")), [tuple(r) for r in fixed.collect()])
