"""Promotion of what remains of a change log, in one go or run by run."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans.net_changes import NetPromotion, promote_net_changes_job
from strata.plans.reference_sql import reference_sql
from strata.session import read_table
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_promotion_equals_its_definition(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(promote_net_changes_job(spark, root), duckdb_rows(root, reference_sql("promote_net_changes")))


def test_runs_one_after_the_other_give_the_same_rows(spark, tmp_path):
    root = sf_dir("sf0.01")
    changes, promotion = read_table(spark, root, "staging_changes"), NetPromotion(spark, str(tmp_path))
    for until in ("2026-09-20T00:00:00+00:00", "2026-10-20T12:35:00+00:00"):
        end = datetime.datetime.fromisoformat(until)
        promotion.run(changes.where(F.col("changed_at") < F.lit(end)), end)
    promotion.run(changes)
    assert promotion.run(changes) is None
    assert_same_rows(promotion.table(), duckdb_rows(root, reference_sql("promote_net_changes")))


def test_only_what_remains_of_a_run_is_promoted(spark, tmp_path):
    # Changes made up for the test: (change, row, action, item, tag, minute).
    log = [
        (1, 1, "INSERT", "a", "t", 0), (2, 1, "DELETE", None, None, 1),  # gone within the run
        (3, 2, "INSERT", "b", "t", 1), (4, 2, "UPDATE", "b", "t", 6),  # touched without a change
        (5, 3, "INSERT", "c", "x", 2), (6, 3, "UPDATE", "c", "y", 5),  # corrected a run later
        (7, 4, "INSERT", "d", "t", 0), (8, 4, "DELETE", None, None, 7), (9, 4, "INSERT", "d", "t", 12),  # restored
        (10, 5, "TOUCH", "e", "t", 0),
    ]
    rows = spark.createDataFrame(log, "change_id bigint, row_id bigint, action string, f1 string, f2 string, minute int")
    changes = rows.selectExpr("* EXCEPT (minute)", "CAST(NULL AS STRING) AS f3", "CAST(NULL AS STRING) AS f4", "'item_tags' AS dataset", "TIMESTAMP '2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, minute) AS changed_at")
    promotion = NetPromotion(spark, str(tmp_path))
    promotion.run(changes)
    found = sorted((r.run_at.minute, r.w1, r.w2) for r in promotion.table("item_tags").collect())
    assert found == [(5, "b", "t"), (5, "c", "x"), (5, "d", "t"), (10, "c", "y"), (15, "d", "t")]
