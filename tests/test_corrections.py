"""Withdrawn loads and recovered family links."""

from __future__ import annotations

import pytest

from strata.plans.corrections import MANUAL_EDITOR, family_link_recovery_job, staged_marts, withdraw_loads, withdraw_manual_load_job
from strata.plans.ingest import known_staging
from strata.plans.reference_sql import reference_sql
from strata.streaming.warehouse import measures
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_recovered_links_equal_their_definition(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(family_link_recovery_job(spark, root), duckdb_rows(root, reference_sql("family_link_recovery")))


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_withdrawal_reports_every_figure_that_changes(spark, folder):
    staging = known_staging(spark, sf_dir(folder))
    cells = lambda tables: {(r.mart, r.row_key, r.measure): r.value for r in measures(staged_marts(tables)).collect()}
    before = cells(staging)
    after = cells({name: df.where(f"editor <> '{MANUAL_EDITOR}'") for name, df in staging.items()})
    wanted = [(*k, before.get(k), after.get(k)) for k in before | after if before.get(k) != after.get(k)]
    assert wanted
    assert_same_rows(withdraw_manual_load_job(spark, sf_dir(folder)), wanted)


def test_without_such_loads_nothing_changes(spark, tmp_path):
    assert withdraw_loads(spark, known_staging(spark, sf_dir("sf0.001")), "NOBODY", str(tmp_path / "state")).count() == 0
