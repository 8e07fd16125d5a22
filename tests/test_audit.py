"""Staging audits and value reports against their reference SQL."""

from __future__ import annotations

import re

import pytest

from strata.plans import audit

AUDIT_JOBS = {
    name: getattr(audit, f"{name}_job")
    for name in [
        "staging_duplicate_report",
        "link_growth_by_delivery",
        "delivery_load_audit",
        "name_variant_report",
        "typed_metric_values",
        "distinct_family_urls",
        "link_orphans",
        "category_membership_changes",
        "tag_membership_changes",
    ]
}


def _gathered_by_delivery(capsys, df) -> list[str]:
    """What the plan shuffles by delivery alone, other than partial counts."""
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    gathered = [below for line, below in zip(lines, lines[1:]) if re.search(r"Exchange hashpartitioning\(delivery#\d+, \d+\)", line)]
    assert lines and gathered
    return [line for line in gathered if "functions=[partial_" not in line]


def test_rows_of_one_large_delivery_stay_spread(spark, capsys):
    # Links made up for the test; without size estimates small enough to broadcast, as for large tables.
    rows = [("a", "x", "t/1/a.csv", "2026-01-01"), ("a", "x", "t/1/b.csv", "2026-01-01"), ("a", "x", "t/2/a.csv", "2026-01-02"), ("a", "y", "t/2/a.csv", "2026-01-02")]
    staged = spark.createDataFrame(rows, "item_name string, tag_name string, filename string, day string").selectExpr(
        "item_name", "tag_name", "filename", "'me' AS editor", "CAST(day AS TIMESTAMP) AS modify_date"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeats = audit.delivery_repeats("links", staged)
        changes = audit.membership_changes(staged, "item_name", "tag_name")
        assert not _gathered_by_delivery(capsys, repeats)
        assert not _gathered_by_delivery(capsys, changes)
        found = {r.delivery: (r.n_rows, r.within_repeats, r.seen_before) for r in repeats.collect()}
        assert found == {"t/1": (2, 1, 0), "t/2": (2, 0, 1)}
        assert [(r.delivery, r.added, r.removed) for r in changes.collect()] == [("t/2", ["y"], [])]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
