"""The streaming warehouse: marts that follow arriving files, whatever the batching, stops and restarts."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from strata.plans.ingest import known_staging
from strata.plans.reference_sql import reference_sql
from strata.sources.landing import STAGING_TARGETS
from strata.streaming.sources import stream_table
from strata.streaming.totals import MartTotals
from strata.streaming.warehouse import StreamingWarehouse, measures, stream_warehouse_marts_job
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_marts_equal_their_definition_over_all_rows(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(stream_warehouse_marts_job(spark, root), duckdb_rows(root, reference_sql("stream_warehouse_marts")))


#: Landed files made up for the test; the folder 2026-01-01 of item_tags is staged already.
FILES = {
    "item_categories/2026-01-02/a.csv": ["item,category", "a,fire", "b,fire", "a,fire"],
    "item_tags/2026-01-01/b.csv": ["item,tag", "a,t1", "c,t1"],
    "item_families/2026-01-02/a.csv": ["item,family_id", "a,1", "b,seven"],
    "cohort_families/2026-01-02/a.csv": ["family_name,family_url,cohort,family_id", "f,u,cohort-i,1", "f,u,cohort-ii,1"],
    "item_metrics/2026-01-02/a.csv": ["base_stat,stat.name,item", "20,hp,a", "25.0,attack,a", "NA,hp,b", "25,attack,a"],
    "item_categories/2026-01-03/b.csv": ["item,category", "b,ice", "a,fire"],
    "item_families/2026-01-03/b.csv": ["item,family_id", "b,1"],
}
LINES = [(path, i, line) for path, lines in FILES.items() for i, line in enumerate(lines, start=1)]
EXPECTED = {
    ("category_statistics", "fire", "n"): 3,
    ("category_statistics", "ice", "n"): 1,
    ("tag_statistics", "t1", "n"): 3,
    ("metric_ranking", "a", "total"): 45,
    ("category_cohort_matrix", "fire", "I"): 3,
    ("category_cohort_matrix", "fire", "II"): 3,
    ("category_cohort_matrix", "ice", "I"): 1,
    ("category_cohort_matrix", "ice", "III"): 0,
}


def staged_before(spark) -> dict:
    rows = spark.createDataFrame([("a", "t1", "item_tags/2026-01-01/a.csv")], "item_name string, tag_name string, filename string")
    return {"stg_item_tags": rows.selectExpr("*", "'LOADER' AS editor", "current_timestamp() AS modify_date")}


def land(spark, folder, lines) -> None:
    rows = spark.createDataFrame(lines, "file_path string, line_no bigint, line string").withColumn("landed_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/landed_lines.parquet")


def cells(warehouse) -> dict:
    found = {(r.mart, r.row_key, r.measure): r.value for r in measures(warehouse.marts()).collect()}
    return {k: found.get(k) for k in EXPECTED}


def test_files_split_over_batches_and_restarts_count_once(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    for part in (LINES[::2], LINES[1::2], LINES[:5]):  # every file in two parts, then some lines again
        land(spark, tmp_path, part)
        warehouse = StreamingWarehouse(spark, state, staged_before(spark))
        if part == LINES[1::2]:  # this run stops after writing part of the totals, and the next one repairs it
            write = MartTotals._write
            monkeypatch.setattr(MartTotals, "_write", lambda self, df, name, version: write(self, df, name, version) if name != "done" else 1 / 0)
            with pytest.raises(ZeroDivisionError):
                warehouse.run(stream_table(spark, str(tmp_path), "landed_lines", max_files=1))
            monkeypatch.undo()
        else:
            warehouse.run(stream_table(spark, str(tmp_path), "landed_lines", max_files=1))
    assert cells(warehouse) == EXPECTED
    assert warehouse.totals.update() is None
    assert spark.read.parquet(f"{state}/quarantine/item_metrics").count() == 1


def test_changes_other_than_inserts_are_not_promoted(spark, tmp_path):
    warehouse = StreamingWarehouse(spark, str(tmp_path / "state"), {})
    changes = [("a", "t1", "INSERT"), ("a", "t2", "DELETE"), ("a", "t3", "UPDATE")]
    rows = spark.createDataFrame(changes, "item_name string, tag_name string, action string").selectExpr("*", "'item_tags/2026-01-01/a.csv' AS filename")
    rows.write.parquet(str(tmp_path / "changes"))
    stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "changes"))
    warehouse.promotion_query("stg_item_tags", stream).awaitTermination()
    assert [tuple(r) for r in warehouse.promoters["item_tags"].table().collect()] == [("a", "t1")]


def test_continuous_queries_follow_until_stopped_and_fail_together(spark, tmp_path):
    land(spark, tmp_path, LINES)
    warehouse = StreamingWarehouse(spark, str(tmp_path / "state"), staged_before(spark))
    stop, refresh, seen = threading.Event(), warehouse.refresh_marts, []

    def refresh_and_look() -> None:
        refresh()
        seen.append(cells(warehouse))
        if seen[-1] == EXPECTED or len(seen) > 60:
            stop.set()

    warehouse.refresh_marts = refresh_and_look
    warehouse.keep_running(stream_table(spark, str(tmp_path), "landed_lines"), every="1 second", pause=1, stop=stop)
    assert seen[-1] == EXPECTED
    assert not spark.streams.active

    warehouse.ingest.process = lambda batch, batch_id: 1 / 0
    land(spark, tmp_path, [("item_tags/2026-01-05/z.csv", 2, "z,t")])
    with pytest.raises(RuntimeError, match="ZeroDivisionError"):
        warehouse.refresh_marts = refresh
        warehouse.keep_running(stream_table(spark, str(tmp_path), "landed_lines"), every="1 second", pause=1)
    assert not spark.streams.active


def test_known_staging_names_every_target(spark):
    assert set(known_staging(spark, sf_dir("sf0.01"))) == {t.table for t in STAGING_TARGETS.values()}
