"""Late, split, empty and interrupted input: nothing is lost or loaded twice."""

from __future__ import annotations

import datetime
import os

import pytest

from strata.functions.csvtext import csv_fields
from strata.functions.payloads import is_valid_json
from strata.plans.ingest import LineIngestor
from strata.plans.promote import WAREHOUSE, Promoter
from strata.plans.responses import read_count_log
from strata.streaming.loading import ingest_line_stream
from strata.streaming.sources import stream_table

LINES = "file_path string, line_no bigint, line string, landed_at timestamp"
TAGS = "item_name string, tag_name string, filename string"
NOW = datetime.datetime(2026, 1, 1)


def lines(spark, numbers, path="item_tags/2026-01-01/a.csv"):
    return spark.createDataFrame([(path, n, "item,tag" if n == 1 else f"i{n},t", NOW) for n in numbers], LINES)


def test_old_log_parts_and_split_files_load_whole(spark, tmp_path):
    log, state = tmp_path / "landed_lines.parquet", str(tmp_path / "state")
    lines(spark, [1, 2]).coalesce(1).write.parquet(str(log))
    ingest_line_stream(spark, stream_table(spark, str(tmp_path), "landed_lines"), state)
    before = set(log.glob("*.parquet"))
    lines(spark, [3, 4]).coalesce(1).write.mode("append").parquet(str(log))
    for part in set(log.glob("*.parquet")) - before:
        os.utime(part, (1_600_000_000, 1_600_000_000))  # years older than the first part
    loaded = ingest_line_stream(spark, stream_table(spark, str(tmp_path), "landed_lines"), state).rows()
    assert sorted(r.f1 for r in loaded.collect()) == ["i2", "i3", "i4"]


def test_a_run_without_new_lines_returns_no_rows(spark, tmp_path):
    header_only = LineIngestor(spark, str(tmp_path / "a"))
    header_only.run(lines(spark, [1]))
    assert header_only.rows().count() == 0
    idle = LineIngestor(spark, str(tmp_path / "b"))
    assert idle.run(lines(spark, [])) is None
    assert idle.rows([]).count() == 0 and idle.quarantine().count() == 0
    assert read_count_log(spark, str(tmp_path / "none")).count() == 0


def test_a_batch_rerun_with_one_more_file_stores_each_row_once(spark, tmp_path):
    first = [("x", "t", "item_tags/2026-01-02/a.csv")]
    more = [*first, ("x", "t", "item_tags/2026-01-01/b.csv")]
    stopped = Promoter(spark, str(tmp_path), WAREHOUSE["item_tags"], "global")
    stopped.write_batch(spark.createDataFrame(first, TAGS), stopped.next_batch())  # and never commits
    resumed = Promoter(spark, str(tmp_path), WAREHOUSE["item_tags"], "global")
    resumed.run(spark.createDataFrame(more, TAGS))
    assert [tuple(r) for r in resumed.table().collect()] == [("x", "t")]


@pytest.mark.parametrize(
    ("line", "fields"),
    [('"' + "a," * 50_000 + '",5', ["a," * 50_000, "5"]), ('"x"y,5', ['"x"y', "5"]), ('"a""b",', ['a"b', None]), (",3", [None, "3"])],
)
def test_quoted_fields_keep_all_their_text(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0] == fields


def test_only_strict_json_is_valid(spark):
    # Damaged bodies made up for the test.
    bodies = {'{"a":1}': True, "[1]": True, "3": True, "{'a':1}": False, '{"a":NaN}': False, '{"a":1} x': False, '{"a":1}{"b":2}': False, '{"a":': False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_valid_json("body").alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == bodies
