"""Streaming jobs: final results equal the batch definitions, whatever the batching."""

from __future__ import annotations

import json

import pytest

from strata.plans.promote import WAREHOUSE, Promoter
from strata.plans.reference_sql import reference_sql
from strata.streaming import loading, monitors
from strata.streaming import marts as streaming_marts
from strata.streaming.sources import run_available, stream_table
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir

STREAM_JOBS = {
    "stream_fetch_outcomes": (monitors.stream_fetch_outcomes_job, "fetch_outcomes"),
    "stream_cohort_count_check": (monitors.stream_cohort_count_check_job, "cohort_count_check"),
    "stream_category_counts": (monitors.stream_category_counts_job, "stream_category_counts"),
    "stream_extract_item_tags": (monitors.stream_extract_item_tags_job, "extract_item_tags"),
    "stream_promote_item_tags": (loading.stream_promote_item_tags_job, "promote_item_tags_global"),
}


@pytest.mark.parametrize("folder", folders("sf0.01"))
def test_stream_ingest_matches_batch_ingest(spark, folder):
    root = sf_dir(folder)
    got = loading.stream_ingest_landed_files_job(spark, root).drop("editor", "modify_date")
    assert_same_rows(got, duckdb_rows(root, reference_sql("ingest_landed_lines")))


def _write_lines(spark, folder, rows):
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string, landed_at string")
    df.selectExpr("file_path", "line_no", "line", "CAST(landed_at AS TIMESTAMP) AS landed_at").coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def test_line_stream_loads_each_file_once_across_batches_and_restarts(spark, tmp_path):
    # Landed files made up for the test, arriving as three separate log files.
    source = str(tmp_path / "landed_lines.parquet")
    state = str(tmp_path / "state")
    _write_lines(spark, source, [("item_tags/d1/a.csv", 1, "item,tag", "2026-01-01"), ("item_tags/d1/a.csv", 2, "x,t", "2026-01-01")])
    _write_lines(spark, source, [("item_tags/d2/b.csv", 1, "item,tag", "2026-01-02"), ("item_tags/d2/b.csv", 2, '"y,z",t', "2026-01-02")])
    first = loading.ingest_line_stream(spark, stream_table(spark, str(tmp_path), "landed_lines", max_files=1), state)
    assert first.rows().count() == 2
    # Restart from the checkpoint after a third file and a repeat of the first file arrive.
    _write_lines(
        spark,
        source,
        [
            ("item_families/d3/c.csv", 1, "item,family_id", "2026-01-03"),
            ("item_families/d3/c.csv", 2, "x,7", "2026-01-03"),
            ("item_families/d3/c.csv", 3, "y,seven", "2026-01-03"),
            ("item_tags/d1/a.csv", 2, "x,t", "2026-01-03"),
        ],
    )
    again = loading.ingest_line_stream(spark, stream_table(spark, str(tmp_path), "landed_lines", max_files=1), state)
    got = sorted((r.filename, r.line_no, r.f1, r.f2) for r in again.rows().collect())
    assert got == [
        ("item_families/d3/c.csv", 2, "x", "7"),
        ("item_families/d3/c.csv", 3, "y", "seven"),
        ("item_tags/d1/a.csv", 2, "x", "t"),
        ("item_tags/d2/b.csv", 2, "y,z", "t"),
    ]


def test_promote_stream_is_independent_of_batching(spark, tmp_path):
    # Staged item-tag rows made up for the test, in three files; the same pair repeats across files.
    source = str(tmp_path / "stg_item_tags.parquet")
    for rows in ([("x", "t", "item_tags/d1/a.csv")] * 2, [("x", "t", "item_tags/d2/a.csv"), ("y", None, "item_tags/d2/a.csv")], [("y", None, "item_tags/d3/a.csv")]):
        spark.createDataFrame(rows, "item_name string, tag_name string, filename string").selectExpr(
            "*", "'LOADER' AS editor", "current_timestamp() AS modify_date"
        ).coalesce(1).write.mode("append").parquet(source)
    for mode, expected in (("global", [("x", "t"), ("y", None)]), ("batch", [("x", "t"), ("x", "t"), ("y", None), ("y", None)])):
        promoter = Promoter(spark, str(tmp_path / f"wh-{mode}"), WAREHOUSE["item_tags"], mode)
        changes = stream_table(spark, str(tmp_path), "stg_item_tags", max_files=1)
        run_available(loading.promote_stream(changes, promoter, str(tmp_path / f"ck-{mode}")))
        # An idle restart adds nothing.
        run_available(loading.promote_stream(changes, promoter, str(tmp_path / f"ck-{mode}")))
        assert sorted(tuple(r) for r in promoter.table().collect()) == sorted(expected, key=lambda t: (t[0], t[1] or ""))


def test_auto_ingest_binds_landed_csv_by_position(spark, tmp_path):
    # Landed files made up for the test: a header with other names, short, long,
    # quoted and NA lines, a bad family id, and a half-written file that must not load.
    folder = tmp_path / "landing" / "item_families" / "2026-01-01"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text('thing,group\nshort\nlong,2,extra\n,3\n"x,y",5\nNA,8\nbad,seven\n', encoding="utf-8")
    (folder / "part-1.csv.tmp").write_text("item,family_id\nhalf,1\n", encoding="utf-8")
    staging = str(tmp_path / "staging" / "stg_item_families")
    query = loading.auto_ingest(spark, str(tmp_path / "landing"), "item_families", staging, str(tmp_path / "ck"))
    run_available(query)
    rows = spark.read.parquet(staging)
    got = sorted(((r.item_name or ""), r.family_id) for r in rows.collect())
    assert got == [("", 3), ("NA", 8), ("long", 2), ("short", None), ("x,y", 5)]
    assert {r.filename for r in rows.collect()} == {"item_families/2026-01-01/part-0.csv"}
    assert spark.read.parquet(staging + "_quarantine").count() == 1
    # A second run over the same checkpoint loads nothing new.
    run_available(loading.auto_ingest(spark, str(tmp_path / "landing"), "item_families", staging, str(tmp_path / "ck")))
    assert spark.read.parquet(staging).count() == 5
    # A rewritten path is not loaded again; only the new file is.
    (folder / "part-0.csv").write_text("item,family_id\nrewritten,1\n", encoding="utf-8")
    (folder / "part-2.csv").write_text("item,family_id\nnew,9\n", encoding="utf-8")
    run_available(loading.auto_ingest(spark, str(tmp_path / "landing"), "item_families", staging, str(tmp_path / "ck")))
    names = sorted((r.item_name or "") for r in spark.read.parquet(staging).collect())
    assert names == ["", "NA", "long", "new", "short", "x,y"]


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_incremental_tag_mart_equals_the_batch_mart(spark, folder):
    root = sf_dir(folder)
    got = streaming_marts.stream_tag_statistics_job(spark, root)
    assert_same_rows(got, duckdb_rows(root, reference_sql("tag_statistics")))


def test_incremental_tag_mart_over_several_batches(spark, tmp_path):
    # Staged rows made up for the test, in three files: counts change and tie between batches.
    source = str(tmp_path / "stg_item_tags.parquet")
    batches = [
        [("a", "t1", "item_tags/d1/a.csv"), ("a", "t1", "item_tags/d1/a.csv"), ("b", "t2", "item_tags/d1/a.csv")],
        [("a", "t1", "item_tags/d2/a.csv"), ("c", "t2", "item_tags/d2/a.csv"), ("d", None, "item_tags/d2/a.csv")],
        [("e", "t3", "item_tags/d3/a.csv")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, "item_name string, tag_name string, filename string").selectExpr(
            "*", "'LOADER' AS editor", "current_timestamp() AS modify_date"
        ).coalesce(1).write.mode("append").parquet(source)
    changes = stream_table(spark, str(tmp_path), "stg_item_tags", max_files=1)
    job = streaming_marts.maintain_tag_statistics(spark, changes, str(tmp_path / "state"))
    got = {r.tag: (r.n, r.delta_next, r.delta_prev) for r in job.current().collect()}
    # t1: 2 rows (d1 once, d2 once), t2: 2, NULL: 1, t3: 1; order by n, then tag with NULL last.
    assert got == {"t3": (1, 0, None), None: (1, 1, 0), "t1": (2, 0, 1), "t2": (2, None, 0)}


def test_item_tag_stream_keeps_no_page_in_memory(spark, tmp_path, monkeypatch):
    # Tag pages made up for the test, one file each: replaced later, cut off, and none for tags at all.
    def page(*items):
        return json.dumps({"id": 1, "name": "t", "learned_by": [{"name": i, "url": "u"} for i in items]})

    for n, (endpoint, body) in enumerate([("tag", page("a", "a")), ("item", "{}"), ("tag", page("a", "b")), ("tag", page("c")[:-4])], start=1):
        row = (n, endpoint, "detail", f"v2/{endpoint}/1/", f"2026-01-01 00:00:0{n}", 200, body)
        spark.createDataFrame([row], "response_id bigint, endpoint string, kind string, request_url string, at string, status int, body string").selectExpr(
            "* EXCEPT (at)", "CAST(at AS TIMESTAMP) AS requested_at"
        ).coalesce(1).write.mode("append").parquet(str(tmp_path / "api_responses.parquet"))

    def persist(self, *args, **kwargs):
        raise AssertionError(f"held in memory: {self.columns}")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    state = str(tmp_path / "state")
    links = monitors.extract_tags_continuously(spark, stream_table(spark, str(tmp_path), "api_responses", max_files=1), state)
    assert sorted((r.item, r.tag) for r in links.collect()) == [("a", "t"), ("b", "t")]
    assert [(r.response_id, r.reason) for r in spark.read.parquet(f"{state}/quarantine").collect()] == [(4, "malformed")]
