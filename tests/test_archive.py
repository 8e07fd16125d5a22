"""Archived and compressed files: columns by header name, rejected files, repeated runs."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from strata.plans.archive import archive_backfill, archive_backfill_job, rejected_files
from strata.plans.ingest import read_staging_table
from strata.plans.reference_sql import reference_sql
from strata.sources.landing import read_by_name
from strata.streaming.loading import auto_ingest
from strata.streaming.sources import run_available
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_backfill_equals_its_definition(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(archive_backfill_job(spark, root), duckdb_rows(root, reference_sql("archive_backfill")))


def test_columns_follow_their_names_and_incomplete_files_are_rejected(spark, tmp_path):
    # Archived files made up for the test.
    files = {
        "item_families/2026-01-01/a.csv.gz": ["family_id,batch,item", "7,x,a", "seven,x,b", "8", ""],
        "item_families/2026-01-01/b.csv": ['"item","item","family_id"', '"c,d",other,9'],
        "item_families/2026-01-01/c.csv": ["Item,family_id", "e,1"],
        "unknown/2026-01-01/d.csv": ["item,family_id", "f,1"],
    }
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string").withColumn("archived_at", F.current_timestamp())
    state = str(tmp_path / "state")
    first = archive_backfill(spark, lines.where("file_path LIKE '%a.csv.gz'"), state)
    assert sorted((r.f1 or "", r.f2) for r in first.collect()) == [("", "8"), ("a", "7"), ("b", "seven")]
    for _ in range(2):  # the second run finds nothing new
        loaded = archive_backfill(spark, lines, state)
        assert sorted((r.f1 or "", r.f2) for r in loaded.collect()) == [("", "8"), ("a", "7"), ("b", "seven"), ("c,d", "9")]
    assert [(r.file_path, r.missing) for r in rejected_files(spark, state).collect()] == [("item_families/2026-01-01/c.csv", ["item"])]
    staged = read_staging_table(spark, state, "stg_item_families").collect()
    assert sorted((r.item_name or "", r.family_id) for r in staged) == [("", 8), ("a", 7), ("c,d", 9)]
    assert spark.read.parquet(f"{state}/quarantine").count() == 1


def test_compressed_files_load_and_plain_ones_are_split(spark, tmp_path):
    # Landed files made up for the test.
    folder = tmp_path / "landing" / "item_tags" / "2026-01-01"
    folder.mkdir(parents=True)
    (folder / "a.csv.gz").write_bytes(gzip.compress(b"item,tag\na,t1\n"))
    (folder / "b.csv").write_text("item,tag\n" + "".join(f"i{i},t2\n" for i in range(5000)), encoding="utf-8")
    (folder / "c.csv.tmp").write_text("item,tag\nhalf,t\n", encoding="utf-8")
    staging = str(tmp_path / "staging")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        run_available(auto_ingest(spark, str(tmp_path / "landing"), "item_tags", staging, str(tmp_path / "ck"), line_breaks=False))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = spark.read.parquet(staging)
    assert (rows.count(), rows.where("item_name = 'item'").count(), rows.where("tag_name = 't1'").count()) == (5001, 0, 1)
    assert rows.select(F.input_file_name()).distinct().count() > 2  # one output file per task


def test_a_landed_list_is_read_by_its_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,url,size\na,u1,1\nb,u2,2\n", encoding="utf-8")
    found = read_by_name(spark, str(tmp_path), ["url", "name", "size"])
    assert dict(found.dtypes)["size"] == "int" and sorted(r.url for r in found.collect()) == ["u1", "u2"]
    with pytest.raises(ValueError, match=r"missing \['link'\], unexpected \['size'\]"):
        read_by_name(spark, str(tmp_path), ["url", "name", "link"])
