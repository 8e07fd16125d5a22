"""The command line lists every job and runs one into a new folder."""

from __future__ import annotations

import pytest

from strata.__main__ import jobs, main
from strata.session import STATE_SETTING
from tests.conftest import sf_dir


def test_list_names_every_job_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = [line.split("\t")[0] for line in lines]
    assert names == sorted(jobs())
    assert "category_statistics" in names and "catalog_refresh" in names
    assert all(line.split("\t")[1] for line in lines)


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["run", "category_statistics", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category", "n", "delta_next", "delta_prev"]
    with pytest.raises(Exception, match="already exists"):
        main(["run", "category_statistics", sf_dir("sf0.001"), "--out", out])


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_kept_state_makes_later_runs_take_only_new_files(spark, tmp_path):
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")

    def deliver(day: str, tag: str) -> None:
        row = f"'x' AS item_name, '{tag}' AS tag_name, 'item_tags/{day}/1.csv' AS filename, 'e' AS editor, current_timestamp() AS modify_date"
        spark.sql(f"SELECT {row}").write.mode("append").parquet(f"{folder}/stg_item_tags.parquet")

    try:
        for day, tag in (("2026-01-01", "a"), ("2026-01-02", "b")):
            deliver(day, tag)
            for job in ("promote_item_tags", "stream_promote_item_tags"):
                out = str(tmp_path / f"{job}-{day}")
                assert main(["run", job, folder, "--state", state, "--out", out]) == 0
                assert sorted(r.tag_name for r in spark.read.parquet(out).collect()) == ["a", "b"][: 1 + (tag == "b")]
    finally:
        spark.conf.unset(STATE_SETTING)
    promoted = spark.read.parquet(f"{state}/promote-item_tags-batch/promoted")
    assert sorted((r.batch_id, r.filename) for r in promoted.collect()) == [(0, "item_tags/2026-01-01/1.csv"), (1, "item_tags/2026-01-02/1.csv")]
