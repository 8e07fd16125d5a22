"""Landing area: line parsing, routing, reports, ingestion and the CSV round trip."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions.csvtext import csv_field_count, csv_fields
from strata.plans import ingest
from strata.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir

LANDING_JOBS = {
    "positional_parse": ingest.positional_parse_job,
    "route_landed_files": ingest.route_landed_files_job,
    "ragged_line_report": ingest.ragged_line_report_job,
    "landing_cleanup_candidates": ingest.landing_cleanup_candidates_job,
    "landing_roundtrip": ingest.landing_roundtrip_job,
}


@pytest.mark.parametrize("folder", folders("sf0.01", "sf0.1", "odd"))
@pytest.mark.parametrize("name", sorted(LANDING_JOBS))
def test_landing_job_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    assert_same_rows(LANDING_JOBS[name](spark, root), duckdb_rows(root, reference_sql(name)))


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
@pytest.mark.parametrize("job", [ingest.ingest_landed_files_job, ingest.ingest_restart_job])
def test_ingest_loads_each_new_file_once(spark, job, folder):
    root = sf_dir(folder)
    got = job(spark, root)
    assert got.filter("editor IS NULL OR modify_date IS NULL").count() == 0
    assert_same_rows(got.drop("editor", "modify_date"), duckdb_rows(root, reference_sql("ingest_landed_lines")))


def test_csv_fields_follow_the_quoting_rules(spark):
    # The lines are made up for the test: short, long, empty first field, quoted comma, NA text.
    lines = ["short", "long,2,extra", ",3", '"x,y",5', "NA,8", "a,", '"q""z",1', " pad ,x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in df.select(csv_fields("line").alias("f"), csv_field_count("line").alias("n")).collect()]
    assert got == [
        (["short"], 1),
        (["long", "2", "extra"], 3),
        ([None, "3"], 2),
        (["x,y", "5"], 2),
        (["NA", "8"], 2),
        (["a", None], 2),
        (['q"z', "1"], 2),
        ([" pad ", "x"], 2),
    ]


def test_restart_redoes_an_uncommitted_batch(spark, tmp_path):
    # Landed files made up for the test: two item-tag files with a repeated line.
    rows = [
        ("item_tags/2026-01-01/a.csv", 1, "item,tag", "2026-01-01 00:00:00"),
        ("item_tags/2026-01-01/a.csv", 2, "x,t1", "2026-01-01 00:00:00"),
        ("item_tags/2026-01-01/a.csv", 3, "x,t1", "2026-01-01 00:00:00"),
        ("item_tags/2026-01-02/b.csv", 1, "item,tag", "2026-01-02 00:00:00"),
        ("item_tags/2026-01-02/b.csv", 2, "y,t2", "2026-01-02 00:00:00"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string, landed_at string").selectExpr(
        "file_path", "line_no", "line", "CAST(landed_at AS TIMESTAMP) AS landed_at"
    )
    state = str(tmp_path / "state")
    crashing = ingest.LineIngestor(spark, state)
    write = crashing._write_partition

    def fail_on_commit(df, name):
        if name == "commits":
            raise RuntimeError("lost before the commit")
        write(df, name)

    # The first run writes its rows and then fails before committing.
    crashing._write_partition = fail_on_commit
    with pytest.raises(RuntimeError):
        crashing.run(lines, max_files=1)
    again = ingest.LineIngestor(spark, state)
    assert again.run(lines) == 0
    assert again.run(lines) == 1
    assert again.run(lines) is None
    got = sorted((r.filename, r.line_no) for r in again.rows().collect())
    assert got == [
        ("item_tags/2026-01-01/a.csv", 2),
        ("item_tags/2026-01-01/a.csv", 3),
        ("item_tags/2026-01-02/b.csv", 2),
    ]
    assert again.staging_table("stg_item_tags").count() == 3


def test_round_trip_keeps_awkward_values(spark, tmp_path):
    # Values made up for the test: outer spaces, quotes, commas, a line break, accents, an empty string.
    values = [(" pad ", 'say "hi"'), ("a,b", "line\nbreak"), ("Bérenka", "é"), ("", None), ('"', ",")]
    df = spark.createDataFrame(values, "item_name string, category_name string")
    got = ingest.landing_roundtrip(spark, df, str(tmp_path / "landed"))
    want = [(a if a != "" else None, b if b != "" else None) for a, b in values]
    def key(t):
        return (t[0] or "", t[1] or "")

    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)


def test_audit_reads_the_date_of_either_delivery_layout(spark):
    from strata.plans.audit import file_load_audit

    # Staged rows made up for the test, from an extractor folder and a hand-named folder.
    rows = [
        ("x", "t", "item_tags/fetch_date=2026-09-02/part-0.csv", "2026-09-02 05:00:00"),
        ("y", "t", "item_tags/2026-10-01/manual-fix.csv", "2026-11-25 04:00:00"),
    ]
    df = spark.createDataFrame(rows, "item_name string, tag_name string, filename string, modify_date string").selectExpr(
        "item_name", "tag_name", "filename", "'LOADER' AS editor", "CAST(modify_date AS TIMESTAMP) AS modify_date"
    )
    got = {r.filename: (str(r.folder_date), r.late) for r in file_load_audit("stg_item_tags", df).collect()}
    assert got == {
        "item_tags/fetch_date=2026-09-02/part-0.csv": ("2026-09-02", False),
        "item_tags/2026-10-01/manual-fix.csv": ("2026-10-01", True),
    }


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text(alphabet=st.sampled_from(list('ab ,"é;x1')), max_size=6), min_size=1, max_size=5),
        min_size=1,
        max_size=20,
    )
)
def test_split_inverts_a_standard_csv_writer(spark, records):
    import csv
    import io

    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, fields in enumerate(records):
        assert got[i] == [f if f != "" else None for f in fields], (lines[i], got[i])
