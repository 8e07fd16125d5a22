"""Dimensions with lasting keys and facts that hold them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans.ingest import known_staging
from strata.plans.reference_sql import reference_sql
from strata.plans.star_schema import FACTS, StarSchema, star_schema_job
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_members_and_their_use_equal_the_definition(spark, folder):
    root = sf_dir(folder)
    report = star_schema_job(spark, root).persist()
    assert_same_rows(report.drop("member_key"), duckdb_rows(root, reference_sql("star_schema")))
    assert report.where("member_key IS NULL").isEmpty()
    assert report.select("dimension", "member_key").distinct().count() == report.count()


def test_keys_last_and_facts_stay_distinct_over_loads_in_any_order(spark, tmp_path):
    staging = known_staging(spark, sf_dir("sf0.001"))
    star = StarSchema(spark, str(tmp_path / "star"))
    late = {t: df.where("modify_date >= '2026-10-10'") for t, df in staging.items()}
    assert star.load(late)
    keys = {(r.dimension, r.member): r.member_key for r in star.members().collect()}
    assert star.load(staging)
    after = {(r.dimension, r.member): r.member_key for r in star.members().collect()}
    assert len(after) > len(keys) and keys == {m: after[m] for m in keys}
    assert_same_rows(star.usage().drop("member_key"), duckdb_rows(sf_dir("sf0.001"), reference_sql("star_schema")))
    assert not star.load(staging)
    for name, (table, sides) in FACTS.items():
        fact = star.fact(name)
        for d in sides:
            names = star.dimension(d).select(F.col("member").alias(d), F.col("member_key").alias(f"{d}_key"))
            fact = fact.join(names, f"{d}_key")
        pairs = staging[table].select(*[F.col(c).cast("string") for c in sides.values()]).distinct()
        assert_same_rows(fact.select(*sides), [tuple(r) for r in pairs.collect()])


def test_metric_facts_hold_the_current_value(spark, tmp_path):
    staging = known_staging(spark, sf_dir("sf0.001"))
    empty = {t: df.limit(0) for t, df in staging.items()}
    rows = [("45", "speed", "fox", "m/1/a", "2026-09-02"), ("50.0", "speed", "fox", "m/2/a", "2026-10-02"), (None, "speed", "owl", "m/2/a", "2026-10-02")]
    metrics = spark.createDataFrame(rows, "value string, metric string, item_name string, filename string, day string").selectExpr("* EXCEPT (day)", "'E' AS editor", "CAST(day AS timestamp) AS modify_date")
    star = StarSchema(spark, str(tmp_path / "star"))
    star.load(empty | {"stg_item_metrics": metrics.where("filename = 'm/2/a'")})
    star.load(empty | {"stg_item_metrics": metrics})  # the older file comes last
    items = star.dimension("item").withColumnRenamed("member_key", "item_key")
    assert_same_rows(star.fact("item_metric").join(items, "item_key").select("member", "value", F.date_format("since", "MM-dd")), [("fox", 50, "09-02"), ("owl", None, "10-02")])
