"""Repairs of what is stored: withdrawn loads and recovered links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.payloads import is_valid_json
from strata.functions.urls import url_id_number
from strata.plans import marts
from strata.plans.extract import extract
from strata.plans.ingest import known_staging
from strata.session import new_run_dir, read_table, run_side_by_side
from strata.sources.landing import land_csv
from strata.streaming.warehouse import StreamingWarehouse, measures


def staged_marts(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts over staged rows."""
    return {
        "category_statistics": marts.category_statistics(staging["stg_item_categories"]),
        "tag_statistics": marts.tag_statistics(staging["stg_item_tags"]),
        "metric_ranking": marts.metric_ranking(staging["stg_item_metrics"]),
        "category_cohort_matrix": marts.category_cohort_matrix(staging["stg_item_categories"], staging["stg_item_families"], staging["stg_cohort_families"]),
    }


def withdraw_loads(spark: SparkSession, staging: dict[str, DataFrame], editor: str, root: str) -> DataFrame:
    """Take everything that ``editor`` loaded out of staging, warehouse and marts.

    Writes to ``root``: ``staging`` (the tables without these rows), ``withdrawn``
    (the rows, kept aside), and a warehouse with published marts built from the
    rest.  Returns the mart figures that differ: ``mart, row_key, measure,
    value_before, value_after``; a figure that one side lacks is NULL there.
    """
    theirs = F.coalesce(F.col("editor") == editor, F.lit(False))

    def split(name: str) -> DataFrame:
        staging[name].where(theirs).write.parquet(f"{root}/withdrawn/{name}")
        staging[name].where(~theirs).write.parquet(f"{root}/staging/{name}")
        return spark.read.schema(staging[name].schema).parquet(f"{root}/staging/{name}")

    rest = dict(zip(staging, run_side_by_side(lambda n=n: split(n) for n in staging), strict=True))
    warehouse = StreamingWarehouse(spark, f"{root}/warehouse", rest)
    warehouse.start_from_staging()
    warehouse.refresh_marts()
    sides = measures(staged_marts(staging)).withColumn("after", F.lit(False)).unionByName(measures(warehouse.marts()).withColumn("after", F.lit(True)))
    figures = sides.groupBy("mart", "row_key", "measure").agg(F.max(F.when(~F.col("after"), F.col("value"))).alias("value_before"), F.max(F.when(F.col("after"), F.col("value"))).alias("value_after"))
    return figures.where(~F.col("value_before").eqNullSafe(F.col("value_after")))


def family_links(responses: DataFrame) -> DataFrame:
    """Item-family links named by family documents or by the items' own documents.

    One row per pair: ``item, family_id, in_family, in_item``, and ``recovered``,
    true if only the item's document has it and no family document names the item.
    """
    family_side = extract(responses, "item_families").select("item", "family_id", F.lit(True).alias("in_family"))
    documents = responses.where("endpoint = 'item' AND kind = 'detail' AND status = 200")
    parsed = documents.select(F.when(is_valid_json("body") & F.ltrim("body").startswith("{"), F.from_json("body", "name string, family struct<url:string>")).alias("doc"))
    item_side = parsed.select(F.col("doc.name").alias("item"), url_id_number(F.col("doc.family.url")).alias("family_id"), F.lit(False).alias("in_family"))
    pairs = family_side.unionByName(item_side).where("item IS NOT NULL AND family_id IS NOT NULL")
    found = pairs.groupBy("item", "family_id").agg(F.max("in_family").alias("in_family"), (~F.min("in_family")).alias("in_item"))
    named = F.max("in_family").over(Window.partitionBy("item"))
    return found.withColumn("recovered", ~named)


def recover_family_links(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Find lost links and land them under ``root`` as a delivery of ``item_families``.

    ``disputed`` there lists the items whose two sides name different families.
    """
    family_links(responses).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    land_csv(links.where("recovered"), f"{root}/landing/item_families/recovered", ("item", "family_id"), ("item", "family_id"), partition_col=None)
    both = F.collect_set(F.when(F.col("in_family"), F.col("family_id"))), F.collect_set(F.when(F.col("in_item"), F.col("family_id")))
    sides = links.groupBy("item").agg(F.array_sort(both[0]).alias("by_family"), F.array_sort(both[1]).alias("by_item"))
    sides.where("size(by_family) > 0 AND size(by_item) > 0 AND by_family <> by_item").write.parquet(f"{root}/disputed")
    return links


# ---------------------------------------------------------------- jobs over a folder

#: Editor of hand-made loads.
MANUAL_EDITOR = "OPS_MANUAL"


def withdraw_manual_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Mart figures that change once the hand-made loads are withdrawn."""
    return withdraw_loads(spark, known_staging(spark, root), MANUAL_EDITOR, new_run_dir(spark, "withdraw"))


def family_link_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    """Item-family links from both sides, with those that failed family fetches lost."""
    return recover_family_links(spark, read_table(spark, root, "api_responses"), new_run_dir(spark, "family-links"))
