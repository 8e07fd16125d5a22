"""The item dimension of the warehouse, and the history of metric values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import dataset_of
from strata.plans.marts import metric_ranking_latest, typed_metrics
from strata.session import new_run_dir, read_table


def item_dimension(names: DataFrame, categories: DataFrame, tags: DataFrame, metrics: DataFrame, cohort_families: DataFrame, item_families: DataFrame) -> DataFrame:
    """Every item once, with its families, cohorts, categories, tag count and metric total.

    The staging tables are cut down to distinct links first.  These become rows
    of one shape, so a single aggregation by item builds the dimension instead
    of a chain of joins.  Lists are sorted, and empty where an item has none.
    """
    families = item_families.select("item_name", "family_id").distinct()
    cohorts = cohort_families.select("family_id", "cohort_name").distinct()
    parts = [
        names.filter(dataset_of("filename") == "item_names").select(F.col("name").alias("item")).distinct(),
        categories.select(F.col("item_name").alias("item"), F.col("category_name").alias("category")).distinct(),
        tags.groupBy(F.col("item_name").alias("item")).agg(F.count_distinct("tag_name").alias("tags")),
        metric_ranking_latest(metrics).select("item", "total"),
        families.select(F.col("item_name").alias("item"), "family_id"),
        families.join(cohorts, "family_id").select(F.col("item_name").alias("item"), F.col("cohort_name").alias("cohort")).distinct(),
    ]
    links = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return links.filter(F.col("item").isNotNull()).groupBy("item").agg(
        F.sort_array(F.collect_set("family_id")).alias("family_ids"),
        F.sort_array(F.collect_set("cohort")).alias("cohorts"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.coalesce(F.max("tags"), F.lit(0)).cast("bigint").alias("tags"),
        F.max("total").alias("total"),
    )


def metric_value_history(item_metrics: DataFrame) -> DataFrame:
    """Periods in which a metric of an item kept its value.

    The value of a load is the largest one delivered at that time.  Loads that
    repeat the value before them extend its period; the last period is open.
    Each window holds one row per load of one item's metric.
    """
    loads = typed_metrics(item_metrics).groupBy("item_name", "metric", "modify_date").agg(F.max("value").alias("value"))
    in_time = Window.partitionBy("item_name", "metric").orderBy("modify_date")
    before = F.lag(F.struct("value")).over(in_time)
    changes = loads.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    return changes.select(
        F.col("item_name").alias("item"),
        "metric",
        "value",
        F.col("modify_date").alias("valid_from"),
        F.lead("modify_date").over(in_time).alias("valid_to"),
    )


# ---------------------------------------------------------------- jobs over a folder


def item_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the item dimension from staging and store it as a warehouse table."""
    tables = ("catalog_names", "item_categories", "item_tags", "item_metrics", "cohort_families", "item_families")
    path = new_run_dir(spark, "item-dimension")
    item_dimension(*[read_table(spark, root, f"stg_{t}") for t in tables]).write.parquet(path)
    return spark.read.parquet(path)


def metric_value_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods of every item's metric values across deliveries."""
    return metric_value_history(read_table(spark, root, "stg_item_metrics"))
