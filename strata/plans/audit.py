"""Audits of the staging layer: repeats, late loads, growth and name variants.

Deliveries overlap (a later one repeats rows of earlier ones) and rows repeat
inside a delivery; a manual delivery may be loaded days late with untrimmed or
differently cased names.  These reports make that visible before the marts
silently count it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numbers import decimal_number, is_bad_number
from strata.functions.timeparts import utc_date
from strata.functions.urls import url_id_number
from strata.operators.dedup import dataset_of, delivery_of, join_deliveries
from strata.session import new_run_dir, read_table

AUDIT_COLUMNS = ("filename", "editor", "modify_date")

LINK_TABLES = (
    "stg_item_categories",
    "stg_item_tags",
    "stg_item_metrics",
    "stg_cohort_families",
    "stg_item_families",
)
ALL_STAGING = ("stg_catalog_names", *LINK_TABLES)
ITEM_NAME_TABLES = ("stg_item_categories", "stg_item_tags", "stg_item_metrics", "stg_item_families")


def business_columns(df: DataFrame) -> list[str]:
    """The columns of a staging table other than its audit columns."""
    return [c for c in df.columns if c not in AUDIT_COLUMNS]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- repeats


def delivery_repeats(table: str, staged: DataFrame) -> DataFrame:
    """Per delivery: staged rows, repeats inside it, and distinct rows that an
    earlier delivery (by first load time) already held.

    A row's first delivery time comes from a window partitioned by the row
    itself, so each distinct row is one small group, never a hot key.
    """
    cols = business_columns(staged)
    with_delivery = staged.withColumn("delivery", delivery_of("filename"))
    loaded = with_delivery.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("modify_date").alias("loaded_at")
    )
    distinct_rows = join_deliveries(with_delivery.select("delivery", *cols).distinct(), loaded.select("delivery", "loaded_at"))
    first_seen = distinct_rows.withColumn("first_at", F.min("loaded_at").over(Window.partitionBy(*cols)))
    per_delivery = first_seen.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("first_at") < F.col("loaded_at"), 1)).alias("seen_before"),
    )
    return loaded.join(per_delivery, "delivery").select(
        F.lit(table).alias("staging_table"),
        "delivery",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("within_repeats"),
        F.col("seen_before").cast("bigint"),
        "loaded_at",
        F.col("n_distinct").cast("bigint").alias("promoted"),
    )


def staging_duplicate_report(staging: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded more than once, within a delivery or across deliveries."""
    parts = [delivery_repeats(name, df) for name, df in staging.items()]
    return _union(parts).select("staging_table", "delivery", "n_rows", "within_repeats", "seen_before")


def link_growth_by_delivery(staging: dict[str, DataFrame]) -> DataFrame:
    """How each promoted link table grows delivery by delivery.

    The running sum is over one row per delivery of each table, so its
    ordering window is bounded by the number of deliveries.
    """
    parts = [delivery_repeats(name, df) for name, df in staging.items()]
    growth = _union(parts)
    w = Window.partitionBy("staging_table").orderBy("loaded_at", "delivery").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return growth.select(
        "staging_table",
        "delivery",
        "loaded_at",
        "promoted",
        F.sum("promoted").over(w).cast("bigint").alias("cumulative"),
    )


# ---------------------------------------------------------------- load audit


def file_load_audit(table: str, staged: DataFrame) -> DataFrame:
    """Per staged file: rows, distinct rows, loading users and load time."""
    cols = business_columns(staged)
    per_file = staged.groupBy("filename").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.struct(*cols)).cast("bigint").alias("distinct_rows"),
        F.array_sort(F.collect_set("editor")).alias("editors"),
        F.min("modify_date").alias("loaded_at"),
    )
    folder_date = F.try_to_date(F.regexp_extract(F.split_part("filename", F.lit("/"), F.lit(2)), r"(\d{4}-\d{2}-\d{2})", 1))
    return per_file.select(
        F.lit(table).alias("staging_table"),
        "filename",
        dataset_of("filename").alias("dataset"),
        folder_date.alias("folder_date"),
        "n_rows",
        "distinct_rows",
        "editors",
        "loaded_at",
        (F.datediff(utc_date("loaded_at"), folder_date) > 2).alias("late"),
    )


def delivery_load_audit(staging: dict[str, DataFrame]) -> DataFrame:
    """Every ingested file with its counts, users and load time, flagging loads
    more than two days after the delivery's folder date."""
    return _union([file_load_audit(name, df) for name, df in staging.items()])


# ---------------------------------------------------------------- names and values


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Outer white space trimmed, lower case, composed Unicode form (NFC)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip().lower()))


def name_variant_report(name_columns: list[DataFrame]) -> DataFrame:
    """Item names that differ from another only by case, outer spaces or
    accent form.  Names are made distinct first, so the Python step sees each
    name once."""
    names = _union([df.select(F.col("item_name")) for df in name_columns]).filter(F.col("item_name").isNotNull()).distinct()
    normed = names.withColumn("norm", normalized_name("item_name"))
    shared = normed.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("norm")).cast("bigint"))
    return shared.filter(F.col("variants") > 1)


def typed_metric_values(item_metrics: DataFrame) -> DataFrame:
    """Each distinct value text with the whole number promotion reads from it."""
    counts = item_metrics.groupBy("value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.select("value", decimal_number("value").alias("number"), "n_rows")


def distinct_family_urls(cohort_families: DataFrame) -> DataFrame:
    """Each family URL once, with its id, so each family is fetched one time."""
    urls = cohort_families.select("family_url").filter(F.col("family_url").isNotNull()).distinct()
    return urls.select("family_url", url_id_number("family_url").alias("family_id"))


# ---------------------------------------------------------------- membership changes


def membership_changes(staged: DataFrame, item_col: str, member_col: str) -> DataFrame:
    """Items whose set of members differs from their previous delivery.

    Deliveries are ordered by first load time.  Per item and delivery the
    members (non-NULL, distinct) are gathered; each delivery of an item after
    its first is compared with the item's previous delivery, and changes are
    reported with the members added and removed.  Member sets are small (a few
    categories per item) and the ordering window is per item over its own
    deliveries, so no group grows with the table.
    """
    rows = staged.filter(F.col(item_col).isNotNull() & F.col(member_col).isNotNull()).withColumn(
        "delivery", delivery_of("filename")
    )
    loaded = rows.groupBy("delivery").agg(F.min("modify_date").alias("loaded_at"))
    sets = rows.groupBy("delivery", item_col).agg(F.array_sort(F.collect_set(member_col)).alias("members"))
    w = Window.partitionBy(item_col).orderBy("loaded_at", "delivery")
    ordered = join_deliveries(sets, loaded).select(
        item_col,
        "delivery",
        "members",
        F.lag("delivery").over(w).alias("previous_delivery"),
        F.lag("members").over(w).alias("previous_members"),
    )
    changed = ordered.filter(F.col("previous_delivery").isNotNull() & (F.col("members") != F.col("previous_members")))
    return changed.select(
        F.col(item_col).alias("item"),
        "delivery",
        "previous_delivery",
        F.array_except("members", "previous_members").alias("added"),
        F.array_except("previous_members", "members").alias("removed"),
    )


# ---------------------------------------------------------------- orphan links


def link_orphans(catalog_names: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """Per link table, staged rows whose item name is in no staged item list.

    The marts never join the name lists, so a link to an unknown or
    differently spelt item is counted without notice; this report shows how
    many rows and distinct names that affects.  Names compare exactly.
    """
    known = (
        catalog_names.filter(dataset_of("filename") == "item_names")
        .select(F.col("name").alias("item_name"))
        .filter(F.col("item_name").isNotNull())
        .distinct()
    )
    parts = []
    for table, df in links.items():
        rows = df.select("item_name").filter(F.col("item_name").isNotNull())
        orphans = rows.join(known, "item_name", "left_anti")
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
                F.count_distinct("item_name").cast("bigint").alias("orphan_items"),
            ).select(F.lit(table).alias("staging_table"), "orphan_rows", "orphan_items")
        )
    return _union(parts)


# ---------------------------------------------------------------- jobs over a folder


def _tables(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def staging_duplicate_report_job(spark: SparkSession, root: str) -> DataFrame:
    return staging_duplicate_report(_tables(spark, root, LINK_TABLES))


def link_growth_by_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    return link_growth_by_delivery(_tables(spark, root, LINK_TABLES))


def delivery_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_load_audit(_tables(spark, root, ALL_STAGING))


def name_variant_report_job(spark: SparkSession, root: str) -> DataFrame:
    return name_variant_report(list(_tables(spark, root, ITEM_NAME_TABLES).values()))


def typed_metric_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Report the value casts and keep rows with non-numeric text in a quarantine."""
    metrics = read_table(spark, root, "stg_item_metrics")
    metrics.filter(is_bad_number("value")).write.parquet(f"{new_run_dir(spark, 'metric-values')}/quarantine")
    return typed_metric_values(metrics)


def distinct_family_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_family_urls(read_table(spark, root, "stg_cohort_families"))


def link_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return link_orphans(read_table(spark, root, "stg_catalog_names"), _tables(spark, root, ITEM_NAME_TABLES))


def category_membership_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Items whose categories differ from their previous delivery, with those added and removed."""
    return membership_changes(read_table(spark, root, "stg_item_categories"), "item_name", "category_name")


def tag_membership_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Items whose tags differ from their previous delivery, with those added and removed."""
    return membership_changes(read_table(spark, root, "stg_item_tags"), "item_name", "tag_name")
