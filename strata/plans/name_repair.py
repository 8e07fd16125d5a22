"""Item names that were edited by hand, set back to the catalogue's spelling.

The marts group by exact name, so an item staged as ``Iron-Fox `` and as
``iron-fox`` would count twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payloads import ITEM, LISTING, with_envelope
from strata.plans.audit import ITEM_NAME_TABLES, business_columns, normalized_name
from strata.plans.responses import usable_elements
from strata.session import new_run_dir, read_table, run_side_by_side


def catalogue_names(responses: DataFrame) -> DataFrame:
    """Distinct item names in usable item documents and listings, as ``catalogue_name``."""
    parsed = with_envelope(
        responses.where("endpoint = 'item' AND kind IN ('list', 'detail')"),
        (LISTING, ITEM),
        element_map={"results": lambda r: r["name"], "stats": lambda s: F.lit(None).cast("string")},
    )
    named = parsed.withColumn("names", F.when(F.col("kind") == "list", F.col("elements")).otherwise(F.array("doc_name")))
    return named.select(F.explode(usable_elements("names")).alias("catalogue_name")).where("catalogue_name IS NOT NULL").distinct()


def name_repairs(names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each distinct ``item_name`` that the catalogue lacks, with its ``catalogue_name``.

    That is the only catalogue name equal to it but for case, outer white space
    and accent form; NULL if there is none or more than one.
    """
    wrong = names.where("item_name IS NOT NULL").distinct().join(catalogue, F.col("item_name") == F.col("catalogue_name"), "left_anti")
    spelling = catalogue.groupBy(normalized_name("catalogue_name").alias("norm")).agg(F.min("catalogue_name").alias("catalogue_name"), F.count("*").alias("n"))
    return wrong.withColumn("norm", normalized_name("item_name")).join(spelling.where("n = 1"), "norm", "left").select("item_name", "catalogue_name")


def repaired(staged: DataFrame, repairs: DataFrame) -> DataFrame:
    """The staged rows with repaired item names and all other values as they were."""
    fixes = repairs.where("catalogue_name IS NOT NULL")
    name = F.coalesce("catalogue_name", "item_name").alias("item_name")
    return staged.join(fixes, "item_name", "left").select(*[name if c == "item_name" else F.col(c) for c in staged.columns])


def repair_report(table: str, staged: DataFrame, repairs: DataFrame) -> DataFrame:
    """Rows per wrong name of a table, and how many of its distinct rows the right name has too."""
    counts = staged.groupBy("item_name").agg(F.count("*").alias("n_rows")).join(repairs, "item_name")
    values = [c for c in business_columns(staged) if c != "item_name"]
    wrong = staged.join(repairs.where("catalogue_name IS NOT NULL"), "item_name").select("item_name", "catalogue_name", *values).distinct()
    right = staged.select(F.col("item_name").alias("right_name"), *[F.col(c).alias(f"right_{c}") for c in values])
    # An inner join, since only that may broadcast the few wrong rows instead of moving the whole table.
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in values], F.col("catalogue_name") == F.col("right_name"))
    both = wrong.join(right, same).select(*wrong.columns).distinct().groupBy("item_name").agg(F.count("*").alias("doubled"))
    return counts.join(both, "item_name", "left").select(
        F.lit(table).alias("staging_table"), "item_name", "catalogue_name", "n_rows", F.coalesce("doubled", F.lit(0)).cast("bigint").alias("doubled")
    )


def repair_item_names(spark: SparkSession, staging: dict[str, DataFrame], responses: DataFrame, root: str) -> DataFrame:
    """Write the tables with repaired names, and report every name that was wrong.

    ``root`` receives ``staging/<table>``, ``repairs`` (wrong and right names)
    and ``unresolved`` (names to review by hand).
    """
    names = reduce(DataFrame.unionByName, [df.select("item_name").distinct() for df in staging.values()])
    name_repairs(names, catalogue_names(responses)).write.parquet(f"{root}/repairs")
    repairs = spark.read.parquet(f"{root}/repairs")
    writes = [lambda t=t, df=df: repaired(df, repairs).write.parquet(f"{root}/staging/{t}") for t, df in staging.items()]
    run_side_by_side([*writes, lambda: repairs.where("catalogue_name IS NULL").select("item_name").write.parquet(f"{root}/unresolved")])
    return reduce(DataFrame.unionByName, [repair_report(t, df, repairs) for t, df in staging.items()])


def item_name_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair the item names of the four item link tables and report what was wrong."""
    staging = {t: read_table(spark, root, t) for t in ITEM_NAME_TABLES}
    return repair_item_names(spark, staging, read_table(spark, root, "api_responses"), new_run_dir(spark, "item-names"))
