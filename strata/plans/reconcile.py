"""Does staging hold what the API delivered?

Extracted and staged rows are put into one table, marked by their side, and
grouped by dataset, date and all their columns.  A row found on one side only
was lost, altered or added on the way.  Grouping treats NULL as equal to NULL
and needs one shuffle for both sides, where outer joins would need a null-safe
condition per dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import decimal_number
from strata.operators.dedup import dataset_of
from strata.plans.extract import DATASETS, explode_rows, counted_documents, stored_envelope
from strata.plans.ingest import known_staging
from strata.plans.responses import COHORT_LISTING_URL
from strata.session import new_run_dir, read_table, run_side_by_side
from strata.sources.landing import MAX_FIELDS, STAGING_TARGETS


def comparable(columns: list[str], dataset: Column, folder_date: Column) -> list[Column]:
    """Dataset, date and the business columns as text: empty is NULL, metric values are numbers."""
    fields = [F.nullif(F.col(c).cast("string"), F.lit("")) for c in columns]
    if columns[0] == "value":
        fields[0] = F.coalesce(decimal_number(fields[0]).cast("string"), fields[0])
    fields += [F.lit(None).cast("string")] * (MAX_FIELDS - len(fields))
    return [dataset.alias("dataset"), folder_date.alias("folder_date"), *[f.alias(f"f{i}") for i, f in enumerate(fields, start=1)]]


def extracted_rows(spark: SparkSession, responses: DataFrame, work: str) -> DataFrame:
    """Rows of the nine datasets in the stored responses, per fetch date.

    The daily count check lists cohorts too, but it never lands.
    """
    responses = responses.where(F.col("request_url") != COHORT_LISTING_URL)
    envelopes = run_side_by_side(lambda n=n: stored_envelope(spark, responses, n, f"{work}/{n}") for n in DATASETS)
    parts = []
    for spec, envelope in zip(DATASETS.values(), envelopes, strict=True):
        dataset = F.col("dataset") if spec.name == "listing_names" else F.lit(spec.name)
        parts.append(explode_rows(counted_documents(envelope), spec).select(*comparable(list(spec.landed), dataset, F.col("fetch_date"))))
    return reduce(DataFrame.unionByName, parts)


def staged_rows(staging: dict[str, DataFrame]) -> DataFrame:
    """Rows of the staging tables, dated by the folder their file lay in."""
    columns = {t.table: list(t.columns) for t in STAGING_TARGETS.values()}
    day = F.split_part("filename", F.lit("/"), F.lit(2)).try_cast("date")
    return reduce(DataFrame.unionByName, [df.select(*comparable(columns[name], dataset_of("filename"), day)) for name, df in staging.items()])


def extraction_reconciliation(extracted: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct rows of both sides per dataset and date, and those found on one side only.

    Both frames have ``dataset``, ``folder_date`` and any further columns, which are compared.
    Nearly all rows of a side differ, so they are dealt out before they are grouped:
    grouping each task's input first would hold all of it in memory and save no shuffle.
    """
    sides = extracted.withColumn("was_staged", F.lit(False)).unionByName(staged.withColumn("was_staged", F.lit(True)))
    rows = sides.repartition(*extracted.columns).groupBy(*extracted.columns).agg(F.min("was_staged").alias("all_staged"), F.max("was_staged").alias("any_staged"))
    return rows.groupBy("dataset", "folder_date").agg(
        F.count_if(~F.col("all_staged")).alias("extracted"),
        F.count_if("any_staged").alias("staged"),
        F.count_if(~F.col("any_staged")).alias("missing"),
        F.count_if("all_staged").alias("unexpected"),
    )


def extraction_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """What the stored responses hold against what the staging tables hold."""
    extracted = extracted_rows(spark, read_table(spark, root, "api_responses"), new_run_dir(spark, "reconcile"))
    return extraction_reconciliation(extracted, staged_rows(known_staging(spark, root)))
