"""Flattening stored REST documents into the nine landed datasets.

Each dataset is described once (``DATASETS``): which documents feed it, which
array becomes rows, how each row is built and what the landed CSV header is.
One generic plan serves all of them:

1. parse every candidate response once and classify it (``with_envelope``);
2. keep the latest usable response per request URL and UTC date (or per URL);
3. explode the array into rows, keeping repeats inside a page;
4. optionally land one CSV delivery per dataset and fetch date, and keep the
   unusable responses with their reason in a quarantine table.

Category and tag member pages are separate requests, so a tag learned by most
items is spread over many pages and tasks rather than one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import decimal_number
from strata.functions.payloads import (
    CATEGORY,
    COHORT,
    FAMILY,
    ITEM,
    LISTING,
    TAG,
    Payload,
    USABLE_REASONS,
    payload_filter,
    with_envelope,
)
from strata.functions.timeparts import utc_date
from strata.functions.urls import url_id_number
from strata.operators.deltas import neighbour_deltas
from strata.plans.marts import weighted_matrix
from strata.plans.responses import latest_per
from strata.session import new_run_dir, read_table
from strata.sources.landing import land_csv

# Landed dataset of each listing endpoint.
LISTING_DATASETS = {"item": "item_names", "category": "categories", "tag": "tags", "cohort": "cohorts"}


@dataclass(frozen=True)
class ExtractSpec:
    """How one dataset is cut out of one kind of document."""

    name: str
    payload: Payload
    # ordered output columns over (doc columns, element ``e``), fetch_date excluded
    columns: Callable[[], list[Column]]
    # landed CSV header, in file order, and the output columns written under it
    header: tuple[str, ...]
    landed: tuple[str, ...]


def _e(path: str) -> Column:
    return F.col(f"e.{path}")


def _listing_dataset(endpoint: Column) -> Column:
    out = None
    for ep, ds in LISTING_DATASETS.items():
        out = F.when(endpoint == ep, F.lit(ds)) if out is None else out.when(endpoint == ep, F.lit(ds))
    return out


DATASETS: dict[str, ExtractSpec] = {
    "listing_names": ExtractSpec(
        "listing_names",
        LISTING,
        lambda: [
            _listing_dataset(F.col("endpoint")).alias("dataset"),
            _e("name").alias("name"),
            _e("url").alias("url"),
        ],
        ("name", "url"),
        ("name", "url"),
    ),
    "item_metrics": ExtractSpec(
        "item_metrics",
        ITEM,
        lambda: [
            decimal_number(_e("base_stat")).alias("value"),
            _e("stat.name").alias("metric"),
            F.col("doc_name").alias("item"),
        ],
        ("base_stat", "stat.name", "item"),
        ("value", "metric", "item"),
    ),
    "item_categories": ExtractSpec(
        "item_categories",
        CATEGORY,
        lambda: [_e("item.name").alias("item"), F.col("doc_name").alias("category")],
        ("item", "category"),
        ("item", "category"),
    ),
    "item_tags": ExtractSpec(
        "item_tags",
        TAG,
        lambda: [_e("name").alias("item"), F.col("doc_name").alias("tag")],
        ("item", "tag"),
        ("item", "tag"),
    ),
    "cohort_families": ExtractSpec(
        "cohort_families",
        COHORT,
        lambda: [
            _e("name").alias("family_name"),
            _e("url").alias("family_url"),
            F.col("doc_name").alias("cohort"),
            url_id_number(_e("url")).alias("family_id"),
        ],
        ("family_name", "family_url", "cohort", "family_id"),
        ("family_name", "family_url", "cohort", "family_id"),
    ),
    "item_families": ExtractSpec(
        "item_families",
        FAMILY,
        lambda: [_e("item.name").alias("item"), url_id_number(F.col("request_url")).alias("family_id")],
        ("item", "family_id"),
        ("item", "family_id"),
    ),
}


def classified(responses: DataFrame, spec: ExtractSpec) -> DataFrame:
    """The responses that carry the spec's document, parsed and classified."""
    return with_envelope(responses.filter(payload_filter(spec.payload)), (spec.payload,)).withColumn(
        "fetch_date", utc_date("requested_at")
    )


def counted_documents(env: DataFrame, per_date: bool = True) -> DataFrame:
    """The latest usable response per request URL and fetch date (or per URL)."""
    keys = ["request_url", "fetch_date"] if per_date else ["request_url"]
    return latest_per(env, keys, eligible=F.col("reason").isin(*USABLE_REASONS))


def explode_rows(docs: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One row per array element of each counted document; empty arrays give none."""
    exploded = docs.select("endpoint", "request_url", "doc_name", "fetch_date", F.explode("elements").alias("e"))
    return exploded.select(*spec.columns(), "fetch_date")


def extract(responses: DataFrame, name: str, per_date: bool = True) -> DataFrame:
    """Rows of one dataset from the response log."""
    return extract_from_envelope(classified(responses, DATASETS[name]), name, per_date)


def extract_from_envelope(env: DataFrame, name: str, per_date: bool = True) -> DataFrame:
    """Rows of one dataset from already classified responses (see ``classified``)."""
    return explode_rows(counted_documents(env, per_date), DATASETS[name])


ENVELOPE_COLUMNS = (
    "response_id", "endpoint", "request_url", "requested_at", "status", "reason", "doc_name", "elements", "fetch_date"
)


def stored_envelope(spark: SparkSession, responses: DataFrame, name: str, work: str) -> DataFrame:
    """Parse one dataset's responses once: write the narrow envelope and its
    quarantine (unusable responses with their reason) under ``work``, and
    return the stored envelope."""
    classified(responses, DATASETS[name]).select(*ENVELOPE_COLUMNS).write.parquet(f"{work}/envelope")
    env = spark.read.parquet(f"{work}/envelope")
    env.filter(~F.col("reason").isin(*USABLE_REASONS)).drop("doc_name", "elements").write.parquet(f"{work}/quarantine")
    return env


def quarantined(responses: DataFrame, name: str) -> DataFrame:
    """Unusable responses of one dataset's documents, with their reason."""
    env = classified(responses, DATASETS[name])
    return env.filter(~F.col("reason").isin("ok", "empty")).select(
        "response_id", "request_url", "requested_at", "status", "reason"
    )


def extract_and_land(spark: SparkSession, responses: DataFrame, name: str, landing_root: str, work: str) -> DataFrame:
    """Extract one dataset, land it as CSV (one delivery per dataset and fetch
    date), keep the quarantined responses, and return the extracted rows.

    The bodies are parsed once: the narrow envelope (reason, document name
    and member array) is written to the work folder, and the rows, the
    quarantine and the landed files are all derived from that table.
    """
    spec = DATASETS[name]
    env = stored_envelope(spark, responses, name, work)
    explode_rows(counted_documents(env), spec).write.parquet(f"{work}/rows")
    stored = spark.read.parquet(f"{work}/rows")
    if name == "listing_names":
        for endpoint_dataset in sorted(set(LISTING_DATASETS.values())):
            part = stored.filter(F.col("dataset") == endpoint_dataset).drop("dataset")
            land_csv(part, f"{landing_root}/{endpoint_dataset}", spec.header, spec.landed)
    else:
        land_csv(stored, f"{landing_root}/{name}", spec.header, spec.landed)
    return stored


# ---------------------------------------------------------------- marts from documents


def _documents(responses: DataFrame | None, envelopes: dict[str, DataFrame] | None, name: str) -> DataFrame:
    if envelopes is not None:
        return extract_from_envelope(envelopes[name], name, per_date=False)
    return extract(responses, name, per_date=False)


def category_statistics_from_responses(
    responses: DataFrame | None, envelopes: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Items per category with gaps, from the latest category member pages."""
    rows = _documents(responses, envelopes, "item_categories")
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return neighbour_deltas(counts, "category").select("category", "n", "delta_next", "delta_prev")


def tag_statistics_from_responses(
    responses: DataFrame | None, envelopes: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Items per tag with gaps, from the latest tag member pages."""
    rows = _documents(responses, envelopes, "item_tags")
    counts = rows.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return neighbour_deltas(counts, "tag").select("tag", "n", "delta_next", "delta_prev")


def metric_ranking_from_responses(
    responses: DataFrame | None, envelopes: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Items by the sum of ``base_stat`` in their latest detail document."""
    rows = _documents(responses, envelopes, "item_metrics")
    return rows.groupBy("item").agg(F.sum("value").cast("bigint").alias("total"))


def category_cohort_matrix_from_responses(
    responses: DataFrame | None, envelopes: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The category by cohort matrix from category, family and cohort documents."""
    ic = _documents(responses, envelopes, "item_categories").select(
        F.col("item").alias("item_name"), F.col("category").alias("category_name")
    )
    ifm = _documents(responses, envelopes, "item_families").select(F.col("item").alias("item_name"), "family_id")
    cf = _documents(responses, envelopes, "cohort_families").select(F.col("cohort").alias("cohort_name"), "family_id")
    return weighted_matrix(ic, ifm, cf)


# ---------------------------------------------------------------- jobs over a folder


def _extract_job(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    run = new_run_dir(spark, f"extract-{name}")
    rows = extract_and_land(spark, read_table(spark, root, "api_responses"), name, f"{run}/landing", run)
    return rows.select(*columns)


def extract_listing_names_job(spark: SparkSession, root: str) -> DataFrame:
    """The four name lists from listing pages, landed as CSV per dataset and fetch date."""
    return _extract_job(spark, root, "listing_names", ["dataset", "name", "url", "fetch_date"])


def extract_item_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per item and metric from item documents, landed as CSV per fetch date."""
    return _extract_job(spark, root, "item_metrics", ["value", "metric", "item", "fetch_date"])


def extract_item_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Item-category links from category member pages, landed as CSV per fetch date."""
    return _extract_job(spark, root, "item_categories", ["item", "category", "fetch_date"])


def extract_item_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Item-tag links from tag member pages, landed as CSV per fetch date."""
    return _extract_job(spark, root, "item_tags", ["item", "tag", "fetch_date"])


def extract_cohort_families_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohort-family links from cohort member pages, landed as CSV per fetch date."""
    return _extract_job(
        spark, root, "cohort_families", ["family_name", "family_url", "cohort", "family_id", "fetch_date"]
    )


def extract_item_families_job(spark: SparkSession, root: str) -> DataFrame:
    """Item-family links from family documents (every variety), landed as CSV per fetch date."""
    return _extract_job(spark, root, "item_families", ["item", "family_id", "fetch_date"])


def stored_envelopes(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Parse the response log once per dataset, keeping envelopes and quarantines."""
    responses = read_table(spark, root, "api_responses")
    run = new_run_dir(spark, "documents")
    return {name: stored_envelope(spark, responses, name, f"{run}/{name}") for name in names}


def category_statistics_from_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return category_statistics_from_responses(None, stored_envelopes(spark, root, ["item_categories"]))


def tag_statistics_from_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_statistics_from_responses(None, stored_envelopes(spark, root, ["item_tags"]))


def metric_ranking_from_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_ranking_from_responses(None, stored_envelopes(spark, root, ["item_metrics"]))


def category_cohort_matrix_from_responses_job(spark: SparkSession, root: str) -> DataFrame:
    names = ["item_categories", "item_families", "cohort_families"]
    return category_cohort_matrix_from_responses(None, stored_envelopes(spark, root, names))
