"""Continuous monitors over the response log and the staging tables.

Each monitor is a Structured Streaming query with a checkpoint.  Aggregating
monitors run in update mode and write the keys each micro-batch changed into
an upsert log (``latest_by_key`` gives the current table), so a re-run batch
replaces its own rows.  The document extractor keeps no aggregation state at
all: each batch lands its exploded rows and its per-page winners, and the
current rows are those of the latest winner per page and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.payloads import LISTING, TAG, payload_filter, usable, with_envelope
from strata.functions.timeparts import utc_date
from strata.plans.extract import DATASETS, ENVELOPE_COLUMNS
from strata.plans.responses import COHORT_LISTING_URL, latest_per, read_count_log
from strata.session import new_run_dir, state_dir
from strata.streaming.sources import latest_by_key, run_available, stream_table, write_batch_partition


def _start(df: DataFrame, process, checkpoint: str, mode: str = "update"):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- request outcomes


def fetch_outcome_state(responses: DataFrame) -> DataFrame:
    """Streaming aggregation of attempts per request URL and UTC date."""
    return responses.groupBy("request_url", utc_date("requested_at").alias("request_date")).agg(
        F.max("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("succeeded"),
        F.max_by("status", F.struct("requested_at", "response_id")).alias("final_status"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def track_fetch_outcomes(
    spark: SparkSession, responses: DataFrame, root: str
) -> DataFrame:
    """Run the outcome monitor to the end of the available input; return the table."""
    log = f"{root}/outcomes"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, log, batch_id)

    run_available(_start(fetch_outcome_state(responses), process, f"{root}/checkpoint"))
    current = latest_by_key(spark, log, ["request_url", "request_date"])
    return current.select(
        "request_url",
        "request_date",
        "endpoint",
        F.col("attempts").cast("bigint"),
        "succeeded",
        F.col("final_status").cast("int"),
        "first_at",
        "last_at",
        ((F.col("attempts") >= 3) & ~F.col("succeeded")).alias("exhausted"),
    )


# ---------------------------------------------------------------- cohort count log


def cohort_count_state(
    responses: DataFrame, listing_url: str = COHORT_LISTING_URL
) -> DataFrame:
    """Per UTC date the latest usable cohort listing fetch (count and listed)."""
    fetches = responses.filter(F.col("request_url") == listing_url)
    env = with_envelope(fetches, (LISTING,), elements=False)
    ok = ~F.col("reason").isin("failed", "malformed")
    return (
        env.groupBy(utc_date("requested_at").alias("check_date"))
        .agg(
            F.max_by(
                F.struct(F.col("doc_count").alias("cohort_count"), F.col("n_elements").alias("listed")),
                F.when(ok, F.struct("requested_at", "response_id")),
            ).alias("latest"),
            F.count(F.when(ok, 1)).alias("usable_fetches"),
        )
        .filter(F.col("usable_fetches") > 0)
    )


def maintain_cohort_count_log(
    spark: SparkSession, responses: DataFrame, root: str
) -> DataFrame:
    """Keep the daily log table current: each changed date's partition is replaced."""
    log = f"{root}/log"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("check_date", "latest.cohort_count", "latest.listed")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("check_date")
            .parquet(log)
        )

    run_available(_start(cohort_count_state(responses), process, f"{root}/checkpoint"))
    return read_count_log(spark, log)


# ---------------------------------------------------------------- distinct items per category


def category_count_state(item_categories: DataFrame) -> DataFrame:
    """Running count of distinct items per category.

    Streaming has no distinct aggregate, so pairs are de-duplicated first (the
    state keeps each seen pair once) and then counted; a NULL item makes its
    category appear with a count of 0.
    """
    pairs = item_categories.select("category_name", "item_name").dropDuplicates(["category_name", "item_name"])
    return pairs.groupBy(F.col("category_name").alias("category")).agg(F.count("item_name").alias("n"))


def track_category_counts(spark: SparkSession, item_categories: DataFrame, root: str) -> DataFrame:
    log = f"{root}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, log, batch_id)

    run_available(_start(category_count_state(item_categories), process, f"{root}/checkpoint"))
    return latest_by_key(spark, log, ["category"]).select("category", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- item-tag extraction


def extract_tags_continuously(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Extract item-tag links as tag member pages arrive.

    Per micro-batch: the pages are parsed once and stored without their bodies,
    as a cached batch would have to fit in memory with its unpacked text.
    Unusable pages go to the quarantine, the usable pages are
    exploded into rows keyed by their response, and the batch's latest page
    per URL and day is logged as a candidate winner.  The current links are
    the rows of the latest winner per URL and day over all batches.
    """
    spec = DATASETS["item_tags"]
    pages = responses.filter(payload_filter(TAG))

    def process(batch: DataFrame, batch_id: int) -> None:
        env = with_envelope(batch, (TAG,)).withColumn("fetch_date", utc_date("requested_at"))
        parsed = new_run_dir(spark, "tag-pages")
        env.select(*ENVELOPE_COLUMNS).write.parquet(parsed)
        env = spark.read.parquet(parsed)
        write_batch_partition(
            env.filter(~F.col("reason").isin("ok", "empty")).select("response_id", "request_url", "reason"),
            f"{root}/quarantine",
            batch_id,
        )
        docs = usable(env)
        rows = docs.select(
            "response_id", "endpoint", "request_url", "doc_name", "fetch_date", F.explode("elements").alias("e")
        ).select("response_id", *spec.columns(), "fetch_date")
        write_batch_partition(rows, f"{root}/rows", batch_id)
        winners = latest_per(docs.select("request_url", "fetch_date", "requested_at", "response_id"), ["request_url", "fetch_date"])
        write_batch_partition(winners, f"{root}/winners", batch_id)

    run_available(_start(pages, process, f"{root}/checkpoint", mode="append"))
    winners = spark.read.parquet(f"{root}/winners").drop("batch_id")
    current = latest_per(winners, ["request_url", "fetch_date"]).select("response_id")
    rows = spark.read.parquet(f"{root}/rows")
    return rows.join(current, "response_id", "left_semi").select("item", "tag", "fetch_date")


# ---------------------------------------------------------------- jobs over a folder


def stream_fetch_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Request outcomes tracked continuously from the response log as a stream."""
    return track_fetch_outcomes(spark, stream_table(spark, root, "api_responses"), state_dir(spark, "stream-outcomes"))


def stream_cohort_count_check_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily cohort count log maintained from the response log as a stream."""
    return maintain_cohort_count_log(
        spark, stream_table(spark, root, "api_responses"), state_dir(spark, "stream-cohort-log")
    )


def stream_category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct items per category from the item-category change stream."""
    return track_category_counts(
        spark, stream_table(spark, root, "stg_item_categories"), state_dir(spark, "stream-category-counts")
    )


def stream_extract_item_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Item-tag links extracted continuously from arriving tag member pages."""
    return extract_tags_continuously(
        spark, stream_table(spark, root, "api_responses"), state_dir(spark, "stream-item-tags")
    )

