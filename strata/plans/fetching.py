"""The order in which the catalogue is fetched: listings, then resources, then families.

Listings name the resources, and cohort documents name the families, so a full
fetch takes three steps, each of which requests the URLs that the one before it
found.  ``fetch_plan`` works this out from stored responses, which answer in
place of the live API; ``fetch_catalogue`` does the same against the API itself
and builds the response log from its answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.payloads import is_valid_json
from strata.functions.timeparts import utc_date
from strata.session import new_run_dir, read_table
from strata.sources.rest import as_response_log, fetch_details

#: A request is given up after this many answers without success.
ATTEMPTS = 3
LINKS = "results array<struct<url:string>>, families array<struct<url:string>>"


def succeeds() -> Column:
    return (F.col("status") == 200) & is_valid_json("body")


def with_links(responses: DataFrame) -> DataFrame:
    """Add ``ok`` and the URLs that listings (``results``) and cohorts (``families``) lead to."""
    leads_on = (F.col("kind") == "list") | (F.col("endpoint") == "cohort")
    links = F.when(leads_on, F.from_json("body", LINKS))
    return responses.withColumn("ok", F.coalesce(succeeds(), F.lit(False))).withColumns({"results": links["results"]["url"], "families": links["families"]["url"]})


def answers_taken(responses: DataFrame) -> DataFrame:
    """The stored answers that a request of each URL would take, numbered by ``attempt``.

    They are those of the URL's latest UTC date in order of arrival, up to the
    first success or 404, at most three.
    """
    url = Window.partitionBy("request_url")
    order = url.orderBy("requested_at", "response_id")
    latest = responses.withColumn("last", F.max(utc_date("requested_at")).over(url)).where(utc_date("requested_at") == F.col("last"))
    ends = F.col("ok") | F.coalesce(F.col("status") == 404, F.lit(False))
    numbered = latest.withColumn("attempt", F.row_number().over(order)).withColumn("ended", F.max(ends).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    return numbered.where((F.col("attempt") <= ATTEMPTS) & ~F.coalesce("ended", F.lit(False))).drop("last", "ended")


def fetch_plan(responses: DataFrame) -> DataFrame:
    """The answers of one full fetch, replayed from stored responses: one row per attempt.

    Listed resources are requested with all their member pages, that is, every
    stored URL that equals theirs up to a ``?``.  The steps work on URLs alone;
    bodies are parsed once and joined to the result by the response's id.
    """
    spark = responses.sparkSession
    path = new_run_dir(spark, "fetch-plan")
    narrow = with_links(responses).select("response_id", "request_url", "requested_at", "endpoint", "kind", "status", "ok", "results", "families")
    narrow.write.parquet(f"{path}/links")
    stored = spark.read.parquet(f"{path}/links")
    answers_taken(stored).write.parquet(f"{path}/answers")
    answers = spark.read.parquet(f"{path}/answers")
    pages = answers.select("request_url", F.split_part("request_url", F.lit("?"), F.lit(1)).alias("url")).distinct()

    def follow(asked: DataFrame, links: str) -> DataFrame:
        """Stored URLs that the successful answers to ``asked`` lead to."""
        found = answers.join(asked, "request_url", "left_semi").where("ok").select(F.explode(links).alias("url")).distinct()
        return pages.join(found, "url", "left_semi").select("request_url")

    listings = stored.where("kind = 'list'").select("request_url").distinct()
    resources = follow(listings, "results")
    families = follow(resources.join(answers.where("endpoint = 'cohort'"), "request_url", "left_semi"), "families")
    asked = listings.unionByName(resources).unionByName(families).distinct()
    taken = answers.join(asked, "request_url", "left_semi").select("response_id", "attempt")
    return responses.drop("attempt").join(taken, "response_id").select("request_url", "attempt", "endpoint", "kind", "status", "body", "error")


def fetch_catalogue(spark: SparkSession, listings: DataFrame, path: str, transport: str = "http", attempts: int = ATTEMPTS, delay: float = 0.2, workers: int = 2) -> DataFrame:
    """Fetch the whole catalogue from the API and write its response log to ``path``, a new folder.

    ``listings`` has the ``request_url`` and ``endpoint`` of every listing page.
    By default two workers make five requests a second each.  Every attempt is a
    row of the log, under a unique id.
    """
    last_id = -1

    def fetch(urls: DataFrame, kind: str, step: int) -> DataFrame:
        nonlocal last_id
        found = fetch_details(urls, "request_url", transport, attempts, delay, workers)
        as_response_log(found, "request_url", F.col("endpoint"), kind, last_id).write.parquet(f"{path}/step={step}")
        log = spark.read.parquet(f"{path}/step={step}")
        last_id = max(last_id, log.agg(F.max("response_id")).first()[0] or -1)
        return with_links(log).where("ok")

    def linked(log: DataFrame, links: str, endpoint: Column) -> DataFrame:
        return log.select(F.explode(links).alias("request_url"), endpoint.alias("endpoint")).dropDuplicates(["request_url"])

    pages = fetch(listings.select("request_url", "endpoint").dropDuplicates(["request_url"]), "list", 1)
    resources = fetch(linked(pages, "results", F.col("endpoint")), "detail", 2)
    asked = spark.read.parquet(path).select("request_url")
    families = linked(resources.where("endpoint = 'cohort'"), "families", F.lit("family")).join(asked, "request_url", "left_anti")
    fetch(families, "detail", 3)
    return spark.read.parquet(path).drop("step")


def fetch_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """A full fetch of the catalogue, answered by the stored responses."""
    return fetch_plan(read_table(spark, root, "api_responses"))
