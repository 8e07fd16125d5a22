"""Jobs over the response log: validation, retries, rate, backlog and counts.

The response log holds one row per HTTP attempt of the extractor.  These jobs
decide which responses can be parsed, pick the latest usable document per
resource, and watch the extractor itself: how many attempts a request took,
whether the rate limit held, which items still lack a detail document, and
how many cohorts the catalogue reported each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.payloads import (
    ALL_PAYLOADS,
    CATEGORY,
    COHORT,
    ITEM,
    LISTING,
    TAG,
    USABLE_REASONS,
    is_valid_json,
    payload_filter,
    with_envelope,
)
from strata.functions.timeparts import utc_date, utc_second
from strata.functions.urls import url_id
from strata.session import new_run_dir, read_state, read_table

# The listing fetched every day to log how many cohorts the catalogue reports.
COHORT_LISTING_URL = "https://catalog-api.invalid/v2/cohort"


def latest_per(df: DataFrame, keys: list[str], eligible: Column | None = None) -> DataFrame:
    """The row with the latest ``requested_at`` per key, ties to the larger id.

    With ``eligible``, only rows where it holds may win; they are ranked first
    and the test is applied after the window.  Filtering first would let the
    optimizer push the test below the JSON parse and parse each body twice.
    ``row_number() = 1`` is planned with a group limit before the shuffle, so
    each task forwards one candidate per key.
    """
    order = [F.col("requested_at").desc(), F.col("response_id").desc()]
    if eligible is not None:
        df = df.withColumn("__ok", F.coalesce(eligible, F.lit(False)))
        order = [F.col("__ok").desc(), *order]
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    if eligible is not None:
        out = out.filter(F.col("__ok")).drop("__ok")
    return out.drop("__rn")


def usable_elements(column: str = "elements") -> Column:
    """The envelope's array for usable responses, NULL otherwise.

    Exploding it yields rows only for usable responses without a filter over
    the parsed columns (see ``latest_per``).
    """
    return F.when(F.col("reason").isin(*USABLE_REASONS), F.col(column))


# ---------------------------------------------------------------- validation


def response_validation(responses: DataFrame) -> DataFrame:
    """One row per response with the first reason that makes it unusable.

    Reasons: ``failed``, ``malformed``, ``missing_field``, ``empty``, ``ok``.
    ``n_elements`` is the length of the expected array for ``ok`` and
    ``empty``.  Each body is parsed once, with one schema that covers all
    document kinds.
    """
    env = with_envelope(responses, ALL_PAYLOADS, elements=False)
    return env.select("response_id", "endpoint", "kind", "reason", "n_elements")


def quarantine(validated: DataFrame) -> DataFrame:
    """Responses that must not be parsed: every reason but ``ok`` and ``empty``."""
    return validated.filter(~F.col("reason").isin(*USABLE_REASONS))


def latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Per request URL the latest response with status 200 and valid JSON."""
    ok = responses.filter((F.col("status") == 200) & is_valid_json("body"))
    latest = latest_per(ok, ["request_url"])
    return latest.select("request_url", "response_id", "endpoint", "kind", "requested_at", "body")


def member_rows(responses: DataFrame) -> DataFrame:
    """Every member of usable category, tag and cohort pages, one row each,
    with its 0-based position and the page's parent document."""
    pages = responses.filter(
        (F.col("kind") == "detail") & F.col("endpoint").isin("category", "tag", "cohort")
    )
    env = with_envelope(
        pages,
        (CATEGORY, TAG, COHORT),
        element_map={
            "members": lambda m: F.struct(m["item"]["name"].alias("name"), m["item"]["url"].alias("url")),
            "learned_by": lambda m: F.struct(m["name"].alias("name"), m["url"].alias("url")),
            "families": lambda m: F.struct(m["name"].alias("name"), m["url"].alias("url")),
        },
    )
    return env.select(
        "response_id",
        "endpoint",
        F.col("doc_id").alias("parent_id"),
        F.col("doc_name").alias("parent_name"),
        F.posexplode(usable_elements()).alias("element_index", "member"),
    ).select(
        "response_id",
        F.col("element_index").cast("int"),
        "endpoint",
        "parent_id",
        "parent_name",
        F.col("member.name").alias("member_name"),
        F.col("member.url").alias("member_url"),
    )


def url_id_extract(responses: DataFrame) -> DataFrame:
    """Each distinct requested URL with its resource id (second-to-last piece)."""
    urls = responses.select("request_url").distinct()
    return urls.select("request_url", url_id("request_url").alias("resource_id"))


# ---------------------------------------------------------------- extractor health


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request (URL and UTC date): attempts, success and final status.

    A 404 is a finished request but not a success; ``exhausted`` marks
    requests that used three or more attempts without a 200.
    """
    req = responses.withColumn("request_date", utc_date("requested_at"))
    out = req.groupBy("request_url", "request_date").agg(
        F.max("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("succeeded"),
        F.max_by("status", F.struct("requested_at", "response_id")).alias("final_status"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    return out.withColumn("exhausted", (F.col("attempts") >= 3) & ~F.col("succeeded")).select(
        "request_url",
        "request_date",
        "endpoint",
        "attempts",
        "succeeded",
        F.col("final_status").cast("int"),
        "first_at",
        "last_at",
        "exhausted",
    )


def request_rate_check(responses: DataFrame, limit: int = 10) -> DataFrame:
    """Whole UTC seconds holding more than ``limit`` attempts; empty when kept."""
    per_second = responses.groupBy(utc_second("requested_at").alias("second_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return per_second.filter(F.col("requests") > limit)


def item_fetch_backlog(responses: DataFrame) -> DataFrame:
    """Listed item URLs still lacking a usable detail fetch since they were last listed.

    ``attempts`` counts the detail responses for the URL on or after that date.
    Extraction resumes by fetching exactly these URLs.
    """
    listings = responses.filter(payload_filter(LISTING) & (F.col("endpoint") == "item"))
    listed = (
        with_envelope(listings, (LISTING,))
        .select(utc_date("requested_at").alias("listed_on"), F.explode(usable_elements()).alias("e"))
        .select(F.col("e.url").alias("url"), "listed_on")
        .filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.max("listed_on").alias("last_listed"))
    )
    details = usable_flagged(responses.filter(payload_filter(ITEM)), ITEM).select(
        F.col("request_url").alias("url"), utc_date("requested_at").alias("fetched_on"), "is_usable"
    )
    joined = listed.join(details, "url", "left").withColumn(
        "since", F.col("fetched_on") >= F.col("last_listed")
    )
    per_url = joined.groupBy("url", "last_listed").agg(
        F.count(F.when(F.col("since"), 1)).alias("attempts"),
        F.max(F.coalesce(F.col("since") & F.col("is_usable"), F.lit(False))).alias("done"),
    )
    return per_url.filter(~F.col("done")).select("url", "last_listed", F.col("attempts").cast("bigint"))


def resume_item_fetch(
    responses: DataFrame, transport: str = "http", attempts: int = 3, delay: float = 0.2, workers: int = 2
) -> DataFrame:
    """Fetch exactly the backlog of item documents; returns new response-log rows.

    Appending them to the log and recomputing the backlog leaves only the
    URLs that failed again.
    """
    from strata.sources.rest import as_response_log, fetch_details

    backlog = item_fetch_backlog(responses).select("url")
    fetched = fetch_details(backlog, "url", transport=transport, attempts=attempts, delay=delay, workers=workers)
    last_id = responses.agg(F.max("response_id")).first()[0]
    return as_response_log(fetched, "url", "item", last_id=-1 if last_id is None else last_id)


def usable_flagged(responses: DataFrame, payload) -> DataFrame:
    """Responses with an ``is_usable`` flag for one payload (no elements kept)."""
    env = with_envelope(responses, (payload,), elements=False)
    return env.withColumn("is_usable", F.col("reason").isin(*USABLE_REASONS))


def listing_completeness(responses: DataFrame) -> DataFrame:
    """Per listing fetch (endpoint, UTC date): usable pages, distinct names and
    the largest count the server reported; complete when names equal it.

    The listings are parsed once and stored, as two aggregations read them."""
    parsed = with_envelope(responses.filter(payload_filter(LISTING)), (LISTING,)).withColumn(
        "fetch_date", utc_date("requested_at")
    )
    path = new_run_dir(responses.sparkSession, "listings")
    parsed.select("endpoint", "fetch_date", "reason", "doc_count", "elements").write.parquet(path)
    env = responses.sparkSession.read.parquet(path)
    ok = F.col("reason").isin(*USABLE_REASONS)
    pages = (
        env.groupBy("endpoint", "fetch_date")
        .agg(F.count(F.when(ok, 1)).alias("pages"), F.max(F.when(ok, F.col("doc_count"))).alias("reported"))
        .filter(F.col("pages") > 0)
    )
    names = (
        env.select("endpoint", "fetch_date", F.explode(usable_elements()).alias("e"))
        .groupBy("endpoint", "fetch_date")
        .agg(F.count_distinct("e.name").alias("names"))
    )
    out = pages.join(names, ["endpoint", "fetch_date"], "left").withColumn(
        "names", F.coalesce(F.col("names"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "endpoint",
        "fetch_date",
        F.col("pages").cast("bigint"),
        "names",
        F.col("reported").cast("bigint"),
        F.coalesce(F.col("names") == F.col("reported"), F.lit(False)).alias("complete"),
    )


# ---------------------------------------------------------------- cohort count log


def cohort_count_check(responses: DataFrame, listing_url: str = COHORT_LISTING_URL) -> DataFrame:
    """One row per UTC date with a usable fetch of the cohort listing: the
    reported count and the number of listed results of the day's latest fetch."""
    fetches = responses.filter(F.col("request_url") == listing_url)
    env = with_envelope(fetches, (LISTING,), elements=False).withColumn("check_date", utc_date("requested_at"))
    latest = latest_per(env, ["check_date"], eligible=~F.col("reason").isin("failed", "malformed"))
    return latest.select(
        "check_date", F.col("doc_count").alias("cohort_count"), F.col("n_elements").alias("listed")
    )


COUNT_LOG_SCHEMA = "cohort_count bigint, listed bigint, check_date date"


def write_count_log(rows: DataFrame, path: str) -> None:
    """Write the day rows into the log table, replacing only the dates present."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("check_date")
        .parquet(path)
    )


def read_count_log(spark: SparkSession, path: str) -> DataFrame:
    log = read_state(spark, path, COUNT_LOG_SCHEMA)
    return log.select(
        F.col("check_date").cast("date"), F.col("cohort_count").cast("bigint"), F.col("listed").cast("bigint")
    )


def cohort_count_changes(check_rows: DataFrame) -> DataFrame:
    """Logged days whose count differs from the previous logged day.

    The log has one row per calendar day, so ordering it in one task is
    bounded by the calendar, not by the data volume.
    """
    w = Window.orderBy("check_date")
    prev = check_rows.select(
        "check_date",
        "cohort_count",
        F.lag("check_date").over(w).alias("previous_date"),
        F.lag("cohort_count").over(w).alias("previous_count"),
    )
    return prev.filter(
        F.col("previous_date").isNotNull() & ~F.col("cohort_count").eqNullSafe(F.col("previous_count"))
    )


# ---------------------------------------------------------------- document revisions


def document_revisions(responses: DataFrame) -> DataFrame:
    """Detail documents fetched on two or more days, and whether they changed.

    Per request URL and UTC day the latest usable response counts (status 200,
    valid JSON).  ``versions`` counts distinct bodies among those, compared by
    their SHA-256 digest, so only 32 bytes per fetch reach the shuffle.
    """
    ok = responses.filter((F.col("kind") == "detail") & (F.col("status") == 200))
    ok = ok.select(
        "request_url",
        "endpoint",
        "requested_at",
        "response_id",
        utc_date("requested_at").alias("fetch_date"),
        is_valid_json("body").alias("valid"),
        F.sha2(F.col("body"), 256).alias("digest"),
    )
    daily = latest_per(ok, ["request_url", "fetch_date"], eligible=F.col("valid"))
    per_url = daily.groupBy("request_url").agg(
        F.max("endpoint").alias("endpoint"),
        F.count(F.lit(1)).alias("fetch_days"),
        F.count_distinct("digest").alias("versions"),
        F.min("fetch_date").alias("first_fetch"),
        F.max("fetch_date").alias("last_fetch"),
    )
    return per_url.filter(F.col("fetch_days") >= 2).select(
        "request_url",
        "endpoint",
        F.col("fetch_days").cast("bigint"),
        F.col("versions").cast("bigint"),
        "first_fetch",
        "last_fetch",
        (F.col("versions") > 1).alias("changed"),
    )


# ---------------------------------------------------------------- jobs over a folder


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def response_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Classify every response and keep the unusable ones in a quarantine table."""
    validated = response_validation(_responses(spark, root))
    run = new_run_dir(spark, "response-validation")
    validated.write.parquet(f"{run}/validated")
    out = spark.read.parquet(f"{run}/validated")
    quarantine(out).write.parquet(f"{run}/quarantine")
    return out


def latest_usable_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_usable_responses(_responses(spark, root))


def member_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return member_rows(_responses(spark, root))


def url_id_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return url_id_extract(_responses(spark, root))


def fetch_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_outcomes(_responses(spark, root))


def request_rate_check_job(spark: SparkSession, root: str) -> DataFrame:
    return request_rate_check(_responses(spark, root))


def item_fetch_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return item_fetch_backlog(_responses(spark, root))


def listing_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_completeness(_responses(spark, root))


def cohort_count_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the day rows to a log table (one partition per date) and read it back."""
    run = new_run_dir(spark, "cohort-count-log")
    write_count_log(cohort_count_check(_responses(spark, root)), f"{run}/log")
    return read_count_log(spark, f"{run}/log")


def cohort_count_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_count_changes(cohort_count_check(_responses(spark, root)))


def document_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    return document_revisions(_responses(spark, root))
