"""Reporting marts over the link tables.

Four questions are answered: how many items each category holds with the gap
to its neighbours in the ranking, the same for tags, items ranked by the sum of
their metric values, and items per category and cohort through their families.
Variants count each link once over all deliveries, take only the latest value
per metric, or keep the ten first rows.

The marts read warehouse rows, which are the staged rows with repeats inside a
delivery kept once (``distinct_per_delivery``).  Every function takes staged
DataFrames; the ``*_job`` functions read the tables from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import whole_number
from strata.operators.dedup import distinct_overall, distinct_per_delivery
from strata.operators.deltas import neighbour_deltas
from strata.operators.pivot import pivot_sums
from strata.operators.ranking import top_n
from strata.session import read_table

# Cohort names counted in the matrix, and their column labels, in order.
COHORT_VALUES = (
    "cohort-i",
    "cohort-ii",
    "cohort-iii",
    "cohort-iv",
    "cohort-v",
    "cohort-vi",
    "cohort-vii",
    "cohort-viii",
)
COHORT_LABELS = ("I", "II", "III", "IV", "V", "VI", "VII", "VIII")


# ---------------------------------------------------------------- counts + gaps


def count_with_gaps(rows: DataFrame, group_col: str, out_key: str) -> DataFrame:
    """Rows per group with the gaps to the neighbouring counts.

    The count is a partial (map-side) aggregate, so a group holding a large
    share of the rows costs one row per task before the shuffle.
    """
    counts = rows.groupBy(F.col(group_col).alias(out_key)).agg(F.count(F.lit(1)).alias("n"))
    return neighbour_deltas(counts, out_key, "n").select(out_key, "n", "delta_next", "delta_prev")


def category_statistics(item_categories: DataFrame) -> DataFrame:
    """Items per category (warehouse rows) with gaps to the neighbouring counts."""
    rows = distinct_per_delivery(item_categories, ["item_name", "category_name"])
    return count_with_gaps(rows, "category_name", "category")


def tag_statistics(item_tags: DataFrame) -> DataFrame:
    """Items per tag (warehouse rows) with gaps to the neighbouring counts."""
    rows = distinct_per_delivery(item_tags, ["item_name", "tag_name"])
    return count_with_gaps(rows, "tag_name", "tag")


def category_statistics_dedup(item_categories: DataFrame) -> DataFrame:
    """Items per category counting each staged pair once over all deliveries."""
    rows = distinct_overall(item_categories, ["item_name", "category_name"])
    return count_with_gaps(rows, "category_name", "category")


def tag_statistics_dedup(item_tags: DataFrame) -> DataFrame:
    """Items per tag counting each staged pair once over all deliveries."""
    rows = distinct_overall(item_tags, ["item_name", "tag_name"])
    return count_with_gaps(rows, "tag_name", "tag")


def statistics_display(key: str) -> list:
    """Display order of a statistics mart: count descending, key ascending, NULL last."""
    return [F.col("n").desc(), F.col(key).asc_nulls_last()]


def category_statistics_top10(item_categories: DataFrame) -> DataFrame:
    """The ten categories with the most items, in display order, numbered."""
    return top_n(category_statistics(item_categories), statistics_display("category"), 10)


def tag_statistics_top10(item_tags: DataFrame) -> DataFrame:
    """The ten most used tags, in display order, numbered."""
    return top_n(tag_statistics(item_tags), statistics_display("tag"), 10)


# ---------------------------------------------------------------- metric ranking


def typed_metrics(item_metrics: DataFrame) -> DataFrame:
    """Staged metric rows with ``value`` read as a whole number (fails on text)."""
    return item_metrics.withColumn("value", whole_number("value", "metric value"))


def metric_ranking(item_metrics: DataFrame) -> DataFrame:
    """Items ranked by the sum of their metric values (20 + 25 = 45).

    Distinctness per delivery applies after the cast, so ``45`` and ``45.0``
    in one delivery are one row.
    """
    rows = distinct_per_delivery(typed_metrics(item_metrics), ["value", "metric", "item_name"])
    return rows.groupBy(F.col("item_name").alias("item")).agg(F.sum("value").cast("bigint").alias("total"))


def metric_display() -> list:
    """Display order of the ranking: total descending with NULL first, item ascending."""
    return [F.col("total").desc_nulls_first(), F.col("item").asc_nulls_last()]


def metric_ranking_top10(item_metrics: DataFrame) -> DataFrame:
    """The ten highest-ranked items, NULL totals first as in the display order."""
    return top_n(metric_ranking(item_metrics), metric_display(), 10)


def metric_ranking_latest(item_metrics: DataFrame) -> DataFrame:
    """Items ranked by the latest delivered value of each metric.

    Per (item, metric) the current value comes from the rows with the latest
    load time; when those disagree the largest value wins.  Re-deliveries
    replace rather than add.
    """
    typed = typed_metrics(item_metrics)
    current = typed.groupBy("item_name", "metric").agg(
        F.max(F.struct(F.col("modify_date"), F.col("value"))).alias("latest")
    )
    return current.groupBy(F.col("item_name").alias("item")).agg(
        F.sum("latest.value").cast("bigint").alias("total"),
        F.count("latest.value").cast("bigint").alias("metrics"),
    )


# ---------------------------------------------------------------- category x cohort


def weighted_matrix(
    item_categories: DataFrame,
    item_families: DataFrame,
    cohort_families: DataFrame,
    values: tuple[str, ...] = COHORT_VALUES,
    labels: tuple[str, ...] = COHORT_LABELS,
) -> DataFrame:
    """Category by cohort counts of joined rows, where repeats multiply.

    Each input is first reduced to (keys, weight) so that the joins carry one
    row per distinct link instead of every repeat: the number of joined rows
    for (category, cohort) is the sum over items and families of
    w(item, category) * w(item, family) * w(family, cohort).
    NULL keys never match and are dropped before the joins.
    """
    ic = (
        item_categories.filter(F.col("item_name").isNotNull())
        .groupBy("item_name", "category_name")
        .agg(F.count(F.lit(1)).alias("w_ic"))
    )
    ifm = (
        item_families.filter(F.col("item_name").isNotNull() & F.col("family_id").isNotNull())
        .groupBy("item_name", "family_id")
        .agg(F.count(F.lit(1)).alias("w_if"))
    )
    cf = (
        cohort_families.filter(F.col("family_id").isNotNull())
        .groupBy("family_id", "cohort_name")
        .agg(F.count(F.lit(1)).alias("w_cf"))
    )
    by_family = (
        ic.join(ifm, "item_name")
        .groupBy("category_name", "family_id")
        .agg(F.sum(F.col("w_ic") * F.col("w_if")).alias("w"))
    )
    joined = by_family.join(cf, "family_id").select(
        "category_name", "cohort_name", (F.col("w") * F.col("w_cf")).alias("w")
    )
    out = pivot_sums(joined, "category_name", "cohort_name", values, labels, F.col("w"))
    return out.withColumnRenamed("category_name", "category")


def category_cohort_matrix(
    item_categories: DataFrame, item_families: DataFrame, cohort_families: DataFrame
) -> DataFrame:
    """Items per category (rows) and cohort (columns I..VIII) through families."""
    return weighted_matrix(
        distinct_per_delivery(item_categories, ["item_name", "category_name"]),
        distinct_per_delivery(item_families, ["item_name", "family_id"]),
        distinct_per_delivery(cohort_families, ["cohort_name", "family_id"]),
    )


def category_cohort_matrix_top10(
    item_categories: DataFrame, item_families: DataFrame, cohort_families: DataFrame
) -> DataFrame:
    """The first ten rows of the matrix, by category ascending, NULL last."""
    matrix = category_cohort_matrix(item_categories, item_families, cohort_families)
    return top_n(matrix, [F.col("category").asc_nulls_last()], 10)


def category_cohort_matrix_dedup(
    item_categories: DataFrame, item_families: DataFrame, cohort_families: DataFrame
) -> DataFrame:
    """Distinct items per category and cohort, each link counted once.

    Items are first tied to their cohorts, (item, cohort) made distinct, then
    joined to (item, category); the joined rows are then distinct per
    (category, cohort, item), so a plain conditional count is a distinct count.
    """
    ic = distinct_overall(item_categories, ["item_name", "category_name"]).filter(F.col("item_name").isNotNull())
    ifm = distinct_overall(item_families, ["item_name", "family_id"]).filter(
        F.col("item_name").isNotNull() & F.col("family_id").isNotNull()
    )
    cf = distinct_overall(cohort_families, ["cohort_name", "family_id"]).filter(F.col("family_id").isNotNull())
    item_cohorts = ifm.join(cf, "family_id").select("item_name", "cohort_name").distinct()
    joined = ic.join(item_cohorts, "item_name")
    out = pivot_sums(joined, "category_name", "cohort_name", COHORT_VALUES, COHORT_LABELS)
    return out.withColumnRenamed("category_name", "category")


def matrix_join_losses(
    item_categories: DataFrame, item_families: DataFrame, cohort_families: DataFrame
) -> DataFrame:
    """Per category, how many counted item-category rows the matrix leaves out.

    ``no_family``: the item matches no item-family row.  ``no_cohort``: it
    matches a family, but none of its families has a cohort row.
    ``unlisted``: it reaches only cohorts outside the eight counted ones.
    The reasons are worked out once per item and joined back on the item, so
    no row is multiplied.
    """
    ic = distinct_per_delivery(item_categories, ["item_name", "category_name"])
    ifm = distinct_per_delivery(item_families, ["item_name", "family_id"]).filter(F.col("item_name").isNotNull())
    cf = (
        distinct_per_delivery(cohort_families, ["cohort_name", "family_id"])
        .filter(F.col("family_id").isNotNull())
        .select("family_id", "cohort_name")
        .distinct()
        .withColumn("cf_hit", F.lit(True))
    )
    item_flags = (
        ifm.join(cf, "family_id", "left")
        .groupBy("item_name")
        .agg(
            F.max(F.coalesce(F.col("cf_hit"), F.lit(False))).alias("has_cohort"),
            F.max(F.coalesce(F.col("cohort_name").isin(*COHORT_VALUES), F.lit(False))).alias("has_listed"),
        )
        .withColumn("has_family", F.lit(True))
    )
    joined = ic.join(item_flags, "item_name", "left")
    has_family = F.coalesce(F.col("has_family"), F.lit(False))
    has_cohort = F.coalesce(F.col("has_cohort"), F.lit(False))
    has_listed = F.coalesce(F.col("has_listed"), F.lit(False))
    return joined.groupBy(F.col("category_name").alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~has_family, 1)).alias("no_family"),
        F.count(F.when(has_family & ~has_cohort, 1)).alias("no_cohort"),
        F.count(F.when(has_cohort & ~has_listed, 1)).alias("unlisted"),
    )


# ---------------------------------------------------------------- approximate


def approx_tag_usage(item_tags: DataFrame) -> DataFrame:
    """Estimated distinct items per tag, within 5 % of the exact count.

    One theta sketch per tag: it is exact up to its size of 16,384 items and off
    by about 1 % beyond.  Sketches merge map-side, so a tag with a large share
    of the rows costs one sketch per task.  NULL items are not counted.
    """
    item = F.when(F.col("item_name").isNotNull(), F.xxhash64("item_name"))
    sketch = F.theta_sketch_agg(item, 14)
    return item_tags.groupBy(F.col("tag_name").alias("tag")).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("items_est"))


def approx_tag_statistics_top10(item_tags: DataFrame) -> DataFrame:
    """The ten most used tags by staged rows.

    A partial count per tag is as cheap as a sketch here (one row per tag and
    task before the shuffle) and makes ``n_est`` exact, inside any error bound.
    """
    counts = item_tags.groupBy(F.col("tag_name").alias("tag")).agg(F.count(F.lit(1)).alias("n_est"))
    return top_n(counts, [F.col("n_est").desc(), F.col("tag").asc_nulls_last()], 10)


# ---------------------------------------------------------------- jobs over a folder


def _stg(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, f"stg_{name}")


def category_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return category_statistics(_stg(spark, root, "item_categories"))


def tag_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_statistics(_stg(spark, root, "item_tags"))


def metric_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_ranking(_stg(spark, root, "item_metrics"))


def _matrix_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _stg(spark, root, "item_categories"),
        _stg(spark, root, "item_families"),
        _stg(spark, root, "cohort_families"),
    )


def category_cohort_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return category_cohort_matrix(*_matrix_inputs(spark, root))


def category_statistics_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return category_statistics_top10(_stg(spark, root, "item_categories"))


def tag_statistics_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_statistics_top10(_stg(spark, root, "item_tags"))


def metric_ranking_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_ranking_top10(_stg(spark, root, "item_metrics"))


def category_cohort_matrix_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return category_cohort_matrix_top10(*_matrix_inputs(spark, root))


def category_statistics_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return category_statistics_dedup(_stg(spark, root, "item_categories"))


def tag_statistics_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_statistics_dedup(_stg(spark, root, "item_tags"))


def metric_ranking_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_ranking_latest(_stg(spark, root, "item_metrics"))


def category_cohort_matrix_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return category_cohort_matrix_dedup(*_matrix_inputs(spark, root))


def matrix_join_losses_job(spark: SparkSession, root: str) -> DataFrame:
    return matrix_join_losses(*_matrix_inputs(spark, root))


def approx_tag_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_tag_usage(_stg(spark, root, "item_tags"))


def approx_tag_statistics_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_tag_statistics_top10(_stg(spark, root, "item_tags"))
