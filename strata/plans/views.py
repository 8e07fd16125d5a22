"""The four marts as SQL views over warehouse tables, and the catalog layers.

Views are stored as SQL text, so every read plans against the current files
of the warehouse tables (after ``refresh``).  The statements use the same
plans as ``plans.marts``: gaps from the distinct counts only, and the matrix
from (keys, weight) rows joined once per distinct link.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.plans.marts import COHORT_LABELS, COHORT_VALUES
from strata.sources.catalog import publish_view

# Count per key with the gaps to the neighbouring counts.
STATISTICS_VIEW = """
WITH counts AS (
    SELECT {key} AS {out}, {count} AS n FROM {table} GROUP BY {key}
), runs AS (
    SELECT n,
           min(named_struct('k_null', {out} IS NULL, 'k', {out})) AS first_k,
           max(named_struct('k_null', {out} IS NULL, 'k', {out})) AS last_k
    FROM counts GROUP BY n
), gaps AS (
    SELECT n, first_k.k AS first_key, last_k.k AS last_key,
           lead(n) OVER (ORDER BY n) - n AS gap_next,
           n - lag(n) OVER (ORDER BY n) AS gap_prev
    FROM runs
)
SELECT c.{out}, c.n,
       CAST(CASE WHEN c.{out} <=> g.last_key THEN g.gap_next ELSE 0 END AS BIGINT) AS delta_next,
       CAST(CASE WHEN c.{out} <=> g.first_key THEN g.gap_prev ELSE 0 END AS BIGINT) AS delta_prev
FROM counts c JOIN gaps g ON c.n = g.n
"""

METRIC_RANKING_VIEW = """
SELECT item_name AS item, CAST(sum(value) AS BIGINT) AS total FROM {table} GROUP BY item_name
"""

MATRIX_VIEW = """
WITH ic AS (
    SELECT item_name, category_name, count(*) AS w_ic FROM {ic}
    WHERE item_name IS NOT NULL GROUP BY item_name, category_name
), ifm AS (
    SELECT item_name, family_id, count(*) AS w_if FROM {ifm}
    WHERE item_name IS NOT NULL AND family_id IS NOT NULL GROUP BY item_name, family_id
), cf AS (
    SELECT family_id, cohort_name, count(*) AS w_cf FROM {cf}
    WHERE family_id IS NOT NULL GROUP BY family_id, cohort_name
), by_family AS (
    SELECT category_name, family_id, sum(w_ic * w_if) AS w FROM ic JOIN ifm USING (item_name)
    GROUP BY category_name, family_id
), joined AS (
    SELECT category_name, cohort_name, w * w_cf AS w FROM by_family JOIN cf USING (family_id)
)
SELECT category_name AS category, {columns} FROM joined GROUP BY category_name
"""


def statistics_sql(table: str, key: str, out: str, count: str = "count(*)") -> str:
    return STATISTICS_VIEW.format(table=table, key=key, out=out, count=count)


def cohort_columns() -> str:
    """One sum per counted cohort, 0 where a category has none."""
    return ", ".join(
        f"CAST(coalesce(sum(CASE WHEN cohort_name = '{v}' THEN w ELSE 0 END), 0) AS BIGINT) AS `{label}`"
        for v, label in zip(COHORT_VALUES, COHORT_LABELS, strict=True)
    )


def matrix_sql(ic: str, ifm: str, cf: str) -> str:
    return MATRIX_VIEW.format(ic=ic, ifm=ifm, cf=cf, columns=cohort_columns())


def create_layer(spark: SparkSession, name: str, location: str) -> None:
    """A catalog database for one layer, stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def publish_marts(spark: SparkSession, warehouse: dict[str, str], marts_db: str) -> dict[str, str]:
    """Publish the four marts as views in ``marts_db`` over the named warehouse
    tables (keys ``item_categories``, ``item_tags``, ``item_metrics``,
    ``item_families``, ``cohort_families``); returns the view names."""
    views = {
        "category_statistics": statistics_sql(warehouse["item_categories"], "category_name", "category"),
        "tag_statistics": statistics_sql(warehouse["item_tags"], "tag_name", "tag"),
        "metric_ranking": METRIC_RANKING_VIEW.format(table=warehouse["item_metrics"]),
        "category_cohort_matrix": matrix_sql(
            warehouse["item_categories"], warehouse["item_families"], warehouse["cohort_families"]
        ),
    }
    return _publish(spark, views, marts_db)


def publish_total_marts(spark: SparkSession, totals: dict[str, str], marts_db: str) -> dict[str, str]:
    """Publish the four marts as views over tables of partial totals, named by
    mart (see ``streaming.totals``); returns the view names."""
    count = "CAST(sum(n) AS BIGINT)"
    views = {
        "category_statistics": statistics_sql(totals["category_statistics"], "category_name", "category", count),
        "tag_statistics": statistics_sql(totals["tag_statistics"], "tag_name", "tag", count),
        "metric_ranking": f"SELECT item_name AS item, CAST(sum(total) AS BIGINT) AS total FROM {totals['metric_ranking']} GROUP BY item_name",
        "category_cohort_matrix": f"SELECT category_name AS category, {cohort_columns()} FROM {totals['category_cohort_matrix']} GROUP BY category_name",
    }
    return _publish(spark, views, marts_db)


def _publish(spark: SparkSession, views: dict[str, str], marts_db: str) -> dict[str, str]:
    names = {}
    for name, sql in views.items():
        names[name] = f"{marts_db}.{name}"
        publish_view(spark, names[name], sql, persistent=True)
    return names
