"""Marts kept current by adding up what each promotion changes.

A mart is stored as partial totals, one partition per update, and read as their
sum.  An update covers the batches promoted since the last one.  For the
counts and sums it aggregates only their rows.  For the category by cohort
matrix, which joins three tables, it joins the new links of each table to the
stored links of the other two:

    new(A x B x C) = dA x B1 x C1  +  A0 x dB x C1  +  A0 x B0 x dC

where 0 is a table before the update, 1 after it and d its new rows.  Each term
starts from the new rows, so the stored tables are scanned but need not be
shuffled while the new rows are few enough to be broadcast.

The batches of an update are recorded before its totals are written.  An update
that stopped half-way is therefore done again over the same batches and
replaces its own partitions, so no row counts twice or is left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.plans.promote import Promoter
from strata.plans.views import create_layer, publish_total_marts
from strata.session import path_exists, read_state, run_side_by_side
from strata.sources.catalog import register_table

#: Partial totals of each mart: the link table that feeds it, its key and its measure.
SUMS = {
    "category_statistics": ("item_categories", "category_name string, n bigint"),
    "tag_statistics": ("item_tags", "tag_name string, n bigint"),
    "metric_ranking": ("item_metrics", "item_name string, total bigint"),
}
MATRIX_TOTALS = "category_name string, cohort_name string, w bigint"


class MartTotals:
    """The totals of the four marts under ``root``, fed by ``promoters`` (one per link table)."""

    def __init__(self, spark: SparkSession, root: str, promoters: dict[str, Promoter]):
        self.spark, self.root, self.promoters = spark, root, promoters

    def _log(self, name: str, schema: str) -> DataFrame:
        return read_state(self.spark, f"{self.root}/{name}", schema)

    def _planned(self) -> list[Row]:
        """The batches of every update: a few numbers each."""
        return self._log("planned", "name string, batch_id int, version int").collect()

    def _write(self, df: DataFrame, name: str, version: int) -> None:
        path = f"{self.root}/{name}"
        df.withColumn("version", F.lit(version)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path)

    def update(self) -> int | None:
        """Add all promoted batches not counted yet; returns the update's number, or None without any."""
        planned = self._planned()
        done = {r.version for r in self._log("done", "finished_at timestamp, version int").select("version").collect()}
        version = next((r.version for r in planned if r.version not in done), None)
        if version is None:
            counted = {(r.name, r.batch_id) for r in planned}
            fresh = [(name, b) for name, p in self.promoters.items() for b in p.committed_batches() if (name, b) not in counted]
            if not fresh:
                return None
            version = max(done, default=-1) + 1
            self._write(self.spark.createDataFrame(fresh, "name string, batch_id int").coalesce(1), "planned", version)
            planned = self._planned()
        new = {name: [r.batch_id for r in planned if r.name == name and r.version == version] for name in self.promoters}
        old = {name: [r.batch_id for r in planned if r.name == name and r.version < version] for name in self.promoters}
        tasks = [lambda mart=mart: self._write(self._sums(mart, new), mart, version) for mart, (name, _) in SUMS.items() if new[name]]
        if terms := self._matrix_terms(old, new):
            tasks.append(lambda: self._write(terms, "category_cohort_matrix", version))
        run_side_by_side(tasks)
        self._write(self.spark.range(1).select(F.current_timestamp().alias("finished_at")), "done", version)
        return version

    def _rows(self, name: str, batches: list[int]) -> DataFrame:
        return self.spark.read.parquet(self.promoters[name].table_path).where(F.col("batch_id").isin(batches))

    def _sums(self, mart: str, new: dict[str, list[int]]) -> DataFrame:
        name, schema = SUMS[mart]
        key, measure = (column.split()[0] for column in schema.split(", "))
        total = F.count(F.lit(1)) if measure == "n" else F.sum("value")
        return self._rows(name, new[name]).groupBy(key).agg(total.cast("bigint").alias(measure))

    def _matrix_terms(self, old: dict[str, list[int]], new: dict[str, list[int]]) -> DataFrame | None:
        """Joined rows per category and cohort that the new links add."""
        links, families, cohorts = "item_categories", "item_families", "cohort_families"
        both = {name: old[name] + new[name] for name in (links, families, cohorts)}

        def rows(name: str, batches: list[int]) -> DataFrame:
            return self._rows(name, batches).withColumn("w", F.lit(1).cast("bigint"))

        def joined(start: DataFrame, other: DataFrame, on: str, keep: list[str]) -> DataFrame:
            """Rows for each combination of ``keep``; repeats are added up before they multiply again."""
            product = start.withColumnRenamed("w", "v").join(other, on)
            return product.groupBy(*keep).agg(F.sum(F.col("v") * F.col("w")).alias("w"))

        def from_links() -> DataFrame:
            step = joined(rows(links, new[links]), rows(families, both[families]), "item_name", ["category_name", "family_id"])
            return joined(step, rows(cohorts, both[cohorts]), "family_id", ["category_name", "cohort_name"])

        def from_families() -> DataFrame:
            step = joined(rows(families, new[families]), rows(links, old[links]), "item_name", ["category_name", "family_id"])
            return joined(step, rows(cohorts, both[cohorts]), "family_id", ["category_name", "cohort_name"])

        def from_cohorts() -> DataFrame:
            step = joined(rows(cohorts, new[cohorts]), rows(families, old[families]), "family_id", ["cohort_name", "item_name"])
            return joined(step, rows(links, old[links]), "item_name", ["category_name", "cohort_name"])

        terms: list[tuple[Callable[[], DataFrame], bool]] = [
            (from_links, bool(new[links] and both[families] and both[cohorts])),
            (from_families, bool(old[links] and new[families] and both[cohorts])),
            (from_cohorts, bool(old[links] and old[families] and new[cohorts])),
        ]
        out = None
        for term, has_rows in terms:
            if has_rows:
                out = term() if out is None else out.unionByName(term())
        return None if out is None else out.groupBy("category_name", "cohort_name").agg(F.sum("w").alias("w"))

    def publish(self, database: str, location: str) -> dict[str, str]:
        """Publish the marts as views of fixed names in ``database``; returns these names."""
        create_layer(self.spark, database, location)
        tables = {}
        for mart, schema in [*((m, s) for m, (_, s) in SUMS.items()), ("category_cohort_matrix", MATRIX_TOTALS)]:
            path, tables[mart] = f"{self.root}/{mart}", f"{database}.{mart}_totals"
            if not path_exists(self.spark, path):  # nothing counted yet
                self._write(self.spark.createDataFrame([], schema), mart, 0)
            register_table(self.spark, tables[mart], path, f"{schema}, version int", "version")
        return publish_total_marts(self.spark, tables, database)
