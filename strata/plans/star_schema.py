"""The warehouse as a star schema: dimensions with lasting keys, facts that hold the keys.

Loads are incremental.  A member keeps the key of the load that first brought
it, and a fact is stored once however often it is delivered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import dataset_of
from strata.plans.ingest import known_staging
from strata.plans.marts import typed_metrics
from strata.plans.promote import BucketedRows
from strata.session import read_state, run_side_by_side, state_dir

#: Fact table: staging table, and the column that holds each dimension's members.
FACTS = {
    "item_category": ("stg_item_categories", {"item": "item_name", "category": "category_name"}),
    "item_tag": ("stg_item_tags", {"item": "item_name", "tag": "tag_name"}),
    "item_metric": ("stg_item_metrics", {"item": "item_name", "metric": "metric"}),
    "item_family": ("stg_item_families", {"item": "item_name", "family": "family_id"}),
    "cohort_family": ("stg_cohort_families", {"cohort": "cohort_name", "family": "family_id"}),
}
#: Dimension of each dataset of names.
NAME_LISTS = {"item_names": "item", "categories": "category", "tags": "tag", "cohorts": "cohort"}

MEMBERS = "member string, member_key bigint, since timestamp, dimension string, batch_id int"
LOADS = "filename string, modify_date timestamp, batch_id int"


def fact_rows(staged: DataFrame, name: str) -> DataFrame:
    """Distinct pairs of a staging table, members as text, with the first load time.

    Metrics also have the time and number of their latest value, the largest if several are equally late.
    """
    columns = [F.col(column).cast("string").alias(dimension) for dimension, column in FACTS[name][1].items()]
    measures = [F.min("modify_date").alias("since")]
    if name == "item_metric":
        staged = typed_metrics(staged)
        measures.append(F.max(F.struct(F.col("modify_date").alias("loaded_at"), "value")).alias("latest"))
    rows = staged.groupBy(*columns).agg(*measures)
    return rows.select("*", "latest.*").drop("latest") if name == "item_metric" else rows


def members_of(facts: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """Every ``dimension, member`` of some fact rows and name lists, with its first load time."""
    sides = [rows.select(F.lit(d).alias("dimension"), F.col(d).alias("member"), "since") for f, rows in facts.items() for d in FACTS[f][1]]
    dimension = F.create_map(*[F.lit(text) for pair in NAME_LISTS.items() for text in pair])
    listed = names.select(F.try_element_at(dimension, dataset_of()).alias("dimension"), F.col("name").alias("member"), F.col("modify_date").alias("since"))
    return reduce(DataFrame.unionByName, [*sides, listed.where("dimension IS NOT NULL")]).groupBy("dimension", "member").agg(F.min("since").alias("since"))


class StarSchema:
    """Six dimension and five fact tables kept under ``root``.

    Each load writes partitions of its own, which a repeated attempt replaces,
    and is recorded last.  ``members`` gets a row for each new member, and one
    with the same key when a late load shows that a member is older.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _write(self, rows: DataFrame, name: str, *parts: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch_id").parquet(f"{self.root}/{name}")

    def members(self, but: int = -1) -> DataFrame:
        """All dimensions in one table: ``dimension, member, member_key, since``, without the rows of load ``but``."""
        rows = read_state(self.spark, f"{self.root}/members", MEMBERS).where(F.col("batch_id") != but)
        return rows.groupBy("dimension", "member", "member_key").agg(F.min("since").alias("since"))

    def dimension(self, name: str) -> DataFrame:
        """One dimension table: ``member, member_key, since``."""
        return self.members().where(F.col("dimension") == name).drop("dimension")

    def fact(self, name: str) -> DataFrame:
        """One fact table: a key per dimension, and for metrics the current ``value``."""
        keys = [f"{d}_key" for d in FACTS[name][1]]
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        if name != "item_metric":
            return rows.select(*keys)
        return rows.groupBy(*keys).agg(F.max(F.struct("loaded_at", "value")).alias("latest")).select(*keys, "latest.value")

    def _add_members(self, found: DataFrame, batch: int) -> None:
        """Store what is new among members, numbered on from the highest key."""
        known = self.members(but=batch).withColumnsRenamed({"dimension": "d", "member": "m", "since": "known_since"})
        first = (known.agg(F.max("member_key")).first()[0] or 0) + 1
        joined = found.join(known, (F.col("dimension") == F.col("d")) & F.col("member").eqNullSafe(F.col("m")), "left")
        news = joined.where(F.col("member_key").isNull() | ~F.least("since", "known_since").eqNullSafe(F.col("known_since")))
        key = F.coalesce("member_key", F.lit(first) + F.monotonically_increasing_id())
        self._write(news.select("dimension", "member", key.alias("member_key"), "since", F.lit(batch).alias("batch_id")), "members", "dimension")

    def _add_facts(self, name: str, rows: DataFrame, batch: int) -> None:
        """Store the pairs that are new, as keys."""
        members = self.members()
        for d in FACTS[name][1]:
            keys = members.where(F.col("dimension") == d).select(F.col("member").alias("m"), F.col("member_key").alias(f"{d}_key"))
            rows = rows.join(keys, F.col(d).eqNullSafe(F.col("m"))).drop(d, "m")
        rows = rows.drop("since")
        table = BucketedRows(self.spark, f"{self.root}/{name}")
        table.write(table.not_stored(rows, rows.columns, batch), batch)

    def load(self, staging: dict[str, DataFrame]) -> bool:
        """Add all staged files that are not loaded yet; False if there are none."""
        log = read_state(self.spark, f"{self.root}/loads", LOADS)
        batch = log.agg(F.max("batch_id")).first()[0]
        batch = 0 if batch is None else batch + 1
        done = log.select(F.col("filename").alias("f"), F.col("modify_date").alias("t"))
        fresh = {t: df.join(done, df["filename"].eqNullSafe(F.col("f")) & df["modify_date"].eqNullSafe(F.col("t")), "left_anti") for t, df in staging.items()}
        files = reduce(DataFrame.unionByName, [df.select("filename", "modify_date").distinct() for df in fresh.values()])
        if files.isEmpty():
            return False
        facts = {name: fact_rows(fresh[table], name) for name, (table, _) in FACTS.items()}
        self._add_members(members_of(facts, fresh["stg_catalog_names"]), batch)
        run_side_by_side(lambda n=n, rows=rows: self._add_facts(n, rows, batch) for n, rows in facts.items())
        self._write(files.withColumn("batch_id", F.lit(batch)), "loads")
        return True

    def usage(self) -> DataFrame:
        """Every member with the number of fact rows that carry its key, as ``facts``."""
        keys = [self.fact(name).select(F.col(f"{d}_key").alias("member_key")) for name, (_, sides) in FACTS.items() for d in sides]
        counts = reduce(DataFrame.unionByName, [k.groupBy("member_key").agg(F.count("*").alias("n")) for k in keys])
        facts = counts.groupBy("member_key").agg(F.sum("n").alias("facts"))
        rows = self.members().join(facts, "member_key", "left")
        return rows.select("dimension", "member", "member_key", "since", F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"))


def star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Load dimensions and facts, the latest day's files last, and report how often each member is used.

    The last files find the members of the earlier ones, whose keys they keep.
    """
    staging, star = known_staging(spark, root), StarSchema(spark, state_dir(spark, "star-schema"))
    last = reduce(DataFrame.unionByName, [df.agg(F.max("modify_date").alias("t")) for df in staging.values()]).agg(F.date_trunc("day", F.max("t"))).first()[0]
    if last is not None:
        star.load({t: df.where(F.col("modify_date") < last) for t, df in staging.items()})
    star.load(staging)
    return star.usage()
