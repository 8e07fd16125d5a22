"""Turn raw documents into a training mix, one stage after the other.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
it kept and ``folder`` holds the other tables, and returns a DataFrame.  All
stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, phrase_index, quality_classifier, secret_scan, simhash
from strata.llm.storage import bound_batches, stored
from strata.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    bound_batches(spark)
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels").where(~quality_classifier.held_out_fold()))
    return docs.where(quality_classifier.score_column(model, F.col("text")) >= quality_classifier.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with fingerprints within two bits."""
    bound_batches(spark)
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat passages of the benchmark."""
    bound_batches(spark)
    return phrase_index.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; all documents stay."""
    bound_batches(spark)
    masked = docs.withColumn("text", secret_scan.masked_column(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words from each source by its weight; adds ``taken_words``."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
