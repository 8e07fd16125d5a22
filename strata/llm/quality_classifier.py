"""Document quality by a regularised quadratic discriminant.

Every document is described by a few statistics of its text.  Each quality
class gets a Gaussian over them, whose covariance is shrunk towards the pooled
one and its diagonal, and a document is scored by the difference of the two
log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#*$%&|<>~^=+_{}[]\\@`/"
SHOUTS = b"!?"
STOPS = b".,;:"
DIGITS = b"0123456789"
COUNTED = (UPPER, SYMBOLS, SHOUTS, STOPS, DIGITS)
#: Shares start from this many imagined bytes of average text, so that very
#: short documents stay near the average.
PRIOR = 200.0
TYPICAL = (0.02, 0.002, 0.001, 0.02, 0.005)
#: Share of the pooled covariance in each class's, then of its diagonal.
POOLING = 0.3
DIAGONAL = 0.1
#: Least standard deviation of a statistic, all of which are around 0 to 1.
FLOOR = 0.02
#: Documents scoring at least this much are kept.
THRESHOLD = 0.3


def statistics(text: str | None) -> list[float]:
    """Square roots of character-class shares, then word length and repetition.

    Every part is bounded and defined for empty and NULL texts.
    """
    raw = text.encode() if text else b""
    size = len(raw) + PRIOR
    shares = [((len(raw) - len(raw.translate(None, kind)) + PRIOR * usual) / size) ** 0.5 for kind, usual in zip(COUNTED, TYPICAL, strict=True)]
    words = raw.split()
    letters = sum(map(len, words))
    length = (letters + 6 * 30) / (len(words) + 30)
    repeated = (len(words) - len(set(words))) / (len(words) + 100)
    return [*shares, min(length, 30.0) ** 0.5 / 5, repeated]


def statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return described(text)


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean, inverted Cholesky factor and log of prior over volume."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True):
            logs.append(offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def model_from_moments(moments: np.ndarray) -> QualityModel:
    """Build the model from each class's sum of outer products of (1, statistics).

    A class without labels takes the other's mean and covariance, so that scores
    follow the class sizes alone; without any label every score is one half.
    """
    counts = moments[:, 0, 0]
    k = moments.shape[1] - 1
    means, scatters = np.zeros((2, k)), np.zeros((2, k, k))
    for c in np.flatnonzero(counts):
        means[c] = moments[c, 0, 1:] / counts[c]
        scatters[c] = moments[c, 1:, 1:] - counts[c] * np.outer(means[c], means[c])
    for c in np.flatnonzero(counts == 0):
        means[c] = means[1 - c]
    pooled = scatters.sum(axis=0) / max(1.0, counts.sum())
    factors, offsets = [], []
    for c in (0, 1):
        own = scatters[c] / counts[c] if counts[c] else pooled
        shrunk = (1 - POOLING) * own + POOLING * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * np.diag(np.diag(shrunk)) + FLOOR**2 * np.eye(k)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((counts[c] + 1) / (counts.sum() + 2)) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(offsets))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit the model on all documents that ``labels`` marks 0 or 1.

    Executors sum up the moments of their rows; only those sums, whose number
    depends on the statistics alone, reach the driver.  Rows with a NULL id or
    label are left out, and repeated rows count as often as they occur.
    """
    described = docs.select(F.col(id_column).alias("id"), statistics_column(F.col(text_column)).alias("stats"))
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    size = len(statistics(None)) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            rows = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, size - 1)
            rows = np.column_stack((np.ones(len(rows)), rows))
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for c in (0, 1):
                total[c] += rows[label == c].T @ rows[label == c]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = described.join(marked, "id").select("label", "stats").mapInArrow(moments, "cell long, value double")
    total = np.zeros(2 * size * size)
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return model_from_moments(total.reshape(2, size, size))


def score_column(model: QualityModel, text: Column) -> Column:
    """Score of a text column, from 0 to 1; NULL and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return score(text)


def held_out_fold(id_column: str = "doc_id") -> Column:
    """True for the fifth of the ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` by a model fitted on ``labels`` outside the held-out fold.

    One row per document; repeated rows and NULL ids are scored like others.
    """
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out_fold()))
    scored = docs.select("doc_id", held_out_fold().alias("held_out"), score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
