"""Text quality by regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text. Its covariance
is shrunk towards the common variances, which keeps it invertible and steady with few
labels. A text's score compares its log-densities under both classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .tables import read_table

SHRINKAGE = 0.1
THRESHOLD = 0.3
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>=_{}[]\\/~^@+"
_STOPS = b".,;:"
_CRIES = b"!?"


def statistics(text: str) -> list[float]:
    """Roots and logarithms of a text's counts and shares, which are closer to normal than those."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    size, n = len(data) + 1, len(words) + 1

    def share(of: bytes) -> float:
        return ((len(data) - len(data.translate(None, of))) / size) ** 0.5

    lines = data.split(b"\n")
    return [
        np.log(n), np.log(size / n), share(_UPPER), share(_LOWER), share(_DIGITS), share(_SYMBOLS), share(_STOPS), share(_CRIES),
        (len(set(words)) / n) ** 0.5, (len(set(zip(words, words[1:]))) / n) ** 0.5, np.log(n / len(lines)), (len(set(lines)) / len(lines)) ** 0.5,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` of every row; a NULL text counts as empty."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t or "") for t in texts])

    return docs.select("doc_id", features("text").alias("features"))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For class 0 and 1: constant, mean, and inverse Cholesky factor, from all rows of ``(features, label)``.

    Spark sums the features and their products, so the driver only gets the moments. A
    class without rows takes the moments of the other, so it never decides a score.
    """
    d = len(statistics(""))
    first = F.array(F.lit(1.0))
    products = F.flatten(F.transform(F.concat(first, "features"), lambda x: F.transform(F.concat(first, "features"), lambda y: x * y)))
    sums = labelled.select("label", F.posexplode(products).alias("i", "x")).groupBy("label", "i").agg(F.sum("x").alias("x"))
    moments = np.zeros((2, (d + 1) ** 2))
    for row in sums.collect():
        moments[row["label"], row["i"]] = row["x"]
    moments = moments.reshape(2, d + 1, d + 1)
    rows = moments[:, 0, 0]
    total = moments.sum(axis=0)
    spread = np.ones(d)
    if total[0, 0]:
        spread = np.maximum(np.diag(total)[1:] / total[0, 0] - (total[0, 1:] / total[0, 0]) ** 2, 1e-6)
    classes = []
    for k in (0, 1):
        m = moments[k] if rows[k] else total
        n = max(m[0, 0], 1.0)
        mean = m[0, 1:] / n
        covariance = (1 - shrinkage) * (m[1:, 1:] / n - np.outer(mean, mean)) + shrinkage * np.diag(spread)
        factor = np.linalg.cholesky(covariance)
        constant = np.log((rows[k] + 1) / (rows.sum() + 2)) - np.log(np.diag(factor)).sum()
        classes.append((float(constant), mean, np.linalg.inv(factor)))
    return classes


def score_texts(features: DataFrame, classes: list[tuple[float, np.ndarray, np.ndarray]]) -> DataFrame:
    """``features`` with ``score``, the probability of class 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        x = np.stack(rows.to_numpy()) if len(rows) else np.empty((0, len(classes[0][1])))
        low, high = (c - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for c, mean, inverse in classes)
        return pd.Series(1 / (1 + np.exp(np.clip(low - high, -500, 500))))

    return features.withColumn("score", score("features"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones.

    The fifth whose id has a CRC-32 divisible by 5 is held out to measure the result.
    Labels other than 0 and 1 are ignored.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    features = checkpoint(with_statistics(read_table(spark, base_dir, "documents")).withColumn("held_out", held_out))
    labels = read_table(spark, base_dir, "labels").where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    classes = fit(features.where("not held_out").join(labels, "doc_id"))
    return score_texts(features, classes).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
