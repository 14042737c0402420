"""Score how good a text is with regularised quadratic discriminant analysis.

Each text becomes a few statistics, transformed so that they spread evenly.
Good and bad texts each get a mean and a covariance, shrunk towards the
covariance of both and towards a multiple of the identity, so that small or
flat samples still give a covariance that can be inverted.  The score is the
probability that follows from the difference of the two log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import labelled_sample, read
from runnel.session import ship_package

#: Shares of the characters of a text that count as statistics: letters in upper case, digits, symbols, marks and bars.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*<>@^~=_{}[]\\/+", b"!?", b"|", b".,;:", b"\n")


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n, size = len(words), max(1, len(data))
    shares = [counts[np.frombuffer(c, np.uint8)].sum() / size for c in CLASSES]
    shares += [len(set(words)) / max(1, n), sum(a == b for a, b in zip(words, words[1:])) / max(1, n)]
    shares = np.clip(np.array(shares), 0, 1)
    length = np.log1p(n)
    # A share's expected spread falls with the text's length; so does the constant that keeps its logarithm finite.
    floor = 1e-3
    spread = np.log((shares + floor) / (1 - shares + floor))
    return np.concatenate([[length, np.log1p((len(data) - n) / max(1, n))], spread])


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log-determinants of the classes 0 and 1."""
    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, pooled: float = 0.2, ridge: float = 0.05) -> QualityModel:
        """Learn from statistics and labels; with one class or none, every score is that class's or 0.5."""
        size, spread = rows.shape[1], np.cov(rows.T) if len(rows) > 1 else np.eye(rows.shape[1])
        means, whiten, constants = [], [], []
        for label in (0, 1):
            own = rows[good == label]
            cov = np.cov(own.T) if len(own) > size else spread
            cov = (1 - pooled) * cov + pooled * spread
            cov = (1 - ridge) * cov + ridge * (np.trace(cov) / size + 1e-6) * np.eye(size)
            root = np.linalg.cholesky(cov)
            means.append(own.mean(axis=0) if len(own) else np.zeros(size))
            whiten.append(np.linalg.inv(root))
            constants.append(np.log((len(own) + 1e-9) / (len(rows) + 2e-9)) - np.log(np.diag(root)).sum())
        return cls(np.array(means), np.array(whiten), np.array(constants))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [c - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Fit the model on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left
    out.  Copies of a text count once.
    """
    ship_package(docs.sparkSession)
    measured = F.udf(lambda text: statistics(text).tolist(), "array<double>")
    found = (labelled_sample(docs, labels.select("doc_id", "quality"), rows)
             .select("quality", measured("text").alias("s")).distinct().collect())
    if not found:
        return QualityModel.fit(np.empty((0, len(statistics("")))), np.empty(0))
    return QualityModel.fit(np.array([r["s"] for r in found]), np.array([r["quality"] for r in found]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, from 0 to 1; empty and null texts have one too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return score(text)


def score_documents(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Score every document with a model that has seen no label of the held-out fifth."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, root, "labels", ["doc_id", "quality"]).where(~held_out)
    model = learn_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
