"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text is reduced to a few transformed statistics (length, word shape, letter case,
symbols, repetition).  Both classes get a Gaussian whose covariance is shrunk towards
the pooled and then towards a diagonal matrix; a document's score is the probability of
class 1 from the difference of the two Mahalanobis log densities.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.text import map_documents

STATISTICS = ["length", "word_length", "distinct", "repeated", "upper", "symbols", "digits", "sentence_marks", "line_length"]
THRESHOLD = 0.3
#: Weight of the pooled covariance in each class, and of the diagonal in the result.
POOLED_SHARE, DIAGONAL_SHARE = 0.5, 0.05

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SENTENCE = b".,;:?'\"-()"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _SENTENCE)


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    size, n = len(data) + 1, len(words) + 1
    share = lambda chars: np.sqrt((len(data) - len(data.translate(None, chars))) / size)
    return [
        np.log(n),
        np.log((size - n + 1) / n + 1),
        np.log(len(set(words)) + 1) - 0.9 * np.log(n),
        np.log(len(zlib.compress(data, 1)) / (size + 50)),
        share(_UPPER), share(_SYMBOLS), share(_DIGITS), share(_SENTENCE),
        np.log(size / (data.count(b"\n") + 1)),
    ]


def _statistics(column: pa.Array) -> np.ndarray:
    return np.array([text_statistics(t) for t in column.to_pylist()], float).reshape(len(column), len(STATISTICS))


@dataclass
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and log prior minus half the log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def measure(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and one column per statistic for every document."""
    fields = [T.StructField(s, T.DoubleType()) for s in STATISTICS]
    return map_documents(docs, text, fields, lambda c: list(_statistics(c).T), keep)


def fit(measured: DataFrame, labels: DataFrame, label: str = "quality", document_id: str = "doc_id") -> QuadraticDiscriminant:
    """Learn from all measured documents whose row in ``labels`` holds 0 or 1.

    Spark sums the statistics and their products per class; only those sums reach the
    driver.  Documents that occur repeatedly count as often; a label repeated for the
    same document counts once.  Where labelled documents of one class or both are missing,
    every document scores about the share of class 1 among those there are, 0.5 without any.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(document_id, F.col(label).alias("__label")).distinct()
    pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs]
    totals = measured.join(known, document_id).groupBy("__label").agg(F.count("*").alias("n"), *[F.sum(s).alias(s) for s in STATISTICS], *products)
    by_label = {r["__label"]: r for r in totals.collect()}
    if set(by_label) != {0, 1}:
        known_of = np.array([by_label[k]["n"] if k in by_label else 0 for k in (0, 1)]) + 0.5
        size = len(STATISTICS)
        return QuadraticDiscriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.log(known_of / known_of.sum()))
    counts = np.array([by_label[k]["n"] for k in (0, 1)], float)
    means = np.array([[by_label[k][s] for s in STATISTICS] for k in (0, 1)]) / counts[:, None]
    covariances = np.empty((2, len(STATISTICS), len(STATISTICS)))
    for k in (0, 1):
        for i, j in pairs:
            covariances[k, i, j] = covariances[k, j, i] = by_label[k][f"p{i}_{j}"] / counts[k] - means[k, i] * means[k, j]
    pooled = np.average(covariances, axis=0, weights=counts)
    mixed = (1 - POOLED_SHARE) * covariances + POOLED_SHARE * pooled
    diagonal = np.einsum("kii->ki", mixed)[:, :, None] * np.eye(len(STATISTICS))
    factors = np.linalg.cholesky((1 - DIAGONAL_SHARE) * mixed + DIAGONAL_SHARE * diagonal + 1e-9 * np.eye(len(STATISTICS)))
    log_determinant = 2 * np.log(np.einsum("kii->ki", factors)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - log_determinant / 2)


def score(measured: DataFrame, model: QuadraticDiscriminant, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the probability ``score`` of class 1 for every measured document."""
    score_of = F.pandas_udf(lambda *columns: pd.Series(model.score(np.column_stack(columns))), T.DoubleType())
    return measured.select(*keep, score_of(*STATISTICS).alias("score"))


def keep_good(docs: DataFrame, model: QuadraticDiscriminant, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns.

    Null and empty texts have statistics like any other and are judged by them.
    """
    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    scored = map_documents(held, "text", [T.StructField("score", T.DoubleType())], lambda c: [model.score(_statistics(c))], ["row"])
    return scored.filter(F.col("score") >= threshold).select("row.*")
