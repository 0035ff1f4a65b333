"""Document quality by regularised quadratic discriminant analysis.

Each document becomes a few transformed statistics of its whole text. Every class has its own
mean and a covariance, shrunk towards that of all rows and towards a sphere; both come from sums
over all training rows. A score
compares the classes' log densities through Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
PUNCTUATION = b".,;:!?'\"()-"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in PUNCTUATION)
FEATURES = 9
PAIRS = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
#: Share of a sphere in every covariance.
RIDGE = 0.01


def statistics(text: bytes | None) -> list[float]:
    """Length, case, digits, punctuation, symbols, word length, lines and word repetition of a text."""
    text = text or b""
    size, words = len(text), text.split()
    count = len(words)

    def share(characters: bytes) -> float:
        return np.log((size - len(text.translate(None, characters)) + 0.5) / (size + 50))

    repeated = sum(map(eq, words, words[1:]))
    return [np.log(size + 10), share(UPPER), share(DIGITS), share(PUNCTUATION), share(SYMBOLS),
            np.log((size + 5) / (count + 1)), share(b"\n"), np.log((repeated + 0.5) / (count + 10)),
            np.log(len(set(words)) + 2) / np.log(count + 2)]


@dataclass
class Discriminant:
    """Two Gaussian classes, each with its prior, mean and whitening matrix (inverse Cholesky factor)."""

    priors: np.ndarray
    means: np.ndarray
    whiten: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, shrinkage: float) -> Discriminant:
        """From each class's count, sums and sums of products, in one row of ``1 + d + d * d`` values.

        A class without rows gets the moments of both together; with no rows at all, every score is 0.5.
        """
        both = moments.sum(0)
        if not both[0]:
            both = np.concatenate([[1.0], np.zeros(FEATURES), np.eye(FEATURES).ravel()])
        overall = _spread(both)
        scale = np.sqrt(np.maximum(np.diag(overall), 1e-6))
        means, whiten = [], []
        for m in (m if m[0] else both for m in moments):
            spread = ((1 - shrinkage) * _spread(m) + shrinkage * overall) / np.outer(scale, scale)
            spread = (1 - RIDGE) * spread + RIDGE * max(np.trace(spread) / FEATURES, 1e-3) * np.eye(FEATURES)
            means.append(m[1 : 1 + FEATURES] / m[0])
            whiten.append(np.linalg.inv(np.linalg.cholesky(spread)) / scale)
        return cls((moments[:, 0] + 1) / (moments[:, 0].sum() + 2), np.array(means), np.array(whiten))

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        log = [np.log(p) + np.log(np.abs(np.linalg.det(w))) - 0.5 * (((features - m) @ w.T) ** 2).sum(1)
               for p, m, w in zip(self.priors, self.means, self.whiten)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def _spread(moments: np.ndarray) -> np.ndarray:
    mean = moments[1 : 1 + FEATURES] / moments[0]
    return moments[1 + FEATURES :].reshape(FEATURES, FEATURES) / moments[0] - np.outer(mean, mean)


def features(text: str = "text") -> Column:
    """The statistics of a text column."""
    return F.pandas_udf(lambda texts: texts.map(statistics), T.ArrayType(T.DoubleType()), F.PandasUDFType.SCALAR)(
        F.col(text).cast("binary"))


def _moments(known: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the ``features`` of each ``quality``, products of each pair once.

    Spark adds them up itself: another Python step beside the one that makes the features would keep
    twice as many Python workers alive in every executor.
    """
    x = [F.col("features")[i] for i in range(FEATURES)]
    return known.groupBy("quality").agg(F.count("*"), *map(F.sum, x), *[F.sum(x[i] * x[j]) for i, j in PAIRS])


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.15) -> Discriminant:
    """Learns from every row of ``docs(doc_id, text)`` that has a ``quality`` of 0 or 1 in ``labels(doc_id, quality)``.

    Only sums reach the driver. Other labels, and rows without a match, teach nothing.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = docs.select("doc_id", features().alias("features")).join(marked, "doc_id")
    moments = np.zeros((2, 1 + FEATURES + FEATURES * FEATURES))
    for label, *sums in _moments(known).collect():
        products = np.zeros((FEATURES, FEATURES))
        for (i, j), value in zip(PAIRS, sums[1 + FEATURES :], strict=True):
            products[i, j] = products[j, i] = value
        moments[label] = np.concatenate([sums[: 1 + FEATURES], products.ravel()])
    return Discriminant.from_moments(moments, shrinkage)


def quality_score(model: Discriminant, text: str = "text") -> Column:
    """Score of a text column: 0 to 1, higher when quality 1 is likelier. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(texts.map(statistics).tolist()).reshape(-1, FEATURES)))

    return score(F.col(text).cast("binary"))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from training: one fold of ``folds``, by its id; rows without an id always are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))
