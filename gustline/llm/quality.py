"""Text quality by a regularised quadratic discriminant.

A document becomes a short vector of statistics (how long it is, how varied its
words are, how much of it is capitals, symbols, digits, ...), each transformed
so that ordinary prose is about normal. Both classes get a mean and a shrinkage
covariance of their own; a score is the logistic of the difference of the two
log densities, by Mahalanobis distances over cached Cholesky factors.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

STATISTICS = (
    "log_words", "log_distinct_words", "log_word_length", "repeats", "line_length",
    "upper", "digits", "stops", "symbols", "spaces", "beyond_ascii",
)


#: Every text is measured as if this much ordinary prose stood before it, so that
#: a text of a few words isn't judged by chance: words, bytes, and the shares of
#: upper case, digits, sentence marks, symbols, white space, beyond ASCII.
PRIOR_WORDS, PRIOR_BYTES = 20, 120
PRIOR_SHARES = np.array([0.02, 0.0, 0.02, 0.0, 0.165, 0.0])


def _byte_classes() -> np.ndarray:
    """Which of the counted kinds (upper case, digits, sentence marks, other
    symbols, white space, beyond ASCII) each byte value belongs to."""
    kinds = np.zeros((256, 6))
    for b in range(256):
        c = chr(b)
        if b >= 128:
            kinds[b, 5] = 1
        elif c.isupper():
            kinds[b, 0] = 1
        elif c.isdigit():
            kinds[b, 1] = 1
        elif c in ".,;:?'\"-":
            kinds[b, 2] = 1
        elif c.isspace():
            kinds[b, 4] = 1
        elif not c.isalpha():
            kinds[b, 3] = 1
    return kinds


def statistics(texts: list[str]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, over the whole of it."""
    kinds = _byte_classes()
    out = np.zeros((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        words = text.split()
        n, size = len(words) + PRIOR_WORDS, len(raw) + PRIOR_BYTES
        shares = (np.bincount(raw, minlength=256) @ kinds + PRIOR_SHARES * PRIOR_BYTES) / size
        repeats = sum(map(operator.eq, words, words[1:]))
        out[i, 0] = np.log(n)
        out[i, 1] = np.log(len(set(words)) + PRIOR_WORDS)
        out[i, 2] = np.log(size / n)
        out[i, 3] = np.sqrt(repeats / n)
        out[i, 4] = np.log(n / (text.count("\n") + 1))
        out[i, 5:] = np.sqrt(shares)
    return out


def statistics_column(text: Column) -> Column:
    """The statistics of a text column as an array; null counts as empty."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(texts.tolist())), dtype=object)

    return of(F.coalesce(text.cast("string"), F.lit("")))


@dataclass(frozen=True)
class QualityModel:
    """For each class (0 poor, 1 good): log prior plus the density's constant,
    mean, and inverse Cholesky factor of the covariance."""

    constants: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    whiteners: tuple[np.ndarray, np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for rows of statistics."""
        logs = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                for c, m, w in zip(self.constants, self.means, self.whiteners)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    def score_statistics(self, column: Column) -> Column:
        @F.pandas_udf("double")
        def of(rows: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

        return of(column)

    def score_text(self, text: Column) -> Column:
        """Score whole texts, without keeping their statistics."""

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(statistics(texts.tolist())), dtype=float)

        return of(F.coalesce(text.cast("string"), F.lit("")))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 1e-3) -> QualityModel:
    """Fit on rows of ``statistics`` and ``quality`` (0 or 1; others are ignored).

    Counts, sums and products of all rows are added up in Spark, so only two
    small rows reach the driver. Each class's covariance is drawn by
    ``shrinkage`` towards the pooled one, and ``floor`` is added to its
    variances. A class without rows takes the pooled mean and covariance; with
    no rows at all every score is 0.5.
    """
    d = len(STATISTICS)
    x = [F.get("statistics", F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = {r["quality"]: r for r in (
        labelled.where(F.col("quality").isin(0, 1)).groupBy(F.col("quality").cast("int").alias("quality"))
        .agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("s"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("p"))
        .collect()
    )}
    n, s, p = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for k, r in sums.items():
        n[k], s[k] = r["n"], r["s"]
        for (i, j), v in zip(pairs, r["p"]):
            p[k, i, j] = p[k, j, i] = v
    total = max(1.0, n.sum())
    centre = s.sum(axis=0) / total
    within = sum(p[k] - np.outer(s[k], s[k]) / n[k] for k in (0, 1) if n[k]) if total > 1 else np.zeros((d, d))
    pooled = within / total
    constants, means, whiteners = [], [], []
    for k in (0, 1):
        mean = s[k] / n[k] if n[k] else centre
        own = p[k] / n[k] - np.outer(mean, mean) if n[k] else pooled
        weight = min(1.0, shrinkage + d / (n[k] + d))
        root = np.linalg.cholesky((1 - weight) * own + weight * pooled + floor * np.eye(d))
        constants.append(float(np.log((n[k] + 1) / (total + 2)) - np.log(np.diag(root)).sum()))
        means.append(mean)
        whiteners.append(np.linalg.inv(root))
    return QualityModel(tuple(constants), tuple(means), tuple(whiteners))
