"""Ordinary least squares computed in a single aggregation.

MLlib's regression needs extra passes for its summary and does not report whether the solution is unique.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

# Singular values below this fraction of the largest are accumulated rounding error: the predictors are collinear.
_COLLINEARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. If ``unique`` is false, the coefficients are one of many optimal solutions."""

    intercept: float
    slopes: dict[str, float]
    rows: int
    unique: bool

    def predict(self) -> Column:
        """Return the fitted value as an expression over the predictor columns."""
        return sum(
            (slope * col(name) for name, slope in self.slopes.items()),
            lit(self.intercept),
        )


def fit_linear(df: DataFrame, predictors: Sequence[str], target: Column) -> LinearFit:
    """Regress ``target`` on ``predictors`` with an intercept. Values must be non-null. Empty input gives all zeros."""
    terms = [*[col(name).cast("double") for name in predictors], target.cast("double")]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    count, means, has_variance, covariances = df.agg(
        F.count("*"),
        array(*map(avg, terms)),
        array(*[F.min(term) < F.max(term) for term in terms]),
        array(*[covar_pop(terms[i], terms[j]) for i, j in index_pairs]),
    ).first()
    if not count:
        return LinearFit(0.0, dict.fromkeys(predictors, 0.0), 0, False)
    # Centring avoids collinearity with the intercept at large offsets. A constant's covariances are rounding error.
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(index_pairs, covariances):
        moments[i, j] = moments[j, i] = (
            value if has_variance[i] and has_variance[j] else 0.0
        )

    gram = moments[:-1, :-1]
    target_cov = moments[:-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    scaled, _, rank, _ = np.linalg.lstsq(
        gram / np.outer(scale, scale), target_cov / scale, rcond=_COLLINEARITY_TOLERANCE
    )
    slopes = scaled / scale
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearFit(
        intercept,
        dict(zip(predictors, slopes.tolist())),
        count,
        bool(rank == len(gram)),
    )
