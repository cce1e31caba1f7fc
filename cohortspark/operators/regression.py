"""Logistic regression whose passes over the data each return a few sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schema import require_columns

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticFit:
    """``coefficients`` by term, the intercept first, and how many observations and positive outcomes they rest on."""

    coefficients: dict[str, float]
    n_observations: int
    n_positive: int

    @property
    def odds_ratios(self) -> dict[str, float]:
        return {term: float(np.exp(value)) for term, value in self.coefficients.items()}

    def chance(self) -> Column:
        """The predicted chance of the outcome, over rows with the covariates' columns."""
        score = F.lit(0.0)
        for term, value in self.coefficients.items():
            score = score + value * (F.lit(1.0) if term == INTERCEPT else F.col(term))
        return 1 / (1 + F.exp(-score))


def fit_logistic(
    observations: DataFrame, outcome: str, covariates: Sequence[str], penalty: float = 1.0,
    tolerance: float = 1e-9, max_passes: int = 100,
) -> LogisticFit | None:
    """Fit the odds of ``outcome`` (0 or 1) to ``covariates``, used as they are.

    The coefficients minimise the summed log loss plus ``penalty / 2`` times the
    sum of the squared covariate coefficients; the intercept is free.  Rows with a
    null in any of the columns are left out.  Returns None if fewer than two
    outcomes occur, where no finite intercept fits.

    Newton's method: every pass sums the loss, its gradient and its second
    derivatives over all rows, whose number only matters to the executors.  Give
    a saved table, since each pass reads it again.
    """
    require_columns(observations, [outcome, *covariates], "observations")
    rows = observations.select(*[F.col(c).cast("double").alias(c) for c in (outcome, *covariates)]).dropna()
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome) == 1).alias("positive")).first()
    if seen.positive in (0, seen.n):
        return None
    terms = [F.lit(1.0), *[F.col(c) for c in covariates]]
    penalties = np.array([0.0] + [penalty] * len(covariates))
    at = np.zeros(len(terms))
    least, reached, step = np.inf, at, at
    for _ in range(max_passes):
        loss, gradient, curvature = _sums(rows, F.col(outcome), terms, at)
        loss += penalties @ at**2 / 2
        if loss > least + 1e-9 * abs(least):  # too far: go back half of the way
            step = step / 2
            at = reached + step
            continue
        least, reached = loss, at
        step = -np.linalg.solve(curvature + np.diag(penalties), gradient + penalties * at)
        at = reached + step
        if np.abs(step).max() < tolerance:
            return LogisticFit(dict(zip([INTERCEPT, *covariates], at.tolist(), strict=True)), seen.n, seen.positive)
    raise RuntimeError(f"no minimum found in {max_passes} passes; without a penalty the outcomes may be separable")


def _sums(rows: DataFrame, outcome: Column, terms: list[Column], at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss of the coefficients ``at``, its gradient and its matrix of second derivatives."""
    size = len(terms)
    score = sum((term * float(value) for term, value in zip(terms, at, strict=True)), F.lit(0.0))
    scored = rows.withColumn("_score", score)
    z = F.col("_score")
    scored = scored.withColumn("_chance", 1 / (1 + F.exp(-z)))
    chance = F.col("_chance")
    upper = [(j, k) for j in range(size) for k in range(j, size)]
    found = scored.agg(
        F.sum(F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - outcome * z),
        *[F.sum((chance - outcome) * term) for term in terms],
        *[F.sum(chance * (1 - chance) * terms[j] * terms[k]) for j, k in upper],
    ).first()
    curvature = np.zeros((size, size))
    for (j, k), value in zip(upper, found[1 + size :], strict=True):
        curvature[j, k] = curvature[k, j] = value
    return found[0], np.array(found[1 : 1 + size]), curvature
