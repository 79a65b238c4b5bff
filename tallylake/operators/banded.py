"""Fit a continuous distribution to banded (interval-censored) data."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NEWTON_STEPS = 200


def fit_lognormal(
    bands: DataFrame, keys: Sequence[str], min_total: int, min_bands: int
) -> DataFrame:
    """Estimate log-normal ``mu`` and ``sigma`` by maximum likelihood for each key with enough rows and bands.

    ``bands`` is a frequency table by the keys, ``low`` and ``high``; a null ``high`` means no upper
    bound. The likelihood depends only on this histogram, so a task processes one row per band rather
    than per respondent. Both estimates are null if the likelihood has no maximum, as when all bands
    overlap. A fit that does not converge fails the job.
    """
    histograms = bands.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        F.sort_array(
            F.collect_list(F.array("low", F.coalesce("high", F.lit(math.inf)), "total"))
        ).alias("bands"),
    )
    eligible = histograms.filter(
        (F.col("total") >= min_total) & (F.array_size("bands") >= min_bands)
    )
    fit_udf = F.udf(_fit_histogram, "mu double, sigma double", useArrow=True)
    return eligible.withColumn("fit", fit_udf("bands")).select(*keys, "total", "fit.*")


def _fit_histogram(bands: Sequence[Sequence[float]]) -> tuple[float, float] | None:
    low, high, counts = np.array(bands, float).T
    if low.max() <= high.min():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        return _maximise_likelihood(np.log([low, high]), counts / counts.sum())


def _maximise_likelihood(
    bounds: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Maximise the log-likelihood by Newton's method in theta = (mu / sigma, 1 / sigma), where it is concave.

    ``bounds`` has the bands' lower bounds in its first row and the upper bounds in its second.
    """
    is_finite = np.isfinite(bounds)
    midpoints = np.where(is_finite, bounds, 0.0).sum(0) / np.maximum(
        is_finite.sum(0), 1
    )
    stddev = math.sqrt(weights @ (midpoints - weights @ midpoints) ** 2)
    theta = np.array([weights @ midpoints, 1.0]) / max(stddev, 0.1)
    for _ in range(MAX_NEWTON_STEPS):
        step = _newton_step(theta, bounds, weights)
        if np.abs(step).max() < 1e-10 * np.abs(theta).max():
            scaled_mu, inv_sigma = theta + step
            return float(scaled_mu / inv_sigma), float(1 / inv_sigma)
        min_loglik = weights @ _log_mass(theta, bounds) - 1e-12
        candidates = (theta + step / 2**halvings for halvings in range(40))
        theta = next(
            (
                t
                for t in candidates
                if t[1] > 0 and weights @ _log_mass(t, bounds) >= min_loglik
            ),
            None,
        )
        if theta is None:
            break
    raise RuntimeError("the log-normal fit did not converge")


def _newton_step(
    theta: np.ndarray, bounds: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Newton step from the log-likelihood's gradient and Hessian. Axes are parameter, bound and band."""
    is_finite = np.isfinite(bounds)
    z = theta[1] * bounds - theta[0]
    density = (
        np.exp(-z * z / 2 - _log_mass(theta, bounds))
        / math.sqrt(2 * math.pi)
        * [[-1.0], [1.0]]
    )
    dz_dtheta = np.stack([-np.ones_like(bounds), np.where(is_finite, bounds, 0.0)])
    score = (dz_dtheta * density).sum(1)
    curvature = np.einsum(
        "ieb,jeb,eb,b->ij",
        dz_dtheta,
        dz_dtheta,
        np.where(is_finite, z, 0.0) * density,
        weights,
    )
    return np.linalg.pinv(curvature + (score * weights) @ score.T) @ (score @ weights)


def _log_mass(theta: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the log probability of each band, computed in the nearer tail to avoid catastrophic cancellation."""
    z = theta[1] * bounds - theta[0]
    log_near_tail, log_far_tail = np.vectorize(_log_tail)(
        np.where(z[0] > -z[1], z, -z[::-1])
    )
    return log_near_tail + np.log(-np.expm1(log_far_tail - log_near_tail))


def _log_tail(z: float) -> float:
    """Return the standard normal log survival function, using its asymptotic series where erfc underflows."""
    if z < 35:
        return math.log(math.erfc(z / math.sqrt(2)) / 2)
    return (
        -z * z / 2
        - math.log(z * math.sqrt(2 * math.pi))
        + math.log1p(-(z**-2) + 3 * z**-4 - 15 * z**-6)
    )
