"""Vectorised Huber regression over an Arrow batch of items, using iteratively reweighted least squares (IRLS)."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An item has converged once an iteration changes all its fitted values by less than this, in units of the cutoff.
TOLERANCE = 1e-12
MAX_STEPS = 20_000


def _fit_unit_cutoff(residuals: np.ndarray) -> np.ndarray:
    """Return each row's intercept and slope over x = 1..n that minimise the Huber loss with a cutoff of 1."""
    design = np.vander(np.arange(1.0, residuals.shape[1] + 1), 2, increasing=True)
    outer_products = np.einsum("xi,xj->xij", design, design)
    coefs = np.zeros((len(residuals), 2))
    active_rows = np.flatnonzero(np.abs(residuals).max(axis=1) > 1)
    for _ in range(MAX_STEPS):
        if not active_rows.size:
            return coefs
        errors = residuals[active_rows] - np.einsum(
            "ri,xi->rx", coefs[active_rows], design
        )
        weights = 1 / np.maximum(np.abs(errors), 1)
        neg_gradient = np.einsum("rx,xi->ri", weights * errors, design)
        step = np.linalg.solve(
            np.einsum("rx,xij->rij", weights, outer_products), neg_gradient[..., None]
        )[..., 0]
        coefs[active_rows] += step
        active_rows = active_rows[np.abs(step * design[-1]).sum(axis=1) > TOLERANCE]
    raise ArithmeticError(
        f"the Huber fit of {len(active_rows)} items did not converge in {MAX_STEPS} steps"
    )


def _huber_correction_batch(
    series: pa.Array, slope: pa.Array, intercept: pa.Array, cutoff: pa.Array
) -> pa.Array:
    demand = series.flatten().to_numpy().reshape(len(series), -1)
    slopes, intercepts, cutoffs = (
        column.to_numpy()[:, None] for column in (slope, intercept, cutoff)
    )
    residuals = demand - intercepts - slopes * np.arange(1, demand.shape[1] + 1)
    corrections = cutoffs * _fit_unit_cutoff(
        residuals / np.where(cutoffs > 0, cutoffs, np.inf)
    )
    return pa.StructArray.from_arrays(list(corrections.T), ["intercept", "slope"])


def huber_correction(series: str, slope: str, intercept: str, cutoff: str) -> Column:
    """Return the offsets to ``intercept`` and ``slope`` that minimise the Huber loss, or 0 if the cutoff is 0."""
    return arrow_udf(_huber_correction_batch, "intercept double, slope double")(
        series, slope, intercept, cutoff
    )
