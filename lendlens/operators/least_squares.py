"""Least squares from sums of products, which Spark adds up over all rows."""

from dataclasses import dataclass

import numpy as np


@dataclass
class LeastSquaresFit:
    """Coefficients with their standard errors; both are NaN where the other terms determine a term."""

    coefficients: np.ndarray
    errors: np.ndarray
    freedom: int


def solve_normal_equations(products: np.ndarray, moments: np.ndarray, square_sum: float, n: int) -> LeastSquaresFit:
    """Fit y on the columns of X, given X'X, X'y, y'y and the number of rows.

    Redundant columns are allowed. A coefficient is known only if no combination of
    other columns can stand in for its own.
    """
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    real = values > 1e-10 * values[-1]
    inverse = (vectors[:, real] / values[real]) @ vectors[:, real].T
    coefficients = inverse @ (moments / scale) / scale
    freedom = n - int(real.sum())
    residual = max(0.0, square_sum - float(coefficients @ moments))
    variance = residual / freedom if freedom > 0 else np.nan
    errors = np.sqrt(variance * np.diag(inverse)) / scale
    unknown = np.linalg.norm(vectors[:, ~real], axis=1) > 1e-6
    coefficients[unknown] = errors[unknown] = np.nan
    return LeastSquaresFit(coefficients, errors, freedom)
