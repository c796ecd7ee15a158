"""Logistic regression fitted by iteratively reweighted least squares on Spark.

Each iteration is one distributed pass over the cached design rows: every task
reduces its Arrow batches with numpy to the weighted cross-product matrix X'WX
and the score X'(y - mu) (a p x p matrix and a p vector, p around 20), and the
driver adds these few small partials and solves the Newton step. Rows never
leave the executors, so the fit uses every row however many there are.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from lendlens.operators.quantiles import exact_medians


@dataclass
class LogitFit:
    names: list[str]
    beta: np.ndarray
    se: np.ndarray
    n: int
    iterations: int

    def odds_ratios(self, z: float = 1.96) -> dict[str, tuple[float, float, float]]:
        """Odds ratio and its confidence interval per term (intercept excluded)."""
        out = {}
        for i, name in enumerate(self.names):
            if i == 0:
                continue
            b, s = float(self.beta[i]), float(self.se[i])
            out[name] = (math.exp(b), math.exp(b - z * s), math.exp(b + z * s))
        return out


def _slope_and_curvature(cells: DataFrame, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and negated second derivative of the log likelihood at ``beta``.

    Each task sums its own cells; the sums are added up on the executors, so the
    driver gets p + p * p numbers however many tasks there are.
    """
    import pandas as pd

    p = len(beta)
    columns = [f"x{i}" for i in range(p)]

    def sums(batches):
        total = np.zeros(p + p * p)
        for batch in batches:
            x, n, ones = (batch[c].to_numpy(dtype=float) for c in (columns, "n", "ones"))
            chance = (1 + np.tanh(x @ beta / 2)) / 2
            spread = n * chance * (1 - chance)
            total += np.concatenate([(ones - n * chance) @ x, (x.T @ (x * spread[:, None])).ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    added = cells.mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(p + p * p)
    total[added["place"]] = added["value"]
    return total[:p], total[p:].reshape(p, p)


def fit_logistic(rows: DataFrame, features: dict[str, Column], label: Column,
                 max_iter: int = 60, tol: float = 1e-8, ridge: float = 1e-6) -> LogitFit:
    """Fit P(label = 1) = logistic(b0 + sum b_k x_k) with a small ridge on all terms.

    ``features`` maps term names to numeric column expressions over ``rows``;
    an intercept named '(intercept)' is added first.
    """
    names = ["(intercept)", *features]
    p = len(names)
    terms = [F.lit(1.0), *features.values()]
    design = rows.select(*[x.cast("double").alias(f"x{i}") for i, x in enumerate(terms)], label.cast("double").alias("y"))
    # Equal rows of the design are one cell: their number and how many have label 1.
    cells = (design.groupBy(*[f"x{i}" for i in range(p)]).agg(F.count("y").alias("n"), F.sum("y").alias("ones"))
             .where("n > 0").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        n = cells.agg(F.sum("n")).first()[0] or 0
        beta = np.zeros(p)
        for iterations in range(1, max_iter + 1):
            slope, curvature = _slope_and_curvature(cells, beta)
            information = curvature + ridge * np.eye(p)
            step = np.linalg.solve(information, slope - ridge * beta)
            beta = beta + step
            if np.abs(step).max() < tol:
                break
        else:
            raise ArithmeticError(f"the logistic fit has not converged after {max_iter} steps")
        # The last step is too small to change the curvature.
        se = np.sqrt(np.diag(np.linalg.inv(information)))
    finally:
        cells.unpersist()
    return LogitFit(names=names, beta=beta, se=se, n=n, iterations=iterations)


def standardised_log_controls(rows: DataFrame, cols: list[str]) -> dict[str, Column]:
    """Numeric controls: null -> median, clip at 0, log(1 + x), standardise.

    Medians come from one pass over ``rows`` and the mean and sample
    standard deviation of every transformed control from a second; a zero or
    undefined deviation is treated as 1.
    """
    medians = exact_medians(rows, cols)
    transformed = {}
    for c in cols:
        m = medians[c]
        filled = F.coalesce(F.col(c), F.lit(m if m is not None else 0.0))
        transformed[c] = F.log1p(F.greatest(filled, F.lit(0.0)))
    stats = rows.agg(*[F.avg(e).alias(f"{c}_mean") for c, e in transformed.items()],
                     *[F.stddev_samp(e).alias(f"{c}_sd") for c, e in transformed.items()]).first()
    out = {}
    for c, e in transformed.items():
        mean = stats[f"{c}_mean"] or 0.0
        sd = stats[f"{c}_sd"]
        if sd is None or sd == 0 or math.isnan(sd):
            sd = 1.0
        out[c] = (e - F.lit(mean)) / F.lit(sd)
    return out


def standardised_log_control(rows: DataFrame, c: str) -> Column:
    """One numeric control standardised as in ``standardised_log_controls``."""
    return standardised_log_controls(rows, [c])[c]


def level_indicators(rows: DataFrame, c: str, expr: Column, levels=None) -> dict[str, Column]:
    """Indicator columns of a categorical control, first sorted level dropped.

    Levels are the distinct values of ``expr`` (a bounded code list), read from
    ``rows`` unless given; null is a level of its own and sorts after every
    text level.
    """
    if levels is None:
        levels = [r[0] for r in rows.select(expr.alias("v")).distinct().collect()]
    levels = set(levels)
    ordered = sorted([v for v in levels if v is not None]) + ([None] if None in levels else [])
    out = {}
    for lv in ordered[1:]:
        cond = expr.isNull() if lv is None else F.coalesce(expr == F.lit(lv), F.lit(False))
        out[f"{c}={lv}"] = F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
    return out
