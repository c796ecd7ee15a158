"""Exact quantiles per group against numpy on hand-built rows."""

import math
import random

import numpy as np
import pytest

from lendlens import queries as q
from lendlens.operators.quantiles import exact_quantiles
from lendlens.plans import pricing
from tests.compare import assert_same_rows, duck


def _rows():
    rng = random.Random(11)
    rows = []
    # Group sizes include single rows and pairs; values mix heavy ties, a
    # continuous spread, nulls and negative numbers; one key is null.
    for g, n in [("a", 1), ("b", 2), ("c", 5), ("d", 700), (None, 40), ("e", 3000)]:
        for _ in range(n):
            v = rng.choice([float(rng.randint(-3, 12)), round(rng.gauss(50, 20), 3), None, 7.0, 7.0])
            rows.append((g, "x" if rng.random() < 0.5 else None, v))
    return rows


def _numpy(rows, nkeys, probs):
    groups = {}
    for r in rows:
        if r[-1] is not None:
            groups.setdefault(tuple(r[:nkeys]), []).append(r[-1])
    return {k: [float(np.quantile(np.array(v), p)) for p in probs] for k, v in groups.items()}


@pytest.mark.parametrize("keys", [[], ["g"], ["g", "h"]])
def test_matches_numpy(spark, keys):
    rows = _rows()
    data = [(*r[:len(keys)], r[2]) for r in rows]
    schema = ", ".join([*[f"{k} string" for k in keys], "v double"])
    df = spark.createDataFrame(data, schema)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {tuple(r[k] for k in keys): [r[f"q{i}"] for i in range(len(probs))]
           for r in exact_quantiles(df, keys, "v", probs).collect()}
    want = _numpy(data, len(keys), probs)
    assert got.keys() == want.keys()
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (k, got[k], want[k])


def test_empty_input(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", [0.5]).collect() == []


@pytest.mark.parametrize("name", ["rate_spread_by_group", "interest_rate_by_group", "median_loan_costs"])
def test_pricing_matches_reference_sql(spark, sf_small, name):
    sql = getattr(pricing, f"{name.upper()}_SQL")
    assert_same_rows(getattr(q, name)(spark, sf_small), duck(sf_small).sql(sql).df())
