"""Adjusted rate-spread gaps against a plain least-squares fit over every row."""

import math
import random

import numpy as np

from lendlens.plans.spread_gap import adjusted_rate_spread

FIELDS = ["activity_year", "action_taken", "lien_status", "business_or_commercial_purpose", "applicant_ethnicity_1",
          "applicant_race_1", "applicant_race_2", "rate_spread", "loan_amount", "loan_term", "loan_purpose", "loan_type",
          "income", "interest_rate", "total_loan_costs", "property_value", "census_tract"]
RACES = {"5": "white", "3": "black", "2": "asian", "1": "aian"}


def _register(spark, loans):
    """Originated first-lien loans made up for the test: (race, spread, amount, term, purpose, type)."""
    rows = [("2025", "1", "1", "2", "2", race, "", spread, amount, term, purpose, kind, "90", "6.5", "NA", "NA", "NA")
            for race, spread, amount, term, purpose, kind in loans]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


def _loans():
    rng = random.Random(5)
    loans = []
    for _ in range(400):
        race = rng.choice("55532")
        amount, term = rng.choice(["NA", "155000", "255000", "405000", "-5"]), rng.choice(["360", "180", "Exempt", "240"])
        purpose, kind = rng.choice(["1", "31", " 1 ", ""]), rng.choice(["1", "2"])
        spread = 0.4 + 0.3 * (race == "3") + 0.2 * (kind == "2") + rng.gauss(0, 0.3)
        loans.append((race, f"{spread:.3f}", amount, term, purpose, kind))
    # The only loans of one type belong to one group, so its gap cannot be told from that of the type.
    loans += [("1", f"{0.9 + 0.01 * k:.2f}", "255000", "360", "1", "4") for k in range(5)]
    return loans + [("3", "Exempt", "255000", "360", "1", "1"), ("3", "NA", "255000", "360", "1", "1")]


def _number(x):
    return None if x in ("NA", "Exempt", "") else float(x)


def test_matches_fit_over_all_rows(spark):
    loans = [x for x in _loans() if _number(x[1]) is not None]
    y = np.array([float(x[1]) for x in loans])
    columns = [np.ones(len(y))]
    columns += [np.array([float(x[0] == race) for x in loans]) for race in ("3", "2")]
    for k in (2, 3):
        known = [_number(x[k]) for x in loans]
        middle = float(np.median([v for v in known if v is not None]))
        columns.append(np.log1p(np.maximum([middle if v is None else v for v in known], 0)))
    for k in (4, 5):
        levels = sorted({x[k].strip() for x in loans})[1:]
        columns += [np.array([float(x[k].strip() == v) for x in loans]) for v in levels]
    design = np.stack(columns, axis=1)
    beta, residual, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    assert rank == design.shape[1]
    error = np.sqrt(residual[0] / (len(y) - rank) * np.diag(np.linalg.inv(design.T @ design)))

    got = {r["grp"]: r for r in adjusted_rate_spread(_register(spark, _loans())).collect()}
    assert set(got) == {"white", "black", "asian", "aian"}
    for k, grp in ((1, "black"), (2, "asian")):
        assert math.isclose(got[grp]["adjusted_gap"], beta[k], abs_tol=1e-9)
        assert math.isclose(got[grp]["ci_low"], beta[k] - 1.96 * error[k], abs_tol=1e-9)
        assert math.isclose(got[grp]["ci_high"], beta[k] + 1.96 * error[k], abs_tol=1e-9)
    for grp in got:
        own = [float(x[1]) for x in loans if RACES[x[0]] == grp]
        assert got[grp]["n"] == len(own) and math.isclose(got[grp]["mean_spread"], np.mean(own))
    assert (got["white"]["raw_gap"], got["white"]["adjusted_gap"], got["white"]["ci_low"]) == (0.0, 0.0, None)
    assert got["aian"]["adjusted_gap"] is None and got["aian"]["ci_low"] is None and got["aian"]["raw_gap"] is not None


def test_no_rows_without_white_or_enough_loans(spark):
    one = ("5", "0.5", "255000", "360", "1", "1")
    assert adjusted_rate_spread(_register(spark, [("3", *one[1:])] * 9)).collect() == []
    assert adjusted_rate_spread(_register(spark, [one])).collect() == []
