"""Rate-spread gaps between groups at equal loan size, term, purpose and type.

The fit needs only sums of products. They are added up in one aggregate for each
combination of group, purpose and type, codes of short lists, so the driver solves a
small system however many loans there are.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F

from lendlens.functions.text import clean, is_missing, parse_measure
from lendlens.operators.least_squares import solve_normal_equations
from lendlens.operators.quantiles import exact_medians
from lendlens.plans.pricing import DEFAULT_YEAR, originated

SCHEMA = ("grp string, n bigint, mean_spread double, raw_gap double, adjusted_gap double, "
          "ci_low double, ci_high double")


def adjusted_rate_spread(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Per group: mean rate spread, its gap to white borrowers, and that gap by least squares.

    Controls are log amount and log term, with the median where unknown, and
    indicators of purpose and type. The gap is null for a group that the controls
    determine. Without white loans, or with too few loans for the fit, there are no rows.
    """
    spark = register.sparkSession
    code = lambda c: F.when(~is_missing(c), clean(c)).alias(c)
    rows = (originated(register, year).where(F.col("rate_spread_n").isNotNull() & (F.col("group_re") != "unknown"))
            .select("group_re", F.col("rate_spread_n").alias("y"), F.col("loan_amount_n").alias("amount"),
                    parse_measure("loan_term").alias("term"), code("loan_purpose"), code("loan_type")))
    medians = exact_medians(rows, ["amount", "term"])
    logs = []
    for c in ("amount", "term"):
        middle = max(medians[c] or 0.0, 0.0)
        # Sums of squares keep their precision when values lie around zero.
        logs.append(F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(middle)), F.lit(0.0))) - math.log1p(middle))
    rows = rows.select("group_re", "loan_purpose", "loan_type", "y", logs[0].alias("amount"), logs[1].alias("term"))
    pairs = [("amount", "amount"), ("amount", "term"), ("term", "term"), ("amount", "y"), ("term", "y"), ("y", "y")]
    cells = (rows.groupBy("group_re", "loan_purpose", "loan_type")
             .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in ("y", "amount", "term")],
                  *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]).collect())

    count, total = {}, {}
    for r in cells:
        count[r["group_re"]] = count.get(r["group_re"], 0) + r["n"]
        total[r["group_re"]] = total.get(r["group_re"], 0.0) + r["sum_y"]
    if "white" not in count:
        return spark.createDataFrame([], SCHEMA)
    place: dict[tuple, int] = {("amount",): 0, ("term",): 1, ("all",): 2}
    for r in cells:
        for c in ("group_re", "loan_purpose", "loan_type"):
            if r[c] != "white":
                place.setdefault((c, r[c]), len(place))
    products, moments = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in cells:
        on = [2, *[place[c, r[c]] for c in ("group_re", "loan_purpose", "loan_type") if (c, r[c]) in place]]
        products[np.ix_(on, on)] += r["n"]
        products[on, 0] += r["sum_amount"]
        products[on, 1] += r["sum_term"]
        products[:2, :2] += [[r["amount_amount"], r["amount_term"]], [r["amount_term"], r["term_term"]]]
        moments[on] += r["sum_y"]
        moments[:2] += [r["amount_y"], r["term_y"]]
    products[:2, 2:] = products[2:, :2].T
    fit = solve_normal_equations(products, moments, sum(r["y_y"] for r in cells), sum(count.values()))
    if fit.freedom <= 0:
        return spark.createDataFrame([], SCHEMA)

    white = total["white"] / count["white"]
    out = []
    for g in sorted(count):
        mean, gap = total[g] / count[g], (0.0, None, None)
        if g != "white":
            b, e = (float(x[place["group_re", g]]) for x in (fit.coefficients, fit.errors))
            gap = (None, None, None) if math.isnan(b) else (b, b - 1.96 * e, b + 1.96 * e)
        out.append((g, count[g], mean, mean - white, *gap))
    return spark.createDataFrame(out, SCHEMA)
