"""Pricing of originated first-lien loans by group: spreads, note rates, costs,
high-cost share, and the share of records with exempt pricing.

Medians and 75th percentiles are exact (linear interpolation between order
statistics), from ``exact_quantiles``, which counts equal values first and never
holds a whole group in one task.
"""

from pyspark.sql import DataFrame, functions as F

from lendlens.functions.codes import HIGH_PRICED_SPREAD
from lendlens.functions.derive import derive_register, originated_first_lien, plausible_rate
from lendlens.functions.text import clean, is_missing, parse_number
from lendlens.functions import reference_sql as R
from lendlens.operators.quantiles import exact_quantiles

DEFAULT_YEAR = "2025"


def originated(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    return derive_register(register).where(originated_first_lien(year))


def group_value_stats(rows: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """n, mean, median and p75 of a value per group (rows with a null value skipped)."""
    keys = keys or []
    rows = rows.select(*keys, F.col("group_re").alias("grp"), value)
    n = F.sum("times")
    extra = [n.alias("n"), (F.sum(F.col(value) * F.col("times")) / n).alias("mean"),
             (F.sum(F.when(F.col(value) >= HIGH_PRICED_SPREAD, F.col("times")).otherwise(0)) / n).alias("_hi")]
    out = exact_quantiles(rows, [*keys, "grp"], value, [0.5, 0.75], extra=extra)
    return out.select(*keys, "grp", "n", "mean", F.col("q0").alias("median"), F.col("q1").alias("p75"), "_hi")


def rate_spread_by_group(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    stats = group_value_stats(originated(register, year), "rate_spread_n")
    return stats.select("grp", "n", "mean", "median", "p75", (F.col("_hi") * 100.0).alias("high_priced_pct"))


def interest_rate_by_group(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = originated(register, year).where(plausible_rate())
    return group_value_stats(rows, "interest_rate_n").drop("_hi")


def median_loan_costs(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = originated(register, year).withColumn(
        "loan_purpose", F.when(~is_missing("loan_purpose"), clean("loan_purpose")))
    # Costs can be 1,111 dollars, which elsewhere stands for an exempt value.
    rows = rows.select("loan_purpose", F.col("group_re").alias("grp"), parse_number("total_loan_costs").alias("total_loan_costs_n"))
    out = exact_quantiles(rows, ["loan_purpose", "grp"], "total_loan_costs_n", [0.5],
                          extra=[F.sum("times").alias("n")])
    return out.select("loan_purpose", "grp", "n", F.col("q0").alias("median_cost"))


def high_cost_by_group(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    hoepa = clean("hoepa_status")
    rows = originated(register, year).where(hoepa.isin("1", "2"))
    agg = (rows.groupBy(F.col("group_re").alias("grp"))
           .agg(F.sum(F.when(hoepa == "1", 1).otherwise(0)).cast("long").alias("high_cost"),
                F.count(F.lit(1)).alias("originations")))
    return agg.select("grp", "high_cost", "originations",
                      (F.lit(100.0) * F.col("high_cost") / F.col("originations")).alias("high_cost_pct"))


def pricing_exemption_by_year(register: DataFrame) -> DataFrame:
    """Exempt-pricing share of every loaded record, per activity year."""
    rows = derive_register(register)
    return (rows.groupBy(clean("activity_year").alias("activity_year"))
            .agg(F.count(F.lit(1)).alias("records"), (F.avg("pricing_exempt") * 100.0).alias("pct_pricing_exempt")))


# Reference SQL (DuckDB, default year) stating what each table above returns.

_ORIGINATED_CTE = f"d AS ({R.DERIVED_REGISTER_SQL}), p AS (SELECT * FROM d WHERE {R.first_lien_orig(DEFAULT_YEAR)})"


def _stats_sql(value: str, where: str, high: bool) -> str:
    hi = (f", 100.0 * avg(CASE WHEN {value} >= 1.5 THEN 1.0 ELSE 0.0 END::DOUBLE) AS high_priced_pct" if high else "")
    return f"""
WITH {_ORIGINATED_CTE}
SELECT group_re AS grp, CAST(count(*) AS BIGINT) AS n, avg({value}) AS mean,
       quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS p75{hi}
FROM p WHERE {value} IS NOT NULL {where} GROUP BY 1"""


RATE_SPREAD_BY_GROUP_SQL = _stats_sql("rate_spread_n", "", True)

INTEREST_RATE_BY_GROUP_SQL = _stats_sql("interest_rate_n", "AND interest_rate_n BETWEEN 0.1 AND 25", False)

MEDIAN_LOAN_COSTS_SQL = f"""
WITH {_ORIGINATED_CTE}
SELECT CASE WHEN {R.missing('loan_purpose')} THEN NULL ELSE {R.clean('loan_purpose')} END AS loan_purpose,
       group_re AS grp, CAST(count(*) AS BIGINT) AS n, quantile_cont({R.number('total_loan_costs')}, 0.5) AS median_cost
FROM p WHERE {R.number('total_loan_costs')} IS NOT NULL GROUP BY 1, 2"""

HIGH_COST_BY_GROUP_SQL = f"""
WITH {_ORIGINATED_CTE}
SELECT group_re AS grp, CAST(sum(CASE WHEN {R.clean('hoepa_status')} = '1' THEN 1 ELSE 0 END) AS BIGINT) AS high_cost,
       CAST(count(*) AS BIGINT) AS originations,
       100.0 * sum(CASE WHEN {R.clean('hoepa_status')} = '1' THEN 1 ELSE 0 END) / count(*) AS high_cost_pct
FROM p WHERE {R.clean('hoepa_status')} IN ('1', '2') GROUP BY 1"""

PRICING_EXEMPTION_BY_YEAR_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL})
SELECT {R.clean('activity_year')} AS activity_year, CAST(count(*) AS BIGINT) AS records,
       100.0 * avg(pricing_exempt::DOUBLE) AS pct_pricing_exempt
FROM d GROUP BY 1"""
