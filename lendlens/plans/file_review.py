"""Comparative file review: denied applications beside approved ones that were no better."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendlens.functions import reference_sql as R
from lendlens.functions.codes import DTI_RANGES
from lendlens.functions.text import clean, is_missing, parse_measure
from lendlens.plans.denials import DEFAULT_YEAR, universe

# Codes in which a comparator equals the denied application, beside the lender.
ALIKE = ["county_code", "loan_purpose", "loan_type", "occupancy_type"]
# Steps of reported debt burden: three ranges, single percents, two ranges. Plain numbers lie between.
LOW_RANGES, HIGH_RANGES = DTI_RANGES[:3], DTI_RANGES[3:]


def debt_burden(c: str = "debt_to_income_ratio") -> Column:
    """Order of a reported debt-to-income ratio: (step, percent); null when unknown or exempt."""
    value, number = clean(c), parse_measure(c)
    step = lambda i, n: F.struct(F.lit(i).alias("step"), n.alias("percent"))
    order = F.when(number.isNotNull(), step(len(LOW_RANGES), number))
    for i, label in enumerate(LOW_RANGES):
        order = order.when(value == label, step(i, F.lit(0.0)))
    for i, label in enumerate(HIGH_RANGES):
        order = order.when(value == label, step(len(LOW_RANGES) + 1 + i, F.lit(0.0)))
    return order


def denied_with_approved_comparator(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Per lender and group: denied applications, and those with an approved comparator.

    A comparator is a white applicant whom the same lender approved for a like loan in
    the same county, with no higher income and no lower debt burden and loan-to-value
    ratio. Rows with an unknown value in any of these are left out.

    No two applications are paired. Equal ones are counted together first. Approved ones
    then keep the highest ratio for each income and burden, and each of these reaches
    every burden up to its own that occurs among the denied. What remains is a running
    maximum over rising income.
    """
    known = ~is_missing("lei")
    for code in ALIKE:
        known = known & ~is_missing(code)
    keys = ["lei", *ALIKE]
    rows = (universe(register, year).where(known).select(
        "lei", *[clean(c).alias(c) for c in ALIKE], "group_re", "is_denied", F.col("income_n").alias("income"),
        debt_burden().alias("burden"), parse_measure("combined_loan_to_value_ratio").alias("ratio"))
        .where("income is not null and burden is not null and ratio is not null"))
    denied = (rows.where((F.col("is_denied") == 1) & ~F.col("group_re").isin("white", "unknown"))
              .groupBy(*keys, "group_re", "income", "burden", "ratio").agg(F.count("*").alias("n")))
    approved = (rows.where((F.col("is_denied") == 0) & (F.col("group_re") == "white"))
                .groupBy(*keys, "income", "burden").agg(F.max("ratio").alias("best")))
    burdens = denied.groupBy(*keys).agg(F.collect_set("burden").alias("burdens"))
    reach = (approved.join(burdens, keys).select(*keys, "income", "best", F.explode(
        F.filter("burdens", lambda b: b <= F.col("burden"))).alias("burden"))
        .groupBy(*keys, "burden", "income").agg(F.max("best").alias("best")))
    none = lambda kind: F.lit(None).cast(kind)
    both = denied.withColumn("best", none("double")).unionByName(
        reach.select("*", none("string").alias("group_re"), none("double").alias("ratio"), none("long").alias("n")))
    up_to_income = Window.partitionBy(*keys, "burden").orderBy("income").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("best", F.max("best").over(up_to_income)).where("n is not null")
    counts = found.groupBy("lei", F.col("group_re").alias("grp")).agg(
        F.sum("n").alias("denied"), F.coalesce(F.sum(F.when(F.col("best") >= F.col("ratio"), F.col("n"))), F.lit(0)).alias("with_comparator"))
    return counts.withColumn("share_pct", 100.0 * F.col("with_comparator") / F.col("denied"))


# Reference SQL (DuckDB, default year): every denied application against every approved one.

_DTI = R.clean("debt_to_income_ratio")
DENIED_WITH_APPROVED_COMPARATOR_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
u AS (SELECT row_number() OVER () AS id, lei, is_denied, group_re, income_n AS income, {R.measure("combined_loan_to_value_ratio")} AS cltv,
             CASE {_DTI} WHEN '<20%' THEN -3.0 WHEN '20%-<30%' THEN -2.0 WHEN '30%-<36%' THEN -1.0
                         WHEN '50%-60%' THEN 1e9 WHEN '>60%' THEN 2e9 ELSE {R.measure("debt_to_income_ratio")} END AS dti,
             {", ".join(f"{R.clean(c)} AS {c}" for c in ALIKE)}
      FROM d WHERE {R.universe(DEFAULT_YEAR)} AND NOT {R.missing("lei")} AND {" AND ".join(f"NOT {R.missing(c)}" for c in ALIKE)}),
k AS (SELECT * FROM u WHERE income IS NOT NULL AND cltv IS NOT NULL AND dti IS NOT NULL),
f AS (SELECT a.id, a.lei, a.group_re, EXISTS (
        SELECT 1 FROM k b WHERE b.is_denied = 0 AND b.group_re = 'white' AND b.lei = a.lei
          AND {" AND ".join(f"b.{c} = a.{c}" for c in ALIKE)}
          AND b.income <= a.income AND b.dti >= a.dti AND b.cltv >= a.cltv) AS found
      FROM k a WHERE a.is_denied = 1 AND a.group_re NOT IN ('white', 'unknown'))
SELECT lei, group_re AS grp, count(*) AS denied, count(*) FILTER (WHERE found) AS with_comparator,
       100.0 * count(*) FILTER (WHERE found) / count(*) AS share_pct
FROM f GROUP BY 1, 2"""
