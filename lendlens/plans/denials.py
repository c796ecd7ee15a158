"""Denial disparities: rates by group within slices, reasons, and adjusted odds.

Every table is one aggregation over the column-pruned decision universe of the
year; comparisons with white applicants happen on the aggregated rows.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendlens.functions.derive import (cltv_band, cltv_band_order, decided_non_business, decision_universe,
                                      derive_register, dti_band, dti_band_order, year_is)
from lendlens.functions.text import clean, code_or_missing, is_missing
from lendlens.functions.stats import pct
from lendlens.operators.quantiles import exact_quantiles
from lendlens.operators.rates import rates_from_counts, rates_table
from lendlens.operators.regression import fit_logistic, level_indicators, standardised_log_controls
from lendlens.sources.tracts import tract_dimension
from lendlens.functions import reference_sql as R

DEFAULT_YEAR = "2025"


def universe(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Decided, non-business register rows of ``year`` with the derived columns."""
    return derive_register(register).where(decision_universe(year))


def denial_by_group(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    return rates_table(universe(register, year))


def denial_by_group_purpose(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = (universe(register, year).where(~is_missing("loan_purpose"))
            .withColumn("loan_purpose", clean("loan_purpose")))
    return rates_table(rows, ["loan_purpose"])


def denial_by_dti_band(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Rates by group within debt-to-income bins, against white applicants of the same bin.

    Shows whether denial gaps remain among applicants with the same reported
    debt burden. Rows without a reported ratio (missing, exempt, unknown) are
    left out; ``band_order`` sorts the bins from low to high.
    """
    rows = universe(register, year).withColumn("dti_band", dti_band()).where(F.col("dti_band").isNotNull())
    table = rates_table(rows, ["dti_band"])
    return table.select(dti_band_order().alias("band_order"), *table.columns)


def denial_by_cltv_band(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Rates by group within combined loan-to-value bins, against white applicants of the same bin.

    Rows without a usable ratio (missing, exempt, not a number, negative) are
    left out; ``band_order`` sorts the bins from low to high.
    """
    rows = universe(register, year).withColumn("cltv_band", cltv_band()).where(F.col("cltv_band").isNotNull())
    table = rates_table(rows, ["cltv_band"])
    return table.select(cltv_band_order().alias("band_order"), *table.columns)


def income_band_edges(rows: DataFrame, c: str = "income_n") -> list[float]:
    """Distinct quintile edges (0, .2, .4, .6, .8, 1) of a column, by linear interpolation."""
    got = exact_quantiles(rows.select(c), [], c, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]).first()
    return sorted(set(got or []))


def denial_by_group_income(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Rates by group within applicant-income quintile bands of the whole universe.

    The band edges are one scalar aggregate; bands are then a plain comparison
    chain, so rows are banded where they are read.
    """
    rows = universe(register, year).where(F.col("income_n") > 0)
    edges = income_band_edges(rows)
    if len(edges) < 2:
        return rates_table(rows.withColumn("band_no", F.lit(None).cast("int"))
                           .withColumn("band_label", F.lit(None).cast("string"))
                           .where(F.lit(False)), ["band_no", "band_label"])
    x = F.col("income_n")
    band_no = F.when(x <= edges[1], F.lit(1))
    label = F.when(x <= edges[1], F.lit(f"({edges[0]!r}, {edges[1]!r}]"))
    for i in range(2, len(edges)):
        band_no = band_no.when(x <= edges[i], F.lit(i))
        label = label.when(x <= edges[i], F.lit(f"({edges[i - 1]!r}, {edges[i]!r}]"))
    banded = rows.select("group_re", "is_denied", band_no.alias("band_no"), label.alias("band_label"))
    return rates_table(banded, ["band_no", "band_label"])


def denial_reasons_pct(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Column percentages of the primary denial reason within each group."""
    from pyspark.sql import Window

    rows = derive_register(register).where(year_is(year) & (F.col("is_denied") == 1))
    counts = (rows.groupBy(code_or_missing("denial_reason_1").alias("reason"), F.col("group_re").alias("grp"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("grp"))
    return counts.select("reason", "grp", "n", pct(F.col("n"), total).alias("pct"))


def adjusted_denial_odds(register: DataFrame, year: str = DEFAULT_YEAR, min_rows: int = 500) -> DataFrame:
    """Odds ratios of denial per group versus white, adjusted by logistic regression.

    Controls: log income and log loan amount (standardised), loan purpose, type
    and occupancy as indicators. The fit runs over every row of the universe.
    """
    spark = register.sparkSession
    schema = "grp string, odds_ratio double, ci_low double, ci_high double, n bigint"
    rows = (universe(register, year).where(F.col("group_re") != "unknown")
            .select("group_re", "is_denied", "income_n", "loan_amount_n",
                    clean("loan_purpose").alias("loan_purpose"),
                    clean("loan_type").alias("loan_type"),
                    clean("occupancy_type").alias("occupancy_type")))
    categorical = ["loan_purpose", "loan_type", "occupancy_type"]
    # One pass for group sizes and control levels: the combinations of bounded
    # code lists number a few hundred at most.
    combos = rows.groupBy("group_re", *categorical).agg(F.count(F.lit(1)).alias("n")).collect()
    group_n: dict[str, int] = {}
    for r in combos:
        group_n[r["group_re"]] = group_n.get(r["group_re"], 0) + r["n"]
    if sum(group_n.values()) <= min_rows:
        return spark.createDataFrame([], schema)
    groups = sorted(g for g in group_n if g != "white")
    features = {g: F.when(F.col("group_re") == g, F.lit(1.0)).otherwise(F.lit(0.0)) for g in groups}
    features.update(standardised_log_controls(rows, ["income_n", "loan_amount_n"]))
    for c in categorical:
        features.update(level_indicators(rows, c, F.col(c), levels=[r[c] for r in combos]))
    fit = fit_logistic(rows, features, F.col("is_denied"))
    ors = fit.odds_ratios()
    out = [(g, *ors[g], int(fit.n)) for g in groups]
    return spark.createDataFrame(out, schema)


def _rate_by_key(rows: DataFrame, key: F.Column, name: str) -> DataFrame:
    return (rows.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("applications"), F.sum("is_denied").cast("long").alias("denials"))
            .select(name, "applications", "denials",
                    (F.lit(100.0) * F.col("denials") / F.col("applications")).alias("denial_rate_pct")))


def denial_by_sex(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    return _rate_by_key(universe(register, year), clean("applicant_sex"), "applicant_sex")


def denial_by_age(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    age = clean("applicant_age")
    rows = universe(register, year).where(age.isNull() | ~age.isin("8888", "9999"))
    return _rate_by_key(rows, age, "applicant_age")


def denial_by_group_year(register: DataFrame) -> DataFrame:
    rows = (derive_register(register).where(decided_non_business())
            .withColumn("activity_year", clean("activity_year"))
            .where(F.col("activity_year").isNotNull()))
    return rates_table(rows, ["activity_year"])


def denial_reason_any_slot(register: DataFrame, year: str = DEFAULT_YEAR, min_denials: int = 10) -> DataFrame:
    """Per tract, share of denials citing collateral (code 4) in any reason slot."""
    rows = derive_register(register).where(year_is(year) & (F.col("is_denied") == 1) & F.col("tract11").isNotNull())
    collateral = F.lit(False)
    for i in range(1, 5):
        collateral = collateral | F.coalesce(clean(f"denial_reason_{i}") == "4", F.lit(False))
    agg = (rows.groupBy("tract11")
           .agg(F.count(F.lit(1)).alias("denials"), F.sum(F.when(collateral, 1).otherwise(0)).cast("long").alias("collateral"))
           .where(F.col("denials") >= min_denials))
    return agg.select("tract11", "denials", "collateral",
                      (F.lit(100.0) * F.col("collateral") / F.col("denials")).alias("collateral_share_pct"))


def denial_by_band_and_income(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    tracts = tract_dimension(census_tracts).select(
        "tract11", "minority_band", F.col("income_quintile_state").alias("income_quintile"))
    rows = universe(register, year).select("tract11", "group_re", "is_denied").join(tracts, "tract11", "inner")
    rows = rows.where(F.col("minority_band").isNotNull() & F.col("income_quintile").isNotNull())
    return rates_table(rows, ["minority_band", "income_quintile"], with_interval=False, with_p=False)


def denial_gap_significance_by_lender(register: DataFrame, year: str = DEFAULT_YEAR, min_rows: int = 500) -> DataFrame:
    """Black and Hispanic denial rates against white applicants of the same lender."""
    from pyspark.sql import Window

    rows = universe(register, year)
    counts = (rows.groupBy("lei", F.col("group_re").alias("grp"))
              .agg(F.count(F.lit(1)).alias("applications"), F.sum("is_denied").cast("long").alias("denials")))
    counts = (counts.withColumn("_lender_rows", F.sum("applications").over(Window.partitionBy("lei")))
              .where((F.col("_lender_rows") >= min_rows) & F.col("grp").isin("white", "black", "hispanic"))
              .drop("_lender_rows"))
    return rates_from_counts(counts, ["lei"], with_interval=False)


# Reference SQL (DuckDB, default year) stating what each table above returns.

_UNIVERSE_CTE = f"d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)})"

DENIAL_BY_GROUP_SQL = f"WITH {_UNIVERSE_CTE} {R.rates_sql('u', [])}"

DENIAL_BY_GROUP_PURPOSE_SQL = f"""
WITH {_UNIVERSE_CTE},
s AS (SELECT * REPLACE ({R.clean('loan_purpose')} AS loan_purpose) FROM u WHERE NOT {R.missing('loan_purpose')})
{R.rates_sql('s', ['loan_purpose'])}"""

DENIAL_BY_DTI_BAND_SQL = f"""
WITH {_UNIVERSE_CTE},
b AS (SELECT *, CASE WHEN {R.clean('debt_to_income_ratio')} IN ('<20%', '20%-<30%', '30%-<36%', '50%-60%', '>60%')
                     THEN {R.clean('debt_to_income_ratio')}
                     WHEN regexp_matches({R.clean('debt_to_income_ratio')}, '^[0-9]+$')
                      AND TRY_CAST({R.clean('debt_to_income_ratio')} AS INTEGER) BETWEEN 36 AND 49 THEN '36%-<50%' END AS dti_band
      FROM u),
s AS (SELECT * FROM b WHERE dti_band IS NOT NULL),
r AS ({R.rates_sql('s', ['dti_band'])})
SELECT CASE dti_band WHEN '<20%' THEN 1 WHEN '20%-<30%' THEN 2 WHEN '30%-<36%' THEN 3 WHEN '36%-<50%' THEN 4
                     WHEN '50%-60%' THEN 5 WHEN '>60%' THEN 6 END AS band_order, r.* FROM r"""

DENIAL_BY_CLTV_BAND_SQL = f"""
WITH {_UNIVERSE_CTE},
v AS (SELECT *, {R.measure('combined_loan_to_value_ratio')} AS cltv FROM u),
b AS (SELECT *, CASE WHEN cltv IS NULL OR cltv < 0 THEN NULL WHEN cltv < 60 THEN '<60%' WHEN cltv < 80 THEN '60%-<80%'
                     WHEN cltv < 90 THEN '80%-<90%' WHEN cltv < 95 THEN '90%-<95%' WHEN cltv < 100 THEN '95%-<100%'
                     ELSE '100%+' END AS cltv_band FROM v),
s AS (SELECT * FROM b WHERE cltv_band IS NOT NULL),
r AS ({R.rates_sql('s', ['cltv_band'])})
SELECT CASE cltv_band WHEN '<60%' THEN 1 WHEN '60%-<80%' THEN 2 WHEN '80%-<90%' THEN 3 WHEN '90%-<95%' THEN 4
                      WHEN '95%-<100%' THEN 5 WHEN '100%+' THEN 6 END AS band_order, r.* FROM r"""

DENIAL_BY_GROUP_INCOME_SQL = f"""
WITH {_UNIVERSE_CTE},
pos AS (SELECT * FROM u WHERE income_n > 0),
e AS (SELECT list_sort(list_distinct(quantile_cont(income_n, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e FROM pos),
b AS (SELECT pos.*, CAST(greatest(1, len(list_filter(e.e, lambda v: v < income_n))) AS INTEGER) AS band_no, e.e AS edges
      FROM pos, e WHERE len(e.e) >= 2),
s AS (SELECT *, '(' || CAST(edges[band_no] AS VARCHAR) || ', ' || CAST(edges[band_no + 1] AS VARCHAR) || ']' AS band_label FROM b)
{R.rates_sql('s', ['band_no', 'band_label'])}"""

DENIAL_REASONS_PCT_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
r AS (SELECT CASE WHEN {R.missing('denial_reason_1')} THEN '(missing)' ELSE {R.clean('denial_reason_1')} END AS reason,
             group_re AS grp FROM d WHERE {R.year_is(DEFAULT_YEAR)} AND is_denied = 1)
SELECT reason, grp, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY grp) AS pct
FROM r GROUP BY reason, grp"""


def _rate_by_key_sql(key_expr: str, name: str, where: str = "") -> str:
    return f"""
WITH {_UNIVERSE_CTE}
SELECT {key_expr} AS {name}, CAST(count(*) AS BIGINT) AS applications, CAST(sum(is_denied) AS BIGINT) AS denials,
       100.0 * sum(is_denied) / count(*) AS denial_rate_pct
FROM u {where} GROUP BY 1"""


DENIAL_BY_SEX_SQL = _rate_by_key_sql(R.clean("applicant_sex"), "applicant_sex")

DENIAL_BY_AGE_SQL = _rate_by_key_sql(
    R.clean("applicant_age"), "applicant_age",
    f"WHERE {R.clean('applicant_age')} IS NULL OR {R.clean('applicant_age')} NOT IN ('8888', '9999')")

DENIAL_BY_GROUP_YEAR_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
s AS (SELECT * REPLACE ({R.clean('activity_year')} AS activity_year) FROM d
      WHERE in_decision = 1 AND {R.not_business()} AND {R.clean('activity_year')} IS NOT NULL)
{R.rates_sql('s', ['activity_year'])}"""

_COLLATERAL_ANY = " OR ".join(f"coalesce({R.clean(f'denial_reason_{i}')} = '4', false)" for i in range(1, 5))

DENIAL_REASON_ANY_SLOT_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL})
SELECT tract11, CAST(count(*) AS BIGINT) AS denials,
       CAST(sum(CASE WHEN {_COLLATERAL_ANY} THEN 1 ELSE 0 END) AS BIGINT) AS collateral,
       100.0 * sum(CASE WHEN {_COLLATERAL_ANY} THEN 1 ELSE 0 END) / count(*) AS collateral_share_pct
FROM d WHERE {R.year_is(DEFAULT_YEAR)} AND is_denied = 1 AND tract11 IS NOT NULL
GROUP BY tract11 HAVING count(*) >= 10"""

DENIAL_BY_BAND_AND_INCOME_SQL = f"""
WITH {_UNIVERSE_CTE}, t AS ({R.TRACT_DIMENSION_SQL}),
s AS (SELECT u.group_re, u.is_denied, t.minority_band, t.income_quintile_state AS income_quintile
      FROM u JOIN t ON u.tract11 = t.tract11
      WHERE t.minority_band IS NOT NULL AND t.income_quintile_state IS NOT NULL)
{R.rates_sql('s', ['minority_band', 'income_quintile'], with_interval=False, with_p=False)}"""

DENIAL_GAP_SIGNIFICANCE_BY_LENDER_SQL = f"""
WITH {_UNIVERSE_CTE},
s AS (SELECT * FROM u WHERE lei IN (SELECT lei FROM u GROUP BY lei HAVING count(*) >= 500))
{R.rates_sql('s', ['lei'], with_interval=False, groups_filter="AND group_re IN ('white', 'black', 'hispanic')")}"""
