"""Analysis columns derived from raw register fields.

``derive_register`` appends every derived column as a lazy expression, so Catalyst
prunes whatever a query does not use and the Parquet scan reads only the raw
fields the remaining expressions need.
"""

from pyspark.sql import Column, DataFrame, functions as F

from lendlens.functions.codes import (
    AMOUNT_BAND_LOWER,
    CLTV_BAND_LOWER,
    CLTV_BANDS,
    DTI_BANDS,
    DTI_RANGES,
    DTI_SINGLE_RANGE,
    HISPANIC_CODES,
    MINORITY_BAND_UPPER,
    MINORITY_BANDS,
    PLAUSIBLE_RATE,
    RACE_PARENT,
)
from lendlens.functions.text import clean, is_exempt, is_missing, parse_measure, parse_number
from lendlens.functions import reference_sql as _R
from lendlens.functions.reuse import per_session

NUMERIC_FIELDS = {
    "loan_amount_n": "loan_amount",
    "income_n": "income",
    "rate_spread_n": "rate_spread",
    "interest_rate_n": "interest_rate",
    "total_loan_costs_n": "total_loan_costs",
    "property_value_n": "property_value",
}

DERIVED_COLUMNS = [
    "group_re", "is_denied", "in_decision", "is_originated", "pricing_exempt",
    *NUMERIC_FIELDS, "tract11",
]


@per_session
def race_group(ethnicity_1="applicant_ethnicity_1", race_1="applicant_race_1",
               race_2="applicant_race_2") -> Column:
    """Race/ethnicity group: Hispanic first, else the first reported race rolled up.

    The second race slot is used only when the first is empty; an unrecognised
    first race is 'unknown' and does not fall through to the second slot.
    """
    eth = clean(F.col(ethnicity_1))
    r1 = clean(F.col(race_1))
    r = F.when(r1.isNull() | (r1 == ""), clean(F.col(race_2))).otherwise(r1)
    expr = F.when(eth.isin(*HISPANIC_CODES), F.lit("hispanic"))
    for parent in ("aian", "asian", "black", "nhpi", "white"):
        codes = [code for code, p in RACE_PARENT.items() if p == parent]
        expr = expr.when(r.isin(*codes), F.lit(parent))
    return expr.otherwise(F.lit("unknown"))


def flag(cond: Column) -> Column:
    """0/1 integer of a condition; null conditions count as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


@per_session
def tract_key(c="census_tract") -> Column:
    """Trimmed census tract when it is exactly 11 ASCII digits, else null."""
    t = clean(F.col(c))
    return F.when(t.rlike(r"^[0-9]{11}$"), t)


def derive_register(df: DataFrame) -> DataFrame:
    """Append the analysis columns to register rows (all raw columns are kept).

    Rows that have them already stay as they are, so a job can derive them once for
    many tables.
    """
    if set(DERIVED_COLUMNS) <= set(df.columns):
        return df
    return df.select("*", *derived_column_exprs())


@per_session
def derived_column_exprs() -> tuple[Column, ...]:
    """The analysis columns of a register row, named as in ``DERIVED_COLUMNS``."""
    action = clean("action_taken")
    extra = [
        race_group().alias("group_re"),
        flag(action == "3").alias("is_denied"),
        flag(action.isin("1", "2", "3")).alias("in_decision"),
        flag(action == "1").alias("is_originated"),
        flag(is_exempt("rate_spread")).alias("pricing_exempt"),
    ]
    extra += [parse_measure(src).alias(name) for name, src in NUMERIC_FIELDS.items()]
    extra.append(tract_key().alias("tract11"))
    return tuple(extra)


@per_session
def year_is(year: str, c="activity_year") -> Column:
    """Trimmed activity year equals ``year``.

    The untrimmed ``contains`` test is implied by the equality; it is stated
    separately because Spark can push it into the Parquet scan and use it to
    prune year partitions, which the trimmed comparison cannot.
    """
    return F.col(c).contains(year) & (clean(F.col(c)) == F.lit(year))


@per_session
def not_business(c="business_or_commercial_purpose") -> Column:
    """Business-purpose field reported and not '1' (business)."""
    return ~is_missing(c) & (clean(F.col(c)) != "1")


@per_session
def decision_universe(year: str) -> Column:
    """Decided, non-business applications of one year (derived columns required)."""
    return year_is(year) & (F.col("in_decision") == 1) & not_business()


@per_session
def decided_non_business() -> Column:
    """Decided, non-business applications of any year."""
    return (F.col("in_decision") == 1) & not_business()


@per_session
def originated_first_lien(year: str) -> Column:
    """Originated first-lien, non-business loans of one year."""
    return (year_is(year) & (F.col("is_originated") == 1)
            & (clean(F.col("lien_status")) == "1") & not_business())


@per_session
def plausible_rate(c="interest_rate_n") -> Column:
    lo, hi = PLAUSIBLE_RATE
    return F.col(c).between(lo, hi)


@per_session
def minority_band(c="minority_pct") -> Column:
    """Band label of a tract minority share in percent; null stays null."""
    pct = F.col(c)
    expr = F.when(pct.isNull(), F.lit(None).cast("string"))
    for upper, label in zip(MINORITY_BAND_UPPER, MINORITY_BANDS):
        expr = expr.when(pct < upper, F.lit(label))
    return expr.otherwise(F.lit(MINORITY_BANDS[-1]))


@per_session
def band_order(c="minority_pct") -> Column:
    """Ordinal 1-5 of the minority band (1 is '<10%'); null with the band."""
    pct = F.col(c)
    expr = F.when(pct.isNull(), F.lit(None).cast("int"))
    for i, upper in enumerate(MINORITY_BAND_UPPER, start=1):
        expr = expr.when(pct < upper, F.lit(i))
    return expr.otherwise(F.lit(len(MINORITY_BANDS)))


@per_session
def dti_band(c="debt_to_income_ratio") -> Column:
    """Debt-to-income bin label (see ``DTI_BANDS``); null when unreported, exempt or unknown."""
    t = clean(c)
    lo, hi = DTI_SINGLE_RANGE
    single = t.rlike(r"^[0-9]+$") & t.try_cast("int").between(lo, hi)
    return F.when(t.isin(*DTI_RANGES), t).when(single, F.lit(DTI_BANDS[3]))


@per_session
def dti_band_order(c="dti_band") -> Column:
    """Ordinal 1-6 of a debt-to-income bin label."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, band in enumerate(DTI_BANDS, start=1):
        expr = expr.when(F.col(c) == band, F.lit(i))
    return expr


@per_session
def cltv_band(c="combined_loan_to_value_ratio") -> Column:
    """Combined loan-to-value bin label (see ``CLTV_BANDS``); null when unreported or negative."""
    v = parse_measure(c)
    expr = F.when(v.isNull() | (v < 0), F.lit(None).cast("string"))
    for i in range(len(CLTV_BANDS) - 1):
        expr = expr.when(v < CLTV_BAND_LOWER[i + 1], F.lit(CLTV_BANDS[i]))
    return expr.otherwise(F.lit(CLTV_BANDS[-1]))


@per_session
def cltv_band_order(c="cltv_band") -> Column:
    """Ordinal 1-6 of a combined loan-to-value bin label."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, band in enumerate(CLTV_BANDS, start=1):
        expr = expr.when(F.col(c) == band, F.lit(i))
    return expr


@per_session
def amount_band(c="loan_amount_n") -> Column:
    """Loan-amount band 0-6 over thousands of dollars; -1 when null or negative."""
    k = F.col(c) / 1000.0
    expr = F.when(k.isNull() | (k < 0), F.lit(-1))
    for i in range(len(AMOUNT_BAND_LOWER) - 1, 0, -1):
        expr = expr.when(k >= AMOUNT_BAND_LOWER[i], F.lit(i))
    return expr.otherwise(F.lit(0))


def register_derived_columns(register: DataFrame) -> DataFrame:
    """Identifying columns plus every derived analysis column, one row per record.

    Here each number is the field as filed, so 1111 is a number; the analyses read it
    as the exemption code.
    """
    columns = [parse_number(NUMERIC_FIELDS[c]).alias(c) if c in NUMERIC_FIELDS else c for c in DERIVED_COLUMNS]
    return derive_register(register).select("source_file", "lei", "activity_year", *columns)


# Reference SQL (DuckDB) for the derived columns of every register record.

REGISTER_DERIVED_COLUMNS_SQL = (f"SELECT source_file, lei, activity_year, {', '.join(f'{_R.number(NUMERIC_FIELDS[c])} AS {c}' if c in NUMERIC_FIELDS else c for c in DERIVED_COLUMNS)} "
                                f"FROM ({_R.DERIVED_REGISTER_SQL})")
