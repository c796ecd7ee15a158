"""Census-tract demographics: the tract dimension and raw survey responses.

The tract table is a small dimension (about 85 thousand tracts nationally); the
in-state income quintile is a window over states, which never grows with the
register.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendlens.functions.derive import band_order, minority_band
from lendlens.functions import reference_sql as R
from lendlens.functions.reuse import per_session

TRACT_COLUMNS = ["tract11", "state_fips", "county_fips", "total_pop", "minority_pct", "median_income"]


def _no_nan(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


@per_session
def income_quintile_in_state(state_col: str = "state_fips", income_col: str = "median_income",
                             key_col: str = "tract11"):
    """In-state income quintile by rank: max(1, ceil(5 (r - 1) / (n - 1))).

    r ranks tracts of a state by (income, tract key) from 1 and n counts the
    tracts of the state with a known income. Null without an income or when the
    state has a single such tract.
    """
    known = F.col(income_col).isNotNull()
    part = Window.partitionBy(state_col, known)
    ranked = part.orderBy(F.col(income_col), F.col(key_col))
    r = F.row_number().over(ranked)
    n = F.count(F.lit(1)).over(part)
    q = F.ceil(F.lit(5.0) * (r - 1) / (n - 1).cast("double")).cast("int")
    return F.when(known & (n > 1), F.greatest(F.lit(1), q))


def tract_dimension(census_tracts: DataFrame) -> DataFrame:
    """Tract rows with NaN as null, minority band, band order and income quintile."""
    cleaned, derived = _tract_dimension_exprs()
    return census_tracts.select(*cleaned).select(*TRACT_COLUMNS, *derived)


@per_session
def _tract_dimension_exprs():
    cleaned = ("tract11", "state_fips", "county_fips",
               _no_nan("total_pop").alias("total_pop"),
               _no_nan("minority_pct").alias("minority_pct"),
               _no_nan("median_income").alias("median_income"))
    derived = (minority_band().alias("minority_band"),
               band_order().alias("band_order"),
               income_quintile_in_state().alias("income_quintile_state"))
    return cleaned, derived


def replace_tract_table(census_tracts: DataFrame, target_path: str) -> DataFrame:
    """Write the tract dimension over ``target_path`` in full and read it back."""
    tract_dimension(census_tracts).write.mode("overwrite").parquet(target_path)
    return census_tracts.sparkSession.read.parquet(target_path)


ACS_TOTAL = "B03002_001E"
ACS_WHITE_NH = "B03002_003E"
ACS_INCOME = "B19013_001E"


def _minority_pct():
    """100 (1 - white / total) rounded half away from zero to 2 decimals.

    Computed in decimal arithmetic so that exact halves (such as 3.875) round
    up instead of falling just short of the tie in binary floating point.
    """
    total = F.col("total_pop").cast("decimal(20,2)")
    white = F.col("_white").cast("decimal(20,2)")
    return F.round(F.lit(100) * (total - white) / total, 2).cast("double")


def survey_measures() -> list[Column]:
    """Population, minority share and median income from ``total_pop``, ``_white`` and ``_income``."""
    return [F.col("total_pop"),
            F.when((F.col("total_pop") > 0) & F.col("_white").isNotNull(), _minority_pct()).alias("minority_pct"),
            F.when(F.col("_income") >= 0, F.col("_income")).alias("median_income")]


def acs_payload_to_tracts(payloads: DataFrame) -> DataFrame:
    """Tract rows from survey API responses (JSON array of arrays, header first).

    Columns are located by their header name, so their order may differ between
    responses. A tract present in several responses keeps the latest one.
    """
    parsed = payloads.select(
        "state_fips", "fetched_at",
        F.from_json("payload", "array<array<string>>").alias("arr"),
    )
    header = F.col("arr")[0]
    positions = {name: F.array_position(header, name) for name in
                 (ACS_TOTAL, ACS_WHITE_NH, ACS_INCOME, "state", "county", "tract")}
    exploded = parsed.select(
        "fetched_at", F.col("state_fips").alias("_payload_state"),
        *[p.alias(f"_pos_{i}") for i, p in enumerate(positions.values())],
        F.posexplode("arr").alias("pos", "rec"),
    ).where(F.col("pos") > 0)

    def field(i: int):
        p = F.col(f"_pos_{i}")
        return F.when(p > 0, F.try_element_at(F.col("rec"), p.cast("int")))

    total, white, income, state, county, tract = (field(i) for i in range(6))
    rows = exploded.select(
        "fetched_at", "_payload_state",
        F.concat(state, county, tract).alias("tract11"),
        state.alias("state_fips"),
        F.concat(state, county).alias("county_fips"),
        total.try_cast("double").alias("total_pop"),
        white.try_cast("double").alias("_white"),
        income.try_cast("double").alias("_income"),
    )
    latest = Window.partitionBy("tract11").orderBy(F.col("fetched_at").desc(),
                                                   F.col("_payload_state").desc())
    return (rows.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select("tract11", "state_fips", "county_fips", *survey_measures()))


# Reference SQL (DuckDB) stating what the tract tables above return.

TRACT_LOAD_SQL = R.TRACT_DIMENSION_SQL

ACS_PAYLOAD_TO_TRACTS_SQL = f"""
WITH p AS (SELECT state_fips AS payload_state, fetched_at, CAST(payload AS JSON)::VARCHAR[][] AS arr FROM acs_payloads),
h AS (SELECT *, list_position(arr[1], '{ACS_TOTAL}') AS i_tot, list_position(arr[1], '{ACS_WHITE_NH}') AS i_wh,
             list_position(arr[1], '{ACS_INCOME}') AS i_inc, list_position(arr[1], 'state') AS i_st,
             list_position(arr[1], 'county') AS i_co, list_position(arr[1], 'tract') AS i_tr FROM p),
r AS (SELECT payload_state, fetched_at, i_tot, i_wh, i_inc, i_st, i_co, i_tr,
             unnest(arr[2:]) AS rec FROM h),
v AS (SELECT payload_state, fetched_at, rec[i_st] || rec[i_co] || rec[i_tr] AS tract11, rec[i_st] AS state_fips,
             rec[i_st] || rec[i_co] AS county_fips, TRY_CAST(rec[i_tot] AS DOUBLE) AS total_pop,
             TRY_CAST(rec[i_wh] AS DOUBLE) AS white, TRY_CAST(rec[i_inc] AS DOUBLE) AS income FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY tract11 ORDER BY fetched_at DESC, payload_state DESC) AS rn FROM v)
SELECT tract11, state_fips, county_fips, total_pop,
       CASE WHEN total_pop > 0 AND white IS NOT NULL
            THEN CAST(round(CAST(100.0 * (1.0 - white / total_pop) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS minority_pct,
       CASE WHEN income >= 0 THEN income END AS median_income
FROM k WHERE rn = 1"""
