"""Pre-aggregated explorer cubes: per tract, per lender and state, and per loan
parameter combination.

Each cube is one wide conditional-sum aggregation over the register (map-side
combined), joined to the tract dimension by a size-checked broadcast. Cubes are
small (one row per tract, lender-state pair or parameter cell) and feed the
explorer views and slices without touching the register again.
"""

from pyspark.sql import Column, DataFrame, functions as F

from lendlens.functions.codes import GROUP_ORDER, HIGH_PRICED_SPREAD
from lendlens.functions.derive import amount_band, decision_universe, derive_register, plausible_rate, year_is
from lendlens.functions.text import clean
from lendlens.plans.denials import DEFAULT_YEAR, universe
from lendlens.sources.tracts import tract_dimension
from lendlens.functions import reference_sql as R
from lendlens.functions.reuse import per_session

LOAN_MEASURES = ["apps", "den", "orig", "exempt_n", "sp_n", "sp_sum", "hi_n", "ir_n", "ir_sum", "hoepa_n"]
LOAN_TYPES = ["1", "2", "3", "4"]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


@per_session
def loan_measures(within: Column | None = None) -> list[Column]:
    """The ten additive loan measures, optionally restricted to rows where ``within`` holds."""
    def c(cond: Column) -> Column:
        return cond if within is None else (within & cond)

    first_lien_orig = (F.col("is_originated") == 1) & (clean("lien_status") == "1")
    spread = F.col("rate_spread_n")
    rate_ok = plausible_rate()
    return [
        _count_if(c(F.lit(True))).alias("apps"),
        _count_if(c(F.col("is_denied") == 1)).alias("den"),
        _count_if(c(F.col("is_originated") == 1)).alias("orig"),
        _count_if(c(F.col("pricing_exempt") == 1)).alias("exempt_n"),
        _count_if(c(first_lien_orig & spread.isNotNull())).alias("sp_n"),
        F.coalesce(F.sum(F.when(c(first_lien_orig & spread.isNotNull()), spread)), F.lit(0.0)).alias("sp_sum"),
        _count_if(c(first_lien_orig & (spread >= HIGH_PRICED_SPREAD))).alias("hi_n"),
        _count_if(c(first_lien_orig & rate_ok)).alias("ir_n"),
        F.coalesce(F.sum(F.when(c(first_lien_orig & rate_ok), F.col("interest_rate_n"))), F.lit(0.0)).alias("ir_sum"),
        _count_if(c(clean("hoepa_status") == "1")).alias("hoepa_n"),
    ]


def _volume_mn(within: Column | None = None) -> Column:
    cond = F.col("is_originated") == 1
    if within is not None:
        cond = within & cond
    return (F.coalesce(F.sum(F.when(cond, F.col("loan_amount_n"))), F.lit(0.0)) / 1e6).alias("vol_mn")


@per_session
def group_measures(within: Column | None = None) -> list[Column]:
    """a_<g> / d_<g>: applications and denials of each group."""
    out = []
    for prefix, extra in (("a", None), ("d", F.col("is_denied") == 1)):
        for g in GROUP_ORDER:
            cond = F.col("group_re") == g
            if extra is not None:
                cond = cond & extra
            if within is not None:
                cond = within & cond
            out.append(_count_if(cond).alias(f"{prefix}_{g}"))
    return out


@per_session
def tract_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("apps"),
        _count_if(F.col("is_originated") == 1).alias("orig"),
        _count_if(F.col("is_denied") == 1).alias("den"),
        _volume_mn(),
        *group_measures(),
        *[_count_if(clean("loan_type") == k).alias(f"lt_{k}") for k in LOAN_TYPES],
    ]


TRACT_MEASURE_COLUMNS = (["apps", "orig", "den", "vol_mn"] + [f"a_{g}" for g in GROUP_ORDER]
                         + [f"d_{g}" for g in GROUP_ORDER] + [f"lt_{k}" for k in LOAN_TYPES])


def tract_cube(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = universe(register, year).where(F.col("tract11").isNotNull())
    cube = rows.groupBy("tract11").agg(*tract_measures())
    tracts = tract_dimension(census_tracts).select(
        "tract11",
        F.round("minority_pct", 1).alias("minority_pct"),
        "minority_band",
        F.col("income_quintile_state").alias("income_q"),
        F.col("median_income").cast("long").alias("median_income"),
        F.col("total_pop").alias("pop"),
    )
    cube = cube.join(tracts, "tract11", "left")
    return cube.select("tract11", "minority_pct", "minority_band", "income_q", "median_income", "pop",
                       *TRACT_MEASURE_COLUMNS)


LENDER_STATE_COLUMNS = (["apps", "orig", "den", "vol_mn", "exempt_n", "excl_4_8"]
                        + [f"a_{g}" for g in GROUP_ORDER] + [f"d_{g}" for g in GROUP_ORDER]
                        + [f"ba_{k}" for k in range(1, 6)] + [f"bd_{k}" for k in range(1, 6)]
                        + [f"qa_{k}" for k in range(1, 6)] + [f"qd_{k}" for k in range(1, 6)])


def lender_state_cube(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Per (lender, state): decided-application measures plus excluded actions.

    One pass over the year's rows computes both the decision-universe measures
    and the count of actions 4-8 (any purpose), so no second scan or join is
    needed to attach the exclusions.
    """
    rows = derive_register(register).where(year_is(year))
    tracts = tract_dimension(census_tracts).select("tract11", "band_order", "income_quintile_state")
    rows = rows.join(tracts, "tract11", "left")
    state = clean("state_code")
    cube = (rows.groupBy("lei", F.when(state != "", state).alias("state")).agg(*_lender_state_measures(year))
            .where(F.col("apps") > 0))
    return cube.select("lei", "state", *LENDER_STATE_COLUMNS)


@per_session
def _lender_state_measures(year: str) -> tuple[Column, ...]:
    in_u = decision_universe(year)
    measures = [
        _count_if(in_u).alias("apps"),
        _count_if(in_u & (F.col("is_originated") == 1)).alias("orig"),
        _count_if(in_u & (F.col("is_denied") == 1)).alias("den"),
        _volume_mn(in_u),
        _count_if(in_u & (F.col("pricing_exempt") == 1)).alias("exempt_n"),
        _count_if(clean("action_taken").isin("4", "5", "6", "7", "8")).alias("excl_4_8"),
        *group_measures(in_u),
    ]
    for prefix, col in (("b", "band_order"), ("q", "income_quintile_state")):
        for k in range(1, 6):
            measures.append(_count_if(in_u & (F.col(col) == k)).alias(f"{prefix}a_{k}"))
        for k in range(1, 6):
            measures.append(_count_if(in_u & (F.col(col) == k) & (F.col("is_denied") == 1)).alias(f"{prefix}d_{k}"))
    return tuple(measures)


@per_session
def loan_cube_keys() -> list[Column]:
    return [clean("loan_type").alias("lt"), clean("loan_purpose").alias("purpose"),
            clean("occupancy_type").alias("occ"), F.col("group_re").alias("grp"), amount_band().alias("amt")]


def loan_cube(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = universe(register, year)
    return rows.groupBy(*loan_cube_keys()).agg(*loan_measures())


# Reference SQL (DuckDB, default year) stating what each cube above returns.


def _group_filters_sql(cond: str = "") -> str:
    extra = f" AND {cond}" if cond else ""
    parts = [f"count(*) FILTER (WHERE group_re = '{g}'{extra}) AS a_{g}" for g in GROUP_ORDER]
    parts += [f"count(*) FILTER (WHERE group_re = '{g}' AND is_denied = 1{extra}) AS d_{g}" for g in GROUP_ORDER]
    return ", ".join(parts)


_LOAN_MEASURES_SQL = f"""
  count(*) AS apps, count(*) FILTER (WHERE is_denied = 1) AS den, count(*) FILTER (WHERE is_originated = 1) AS orig,
  count(*) FILTER (WHERE pricing_exempt = 1) AS exempt_n,
  count(*) FILTER (WHERE is_originated = 1 AND {R.clean('lien_status')} = '1' AND rate_spread_n IS NOT NULL) AS sp_n,
  coalesce(sum(rate_spread_n) FILTER (WHERE is_originated = 1 AND {R.clean('lien_status')} = '1'), 0.0) AS sp_sum,
  count(*) FILTER (WHERE is_originated = 1 AND {R.clean('lien_status')} = '1' AND rate_spread_n >= 1.5) AS hi_n,
  count(*) FILTER (WHERE is_originated = 1 AND {R.clean('lien_status')} = '1' AND interest_rate_n BETWEEN 0.1 AND 25) AS ir_n,
  coalesce(sum(interest_rate_n) FILTER (WHERE is_originated = 1 AND {R.clean('lien_status')} = '1'
                                         AND interest_rate_n BETWEEN 0.1 AND 25), 0.0) AS ir_sum,
  count(*) FILTER (WHERE {R.clean('hoepa_status')} = '1') AS hoepa_n"""

_U_CTE = f"d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)})"

TRACT_CUBE_SQL = f"""
WITH {_U_CTE}, t AS ({R.TRACT_DIMENSION_SQL}),
c AS (SELECT tract11, count(*) AS apps, count(*) FILTER (WHERE is_originated = 1) AS orig,
             count(*) FILTER (WHERE is_denied = 1) AS den,
             coalesce(sum(loan_amount_n) FILTER (WHERE is_originated = 1), 0.0) / 1e6 AS vol_mn,
             {_group_filters_sql()},
             {', '.join(f"count(*) FILTER (WHERE {R.clean('loan_type')} = '{k}') AS lt_{k}" for k in LOAN_TYPES)}
      FROM u WHERE tract11 IS NOT NULL GROUP BY tract11)
SELECT c.tract11, CAST(round(CAST(t.minority_pct AS DECIMAL(18, 6)), 1) AS DOUBLE) AS minority_pct, t.minority_band,
       t.income_quintile_state AS income_q, CAST(trunc(t.median_income) AS BIGINT) AS median_income, t.total_pop AS pop,
       {', '.join(f'c.{m}' for m in TRACT_MEASURE_COLUMNS)}
FROM c LEFT JOIN t ON c.tract11 = t.tract11"""

LENDER_STATE_CUBE_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}), t AS ({R.TRACT_DIMENSION_SQL}),
y AS (SELECT d.*, {R.universe(DEFAULT_YEAR)} AS inu, t.band_order, t.income_quintile_state
      FROM d LEFT JOIN t ON d.tract11 = t.tract11 WHERE {R.year_is(DEFAULT_YEAR)}),
c AS (SELECT lei, CASE WHEN {R.clean('state_code')} <> '' THEN {R.clean('state_code')} END AS state,
             count(*) FILTER (WHERE inu) AS apps, count(*) FILTER (WHERE inu AND is_originated = 1) AS orig,
             count(*) FILTER (WHERE inu AND is_denied = 1) AS den,
             coalesce(sum(loan_amount_n) FILTER (WHERE inu AND is_originated = 1), 0.0) / 1e6 AS vol_mn,
             count(*) FILTER (WHERE inu AND pricing_exempt = 1) AS exempt_n,
             count(*) FILTER (WHERE {R.clean('action_taken')} IN ('4', '5', '6', '7', '8')) AS excl_4_8,
             {_group_filters_sql('inu')},
             {', '.join(f"count(*) FILTER (WHERE inu AND band_order = {k}) AS ba_{k}" for k in range(1, 6))},
             {', '.join(f"count(*) FILTER (WHERE inu AND band_order = {k} AND is_denied = 1) AS bd_{k}" for k in range(1, 6))},
             {', '.join(f"count(*) FILTER (WHERE inu AND income_quintile_state = {k}) AS qa_{k}" for k in range(1, 6))},
             {', '.join(f"count(*) FILTER (WHERE inu AND income_quintile_state = {k} AND is_denied = 1) AS qd_{k}" for k in range(1, 6))}
      FROM y GROUP BY 1, 2)
SELECT lei, state, {', '.join(LENDER_STATE_COLUMNS)} FROM c WHERE apps > 0"""

LOAN_CUBE_SQL = f"""
WITH {_U_CTE}
SELECT {R.clean('loan_type')} AS lt, {R.clean('loan_purpose')} AS purpose, {R.clean('occupancy_type')} AS occ,
       group_re AS grp, {R.amount_band()} AS amt, {_LOAN_MEASURES_SQL}
FROM u GROUP BY 1, 2, 3, 4, 5"""


def write_cube(cube: DataFrame, target_path: str, fmt: str = "parquet") -> None:
    """Write a cube for an explorer page: Parquet, or JSON lines (``fmt='json'``).

    Each task writes its own part files, so the cube is never gathered in one
    place; a page or service reads the parts it needs.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError(f"unknown cube format: {fmt}")
    cube.write.mode("overwrite").format(fmt).save(target_path)
