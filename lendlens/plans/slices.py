"""Ad-hoc slices of the decided applications: filter on any dimension, break
down by one, with the additive loan measures.

Dimensions are a fixed whitelist of column expressions (no query text is ever
built from parameters). The tract dimension is joined only when a tract-based
dimension (band, income quintile) is filtered on or broken down by.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendlens.functions.codes import LOAN_DIMENSION_CODES
from lendlens.functions.derive import amount_band
from lendlens.functions.stats import suppressed_pct
from lendlens.functions.text import clean
from lendlens.plans.cubes import LOAN_MEASURES, loan_cube, loan_measures
from lendlens.plans.denials import DEFAULT_YEAR, universe
from lendlens.sources.tracts import tract_dimension
from lendlens.functions import reference_sql as R
from lendlens.plans.cubes import LOAN_CUBE_SQL, _LOAN_MEASURES_SQL

TRACT_DIMENSIONS = {"band", "incq"}


def slice_dimensions() -> dict[str, Column]:
    return {
        "state": clean("state_code"),
        "county": clean("county_code"),
        "band": F.col("band_order"),
        "incq": F.col("income_quintile_state"),
        "lei": F.col("lei"),
        "lt": clean("loan_type"),
        "purpose": clean("loan_purpose"),
        "occ": clean("occupancy_type"),
        "grp": F.col("group_re"),
        "amt": amount_band(),
    }


def _check_dims(names) -> None:
    known = slice_dimensions()
    for name in names:
        if name not in known:
            raise ValueError(f"unknown dimension {name!r}; expected one of {sorted(known)}")


def slice_aggregate(register: DataFrame, census_tracts: DataFrame | None, by: str = "state",
                    filters: dict | None = None, year: str = DEFAULT_YEAR, cap: int = 2000) -> DataFrame:
    """Measures per value of ``by`` over decided applications passing ``filters``.

    Rows sorted by applications (ties by code), at most ``cap``; ``row_count``
    is the number of values before the cap.
    """
    filters = dict(filters or {})
    _check_dims([by, *filters])
    dims = slice_dimensions()
    rows = universe(register, year)
    if TRACT_DIMENSIONS & {by, *filters}:
        tracts = tract_dimension(census_tracts).select("tract11", "band_order", "income_quintile_state")
        rows = rows.join(tracts, "tract11", "left")
    for name, value in filters.items():
        expr = dims[name].cast("string")
        rows = rows.where(expr.isNull() if value is None else (expr == F.lit(str(value))))
    agg = rows.groupBy(dims[by].cast("string").alias("code")).agg(*loan_measures())
    agg = agg.withColumn("row_count", F.count(F.lit(1)).over(Window.partitionBy()))
    return agg.orderBy(F.col("apps").desc(), F.col("code").asc_nulls_first()).limit(cap)


LOAN_DIMS = ["lt", "purpose", "occ", "grp", "amt"]


def _cube_filtered(cube: DataFrame, filters: dict | None) -> DataFrame:
    for name, value in (filters or {}).items():
        if name not in LOAN_DIMS:
            raise ValueError(f"unknown loan dimension {name!r}; expected one of {LOAN_DIMS}")
        expr = F.col(name).cast("string")
        cube = cube.where(expr.isNull() if value is None else (expr == F.lit(str(value))))
    return cube


def _sum_measures() -> list[Column]:
    return [F.sum(m).alias(m) for m in LOAN_MEASURES]


def slice_metrics_with_total(register: DataFrame, by: str = "grp", year: str = DEFAULT_YEAR,
                             min_n: int = 10) -> DataFrame:
    """Derived rates per value of one loan dimension plus an 'ALL' row.

    Computed from the loan cube, so the register is aggregated once; every rate
    is suppressed when its denominator is below ``min_n``.
    """
    if by not in LOAN_DIMS:
        raise ValueError(f"unknown loan dimension {by!r}; expected one of {LOAN_DIMS}")
    cube = loan_cube(register, year)
    parts = cube.groupBy(F.col(by).cast("string").alias("code")).agg(*_sum_measures())
    total = cube.agg(*_sum_measures()).select(F.lit("ALL").alias("code"), *LOAN_MEASURES)
    rows = parts.unionByName(total)
    total_apps = F.sum(F.when(F.col("code") == "ALL", F.col("apps"))).over(Window.partitionBy())
    rows = rows.withColumn("_total_apps", total_apps)
    c = F.col
    return rows.select(
        "code", "apps",
        suppressed_pct(c("apps"), c("_total_apps"), min_n).alias("share_pct"),
        suppressed_pct(c("den"), c("apps"), min_n).alias("denial_pct"),
        suppressed_pct(c("orig"), c("apps"), min_n).alias("orig_pct"),
        F.when(c("sp_n") >= min_n, c("sp_sum") / c("sp_n")).alias("mean_spread"),
        suppressed_pct(c("hi_n"), c("sp_n"), min_n).alias("high_priced_pct"),
        F.when(c("ir_n") >= min_n, c("ir_sum") / c("ir_n")).alias("mean_rate"),
        F.when(c("apps") >= min_n, F.lit(100.0) * (F.lit(1.0) - c("exempt_n") / c("apps"))).alias("pricing_visible_pct"),
        "hoepa_n",
    )


def loan_pivot(register: DataFrame, by: str = "amt", filters: dict | None = None,
               year: str = DEFAULT_YEAR) -> DataFrame:
    """Loan-cube pivot: known codes of ``by`` in list order, plus an 'ALL' total.

    The total sums every filtered cell, including cells with codes outside the
    known lists.
    """
    if by not in LOAN_DIMS:
        raise ValueError(f"unknown loan dimension {by!r}; expected one of {LOAN_DIMS}")
    cube = _cube_filtered(loan_cube(register, year), filters)
    known = LOAN_DIMENSION_CODES[by]
    ord_expr = F.when(F.lit(False), F.lit(0))
    code = F.col(by).cast("string")
    for i, value in enumerate(known, start=1):
        ord_expr = ord_expr.when(code == value, F.lit(i))
    parts = (cube.where(code.isin(*known))
             .groupBy(code.alias("code"), ord_expr.alias("ord")).agg(*_sum_measures()))
    total = cube.agg(*_sum_measures()).select(F.lit("ALL").alias("code"), F.lit(0).alias("ord"), *LOAN_MEASURES)
    return parts.unionByName(total).select("code", "ord", *[F.coalesce(F.col(m), F.lit(0)).alias(m) if m not in ("sp_sum", "ir_sum")
                                                          else F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in LOAN_MEASURES])


# Reference SQL (DuckDB, default parameters) stating what each slice above returns.

SLICE_AGGREGATE_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)})
SELECT {R.clean('state_code')} AS code, {_LOAN_MEASURES_SQL}, count(*) OVER () AS row_count
FROM u GROUP BY 1 ORDER BY apps DESC, code ASC NULLS FIRST LIMIT 2000"""

_SUMS = ", ".join(f"sum({m}) AS {m}" for m in LOAN_MEASURES)


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} >= 10 THEN 100.0 * {num} / {den} END"


SLICE_METRICS_WITH_TOTAL_SQL = f"""
WITH cube AS ({LOAN_CUBE_SQL}),
r AS (SELECT grp AS code, {_SUMS} FROM cube GROUP BY 1 UNION ALL SELECT 'ALL', {_SUMS} FROM cube),
t AS (SELECT *, sum(apps) FILTER (WHERE code = 'ALL') OVER () AS total_apps FROM r)
SELECT code, CAST(apps AS BIGINT) AS apps, {_rate('apps', 'total_apps')} AS share_pct, {_rate('den', 'apps')} AS denial_pct,
       {_rate('orig', 'apps')} AS orig_pct, CASE WHEN sp_n >= 10 THEN sp_sum / sp_n END AS mean_spread,
       {_rate('hi_n', 'sp_n')} AS high_priced_pct, CASE WHEN ir_n >= 10 THEN ir_sum / ir_n END AS mean_rate,
       CASE WHEN apps >= 10 THEN 100.0 * (1.0 - exempt_n::DOUBLE / apps) END AS pricing_visible_pct,
       CAST(hoepa_n AS BIGINT) AS hoepa_n
FROM t"""

_AMT_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(LOAN_DIMENSION_CODES['amt'], start=1))
LOAN_PIVOT_SQL = f"""
WITH cube AS ({LOAN_CUBE_SQL})
SELECT CAST(amt AS VARCHAR) AS code, CASE CAST(amt AS VARCHAR) {_AMT_ORDER} END AS ord, {_SUMS}
FROM cube WHERE CAST(amt AS VARCHAR) IN ({R.q(LOAN_DIMENSION_CODES['amt'])}) GROUP BY 1, 2
UNION ALL
SELECT 'ALL', 0, {_SUMS} FROM cube"""
