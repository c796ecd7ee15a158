"""Explorer views over the cubes: tract summaries, tract versus county, scatter
and drill-down; lender scope roll-ups, market gaps, top-k and profiles.

Views read only cube rows (one per tract or lender-state pair), so they are
cheap regardless of register size. Rates are suppressed below 10 applications.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendlens.functions.codes import GROUP_ORDER, SUPPRESS_BELOW
from lendlens.functions.stats import pct, suppressed_pct
from lendlens.plans.cubes import LENDER_STATE_COLUMNS, LOAN_TYPES
from lendlens.plans.cubes import LENDER_STATE_CUBE_SQL, TRACT_CUBE_SQL

# ---------------------------------------------------------------- tract views


def _group_cols(g: str | None) -> tuple[Column, Column]:
    if g is None:
        return F.col("apps"), F.col("den")
    if g not in GROUP_ORDER:
        raise ValueError(f"unknown group {g!r}")
    return F.col(f"a_{g}"), F.col(f"d_{g}")


def filter_tracts(cube: DataFrame, state: str | None = None, county: str | None = None,
                  band: str | None = None, income_q: int | None = None, fips: str | None = None,
                  g: str | None = None, min_apps: int | None = None) -> DataFrame:
    """Tract-cube rows passing the explorer's filters."""
    if state is not None:
        cube = cube.where(F.substring("tract11", 1, 2) == state)
    if county is not None:
        cube = cube.where(F.substring("tract11", 1, 5) == county)
    if band is not None:
        cube = cube.where(F.col("minority_band") == band)
    if income_q is not None:
        cube = cube.where(F.col("income_q") == int(income_q))
    if fips:
        cube = cube.where(F.col("tract11").contains(fips))
    if min_apps is not None:
        a, _ = _group_cols(g)
        cube = cube.where(a >= min_apps)
    return cube


def tract_view_summary(cube: DataFrame, g: str | None = None, **filters) -> DataFrame:
    rows = filter_tracts(cube, g=g, **filters)
    a, d = _group_cols(g)
    rows = rows.select("minority_band", a.alias("a"), d.alias("d"))
    measures = [F.count(F.lit(1)).alias("tracts"), F.sum("a").cast("long").alias("apps"), F.sum("d").cast("long").alias("den")]
    by_band = rows.groupBy("minority_band").agg(*measures)
    total = rows.agg(*measures).select(F.lit("ALL").alias("minority_band"), "tracts", "apps", "den")
    both = by_band.unionByName(total)
    return both.select("minority_band", "tracts", "apps", "den",
                       suppressed_pct(F.col("den"), F.col("apps"), SUPPRESS_BELOW).alias("rate_pct"))


def tract_delta_vs_county(cube: DataFrame, g: str = "black") -> DataFrame:
    a, d = _group_cols(g)
    county = F.substring("tract11", 1, 5)
    w = Window.partitionBy("county")
    rows = cube.select("tract11", county.alias("county"), a.alias("a_g"), d.alias("_d"))
    rows = rows.select("*", F.sum("a_g").over(w).alias("_ca"), F.sum("_d").over(w).alias("_cd"))
    tract_rate = suppressed_pct(F.col("_d"), F.col("a_g"), SUPPRESS_BELOW)
    county_rate = suppressed_pct(F.col("_cd"), F.col("_ca"), SUPPRESS_BELOW)
    return rows.select("tract11", "county", "a_g", tract_rate.alias("tract_rate"),
                       county_rate.alias("county_rate"), (tract_rate - county_rate).alias("delta_ppt"))


def tract_scatter_topk(cube: DataFrame, g: str | None = None, k: int = 4000) -> DataFrame:
    a, d = _group_cols(g)
    rows = cube.where(F.col("minority_pct").isNotNull() & (a >= SUPPRESS_BELOW))
    rows = rows.select("tract11", "minority_pct", a.alias("apps"), pct(d, a).alias("rate_pct"))
    return rows.orderBy(F.col("apps").desc(), F.col("tract11").asc()).limit(k)


def tract_drilldown(cube: DataFrame, tract: str | None = None) -> DataFrame:
    """Group rates and loan-type mix of one tract (default: most applications)."""
    if tract is None:
        one = cube.orderBy(F.col("apps").desc(), F.col("tract11").asc()).limit(1)
    else:
        one = cube.where(F.col("tract11") == tract)
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    items = [F.struct(F.lit("group").alias("kind"), F.lit(g).alias("item"), F.col(f"a_{g}").alias("apps"),
                      F.col(f"d_{g}").alias("den"),
                      suppressed_pct(F.col(f"d_{g}"), F.col(f"a_{g}"), SUPPRESS_BELOW).alias("rate_pct"),
                      null_d.alias("share_pct")) for g in GROUP_ORDER]
    items += [F.struct(F.lit("loan_type").alias("kind"), F.lit(k).alias("item"), F.col(f"lt_{k}").alias("apps"),
                       null_l.alias("den"), null_d.alias("rate_pct"),
                       pct(F.col(f"lt_{k}"), F.col("apps")).alias("share_pct")) for k in LOAN_TYPES]
    return one.select("tract11", F.explode(F.array(*items)).alias("r")).select(
        "tract11", "r.kind", "r.item", "r.apps", "r.den", "r.rate_pct", "r.share_pct")


# --------------------------------------------------------------- lender views


def _in_scope(cube: DataFrame, scope: str | None) -> DataFrame:
    return cube if scope is None else cube.where(F.col("state") == scope)


def lender_scope_totals(cube: DataFrame, scope: str | None = None) -> DataFrame:
    """Per lender: sums of every lender-state measure in scope, with market sums."""
    measures = [c for c in LENDER_STATE_COLUMNS]
    lenders = _in_scope(cube, scope).groupBy("lei").agg(*[F.sum(c).alias(c) for c in measures])
    w = Window.partitionBy()
    market = [F.sum(c).over(w).alias(f"mkt_{c}") for c in measures]
    return lenders.select("lei", *measures, *market)


def _search(rows: DataFrame, search: str | None, roster: DataFrame | None) -> DataFrame:
    if not search:
        return rows
    text = search.lower()
    hit = F.lower(F.col("lei")).contains(text)
    if roster is not None:
        names = roster.select("lei", F.col("name").alias("_nm"))
        rows = rows.join(names, "lei", "left")
        hit = hit | F.coalesce(F.lower(F.col("_nm")).contains(text), F.lit(False))
        return rows.where(hit).drop("_nm")
    return rows.where(hit)


def lender_scope_rollup(cube: DataFrame, scope: str | None = None, min_apps: int = 25,
                        search: str | None = None, roster: DataFrame | None = None) -> DataFrame:
    rows = lender_scope_totals(cube, scope).where(F.col("apps") >= min_apps)
    rows = _search(rows, search, roster)
    return rows.select("lei", "apps", "orig", "den", "exempt_n", "mkt_apps", "mkt_den")


def _market_gap_columns() -> list[Column]:
    c = F.col
    mm = F.when(c("apps") > 0, F.lit(100.0) * (c("ba_4") + c("ba_5")) / c("apps"))
    mkt_mm = F.when(c("mkt_apps") > 0, F.lit(100.0) * (c("mkt_ba_4") + c("mkt_ba_5")) / c("mkt_apps"))
    black = suppressed_pct(c("d_black"), c("a_black"), SUPPRESS_BELOW)
    white = suppressed_pct(c("d_white"), c("a_white"), SUPPRESS_BELOW)
    return [
        "lei", "apps", mm.alias("mm_pct"), (mm - mkt_mm).alias("delta_mm_ppt"),
        black.alias("black_rate"), white.alias("white_rate"), (black - white).alias("bw_gap_ppt"),
        (F.lit(100.0) * c("exempt_n") / F.greatest(F.lit(1), c("apps"))).alias("exempt_pct"),
    ]


def lender_market_gaps(cube: DataFrame, scope: str | None = None, min_apps: int = 25,
                       search: str | None = None, roster: DataFrame | None = None) -> DataFrame:
    rows = _search(lender_scope_totals(cube, scope).where(F.col("apps") >= min_apps), search, roster)
    return rows.select(*_market_gap_columns())


def lender_topk(cube: DataFrame, k: int = 500, scope: str | None = None, scatter: bool = False,
                min_apps: int = 25) -> DataFrame:
    """Top ``k`` lenders by applications; with ``scatter`` only those that have both
    a share and an unsuppressed rate."""
    rows = lender_scope_totals(cube, scope).where(F.col("apps") >= min_apps)
    rows = rows.select(*_market_gap_columns(), "den")
    rows = rows.withColumn("denial_rate_pct", suppressed_pct(F.col("den"), F.col("apps"), SUPPRESS_BELOW))
    if scatter:
        rows = rows.where(F.col("mm_pct").isNotNull() & F.col("denial_rate_pct").isNotNull())
    return (rows.orderBy(F.col("apps").desc(), F.col("lei").asc()).limit(k)
            .select("lei", "apps", "mm_pct", "denial_rate_pct"))


def lender_market_profile(cube: DataFrame, lender: str | None = None, scope: str | None = None) -> DataFrame:
    """One lender beside the market of the scope: band shares and group denial rates."""
    totals = lender_scope_totals(cube, scope)
    if lender is None:
        one = totals.orderBy(F.col("apps").desc(), F.col("lei").asc()).limit(1)
    else:
        one = totals.where(F.col("lei") == lender)
    c = F.col

    def guarded(num: Column, den: Column) -> Column:
        return F.when(den >= SUPPRESS_BELOW, F.lit(100.0) * num / den)

    items = [F.struct(F.lit("band").alias("kind"), F.lit(str(k)).alias("item"),
                      guarded(c(f"ba_{k}"), c("apps")).alias("lender_value"),
                      guarded(c(f"mkt_ba_{k}"), c("mkt_apps")).alias("market_value")) for k in range(1, 6)]
    items += [F.struct(F.lit("group").alias("kind"), F.lit(g).alias("item"),
                       guarded(c(f"d_{g}"), c(f"a_{g}")).alias("lender_value"),
                       guarded(c(f"mkt_d_{g}"), c(f"mkt_a_{g}")).alias("market_value"))
              for g in GROUP_ORDER if g != "unknown"]
    return one.select(F.explode(F.array(*items)).alias("r")).select(
        "r.kind", "r.item", "r.lender_value", "r.market_value")


# Reference SQL (DuckDB, default parameters) stating what each view above returns.


def _sup(num: str, den: str) -> str:
    return f"CASE WHEN {den} >= 10 THEN 100.0 * {num} / {den} END"


TRACT_VIEW_SUMMARY_SQL = f"""
WITH cube AS ({TRACT_CUBE_SQL}),
r AS (SELECT minority_band, count(*) AS tracts, sum(apps) AS apps, sum(den) AS den FROM cube GROUP BY 1
      UNION ALL SELECT 'ALL', count(*), sum(apps), sum(den) FROM cube)
SELECT minority_band, CAST(tracts AS BIGINT) AS tracts, CAST(apps AS BIGINT) AS apps, CAST(den AS BIGINT) AS den,
       {_sup('den', 'apps')} AS rate_pct
FROM r WHERE tracts > 0"""

TRACT_DELTA_VS_COUNTY_SQL = f"""
WITH cube AS ({TRACT_CUBE_SQL}),
r AS (SELECT tract11, substr(tract11, 1, 5) AS county, a_black AS a_g, d_black AS dg,
             sum(a_black) OVER (PARTITION BY substr(tract11, 1, 5)) AS ca,
             sum(d_black) OVER (PARTITION BY substr(tract11, 1, 5)) AS cd FROM cube)
SELECT tract11, county, CAST(a_g AS BIGINT) AS a_g, {_sup('dg', 'a_g')} AS tract_rate, {_sup('cd', 'ca')} AS county_rate,
       {_sup('dg', 'a_g')} - {_sup('cd', 'ca')} AS delta_ppt
FROM r"""

TRACT_SCATTER_TOPK_SQL = f"""
WITH cube AS ({TRACT_CUBE_SQL})
SELECT tract11, minority_pct, CAST(apps AS BIGINT) AS apps, 100.0 * den / apps AS rate_pct
FROM cube WHERE minority_pct IS NOT NULL AND apps >= 10
ORDER BY apps DESC, tract11 ASC LIMIT 4000"""

_DRILL_ROWS = " UNION ALL ".join(
    [f"SELECT tract11, 'group' AS kind, '{g}' AS item, a_{g} AS apps, d_{g} AS den, "
     f"{_sup(f'd_{g}', f'a_{g}')} AS rate_pct, NULL::DOUBLE AS share_pct FROM one" for g in GROUP_ORDER]
    + [f"SELECT tract11, 'loan_type', '{k}', lt_{k}, NULL, NULL, "
       f"CASE WHEN apps <> 0 THEN 100.0 * lt_{k} / apps END FROM one" for k in LOAN_TYPES])

TRACT_DRILLDOWN_SQL = f"""
WITH cube AS ({TRACT_CUBE_SQL}),
one AS (SELECT * FROM cube ORDER BY apps DESC, tract11 ASC LIMIT 1)
SELECT tract11, kind, item, CAST(apps AS BIGINT) AS apps, CAST(den AS BIGINT) AS den, rate_pct, share_pct
FROM ({_DRILL_ROWS})"""

_LENDER_TOTALS_CTE = f"""cube AS ({LENDER_STATE_CUBE_SQL}),
lt AS (SELECT lei, {', '.join(f'sum({c}) AS {c}' for c in LENDER_STATE_COLUMNS)} FROM cube GROUP BY lei),
tot AS (SELECT *, {', '.join(f'sum({c}) OVER () AS mkt_{c}' for c in LENDER_STATE_COLUMNS)} FROM lt)"""

LENDER_SCOPE_ROLLUP_SQL = f"""
WITH {_LENDER_TOTALS_CTE}
SELECT lei, CAST(apps AS BIGINT) AS apps, CAST(orig AS BIGINT) AS orig, CAST(den AS BIGINT) AS den,
       CAST(exempt_n AS BIGINT) AS exempt_n, CAST(mkt_apps AS BIGINT) AS mkt_apps, CAST(mkt_den AS BIGINT) AS mkt_den
FROM tot WHERE apps >= 25"""

_GAP_COLUMNS = f"""lei, CAST(apps AS BIGINT) AS apps,
       CASE WHEN apps > 0 THEN 100.0 * (ba_4 + ba_5) / apps END AS mm_pct,
       (CASE WHEN apps > 0 THEN 100.0 * (ba_4 + ba_5) / apps END)
         - (CASE WHEN mkt_apps > 0 THEN 100.0 * (mkt_ba_4 + mkt_ba_5) / mkt_apps END) AS delta_mm_ppt,
       {_sup('d_black', 'a_black')} AS black_rate, {_sup('d_white', 'a_white')} AS white_rate,
       {_sup('d_black', 'a_black')} - {_sup('d_white', 'a_white')} AS bw_gap_ppt,
       100.0 * exempt_n / greatest(1, apps) AS exempt_pct"""

LENDER_MARKET_GAPS_SQL = f"""
WITH {_LENDER_TOTALS_CTE}
SELECT {_GAP_COLUMNS} FROM tot WHERE apps >= 25"""

LENDER_TOPK_SQL = f"""
WITH {_LENDER_TOTALS_CTE}
SELECT lei, CAST(apps AS BIGINT) AS apps, CASE WHEN apps > 0 THEN 100.0 * (ba_4 + ba_5) / apps END AS mm_pct,
       {_sup('den', 'apps')} AS denial_rate_pct
FROM tot WHERE apps >= 25 ORDER BY apps DESC, lei ASC LIMIT 500"""

_PROFILE_ROWS = " UNION ALL ".join(
    [f"SELECT 'band' AS kind, '{k}' AS item, {_sup(f'ba_{k}', 'apps')} AS lender_value, "
     f"{_sup(f'mkt_ba_{k}', 'mkt_apps')} AS market_value FROM one" for k in range(1, 6)]
    + [f"SELECT 'group', '{g}', {_sup(f'd_{g}', f'a_{g}')}, {_sup(f'mkt_d_{g}', f'mkt_a_{g}')} FROM one"
       for g in GROUP_ORDER if g != "unknown"])

LENDER_MARKET_PROFILE_SQL = f"""
WITH {_LENDER_TOTALS_CTE},
one AS (SELECT * FROM tot ORDER BY apps DESC, lei ASC LIMIT 1)
SELECT kind, item, lender_value, market_value FROM ({_PROFILE_ROWS})"""
