"""Geographic screens: volumes by tract minority band and income quintile, the
majority-minority tract lender screen, and county denial gaps.

Register rows meet the tract dimension, which Spark broadcasts while it is small. The lender screen is one aggregation by
(year, lender, county); county market shares and lender roll-ups are computed
on that aggregate, not on the rows.
"""

from pyspark.sql import DataFrame, Window, functions as F

from lendlens.functions.derive import decided_non_business, derive_register
from lendlens.functions.stats import suppressed_pct
from lendlens.functions.text import clean, is_missing
from lendlens.plans.common import with_institution
from lendlens.plans.denials import DEFAULT_YEAR, universe
from lendlens.sources.tracts import tract_dimension
from lendlens.functions import reference_sql as R


def tract_rows(register: DataFrame, census_tracts: DataFrame, year: str, how: str = "inner") -> DataFrame:
    """Decision-universe rows of ``year`` joined to the tract dimension on tract11."""
    rows = universe(register, year)
    return rows.join(tract_dimension(census_tracts), "tract11", how)


def _volume_measures():
    return [
        F.count(F.lit(1)).alias("apps"),
        F.sum("is_denied").cast("long").alias("denials"),
        F.sum("is_originated").cast("long").alias("originations"),
    ]


def volume_by_minority_band(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = tract_rows(register, census_tracts, year).where(F.col("minority_band").isNotNull())
    agg = (rows.groupBy("minority_band", "band_order")
           .agg(*_volume_measures(),
                F.coalesce(F.sum(F.when(F.col("is_originated") == 1, F.col("loan_amount_n"))), F.lit(0.0))
                .alias("orig_volume")))
    return agg.select("minority_band", "band_order", "apps", "denials", "originations", "orig_volume",
                      (F.lit(100.0) * F.col("denials") / F.col("apps")).alias("denial_rate_pct"))


def volume_by_income_quintile(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = tract_rows(register, census_tracts, year).where(F.col("income_quintile_state").isNotNull())
    agg = rows.groupBy(F.col("income_quintile_state").alias("income_quintile")).agg(*_volume_measures())
    return agg.select("income_quintile", "apps", "denials", "originations",
                      (F.lit(100.0) * F.col("denials") / F.col("apps")).alias("denial_rate_pct"))


def mmt_screen(rows: DataFrame, roster: DataFrame, min_rows: int = 500) -> DataFrame:
    """Lender screen over tract-joined rows carrying ``activity_year``.

    actual = share of the lender's rows in majority-minority tracts; expected =
    the same share predicted from the lender's county mix and each county's
    market share; ratio = actual / expected.
    """
    mmt = F.coalesce(F.col("minority_pct") >= 50, F.lit(False))
    cells = (rows.groupBy("activity_year", "lei", "county_code")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(mmt, 1).otherwise(0)).alias("m")))
    county = Window.partitionBy("activity_year", "county_code")
    cells = cells.withColumn("_share", F.when(F.col("county_code").isNotNull(),
                                              F.sum("m").over(county) / F.sum("n").over(county)))
    lenders = (cells.groupBy("activity_year", "lei")
               .agg(F.sum("n").alias("applications"), F.sum("m").alias("_m"),
                    F.sum(F.when(F.col("county_code").isNotNull(), F.col("n") * F.col("_share"))).alias("_exp_num"),
                    F.sum(F.when(F.col("county_code").isNotNull(), F.col("n"))).alias("_exp_den"))
               .where(F.col("applications") >= min_rows))
    actual = F.lit(100.0) * F.col("_m") / F.col("applications")
    expected = F.when(F.col("_exp_den") > 0, F.lit(100.0) * F.col("_exp_num") / F.col("_exp_den"))
    out = lenders.select("activity_year", "lei", F.col("applications").cast("long").alias("applications"),
                         actual.alias("actual_pct"), expected.alias("expected_pct"))
    out = out.withColumn("ratio", F.when(F.col("expected_pct") != 0, F.col("actual_pct") / F.col("expected_pct")))
    out = with_institution(out, roster)
    return out.select("activity_year", "lei", "institution", "applications", "actual_pct", "expected_pct", "ratio")


def lender_mmt_screen(register: DataFrame, census_tracts: DataFrame, roster: DataFrame,
                      year: str = DEFAULT_YEAR, min_rows: int = 500) -> DataFrame:
    rows = tract_rows(register, census_tracts, year).withColumn("activity_year", F.lit(year))
    return mmt_screen(rows, roster, min_rows).drop("activity_year")


def lender_mmt_screen_by_year(register: DataFrame, census_tracts: DataFrame, roster: DataFrame,
                              min_rows: int = 500) -> DataFrame:
    rows = (derive_register(register).where(decided_non_business())
            .withColumn("activity_year", clean("activity_year"))
            .where(F.col("activity_year").isNotNull()))
    rows = rows.join(tract_dimension(census_tracts), "tract11", "inner")
    return mmt_screen(rows, roster, min_rows)


def county_denial_gaps(register: DataFrame, year: str = DEFAULT_YEAR, min_apps: int = 250, top: int = 100) -> DataFrame:
    rows = universe(register, year).where(~is_missing("county_code") & F.col("group_re").isin("white", "black", "hispanic"))
    cells = (rows.groupBy(clean("county_code").alias("county"), F.col("group_re").alias("grp"))
             .agg(F.count(F.lit(1)).alias("apps"), F.sum("is_denied").cast("long").alias("den"))
             .where(F.col("apps") >= min_apps))
    w = Window.partitionBy("county")
    white_apps = F.max(F.when(F.col("grp") == "white", F.col("apps"))).over(w)
    white_den = F.max(F.when(F.col("grp") == "white", F.col("den"))).over(w)
    cells = cells.select("*", white_apps.alias("_wa"), white_den.alias("_wd"))
    gaps = cells.where((F.col("grp") != "white") & (F.col("_wd") > 0))
    group_rate = F.lit(100.0) * F.col("den") / F.col("apps")
    white_rate = F.lit(100.0) * F.col("_wd") / F.col("_wa")
    out = gaps.select("county", "grp", group_rate.alias("group_rate_pct"), white_rate.alias("white_rate_pct"),
                      (group_rate / white_rate).alias("ratio"), F.col("apps").alias("group_apps"))
    return out.orderBy(F.col("ratio").desc(), "county", "grp").limit(top)


def application_flow_by_band(register: DataFrame, census_tracts: DataFrame, tract_housing: DataFrame,
                             year: str = DEFAULT_YEAR) -> DataFrame:
    """Applications per thousand owner-occupied housing units by tract minority band.

    Tracts without applications count too, so a band that no lender serves shows 0.
    Tracts without a known number of units are left out with their applications.
    """
    apps = universe(register, year).groupBy("tract11").agg(F.count(F.lit(1)).alias("_apps"))
    housing = tract_housing.where("owner_occupied_units >= 0")
    tracts = (tract_dimension(census_tracts).where("minority_band is not null").select("tract11", "minority_band", "band_order")
              .join(housing, "tract11").join(apps, "tract11", "left"))
    bands = tracts.groupBy("minority_band", "band_order").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("owner_occupied_units").alias("owner_units"),
        F.coalesce(F.sum("_apps"), F.lit(0)).cast("long").alias("applications"))
    return bands.withColumn("apps_per_1000", F.when(F.col("owner_units") > 0, F.lit(1000.0) * F.col("applications") / F.col("owner_units")))


PEER_GROUPS = ("white", "black", "hispanic")
PEER_MEASURES = ["apps"] + [f"{k}_{g}" for g in PEER_GROUPS for k in ("a", "d")]


def lender_county_peer_gap(register: DataFrame, roster: DataFrame, year: str = DEFAULT_YEAR,
                           min_apps: int = 25) -> DataFrame:
    """Per lender and county: the lender's Black-white and Hispanic-white denial-rate
    gaps beside the same gaps of all other lenders in the county.

    ``excess_*`` is the lender's gap minus its peers' gap, in percentage points.
    Rates on fewer than 10 applications are suppressed, and so is every gap
    built on them. Lender-county cells with fewer than ``min_apps`` decided
    applications are left out; their rows still count for the peers of others.
    """
    rows = universe(register, year).where(~is_missing("county_code"))
    denied = F.col("is_denied") == 1
    measures = [F.count(F.lit(1)).alias("apps")]
    for g in PEER_GROUPS:
        is_g = F.col("group_re") == g
        measures += [F.sum(F.when(is_g, 1).otherwise(0)).alias(f"a_{g}"),
                     F.sum(F.when(is_g & denied, 1).otherwise(0)).alias(f"d_{g}")]
    cells = rows.groupBy(clean("county_code").alias("county"), "lei").agg(*measures)
    # Peers: the county totals less the lender's own cell, from a window over
    # the per-lender cells of each county (not over register rows).
    county = Window.partitionBy("county")
    cells = cells.select("county", "lei", *PEER_MEASURES,
                         *[(F.sum(c).over(county) - F.col(c)).alias(f"peer_{c}") for c in PEER_MEASURES])
    cells = cells.where(F.col("apps") >= min_apps)

    def rate(prefix: str, g: str):
        return suppressed_pct(F.col(f"{prefix}d_{g}"), F.col(f"{prefix}a_{g}"))

    out = cells.select(
        "county", "lei", F.col("apps").cast("long").alias("applications"),
        F.col("peer_apps").cast("long").alias("peer_applications"),
        *[rate(p, g).alias(f"{'peer_' if p else ''}{g}_rate") for p in ("", "peer_") for g in PEER_GROUPS])
    for g in ("black", "hispanic"):
        out = (out.withColumn(f"{g}_gap", F.col(f"{g}_rate") - F.col("white_rate"))
               .withColumn(f"peer_{g}_gap", F.col(f"peer_{g}_rate") - F.col("peer_white_rate"))
               .withColumn(f"excess_{g}", F.col(f"{g}_gap") - F.col(f"peer_{g}_gap")))
    out = with_institution(out, roster)
    return out.select("county", "lei", "institution", "applications", "peer_applications",
                      *[f"{g}_rate" for g in PEER_GROUPS], *[f"peer_{g}_rate" for g in PEER_GROUPS],
                      "black_gap", "peer_black_gap", "excess_black",
                      "hispanic_gap", "peer_hispanic_gap", "excess_hispanic")


# Reference SQL (DuckDB, default year) stating what each table above returns.

_TRACT_JOIN_CTE = (f"d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)}), "
                   f"t AS ({R.TRACT_DIMENSION_SQL}), j AS (SELECT u.*, t.minority_pct, t.minority_band, t.band_order, "
                   f"t.income_quintile_state FROM u JOIN t ON u.tract11 = t.tract11)")

VOLUME_BY_MINORITY_BAND_SQL = f"""
WITH {_TRACT_JOIN_CTE}
SELECT minority_band, band_order, CAST(count(*) AS BIGINT) AS apps, CAST(sum(is_denied) AS BIGINT) AS denials,
       CAST(sum(is_originated) AS BIGINT) AS originations,
       coalesce(sum(CASE WHEN is_originated = 1 THEN loan_amount_n END), 0.0) AS orig_volume,
       100.0 * sum(is_denied) / count(*) AS denial_rate_pct
FROM j WHERE minority_band IS NOT NULL GROUP BY 1, 2"""

VOLUME_BY_INCOME_QUINTILE_SQL = f"""
WITH {_TRACT_JOIN_CTE}
SELECT income_quintile_state AS income_quintile, CAST(count(*) AS BIGINT) AS apps,
       CAST(sum(is_denied) AS BIGINT) AS denials, CAST(sum(is_originated) AS BIGINT) AS originations,
       100.0 * sum(is_denied) / count(*) AS denial_rate_pct
FROM j WHERE income_quintile_state IS NOT NULL GROUP BY 1"""


def _screen_sql(rows_cte: str, year_key: bool) -> str:
    yk = "activity_year, " if year_key else ""
    yj = "c.activity_year IS NOT DISTINCT FROM s.activity_year AND " if year_key else ""
    out_year = "l.activity_year, " if year_key else ""
    return f"""
WITH {rows_cte},
cells AS (SELECT {yk}lei, county_code, count(*) AS n,
                 sum(CASE WHEN coalesce(minority_pct >= 50, false) THEN 1 ELSE 0 END) AS m FROM j GROUP BY ALL),
shares AS (SELECT {yk}county_code, sum(m)::DOUBLE / sum(n) AS share FROM cells WHERE county_code IS NOT NULL GROUP BY ALL),
l AS (SELECT {yk.replace('activity_year', 'c.activity_year')}c.lei, sum(n) AS apps, sum(m) AS mm,
             sum(CASE WHEN c.county_code IS NOT NULL THEN n * share END) AS en,
             sum(CASE WHEN c.county_code IS NOT NULL THEN n END) AS ed
      FROM cells c LEFT JOIN shares s ON {yj}c.county_code = s.county_code
      GROUP BY ALL HAVING sum(n) >= 500),
names AS (SELECT lei, name FROM lender_roster WHERE name IS NOT NULL AND name <> '')
SELECT {out_year}l.lei, coalesce(names.name, l.lei) AS institution, CAST(apps AS BIGINT) AS applications,
       100.0 * mm / apps AS actual_pct,
       CASE WHEN ed > 0 THEN 100.0 * en / ed END AS expected_pct,
       CASE WHEN ed > 0 AND en <> 0 THEN (100.0 * mm / apps) / (100.0 * en / ed) END AS ratio
FROM l LEFT JOIN names ON names.lei = l.lei"""


LENDER_MMT_SCREEN_SQL = _screen_sql(_TRACT_JOIN_CTE, False)

LENDER_MMT_SCREEN_BY_YEAR_SQL = _screen_sql(
    f"d AS ({R.DERIVED_REGISTER_SQL}), "
    f"u AS (SELECT * REPLACE ({R.clean('activity_year')} AS activity_year) FROM d "
    f"WHERE in_decision = 1 AND {R.not_business()} AND {R.clean('activity_year')} IS NOT NULL), "
    f"t AS ({R.TRACT_DIMENSION_SQL}), j AS (SELECT u.*, t.minority_pct FROM u JOIN t ON u.tract11 = t.tract11)", True)

COUNTY_DENIAL_GAPS_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)}),
c AS (SELECT {R.clean('county_code')} AS county, group_re AS grp, count(*) AS apps, sum(is_denied) AS den
      FROM u WHERE NOT {R.missing('county_code')} AND group_re IN ('white', 'black', 'hispanic')
      GROUP BY ALL HAVING count(*) >= 250),
w AS (SELECT county, apps AS wa, den AS wd FROM c WHERE grp = 'white' AND den > 0)
SELECT c.county, c.grp, 100.0 * den / apps AS group_rate_pct, 100.0 * wd / wa AS white_rate_pct,
       (100.0 * den / apps) / (100.0 * wd / wa) AS ratio, CAST(apps AS BIGINT) AS group_apps
FROM c JOIN w ON c.county = w.county WHERE c.grp <> 'white'
ORDER BY ratio DESC, county, grp LIMIT 100"""


LENDER_COUNTY_PEER_GAP_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)}),
c AS (SELECT {R.clean('county_code')} AS county, lei, count(*) AS apps,
             {', '.join(f"count(*) FILTER (WHERE group_re = '{g}') AS a_{g}, count(*) FILTER (WHERE group_re = '{g}' AND is_denied = 1) AS d_{g}" for g in PEER_GROUPS)}
      FROM u WHERE NOT {R.missing('county_code')} GROUP BY 1, 2),
p AS (SELECT *, {', '.join(f"sum({c}) OVER (PARTITION BY county) - {c} AS peer_{c}" for c in PEER_MEASURES)} FROM c),
r AS (SELECT county, lei, CAST(apps AS BIGINT) AS applications, CAST(peer_apps AS BIGINT) AS peer_applications,
             {', '.join(f"CASE WHEN a_{g} >= 10 THEN 100.0 * d_{g} / a_{g} END AS {g}_rate" for g in PEER_GROUPS)},
             {', '.join(f"CASE WHEN peer_a_{g} >= 10 THEN 100.0 * peer_d_{g} / peer_a_{g} END AS peer_{g}_rate" for g in PEER_GROUPS)}
      FROM p WHERE apps >= 25),
n AS (SELECT lei AS name_key, name FROM lender_roster WHERE name IS NOT NULL AND name <> '')
SELECT county, r.lei, coalesce(n.name, r.lei) AS institution, applications, peer_applications,
       white_rate, black_rate, hispanic_rate, peer_white_rate, peer_black_rate, peer_hispanic_rate,
       black_rate - white_rate AS black_gap, peer_black_rate - peer_white_rate AS peer_black_gap,
       (black_rate - white_rate) - (peer_black_rate - peer_white_rate) AS excess_black,
       hispanic_rate - white_rate AS hispanic_gap, peer_hispanic_rate - peer_white_rate AS peer_hispanic_gap,
       (hispanic_rate - white_rate) - (peer_hispanic_rate - peer_white_rate) AS excess_hispanic
FROM r LEFT JOIN n ON r.lei = n.name_key"""

APPLICATION_FLOW_BY_BAND_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
     a AS (SELECT tract11, count(*) AS apps FROM d WHERE {R.universe(DEFAULT_YEAR)} GROUP BY 1)
SELECT minority_band, band_order, count(*) AS tracts, CAST(sum(owner_occupied_units) AS BIGINT) AS owner_units,
       CAST(coalesce(sum(apps), 0) AS BIGINT) AS applications,
       1000.0 * coalesce(sum(apps), 0) / nullif(sum(owner_occupied_units), 0) AS apps_per_1000
FROM ({R.TRACT_DIMENSION_SQL}) t JOIN tract_housing h USING (tract11) LEFT JOIN a USING (tract11)
WHERE minority_band IS NOT NULL AND owner_occupied_units >= 0 GROUP BY 1, 2"""
