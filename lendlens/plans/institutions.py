"""Lender-level tables: largest lenders, pricing exemption, purchaser channels,
underwriting systems, county concentration and lender group mix.

Counts per lender are hash aggregates with map-side combining, so a lender that
files a large share of all records costs no more than any other; rankings run
on the aggregated rows.
"""

from pyspark.sql import DataFrame, Window, functions as F

from lendlens.functions.derive import derive_register, year_is
from lendlens.functions.stats import pct, suppressed_pct
from lendlens.functions.text import clean, code_or_missing, file_stem, is_missing
from lendlens.plans.common import with_institution
from lendlens.plans.denials import DEFAULT_YEAR, universe
from lendlens.sources.tracts import tract_dimension
from lendlens.functions import reference_sql as R


def top_lenders(register: DataFrame, roster: DataFrame, year: str = DEFAULT_YEAR, top: int = 50) -> DataFrame:
    rows = universe(register, year)
    agg = (rows.groupBy("lei")
           .agg(F.count(F.lit(1)).alias("applications"),
                F.sum("is_originated").cast("long").alias("originations"),
                F.sum("is_denied").cast("long").alias("denials"),
                F.coalesce(F.sum(F.when(F.col("is_originated") == 1, F.col("loan_amount_n"))), F.lit(0.0)).alias("_vol"),
                F.avg("pricing_exempt").alias("_ex")))
    best = agg.orderBy(F.col("applications").desc(), F.col("lei").asc()).limit(top)
    best = with_institution(best, roster)
    return best.select("lei", "institution", "applications", "originations", "denials",
                       (F.col("_vol") / 1e9).alias("volume_bn"), (F.col("_ex") * 100.0).alias("exempt_pct"),
                       (F.lit(100.0) * F.col("denials") / F.col("applications")).alias("denial_rate_pct"))


def lender_file_records(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Records and exempt records of ``year`` per lender file stem (all actions)."""
    rows = derive_register(register).where(year_is(year))
    return (rows.groupBy(file_stem("source_file").alias("lei"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("pricing_exempt").cast("long").alias("exempt")))


def exemption_summary(register: DataFrame, year: str = DEFAULT_YEAR, min_records: int = 25) -> DataFrame:
    per = lender_file_records(register, year)
    sized = F.col("records") >= min_records
    exempt_pct = F.lit(100.0) * F.col("exempt") / F.col("records")
    agg = per.agg(
        F.sum(F.when(sized, 1).otherwise(0)).cast("double").alias("institutions_25plus"),
        F.sum(F.when(sized & (F.round(exempt_pct, 1) > 50), 1).otherwise(0)).cast("double").alias("mostly_exempt"),
        (F.lit(100.0) * F.sum("exempt") / F.sum("records")).alias("exempt_pct_all_records"),
    )
    return agg.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
          for m in ("institutions_25plus", "mostly_exempt", "exempt_pct_all_records")])).alias("r")
    ).select("r.metric", "r.value")


def exemption_by_lender(register: DataFrame, roster: DataFrame, year: str = DEFAULT_YEAR,
                        min_records: int = 25, top: int = 200) -> DataFrame:
    per = lender_file_records(register, year).where(F.col("records") >= min_records)
    per = per.withColumn("exempt_pct", F.lit(100.0) * F.col("exempt") / F.col("records"))
    best = per.orderBy(F.col("exempt_pct").desc(), F.col("records").desc(), F.col("lei").asc()).limit(top)
    return with_institution(best, roster).select("lei", "institution", "records", "exempt_pct")


def purchaser_channel_pct(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = derive_register(register).where(year_is(year) & (F.col("is_originated") == 1))
    counts = (rows.groupBy(code_or_missing("purchaser_type").alias("purchaser"), F.col("group_re").alias("grp"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select("purchaser", "grp", "n", pct(F.col("n"), F.sum("n").over(Window.partitionBy("grp"))).alias("pct"))


def aus_usage(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    rows = universe(register, year)
    agg = (rows.groupBy(code_or_missing("aus_1").alias("aus"))
           .agg(F.count(F.lit(1)).alias("applications"), F.sum("is_denied").alias("_den")))
    return agg.select("aus", "applications", (F.lit(100.0) * F.col("_den") / F.col("applications")).alias("denial_rate_pct"))


def county_lender_cells(register: DataFrame, year: str) -> DataFrame:
    rows = universe(register, year).where(~is_missing("county_code"))
    return rows.groupBy(clean("county_code").alias("county"), "lei").agg(F.count(F.lit(1)).alias("n"))


def hhi_of(cells: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index per county from (county, lender, n) cells."""
    n = F.col("n").cast("double")
    return (cells.groupBy("county")
            .agg(F.sum(n * n).alias("_sq"), F.sum("n").alias("applications"))
            .select("county", (F.lit(10000.0) * F.col("_sq") / (F.col("applications").cast("double") ** 2)).alias("hhi"),
                    F.col("applications").cast("long").alias("applications")))


def county_hhi(register: DataFrame, year: str = DEFAULT_YEAR, min_apps: int = 500, top: int = 100) -> DataFrame:
    hhi = hhi_of(county_lender_cells(register, year)).where(F.col("applications") >= min_apps)
    return hhi.orderBy(F.col("hhi").desc(), F.col("county").asc()).limit(top)


def lender_group_mix(register: DataFrame, roster: DataFrame, year: str = DEFAULT_YEAR, top: int = 25) -> DataFrame:
    rows = universe(register, year)
    cells = rows.groupBy("lei", F.col("group_re").alias("grp")).agg(F.count(F.lit(1)).alias("n")).cache()
    lenders = cells.groupBy("lei").agg(F.sum("n").alias("_rows"))
    best = lenders.where(F.col("lei").isNotNull()).orderBy(F.col("_rows").desc(), F.col("lei").asc()).limit(top)
    top_cells = cells.join(F.broadcast(best), "lei", "inner")
    top_cells = with_institution(top_cells, roster).select(
        "lei", "institution", "grp", "n", (F.lit(100.0) * F.col("n") / F.col("_rows")).alias("pct"))
    market = cells.groupBy("grp").agg(F.sum("n").alias("n"))
    market = market.select(F.lit(None).cast("string").alias("lei"), F.lit("MARKET OVERALL").alias("institution"),
                           "grp", F.col("n").cast("long").alias("n"),
                           pct(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("pct"))
    return top_cells.unionByName(market)


def county_market_summary(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Per county: size, lender count, concentration, group denial rates, MMT share."""
    tracts = tract_dimension(census_tracts).select("tract11", F.lit(1).alias("_matched"), "minority_pct")
    rows = universe(register, year).where(~is_missing("county_code"))
    rows = rows.join(tracts, "tract11", "left")
    measures = [F.count(F.lit(1)).alias("n")]
    for g in ("white", "black", "hispanic"):
        is_g = F.col("group_re") == g
        measures += [F.sum(F.when(is_g, 1).otherwise(0)).alias(f"a_{g}"),
                     F.sum(F.when(is_g, F.col("is_denied")).otherwise(0)).alias(f"d_{g}")]
    measures += [F.sum(F.coalesce(F.col("_matched"), F.lit(0))).alias("matched"),
                 F.sum(F.when(F.col("minority_pct") >= 50, 1).otherwise(0)).alias("mmt")]
    cells = rows.groupBy(clean("county_code").alias("county"), "lei").agg(*measures)
    n = F.col("n").cast("double")
    county = cells.groupBy("county").agg(
        F.sum("n").cast("long").alias("applications"),
        F.count("lei").alias("lenders"),
        F.sum(n * n).alias("_sq"),
        *[F.sum(f"{k}_{g}").alias(f"{k}_{g}") for g in ("white", "black", "hispanic") for k in ("a", "d")],
        F.sum("matched").alias("matched"), F.sum("mmt").alias("mmt"),
    )
    return county.select(
        "county", "applications", "lenders",
        (F.lit(10000.0) * F.col("_sq") / (F.col("applications").cast("double") ** 2)).alias("hhi"),
        *[suppressed_pct(F.col(f"d_{g}"), F.col(f"a_{g}")).alias(f"{g}_rate") for g in ("white", "black", "hispanic")],
        pct(F.col("mmt"), F.col("matched")).alias("mmt_pct"),
    )


def lender_exemption_trend(register: DataFrame) -> DataFrame:
    """Records and exempt share per lender file and year, with the change since
    the lender's nearest earlier year."""
    rows = derive_register(register)
    per = (rows.groupBy(file_stem("source_file").alias("lei"), clean("activity_year").alias("activity_year"))
           .agg(F.count(F.lit(1)).alias("records"), F.avg("pricing_exempt").alias("_ex")))
    per = per.withColumn("exempt_pct", F.col("_ex") * 100.0)
    known = F.col("activity_year").isNotNull()
    w = Window.partitionBy("lei", known).orderBy("activity_year")
    change = F.when(known, F.col("exempt_pct") - F.lag("exempt_pct").over(w))
    return per.select("lei", "activity_year", "records", "exempt_pct", change.alias("change_ppt"))


# Reference SQL (DuckDB, default year) stating what each table above returns.

_U_CTE = f"d AS ({R.DERIVED_REGISTER_SQL}), u AS (SELECT * FROM d WHERE {R.universe(DEFAULT_YEAR)})"
_NAMES_CTE = "names AS (SELECT lei AS name_key, name FROM lender_roster WHERE name IS NOT NULL AND name <> '')"
_FILE_CTE = (f"d AS ({R.DERIVED_REGISTER_SQL}), f AS (SELECT {R.file_stem()} AS lei, count(*) AS records, "
             f"sum(pricing_exempt) AS exempt FROM d WHERE {R.year_is(DEFAULT_YEAR)} GROUP BY 1)")

TOP_LENDERS_SQL = f"""
WITH {_U_CTE}, {_NAMES_CTE},
a AS (SELECT lei, count(*) AS applications, sum(is_originated) AS originations, sum(is_denied) AS denials,
             coalesce(sum(CASE WHEN is_originated = 1 THEN loan_amount_n END), 0.0) AS vol,
             avg(pricing_exempt::DOUBLE) AS ex
      FROM u GROUP BY lei ORDER BY applications DESC, lei ASC LIMIT 50)
SELECT lei, coalesce(names.name, lei) AS institution, CAST(applications AS BIGINT) AS applications,
       CAST(originations AS BIGINT) AS originations, CAST(denials AS BIGINT) AS denials, vol / 1e9 AS volume_bn,
       ex * 100.0 AS exempt_pct, 100.0 * denials / applications AS denial_rate_pct
FROM a LEFT JOIN names ON names.name_key = a.lei"""

EXEMPTION_SUMMARY_SQL = f"""
WITH {_FILE_CTE}
SELECT 'institutions_25plus' AS metric, CAST(count(*) FILTER (WHERE records >= 25) AS DOUBLE) AS value FROM f
UNION ALL
SELECT 'mostly_exempt', CAST(count(*) FILTER (WHERE records >= 25 AND round(100.0 * exempt / records, 1) > 50) AS DOUBLE) FROM f
UNION ALL
SELECT 'exempt_pct_all_records', 100.0 * sum(exempt) / sum(records) FROM f"""

EXEMPTION_BY_LENDER_SQL = f"""
WITH {_FILE_CTE}, {_NAMES_CTE},
r AS (SELECT lei, records, 100.0 * exempt / records AS exempt_pct FROM f WHERE records >= 25
      ORDER BY exempt_pct DESC, records DESC, lei ASC LIMIT 200)
SELECT lei, coalesce(names.name, lei) AS institution, CAST(records AS BIGINT) AS records, exempt_pct
FROM r LEFT JOIN names ON names.name_key = r.lei"""

PURCHASER_CHANNEL_PCT_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
r AS (SELECT CASE WHEN {R.missing('purchaser_type')} THEN '(missing)' ELSE {R.clean('purchaser_type')} END AS purchaser,
             group_re AS grp FROM d WHERE {R.year_is(DEFAULT_YEAR)} AND is_originated = 1)
SELECT purchaser, grp, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY grp) AS pct
FROM r GROUP BY purchaser, grp"""

AUS_USAGE_SQL = f"""
WITH {_U_CTE}
SELECT CASE WHEN {R.missing('aus_1')} THEN '(missing)' ELSE {R.clean('aus_1')} END AS aus,
       CAST(count(*) AS BIGINT) AS applications, 100.0 * sum(is_denied) / count(*) AS denial_rate_pct
FROM u GROUP BY 1"""

_CELLS_CTE = (f"{_U_CTE}, cells AS (SELECT {R.clean('county_code')} AS county, lei, count(*) AS n FROM u "
              f"WHERE NOT {R.missing('county_code')} GROUP BY ALL)")

COUNTY_HHI_SQL = f"""
WITH {_CELLS_CTE}
SELECT county, 10000.0 * sum(n::DOUBLE * n) / (sum(n)::DOUBLE * sum(n)) AS hhi, CAST(sum(n) AS BIGINT) AS applications
FROM cells GROUP BY county HAVING sum(n) >= 500 ORDER BY hhi DESC, county ASC LIMIT 100"""

LENDER_GROUP_MIX_SQL = f"""
WITH {_U_CTE}, {_NAMES_CTE},
c AS (SELECT lei, group_re AS grp, count(*) AS n FROM u GROUP BY ALL),
top AS (SELECT lei, sum(n) AS rows FROM c WHERE lei IS NOT NULL GROUP BY lei ORDER BY rows DESC, lei ASC LIMIT 25)
SELECT c.lei, coalesce(names.name, c.lei) AS institution, grp, CAST(n AS BIGINT) AS n, 100.0 * n / rows AS pct
FROM c JOIN top ON c.lei = top.lei LEFT JOIN names ON names.name_key = c.lei
UNION ALL
SELECT NULL, 'MARKET OVERALL', grp, CAST(sum(n) AS BIGINT), 100.0 * sum(n) / sum(sum(n)) OVER () FROM c GROUP BY grp"""

COUNTY_MARKET_SUMMARY_SQL = f"""
WITH {_U_CTE}, t AS ({R.TRACT_DIMENSION_SQL}),
j AS (SELECT u.*, t.tract11 AS matched, t.minority_pct FROM u LEFT JOIN t ON u.tract11 = t.tract11
      WHERE NOT {R.missing('u.county_code')}),
cl AS (SELECT {R.clean('county_code')} AS county, lei, count(*) AS n FROM j GROUP BY ALL),
hh AS (SELECT county, 10000.0 * sum(n::DOUBLE * n) / (sum(n)::DOUBLE * sum(n)) AS hhi FROM cl GROUP BY county)
SELECT {R.clean('county_code')} AS county, CAST(count(*) AS BIGINT) AS applications, CAST(count(DISTINCT lei) AS BIGINT) AS lenders,
       any_value(hh.hhi) AS hhi,
       CASE WHEN count(*) FILTER (WHERE group_re = 'white') >= 10 THEN 100.0 * count(*) FILTER (WHERE group_re = 'white' AND is_denied = 1) / count(*) FILTER (WHERE group_re = 'white') END AS white_rate,
       CASE WHEN count(*) FILTER (WHERE group_re = 'black') >= 10 THEN 100.0 * count(*) FILTER (WHERE group_re = 'black' AND is_denied = 1) / count(*) FILTER (WHERE group_re = 'black') END AS black_rate,
       CASE WHEN count(*) FILTER (WHERE group_re = 'hispanic') >= 10 THEN 100.0 * count(*) FILTER (WHERE group_re = 'hispanic' AND is_denied = 1) / count(*) FILTER (WHERE group_re = 'hispanic') END AS hispanic_rate,
       CASE WHEN count(matched) > 0 THEN 100.0 * count(*) FILTER (WHERE minority_pct >= 50) / count(matched) END AS mmt_pct
FROM j LEFT JOIN hh ON hh.county = {R.clean('j.county_code')} GROUP BY 1"""

LENDER_EXEMPTION_TREND_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
p AS (SELECT {R.file_stem()} AS lei, {R.clean('activity_year')} AS activity_year, count(*) AS records,
             100.0 * avg(pricing_exempt::DOUBLE) AS exempt_pct FROM d GROUP BY 1, 2)
SELECT lei, activity_year, CAST(records AS BIGINT) AS records, exempt_pct,
       CASE WHEN activity_year IS NOT NULL THEN exempt_pct - lag(exempt_pct) OVER (
            PARTITION BY lei, activity_year IS NULL ORDER BY activity_year) END AS change_ppt
FROM p"""
