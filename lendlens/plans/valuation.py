"""Valuation: appraisals below contract price by tract and county, against tract
demographics, the denial record and the appraisal channel.

The aggregate table's series are chosen by name patterns over its distinct
series (a handful of names, decided on the driver). Tract and county frames are
per (geography, year) aggregates; global statistics such as the latest year or
the median used to detect a 0-1 scale are scalar aggregates, never row pulls.
"""

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from lendlens.operators.regression import fit_logistic
from lendlens.plans.denials import DEFAULT_YEAR, denial_reason_any_slot
from lendlens.sources.appraisal import appraisal_aggregate_load, appraisal_record_load
from lendlens.sources.tracts import tract_dimension
from lendlens.functions.codes import MINORITY_BANDS
from lendlens.functions import reference_sql as R
from lendlens.sources.appraisal import APPRAISAL_AGGREGATE_LOAD_SQL, APPRAISAL_RECORD_LOAD_SQL

BELOW_PATTERNS = [r"below.*contract", r"contract.*below", r"under.*contract"]
COUNT_PATTERNS = [r"^count", r"number", r"volume", r"total.*appraisal"]
NO_COUNT_SERIES = "(none - unweighted means)"
OVERALL_GROUP = r"(?i)(^$|^no characteristic$|\b(all|total|none)\b)"


def _choose(series: list[str], patterns: list[str]) -> str | None:
    hits = [s for s in series if any(re.search(p, s, re.IGNORECASE) for p in patterns)]
    if not hits:
        return None
    shares = [s for s in hits if "share" in s.lower()]
    pool = shares or hits
    return sorted(pool, key=lambda s: (len(s), s))[0]


def choose_series(aggregates: DataFrame) -> tuple[str | None, str | None]:
    """(below-contract series, count series) among the distinct series names."""
    names = [r["series"] for r in aggregates.select("series").distinct().collect()]
    return _choose(names, BELOW_PATTERNS), _choose(names, COUNT_PATTERNS)


def valuation_series_used(stats: DataFrame) -> DataFrame:
    below, count = choose_series(appraisal_aggregate_load(stats))
    return stats.sparkSession.createDataFrame(
        [("below_contract", below), ("count", count if count is not None else NO_COUNT_SERIES)],
        "concept string, series string")


def _overall_purchase_rows(rows: DataFrame) -> DataFrame:
    rows = rows.where(F.col("group_name").rlike(OVERALL_GROUP))
    purchase = F.coalesce(F.lower("purpose").contains("purchase"), F.lit(False))
    # Each channel decides for itself whether it reports purchases apart.
    apart = [r["channel"] for r in rows.where(purchase).select("channel").distinct().collect()]
    return rows.where(purchase | ~F.col("channel").isin(apart))


def _frame(aggregates: DataFrame, geo_len: int, keys: list[str], below: str, count: str | None) -> DataFrame:
    chosen = [below] + ([count] if count else [])
    rows = aggregates.where((F.length("geoid") == geo_len) & F.col("series").isin(*chosen))
    rows = _overall_purchase_rows(rows)
    n_expr = F.avg(F.when(F.col("series") == count, F.col("value"))) if count else F.lit(None).cast("double")
    return rows.groupBy(*keys).agg(F.avg(F.when(F.col("series") == below, F.col("value"))).alias("below_pct"),
                                   n_expr.alias("n_appraisals"))


def tract_frame_and_latest(aggregates: DataFrame, below: str | None, count: str | None) -> tuple[DataFrame, int | None]:
    """Enterprise below-contract share and appraisal count per (tract, year), and
    the frame's latest year.

    Shares are put on a 0-100 scale when the median share is at most 1; the
    median and the latest year come from one scalar aggregate.
    """
    spark = aggregates.sparkSession
    if below is None:
        return spark.createDataFrame([], "geoid string, year int, below_pct double, n_appraisals double"), None
    frame = _frame(aggregates.where(F.col("channel") == "enterprise"), 11, ["geoid", "year"], below, count)
    stats = frame.agg(F.percentile("below_pct", 0.5).alias("m"), F.max("year").alias("y")).first()
    if stats["m"] is not None and stats["m"] <= 1.0:
        frame = frame.withColumn("below_pct", F.col("below_pct") * 100.0)
    return frame.select("geoid", "year", "below_pct", "n_appraisals"), stats["y"]


def tract_frame(aggregates: DataFrame, below: str | None, count: str | None) -> DataFrame:
    return tract_frame_and_latest(aggregates, below, count)[0]


def county_frame_and_latest(aggregates: DataFrame, below: str | None, count: str | None) -> tuple[DataFrame, int | None]:
    """Below-contract share and count per (channel, county, year), rescaled per
    channel, and the latest year over both channels."""
    spark = aggregates.sparkSession
    if below is None:
        empty = "channel string, geoid string, year int, below_pct double, n_appraisals double"
        return spark.createDataFrame([], empty), None
    frame = _frame(aggregates, 5, ["channel", "geoid", "year"], below, count)
    per = frame.groupBy("channel").agg(F.percentile("below_pct", 0.5).alias("m"), F.max("year").alias("y")).collect()
    scaled = [r["channel"] for r in per if r["m"] is not None and r["m"] <= 1.0]
    if scaled:
        frame = frame.withColumn("below_pct", F.when(F.col("channel").isin(*scaled), F.col("below_pct") * 100.0)
                                 .otherwise(F.col("below_pct")))
    years = [r["y"] for r in per if r["y"] is not None]
    return frame, (max(years) if years else None)


def county_frame(aggregates: DataFrame, below: str | None, count: str | None) -> DataFrame:
    return county_frame_and_latest(aggregates, below, count)[0]


def loaded_aggregates(stats: DataFrame) -> DataFrame:
    """The pruned aggregate table, cached (memory, then disk) because every
    valuation table reads it several times: once for its series names, once
    for its global statistics and once for the result."""
    return appraisal_aggregate_load(stats).persist(StorageLevel.MEMORY_AND_DISK)


def _frames(stats: DataFrame):
    aggregates = loaded_aggregates(stats)
    below, count = choose_series(aggregates)
    return aggregates, below, count


def _tract_frame(stats: DataFrame) -> tuple[DataFrame, int | None]:
    return tract_frame_and_latest(*_frames(stats))


def tract_appraisal_frame(stats: DataFrame) -> DataFrame:
    return _tract_frame(stats)[0]


def _latest_weighted(stats: DataFrame, census_tracts: DataFrame, key: str, out: str, min_n: float) -> DataFrame:
    frame, year = _tract_frame(stats)
    rows = frame.where((F.col("year") == F.lit(year)) & F.col("below_pct").isNotNull()
                       & (F.col("n_appraisals").isNull() | (F.col("n_appraisals") >= min_n)))
    tracts = tract_dimension(census_tracts).select(F.col("tract11").alias("geoid"), F.col(key).alias(out))
    rows = rows.join(tracts, "geoid", "inner").where(F.col(out).isNotNull())
    w = F.coalesce(F.col("n_appraisals"), F.lit(1.0))
    return (rows.groupBy(out)
            .agg(F.countDistinct("geoid").alias("tracts"),
                 F.coalesce(F.sum("n_appraisals"), F.lit(0.0)).alias("appraisals"),
                 (F.sum(w * F.col("below_pct")) / F.sum(w)).alias("below_pct"))
            .select(out, F.lit(year).cast("int").alias("year"), "tracts", "appraisals", "below_pct"))


def undervaluation_by_minority_band(stats: DataFrame, census_tracts: DataFrame, min_n: float = 10) -> DataFrame:
    return _latest_weighted(stats, census_tracts, "minority_band", "minority_band", min_n)


def undervaluation_by_income(stats: DataFrame, census_tracts: DataFrame, min_n: float = 10) -> DataFrame:
    return _latest_weighted(stats, census_tracts, "income_quintile_state", "income_quintile", min_n)


def undervaluation_trend(stats: DataFrame, census_tracts: DataFrame) -> DataFrame:
    frame = tract_appraisal_frame(stats).where(F.col("below_pct").isNotNull())
    tracts = tract_dimension(census_tracts).select(F.col("tract11").alias("geoid"), "minority_band")
    rows = frame.join(tracts, "geoid", "inner").where(F.col("minority_band").isNotNull())
    w = F.coalesce(F.col("n_appraisals"), F.lit(1.0))
    return (rows.groupBy("year", "minority_band")
            .agg(F.try_divide(F.sum(w * F.col("below_pct")), F.sum(w)).alias("below_pct")))


def _county_latest(stats: DataFrame) -> tuple[DataFrame, int | None]:
    return county_frame_and_latest(*_frames(stats))


def county_heat_list(stats: DataFrame, min_n: float = 100, top: int = 50) -> DataFrame:
    frame, year = _county_latest(stats)
    rows = frame.where((F.col("channel") == "enterprise") & (F.col("year") == F.lit(year))
                       & F.col("below_pct").isNotNull()
                       & (F.col("n_appraisals").isNull() | (F.col("n_appraisals") >= min_n)))
    return (rows.select(F.col("geoid").alias("county"), "year", F.col("n_appraisals").alias("appraisals"), "below_pct")
            .orderBy(F.col("below_pct").desc(), F.col("county").asc()).limit(top))


def channel_comparison(stats: DataFrame, top: int = 100) -> DataFrame:
    frame, year = _county_latest(stats)
    rows = frame.where((F.col("year") == F.lit(year)) & F.col("below_pct").isNotNull())
    both = (rows.groupBy(F.col("geoid").alias("county"))
            .agg(F.max(F.when(F.col("channel") == "enterprise", F.col("below_pct"))).alias("enterprise_pct"),
                 F.max(F.when(F.col("channel") == "fha", F.col("below_pct"))).alias("fha_pct"))
            .where(F.col("enterprise_pct").isNotNull() & F.col("fha_pct").isNotNull()))
    return (both.withColumn("gap_ppt", F.col("fha_pct") - F.col("enterprise_pct"))
            .orderBy(F.col("gap_ppt").desc(), F.col("county").asc()).limit(top))


def collateral_denial_crosscheck(register: DataFrame, stats: DataFrame, census_tracts: DataFrame,
                                 year: str = DEFAULT_YEAR, min_denials: int = 10, min_tracts: int = 30) -> DataFrame:
    """Collateral-denial share against below-contract share, by band and overall."""
    spark = register.sparkSession
    schema = "minority_band string, tracts bigint, below_contract_pct double, collateral_share_pct double, pearson_r double, pairs bigint"
    frame, latest = _tract_frame(stats)
    denials = denial_reason_any_slot(register, year, min_denials).select("tract11", "collateral_share_pct")
    apprais = frame.where(F.col("year") == F.lit(latest)).select(F.col("geoid").alias("tract11"), "below_pct")
    joined = denials.join(apprais, "tract11", "inner")
    if joined.count() < min_tracts:
        return spark.createDataFrame([], schema)
    tracts = tract_dimension(census_tracts).select("tract11", "minority_band")
    banded = joined.join(tracts, "tract11", "left")
    by_band = (banded.where(F.col("minority_band").isNotNull()).groupBy("minority_band")
               .agg(F.count(F.lit(1)).alias("tracts"), F.avg("below_pct").alias("below_contract_pct"),
                    F.avg("collateral_share_pct").alias("collateral_share_pct"))
               .select("*", F.lit(None).cast("double").alias("pearson_r"), F.lit(None).cast("long").alias("pairs")))
    both = F.col("below_pct").isNotNull() & F.col("collateral_share_pct").isNotNull()
    overall = joined.agg(F.count(F.lit(1)).alias("tracts"), F.avg("below_pct").alias("below_contract_pct"),
                         F.avg("collateral_share_pct").alias("collateral_share_pct"),
                         F.corr("below_pct", "collateral_share_pct").alias("pearson_r"),
                         F.sum(F.when(both, 1).otherwise(0)).cast("long").alias("pairs"))
    overall = overall.select(F.lit("ALL").alias("minority_band"), "*")
    return by_band.unionByName(overall)


def appraisal_gap_by_band(records: DataFrame, census_tracts: DataFrame) -> DataFrame:
    rows = appraisal_record_load(records).where(F.col("below").isNotNull() & F.col("tract11").isNotNull())
    tracts = tract_dimension(census_tracts).select("tract11", "minority_band")
    rows = rows.join(tracts, "tract11", "inner").where(F.col("minority_band").isNotNull())
    return (rows.groupBy("channel", "minority_band")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.lit(100.0) * F.sum(F.col("weight") * F.col("below")), F.sum("weight")).alias("below_pct")))


def appraisal_adjusted_odds(records: DataFrame, census_tracts: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Odds of a below-contract appraisal per tract band (versus '<10%') and for FHA."""
    spark = records.sparkSession
    schema = "term string, odds_ratio double, ci_low double, ci_high double"
    rows = appraisal_record_load(records).where(F.col("below").isNotNull())
    tracts = tract_dimension(census_tracts).select("tract11", "minority_band")
    rows = rows.join(tracts, "tract11", "left")
    # Row count, outcome mean and the bands present, from one pass (five bands at most).
    bands = rows.groupBy("minority_band").agg(F.count(F.lit(1)).alias("n"), F.sum("below").alias("k")).collect()
    n = sum(r["n"] for r in bands)
    k = sum(r["k"] or 0 for r in bands)
    if n <= min_rows or not (0 < k / n < 1):
        return spark.createDataFrame([], schema)
    present = {r["minority_band"] for r in bands}
    features = {b: F.when(F.col("minority_band") == b, F.lit(1.0)).otherwise(F.lit(0.0))
                for b in MINORITY_BANDS[1:] if b in present}
    features["fha"] = F.when(F.col("channel") == "fha", F.lit(1.0)).otherwise(F.lit(0.0))
    fit = fit_logistic(rows, features, F.col("below"))
    return spark.createDataFrame([(t, *v) for t, v in fit.odds_ratios().items()], schema)


# Reference SQL (DuckDB) stating what each valuation table above returns.


def _pick_sql(patterns: list[str]) -> str:
    rx = "(?i)(" + "|".join(patterns) + ")"
    return (f"SELECT series FROM (SELECT DISTINCT series FROM a) WHERE regexp_matches(series, '{rx}') "
            f"ORDER BY contains(lower(series), 'share') DESC, length(series), series LIMIT 1")


_SERIES_CTE = (f"a AS ({APPRAISAL_AGGREGATE_LOAD_SQL}), sb AS ({_pick_sql(BELOW_PATTERNS)}), "
               f"sc AS ({_pick_sql(COUNT_PATTERNS)})")

VALUATION_SERIES_USED_SQL = f"""
WITH {_SERIES_CTE}
SELECT 'below_contract' AS concept, (SELECT series FROM sb) AS series
UNION ALL SELECT 'count', coalesce((SELECT series FROM sc), '{NO_COUNT_SERIES}')"""


def _frame_sql(geo_len: int, keys: str, channel_filter: str, median_by: str) -> str:
    part = f"PARTITION BY {median_by}" if median_by else ""
    return f"""
WITH {_SERIES_CTE},
r AS (SELECT * FROM a WHERE {channel_filter} length(geoid) = {geo_len}
        AND (series = (SELECT series FROM sb) OR series = (SELECT series FROM sc))
        AND regexp_matches(group_name, '{OVERALL_GROUP}')),
rp AS (SELECT * FROM r WHERE contains(lower(purpose), 'purchase')
        OR NOT EXISTS (SELECT 1 FROM r WHERE contains(lower(purpose), 'purchase'))),
f AS (SELECT {keys}, avg(value) FILTER (WHERE series = (SELECT series FROM sb)) AS below_pct,
             avg(value) FILTER (WHERE series = (SELECT series FROM sc)) AS n_appraisals FROM rp GROUP BY ALL),
fm AS (SELECT *, quantile_cont(below_pct, 0.5) OVER ({part}) AS med FROM f)
SELECT {keys}, CASE WHEN med <= 1.0 THEN below_pct * 100.0 ELSE below_pct END AS below_pct, n_appraisals FROM fm"""


TRACT_APPRAISAL_FRAME_SQL = _frame_sql(11, "geoid, year", "channel = 'enterprise' AND", "")
_COUNTY_FRAME_SQL = _frame_sql(5, "channel, geoid, year", "", "channel")


def _latest_weighted_sql(key: str, out: str) -> str:
    return f"""
WITH f AS ({TRACT_APPRAISAL_FRAME_SQL}), t AS ({R.TRACT_DIMENSION_SQL}), ly AS (SELECT max(year) AS y FROM f),
r AS (SELECT f.*, t.{key} AS k FROM f JOIN t ON f.geoid = t.tract11
      WHERE f.year = (SELECT y FROM ly) AND f.below_pct IS NOT NULL
        AND (f.n_appraisals IS NULL OR f.n_appraisals >= 10) AND t.{key} IS NOT NULL)
SELECT k AS {out}, CAST((SELECT y FROM ly) AS INTEGER) AS year, CAST(count(DISTINCT geoid) AS BIGINT) AS tracts,
       coalesce(sum(n_appraisals), 0.0) AS appraisals,
       sum(coalesce(n_appraisals, 1.0) * below_pct) / sum(coalesce(n_appraisals, 1.0)) AS below_pct
FROM r GROUP BY k"""


UNDERVALUATION_BY_MINORITY_BAND_SQL = _latest_weighted_sql("minority_band", "minority_band")
UNDERVALUATION_BY_INCOME_SQL = _latest_weighted_sql("income_quintile_state", "income_quintile")

UNDERVALUATION_TREND_SQL = f"""
WITH f AS ({TRACT_APPRAISAL_FRAME_SQL}), t AS ({R.TRACT_DIMENSION_SQL})
SELECT f.year, t.minority_band,
       sum(coalesce(n_appraisals, 1.0) * below_pct) / sum(coalesce(n_appraisals, 1.0)) AS below_pct
FROM f JOIN t ON f.geoid = t.tract11 WHERE f.below_pct IS NOT NULL AND t.minority_band IS NOT NULL GROUP BY 1, 2"""

COUNTY_HEAT_LIST_SQL = f"""
WITH cf AS ({_COUNTY_FRAME_SQL}), ly AS (SELECT max(year) AS y FROM cf)
SELECT geoid AS county, year, n_appraisals AS appraisals, below_pct FROM cf
WHERE channel = 'enterprise' AND year = (SELECT y FROM ly) AND below_pct IS NOT NULL
  AND (n_appraisals IS NULL OR n_appraisals >= 100)
ORDER BY below_pct DESC, county ASC LIMIT 50"""

CHANNEL_COMPARISON_SQL = f"""
WITH cf AS ({_COUNTY_FRAME_SQL}), ly AS (SELECT max(year) AS y FROM cf),
p AS (SELECT geoid AS county, max(below_pct) FILTER (WHERE channel = 'enterprise') AS enterprise_pct,
             max(below_pct) FILTER (WHERE channel = 'fha') AS fha_pct
      FROM cf WHERE year = (SELECT y FROM ly) AND below_pct IS NOT NULL GROUP BY 1)
SELECT county, enterprise_pct, fha_pct, fha_pct - enterprise_pct AS gap_ppt FROM p
WHERE enterprise_pct IS NOT NULL AND fha_pct IS NOT NULL ORDER BY gap_ppt DESC, county ASC LIMIT 100"""

COLLATERAL_DENIAL_CROSSCHECK_SQL = f"""
WITH dn AS (
  WITH d AS ({R.DERIVED_REGISTER_SQL})
  SELECT tract11, 100.0 * sum(CASE WHEN {' OR '.join(f"coalesce({R.clean(f'denial_reason_{i}')} = '4', false)" for i in range(1, 5))}
                                  THEN 1 ELSE 0 END) / count(*) AS collateral_share_pct
  FROM d WHERE {R.year_is(DEFAULT_YEAR)} AND is_denied = 1 AND tract11 IS NOT NULL GROUP BY tract11 HAVING count(*) >= 10),
f AS ({TRACT_APPRAISAL_FRAME_SQL}), t AS ({R.TRACT_DIMENSION_SQL}),
j AS (SELECT dn.tract11, dn.collateral_share_pct, f.below_pct FROM dn JOIN f ON dn.tract11 = f.geoid
      WHERE f.year = (SELECT max(year) FROM f)),
ok AS (SELECT count(*) >= 30 AS enough FROM j)
SELECT t.minority_band, CAST(count(*) AS BIGINT) AS tracts, avg(below_pct) AS below_contract_pct,
       avg(collateral_share_pct) AS collateral_share_pct, NULL::DOUBLE AS pearson_r, NULL::BIGINT AS pairs
FROM j JOIN t ON j.tract11 = t.tract11 WHERE t.minority_band IS NOT NULL AND (SELECT enough FROM ok) GROUP BY 1
UNION ALL
SELECT 'ALL', count(*), avg(below_pct), avg(collateral_share_pct), corr(below_pct, collateral_share_pct),
       CAST(count(*) FILTER (WHERE below_pct IS NOT NULL AND collateral_share_pct IS NOT NULL) AS BIGINT)
FROM j HAVING (SELECT enough FROM ok)"""

APPRAISAL_GAP_BY_BAND_SQL = f"""
WITH rl AS ({APPRAISAL_RECORD_LOAD_SQL}), t AS ({R.TRACT_DIMENSION_SQL})
SELECT channel, t.minority_band, CAST(count(*) AS BIGINT) AS n, 100.0 * sum(weight * below) / sum(weight) AS below_pct
FROM rl JOIN t ON rl.tract11 = t.tract11
WHERE rl.below IS NOT NULL AND rl.tract11 IS NOT NULL AND t.minority_band IS NOT NULL GROUP BY 1, 2"""
