"""Appraisal inputs: long-format aggregate statistics and appraisal-level records.

Aggregates are typed, tagged with their channel and pruned early to the series
and rows valuation uses; the pruned table is written once, partitioned by
channel, so later reads prune by channel and never see the dropped rows.
"""

from pyspark.sql import DataFrame, functions as F

from lendlens.functions.text import clean, parse_number
from lendlens.functions import reference_sql as R

AGGREGATE_TEXT = ["source_file", "geolevel", "geoid", "series", "purpose", "characteristic", "category", "quarter"]

# Case-insensitive substrings that keep an aggregate row (series, characteristic, purpose).
KEEP_SERIES = r"(?i)(below|contract|count|number|volume|median)"
KEEP_CHARACTERISTIC = r"(?i)(^$|all|total|none|no characteristic)"
KEEP_PURPOSE = r"(?i)(^$|purchase|all|total)"


def _integer_part(x):
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).try_cast("int")


def appraisal_aggregate_load(stats: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The typed rows that valuation uses; ``keep`` names further columns to carry along."""
    t = {c: F.coalesce(clean(c), F.lit("")) for c in AGGREGATE_TEXT}
    typed = stats.select(
        F.when(F.lower(t["source_file"]).startswith("fha"), F.lit("fha")).otherwise(F.lit("enterprise")).alias("channel"),
        t["geolevel"].alias("geolevel"), t["geoid"].alias("geoid"), t["series"].alias("series"),
        t["purpose"].alias("purpose"), t["characteristic"].alias("group_name"), t["category"].alias("group_value"),
        _integer_part(parse_number("year")).alias("year"), t["quarter"].alias("quarter"),
        parse_number("value").alias("value"), *keep,
    )
    return typed.where(F.col("year").isNotNull() & F.col("value").isNotNull()
                       & F.col("series").rlike(KEEP_SERIES)
                       & F.col("group_name").rlike(KEEP_CHARACTERISTIC)
                       & F.col("purpose").rlike(KEEP_PURPOSE))


def write_appraisal_aggregates(aggregates: DataFrame, target_path: str) -> DataFrame:
    """Write the pruned aggregate table partitioned by channel and read it back."""
    aggregates.write.mode("overwrite").partitionBy("channel").parquet(target_path)
    # The schema is given, since a table without rows has no file to read it from.
    return aggregates.sparkSession.read.schema(aggregates.schema).parquet(target_path).select(aggregates.columns)


def repaired_tract(c="census_tract"):
    """Tract key from a possibly float-like value: one trailing '.0' removed,
    left-padded with zeros to 11 digits; null if empty, not digits, or too long."""
    t = F.regexp_replace(clean(c), r"\.0$", "")
    return F.when(t.rlike(r"^[0-9]{1,11}$"), F.lpad(t, 11, "0"))


# Column-name patterns (searched in lower case, in file order) for each concept
# of an appraisal-level file; the first column matching wins.
RECORD_COLUMN_PATTERNS = {
    "source_file": r"^source_file$",
    "year": r"year",
    "purpose": r"purpose",
    "tract": r"(?<!con)tract",
    "flag": r"below",
    "ratio": r"ratio",
    "weight": r"weight",
}


def record_columns(columns: list[str]) -> dict[str, str | None]:
    """Locate the columns of each concept by name (done on the driver, names only)."""
    import re

    found = {}
    for concept, pattern in RECORD_COLUMN_PATTERNS.items():
        found[concept] = next((c for c in columns if re.search(pattern, c.lower())), None)
    return found


def usable_record_columns(columns: list[str]) -> bool:
    """True when a tract column and a flag or ratio column are present."""
    found = record_columns(columns)
    return found["tract"] is not None and (found["flag"] is not None or found["ratio"] is not None)


def appraisal_record_load(records: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Appraisal rows with channel, year, purpose, tract key, below flag and weight.

    Columns are located by name (``record_columns``). The flag scale is decided
    per channel from its largest flag value (a two-row aggregate), so no window
    ever spans a whole channel. ``keep`` names further columns to carry along.
    """
    cols = record_columns(records.columns)

    def col_or_null(concept):
        return F.col(cols[concept]) if cols[concept] else F.lit(None).cast("string")

    carried = [f"kept {c}" for c in keep]
    records = records.select(*[col_or_null(k).alias(k) for k in RECORD_COLUMN_PATTERNS],
                             *[F.col(c).alias(k) for c, k in zip(keep, carried, strict=True)])
    records = records.withColumnsRenamed({"year": "appraisal_year", "tract": "census_tract",
                                          "flag": "appraisal_below_contract_flag",
                                          "ratio": "appraisal_contract_ratio"})
    channel = F.when(F.coalesce(clean("source_file"), F.lit("")).startswith("fha"), F.lit("fha")).otherwise(F.lit("enterprise"))
    base = records.select(
        channel.alias("channel"),
        F.when(clean("appraisal_year").rlike(r"^[+-]?[0-9]+$"), clean("appraisal_year").try_cast("int")).alias("year"),
        clean("purpose").alias("purpose"),
        repaired_tract().alias("tract11"),
        parse_number("appraisal_below_contract_flag").alias("_flag"),
        parse_number("appraisal_contract_ratio").alias("_ratio"),
        F.coalesce(parse_number("weight"), F.lit(1.0)).alias("weight"), *[F.col(f"`{k}`").alias(k) for k in carried],
    )
    scale = {r["channel"]: r["m"] for r in base.groupBy("channel").agg(F.max("_flag").alias("m")).collect()}
    over_one = [ch for ch, m in scale.items() if m is not None and m > 1]
    flag_below = F.when(F.col("channel").isin(*over_one) if over_one else F.lit(False), F.col("_flag") == 1) \
        .otherwise(F.col("_flag") != 0)
    below = (F.when(F.col("_flag").isNotNull(), flag_below)
             .when(F.col("_ratio").isNotNull(), F.col("_ratio") < 1.0))
    return base.select("channel", "year", "purpose", "tract11",
                       below.cast("int").alias("below"), "weight", *[F.col(f"`{k}`").alias(c) for c, k in zip(keep, carried, strict=True)])


# Reference SQL (DuckDB) stating what the appraisal loads above return.

_T = {c: f"coalesce({R.clean(c)}, '')" for c in AGGREGATE_TEXT}
APPRAISAL_AGGREGATE_LOAD_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN lower({_T['source_file']}) LIKE 'fha%' THEN 'fha' ELSE 'enterprise' END AS channel,
         {_T['geolevel']} AS geolevel, {_T['geoid']} AS geoid, {_T['series']} AS series, {_T['purpose']} AS purpose,
         {_T['characteristic']} AS group_name, {_T['category']} AS group_value,
         TRY_CAST(trunc({R.number('year')}) AS INTEGER) AS year, {_T['quarter']} AS quarter,
         {R.number('value')} AS value
  FROM appraisal_stats)
WHERE year IS NOT NULL AND value IS NOT NULL
  AND regexp_matches(series, '{KEEP_SERIES}') AND regexp_matches(group_name, '{KEEP_CHARACTERISTIC}')
  AND regexp_matches(purpose, '{KEEP_PURPOSE}')"""

_TRACT_FIX = f"regexp_replace({R.clean('census_tract')}, '\\.0$', '')"
APPRAISAL_RECORD_LOAD_SQL = f"""
WITH b AS (
  SELECT CASE WHEN coalesce({R.clean('source_file')}, '') LIKE 'fha%' THEN 'fha' ELSE 'enterprise' END AS channel,
         CASE WHEN regexp_full_match({R.clean('appraisal_year')}, '[+-]?[0-9]+')
              THEN TRY_CAST({R.clean('appraisal_year')} AS INTEGER) END AS year,
         {R.clean('purpose')} AS purpose,
         CASE WHEN regexp_full_match({_TRACT_FIX}, '[0-9]{{1,11}}') THEN lpad({_TRACT_FIX}, 11, '0') END AS tract11,
         {R.number('appraisal_below_contract_flag')} AS flag, {R.number('appraisal_contract_ratio')} AS ratio,
         coalesce({R.number('weight')}, 1.0) AS weight
  FROM appraisal_records),
m AS (SELECT channel, max(flag) AS mf FROM b GROUP BY channel)
SELECT b.channel, year, purpose, tract11,
       CAST(CASE WHEN flag IS NOT NULL THEN (CASE WHEN mf > 1 THEN flag = 1 ELSE flag <> 0 END)
                 WHEN ratio IS NOT NULL THEN ratio < 1.0 END AS INTEGER) AS below, weight
FROM b JOIN m ON b.channel = m.channel"""
