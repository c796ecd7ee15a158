"""What the register holds and who filed it: field profiles and lender identities."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from lendlens.functions import reference_sql as R
from lendlens.functions.codes import EXEMPT_CODES
from lendlens.functions.schema import REGISTER_FIELDS
from lendlens.functions.text import clean, file_stem, is_exempt, is_missing

# Characters of a lender key and what they count as: capitals, and digits for the letters that look like them.
SPELLED = ascii_lowercase + "OIS"
MEANT = ascii_uppercase.translate(str.maketrans("OIS", "018")) + "018"


def register_field_profile(register: DataFrame) -> DataFrame:
    """Per year and register field: records, missing, exempt and filled ones, and distinct filled values.

    Equal values are counted where they are read, so what is shuffled grows with the
    distinct values, not with the records.
    """
    fields = F.posexplode(F.array(*[clean(c) for c in REGISTER_FIELDS])).alias("place", "value")
    year = F.when(~is_missing("activity_year"), clean("activity_year")).alias("activity_year")
    counts = register.select(year, fields).groupBy("activity_year", "place", "value").agg(F.count(F.lit(1)).alias("n"))
    missing, exempt = is_missing("value"), is_exempt("value")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    profile = counts.groupBy("activity_year", "place").agg(
        F.sum("n").alias("records"), total(missing).alias("missing"), total(exempt).alias("exempt"),
        total(~missing & ~exempt).alias("filled"), F.count(F.when(~missing & ~exempt, 1)).alias("distinct_values"))
    return profile.select(
        "activity_year", F.get(F.array(*map(F.lit, REGISTER_FIELDS)), F.col("place")).alias("field"),
        (F.col("place") + 1).alias("field_no"), "records", "missing", "exempt", "filled", "distinct_values",
        (F.lit(100.0) * F.col("exempt") / F.col("records")).alias("exempt_pct"))


def lender_identity(spelling: Column | str) -> Column:
    """A lender key without padding, case and look-alike characters."""
    return F.translate(clean(spelling), SPELLED, MEANT)


def lender_identity_map(register: DataFrame, roster: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per lender over records, file names, roster and manifest, with its roster name.

    Of several roster names the one with the smallest key counts.
    """
    filed = register.groupBy("lei", "source_file").agg(F.count(F.lit(1)).alias("n"))
    name = clean("name")
    none = F.lit(None).cast("struct<lei:string,name:string>").alias("named")
    zero = F.lit(0).cast("long")
    spellings = (
        filed.groupBy(F.col("lei").alias("spelling")).agg(F.sum("n").alias("records")).select("spelling", "records", zero.alias("files"), none)
        .unionAll(filed.select("source_file").distinct().select(file_stem("source_file"), zero, F.lit(1).cast("long"), none))
        .unionAll(roster.select("lei", zero, zero, F.when(name != "", F.struct("lei", name.alias("name")))))
        .unionAll(manifest.select("lei", zero, zero, none)))
    return (spellings.withColumn("identity", lender_identity("spelling")).where("identity != ''")
            .groupBy("identity", "spelling").agg(F.sum("records").alias("records"), F.sum("files").alias("files"), F.min("named").alias("named"))
            .groupBy("identity").agg(F.count(F.lit(1)).alias("spellings"), F.sum("records").alias("records"),
                                     F.sum("files").alias("files"), F.min("named")["name"].alias("name"))
            .select("identity", "spellings", "records", "files", "name"))


# Reference SQL (DuckDB) stating what each table above returns.

_VALUES = " UNION ALL ".join(
    f"SELECT CASE WHEN NOT {R.missing('activity_year')} THEN {R.clean('activity_year')} END AS activity_year, "
    f"'{c}' AS field, {i} AS field_no, {R.clean(c)} AS value FROM loan_register" for i, c in enumerate(REGISTER_FIELDS, 1))
_EXEMPT = f"coalesce(value IN ({R.q(EXEMPT_CODES)}), false)"
_FILLED = f"(NOT {R.missing('value')} AND NOT {_EXEMPT})"

REGISTER_FIELD_PROFILE_SQL = f"""
SELECT activity_year, field, field_no, count(*) AS records,
       count(*) FILTER ({R.missing('value')}) AS missing, count(*) FILTER ({_EXEMPT}) AS exempt,
       count(*) FILTER ({_FILLED}) AS filled, count(DISTINCT value) FILTER ({_FILLED}) AS distinct_values,
       100.0 * count(*) FILTER ({_EXEMPT}) / count(*) AS exempt_pct
FROM ({_VALUES}) GROUP BY ALL"""

LENDER_IDENTITY_MAP_SQL = f"""
WITH s AS (
  SELECT lei AS spelling, 1 AS record, NULL AS file, NULL AS roster_lei, NULL AS name FROM loan_register
  UNION ALL SELECT DISTINCT {R.file_stem()}, 0, source_file, NULL, NULL FROM loan_register
  UNION ALL SELECT lei, 0, NULL, CASE WHEN {R.clean('name')} <> '' THEN lei END, {R.clean('name')} FROM lender_roster
  UNION ALL SELECT lei, 0, NULL, NULL, NULL FROM download_manifest)
SELECT replace(replace(replace(upper({R.clean('spelling')}), 'O', '0'), 'I', '1'), 'S', '8') AS identity,
       count(DISTINCT spelling) AS spellings, CAST(sum(record) AS BIGINT) AS records, count(DISTINCT file) AS files,
       arg_min(name, roster_lei) AS name
FROM s WHERE {R.clean('spelling')} <> '' GROUP BY 1"""
