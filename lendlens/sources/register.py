"""Register ingest: raw pipe-delimited lines to typed records, with accounting.

A register file holds one record per line, 85 fields joined by '|', no header
and no quoting. Lines are split with Spark's ``split`` (not the CSV reader,
whose malformed-row handling depends on which columns a query selects), so a
line is accepted exactly when it has 85 fields, is not a header and carries the
year of its folder. Every other non-blank line is counted with its reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendlens.functions.codes import EXEMPT_CODES
from lendlens.functions.schema import REGISTER_FIELDS
from lendlens.functions.text import clean, directory_year, file_stem
from lendlens.functions import reference_sql as R

ACCEPTED, BAD_FIELD_COUNT, HEADER, YEAR_MISMATCH, BLANK = (
    "accepted", "bad_field_count", "header_line", "year_mismatch", "blank")


def read_landed_lines(spark: SparkSession, root: str, pattern: str = "raw/*/*.txt") -> DataFrame:
    """Lines of landed register files as (source_file, line_no, line).

    ``source_file`` is the path relative to ``root`` (``raw/{year}/{stem}.txt``).
    Line numbers are not known to the text reader and are left null.
    """
    df = spark.read.text(f"{root.rstrip('/')}/{pattern}")
    path = F.col("_metadata.file_path")
    return df.select(F.regexp_extract(path, r"([^/]+/[^/]+/[^/]+)$", 1).alias("source_file"),
                     F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its status, file key, folder year and split fields."""
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    fields = F.split(body, r"\|", -1)
    first = clean(F.col("_fields")[0])
    status = (F.when(F.col("_body") == "", F.lit(BLANK))
              .when(F.size("_fields") != len(REGISTER_FIELDS), F.lit(BAD_FIELD_COUNT))
              .when(first == "activity_year", F.lit(HEADER))
              .when(F.coalesce(first != F.col("dir_year"), F.lit(True)), F.lit(YEAR_MISMATCH))
              .otherwise(F.lit(ACCEPTED)))
    staged = lines.select("source_file", "line_no", body.alias("_body"), fields.alias("_fields"),
                          directory_year("source_file").alias("dir_year"))
    return staged.select("source_file", "line_no", file_stem("source_file").alias("file_lei"), "dir_year",
                         status.alias("status"), F.col("_fields").alias("fields"))


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as register records: source_file, file_lei and the 85 fields."""
    ok = classified.where(F.col("status") == ACCEPTED)
    return ok.select("source_file", "file_lei",
                     *[F.col("fields")[i].alias(name) for i, name in enumerate(REGISTER_FIELDS)])


def register_ingest(lines: DataFrame) -> DataFrame:
    return accepted_records(classify_lines(lines))


def write_register(records: DataFrame, target_path: str) -> None:
    """Write records partitioned by activity year, replacing only the years present.

    Dynamic partition overwrite makes a reload of one year idempotent while
    other years already in the table stay as they are.
    """
    (records.withColumn("activity_year", clean("activity_year"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("activity_year").parquet(target_path))


def _count_status(s: str) -> Column:
    return F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("long")


def register_row_accounting(lines: DataFrame) -> DataFrame:
    """Per file and in total: lines read, accepted, and rejected by reason.

    One aggregation with a roll-up gives the per-file rows and the totals row
    (``source_file`` null) together.
    """
    classified = classify_lines(lines)
    return (classified.rollup("source_file")
            .agg(F.count_if(F.col("status") != BLANK).alias("lines"), _count_status(ACCEPTED).alias("accepted"),
                 _count_status(BAD_FIELD_COUNT).alias("bad_field_count"),
                 _count_status(HEADER).alias("header_lines"), _count_status(YEAR_MISMATCH).alias("year_mismatch")))


def institutions_table(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Records and pricing-exempt share per (lender file, year), named from the roster."""
    exempt = F.coalesce(clean("rate_spread").isin(*EXEMPT_CODES), F.lit(False))
    per = (records.groupBy("file_lei", clean("activity_year").alias("activity_year"))
           .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(exempt, 1).otherwise(0)).alias("_exempt")))
    names = roster.select(F.col("lei").alias("file_lei"), F.col("name").alias("_name"), F.lit(True).alias("_on_roster"))
    per = per.join(names, "file_lei", "left")
    return per.select("file_lei", "activity_year",
                      F.when(F.col("_on_roster"), F.col("_name")).otherwise(F.lit("")).alias("name"),
                      "rows", (F.col("_exempt") / F.col("rows")).alias("pricing_exempt_share"))


def write_institutions(institutions: DataFrame, target_path: str) -> None:
    """Write the lender table keyed by (file_lei, activity_year), one folder per year.

    Loading another year adds its folder and never touches a different year's rows.
    """
    (institutions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("activity_year").parquet(target_path))


def manifest_reconcile(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest record counts per path beside the records actually accepted."""
    latest = Window.partitionBy("path").orderBy(F.col("fetched_at").desc(), F.col("rows").desc_nulls_last())
    man = (manifest.where(F.col("path").isNotNull())
           .withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
           .select("path", "lei", "status", F.col("rows").cast("long").alias("manifest_rows")))
    loaded = (classify_lines(lines).groupBy(F.col("source_file").alias("path"))
              .agg(_count_status(ACCEPTED).alias("loaded_rows")))
    both = man.join(loaded, "path", "full_outer")
    return both.select("path", "lei", "status", "manifest_rows", "loaded_rows",
                       (F.col("loaded_rows") - F.col("manifest_rows")).alias("difference"))


# Reference SQL (DuckDB) stating what the ingest tables above return.

_RATE_SPREAD_POS = REGISTER_FIELDS.index("rate_spread") + 1
_CLASSIFIED_CTE = f"""
l AS (SELECT source_file, regexp_replace(line, '\\r$', '') AS body FROM register_lines),
s AS (SELECT source_file, body, string_split(body, '|') AS f,
             regexp_extract(source_file, '(?:^|/)([0-9]{{4}})/[^/]*$', 1) AS dir_year FROM l),
c AS (SELECT source_file, f, {R.file_stem()} AS file_lei,
             CASE WHEN body = '' THEN 'blank'
                  WHEN len(f) <> {len(REGISTER_FIELDS)} THEN 'bad'
                  WHEN {R.clean('f[1]')} = 'activity_year' THEN 'header'
                  WHEN coalesce({R.clean('f[1]')} <> dir_year, true) THEN 'year'
                  ELSE 'ok' END AS st FROM s)"""

REGISTER_ROW_ACCOUNTING_SQL = f"""
WITH {_CLASSIFIED_CTE}
SELECT source_file, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE st = 'ok') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE st = 'bad') AS BIGINT) AS bad_field_count,
       CAST(count(*) FILTER (WHERE st = 'header') AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE st = 'year') AS BIGINT) AS year_mismatch
FROM c WHERE st <> 'blank' GROUP BY ROLLUP (source_file)"""

INSTITUTIONS_BUILD_SQL = f"""
WITH {_CLASSIFIED_CTE},
r AS (SELECT file_lei, {R.clean('f[1]')} AS activity_year, count(*) AS rows,
             count(*) FILTER (WHERE {R.clean(f'f[{_RATE_SPREAD_POS}]')} IN ({R.q(EXEMPT_CODES)})) AS ex
      FROM c WHERE st = 'ok' GROUP BY 1, 2)
SELECT r.file_lei, r.activity_year, CASE WHEN ro.lei IS NULL THEN '' ELSE ro.name END AS name,
       CAST(rows AS BIGINT) AS rows, ex::DOUBLE / rows AS pricing_exempt_share
FROM r LEFT JOIN lender_roster ro ON ro.lei = r.file_lei"""

MANIFEST_RECONCILE_SQL = f"""
WITH {_CLASSIFIED_CTE},
m AS (SELECT path, lei, status, CAST(rows AS BIGINT) AS manifest_rows FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, rows DESC NULLS LAST) AS rn
        FROM download_manifest WHERE path IS NOT NULL) WHERE rn = 1),
a AS (SELECT source_file AS path, CAST(count(*) FILTER (WHERE st = 'ok') AS BIGINT) AS loaded_rows FROM c GROUP BY 1)
SELECT coalesce(m.path, a.path) AS path, m.lei, m.status, m.manifest_rows, a.loaded_rows,
       a.loaded_rows - m.manifest_rows AS difference
FROM m FULL OUTER JOIN a ON m.path = a.path"""
