"""Readers for landed files that arrive as JSON or CSV rather than Parquet.

Columns are found by their name in the header, whatever its case, the order of columns,
or the signs and spaces between its words. Values arrive as they stand in the file, with
quotes, commas and line breaks. The driver handles headers only; since a quoted value
may hold line breaks, each file is read by one task.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendlens.sources.appraisal import appraisal_aggregate_load, appraisal_record_load
from lendlens.sources.tracts import TRACT_COLUMNS, tract_dimension

# Columns of the aggregate table, and those that a file can't do without.
AGGREGATE_COLUMNS = ["source_file", "geolevel", "geoid", "series", "purpose", "characteristic", "category",
                     "year", "quarter", "value"]
NEEDED = ["geoid", "series", "year", "value"]


def plain_name(header: str) -> str:
    """A header's letters and digits in lower case, words joined by '_'."""
    return "_".join(re.findall("[a-z0-9]+", header.lower()))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on any Hadoop file system, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in found if s.isFile())


def _csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    # A null is nothing between commas; the character that stands for it here keeps "" apart from it.
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "UTF-8")
            .option("nullValue", "\0").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths))


def read_csv_files(spark: SparkSession, paths: list[str], columns: list[str] | None = None,
                   needed: list[str] = ()) -> DataFrame:
    """The rows of all files as text, with the file's name in ``source_file``.

    Has the given ``columns``, or every column that any of the files has, by plain name;
    what a file lacks is null. Of two headers with the same plain name the first counts.
    A file without a ``needed`` column is an error that names the file.
    """
    alike: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = tuple(_csv(spark, [path]).columns)
        if missing := [c for c in needed if c not in map(plain_name, header)]:
            raise ValueError(f"{path} has no column for {', '.join(missing)}")
        alike.setdefault(header, []).append(path)
    if columns is None:
        columns = list(dict.fromkeys(plain_name(h) for header in alike for h in header))
    columns = [c for c in columns if c != "source_file"]
    if not alike:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["source_file", *columns]))
    # Spark gives the name as in a URI, where a plus sign is no space.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file name")
    frames = []
    for header, same in alike.items():
        place = {plain_name(h): i for i, h in reversed(list(enumerate(header)))}
        # By place, since two headers may differ in nothing but case.
        rows = _csv(spark, same).select("*", name).toDF(*map(str, range(len(header))), "file")
        frames.append(rows.select(F.col("file").alias("source_file"), *[
            (F.col(str(place[c])) if c in place else F.lit(None).cast("string")).alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, frames)


def read_roster_json(spark: SparkSession, path: str) -> DataFrame:
    """The lender roster from a JSON array of objects with ``lei`` and ``name``."""
    return spark.read.schema("lei string, name string").option("multiLine", True).json(path)


def read_tract_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tract cache CSV: keys as text (leading zeros kept), measures as doubles."""
    rows = read_csv_files(spark, [path], TRACT_COLUMNS, needed=["tract11"])
    return rows.select(*TRACT_COLUMNS[:3], *[F.col(c).try_cast("double").alias(c) for c in TRACT_COLUMNS[3:]])


def landed_files_load(spark: SparkSession, tracts: str, roster: str, aggregates: str, records: str, target: str) -> DataFrame:
    """Load landed files into the tables of ``target`` and report what became of their rows.

    ``tracts`` is a CSV file and ``roster`` a JSON file; ``aggregates`` and ``records`` are
    patterns of appraisal CSV files. The tables census_tracts, lender_roster,
    appraisal_aggregates and appraisal_records are replaced in full. Returns one row per
    file: table_name (of the input), source_file (null for the first two), rows_read,
    rows_loaded and rows_rejected. An aggregate file without a place, series, year or value
    column stops the job before anything is written.
    """
    stats = read_csv_files(spark, list_files(spark, aggregates), AGGREGATE_COLUMNS, NEEDED)
    puf = read_csv_files(spark, list_files(spark, records))
    whole = F.lit(None).cast("string").alias("source_file")
    loads = {
        "census_tracts": (read_tract_csv(spark, tracts), tract_dimension, "census_tracts", whole),
        "lender_roster": (read_roster_json(spark, roster), lambda rows: rows, "lender_roster", whole),
        "appraisal_stats": (stats, lambda rows: appraisal_aggregate_load(rows, keep=["source_file"]), "appraisal_aggregates", F.col("source_file")),
        "appraisal_records": (puf, lambda rows: appraisal_record_load(rows, keep=["source_file"]), "appraisal_records", F.col("source_file")),
    }
    reports = []
    for name, (rows, load, table, file) in loads.items():
        loaded = load(rows)
        loaded.write.mode("overwrite").parquet(f"{target}/{table}")
        stored = spark.read.schema(loaded.schema).parquet(f"{target}/{table}")
        both = rows.select(file, F.lit(1).alias("read"), F.lit(0).alias("loaded")).unionAll(
            stored.select(file, F.lit(0), F.lit(1)))
        reports.append(both.groupBy("source_file").agg(F.sum("read").alias("rows_read"), F.sum("loaded").alias("rows_loaded"))
                       .select(F.lit(name).alias("table_name"), "source_file", "rows_read", "rows_loaded",
                               (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected")))
    return reduce(DataFrame.unionByName, reports)
