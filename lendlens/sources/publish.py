"""Published runs: readers see all tables of one finished run, or all of the one before.

A run writes its tables once, into a folder of its own. When everything is written, an
empty marker file that names the run appears, and readers follow the newest marker. One
file either exists or doesn't, on file systems and object stores alike, so there is no
moment at which tables of two runs are mixed. Earlier runs stay where they are, which
keeps them readable for whoever started reading before; old folders can be removed when
nobody reads them any more.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), made


def new_run(place: str) -> str:
    """Folder for the tables of a new run; nothing shows there until it is published."""
    return f"{place.rstrip('/')}/runs/{uuid.uuid4().hex}"


def _markers(spark: SparkSession, place: str) -> list[str]:
    files, folder = _path(spark, f"{place.rstrip('/')}/published")
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def runs_published(spark: SparkSession, place: str) -> int:
    """How many runs have been published so far."""
    newest = _markers(spark, place)[-1:]
    return int(newest[0].split("-")[0]) if newest else 0


def publish(spark: SparkSession, place: str, run: str) -> None:
    """Make ``run``, a folder from ``new_run`` with a ``_contents`` table, the one that readers see."""
    number = runs_published(spark, place) + 1
    files, marker = _path(spark, f"{place.rstrip('/')}/published/{number:012d}-{run.rsplit('/', 1)[1]}")
    if not files.createNewFile(marker):
        raise RuntimeError(f"{run} is published already")


def published_run(spark: SparkSession, place: str) -> str | None:
    """Folder of the last published run; None before the first."""
    newest = _markers(spark, place)[-1:]
    return f"{place.rstrip('/')}/runs/{newest[0].split('-')[1]}" if newest else None


def published_contents(spark: SparkSession, place: str) -> DataFrame | None:
    """The contents table of the last published run."""
    run = published_run(spark, place)
    return spark.read.parquet(f"{run}/_contents") if run else None


def published_tables(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The result tables of the last published run by name; those of failed modules are not among them."""
    run = published_run(spark, place)
    if not run:
        return {}
    contents = spark.read.parquet(f"{run}/_contents").where("table_name is not null").collect()
    return {r["table_name"]: spark.read.parquet(f"{run}/{r['module']}/{r['table_name']}") for r in contents}
