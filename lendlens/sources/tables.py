"""Reading the landed tables of a data folder.

Each table is a Parquet file or folder named ``<table>.parquet`` inside the data
folder. Readers are lazy: nothing is scanned until a query needs it, and Spark
prunes the columns and pushes the filters of that query into the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "loan_register", "register_lines", "lender_roster", "download_manifest",
    "census_tracts", "acs_payloads", "appraisal_stats", "appraisal_records",
    "county_names", "tract_housing",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when the file system that Spark reads has ``path``, a file or a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """True when the table's files are present in the file system that Spark reads."""
    return folder_exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).loan_register``.

    ``given`` holds tables that are not read from the folder, by name.
    """

    def __init__(self, spark: SparkSession, data_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._given = given or {}
        self._cache: dict[str, DataFrame] = dict(self._given)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def exists(self, name: str) -> bool:
        return name in self._given or table_exists(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.get(name)
        raise AttributeError(name)
