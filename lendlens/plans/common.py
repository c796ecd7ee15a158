"""Helpers shared by the analysis plans: lender names and ranked top-k."""

from pyspark.sql import Column, DataFrame, functions as F



def roster_names(roster: DataFrame) -> DataFrame:
    """Roster as (``_name_key``, ``_roster_name``) with empty names dropped."""
    return (roster.where(F.col("name").isNotNull() & (F.col("name") != ""))
            .select(F.col("lei").alias("_name_key"), F.col("name").alias("_roster_name")))


def with_institution(df: DataFrame, roster: DataFrame, key: str = "lei", out: str = "institution") -> DataFrame:
    """Add the roster name of ``key`` (exact match, non-empty), else the key itself.

    The roster is a small dimension (one row per lender), joined by broadcast
    once its size is checked.
    """
    names = roster_names(roster)
    joined = df.withColumn("_name_key", F.col(key)).join(names, "_name_key", "left")
    return joined.withColumn(out, F.coalesce(F.col("_roster_name"), F.col(key))).drop("_name_key", "_roster_name")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order`` (Spark plans this as a bounded top-k)."""
    return df.orderBy(*order).limit(k)
