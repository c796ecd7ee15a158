"""Benjamini-Hochberg q-values for any number of tests.

A q-value needs the rank of its p-value among all tests. The p-values are dealt into
ranges, each task ranks one range, and only one row per range is looked at as a whole.
"""

from pyspark.sql import DataFrame, Window, functions as F

from lendlens.session import shared_dir


def with_q_value(tests: DataFrame, p: str = "p", q: str = "q_value") -> DataFrame:
    """``tests`` with the smallest share of false alarms at which each test counts as a finding.

    q is the smallest m * p' / r(p') over all p' from ``p`` up, at most 1, where m tests
    are made and r(p') of them have p' or less. Null p-values are no tests; their q is null.
    ``tests`` is read twice, so write or checkpoint what took long to compute.
    """
    shared_dir(tests.sparkSession)
    counts = tests.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    # Which range a value falls into may change when it is computed again, so it is written down.
    dealt = counts.repartitionByRange("_p").withColumn("_range", F.spark_partition_id()).checkpoint()

    below = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (dealt.groupBy("_range").agg(F.sum("_n").alias("_size"))
              .select("_range", F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_below"),
                      F.sum("_size").over(Window.partitionBy()).alias("_m")))
    inside = Window.partitionBy("_range").orderBy("_p")
    share = F.col("_m") * F.col("_p") / (F.col("_below") + F.sum("_n").over(inside))
    shares = dealt.join(ranges, "_range").select("_range", "_p", share.alias("_share"))

    above = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    least = (shares.groupBy("_range").agg(F.min("_share").alias("_least"))
             .select("_range", F.coalesce(F.min("_least").over(above), F.lit(1.0)).alias("_later")))
    rest = Window.partitionBy("_range").orderBy("_p").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    values = shares.join(least, "_range").select(
        "_p", F.least(F.min("_share").over(rest), F.col("_later"), F.lit(1.0)).alias(q))
    return tests.join(values, tests[p] == values["_p"], "left").drop("_p")
