"""Connected components of a graph that no single task could hold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots themselves.

    ``links`` has two columns of node ids. The root is the smallest node of its
    component. Each round points every node's larger neighbours, then its smaller
    ones, at the smallest neighbour; the graph thus shrinks to one star for each
    component. Rounds are written to the shared checkpoint folder, so a lost
    executor costs no earlier round.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node > root").distinct().checkpoint())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if found == state or not found[0]:
            return edges
        state = found
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node")
        edges = (smaller.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .unionByName(low.select("node", F.col("low").alias("root"))).distinct().checkpoint())
