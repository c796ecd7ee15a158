"""Exact quantiles per group without holding a group's values in one task.

The rows are read once, to count each distinct value of each group. Values then fall
into narrow cells that keep their order. Running totals over the cells tell which of
them hold the wanted ranks, and only the values of those cells are put in order.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

# Cells for each factor of e that a value grows; a cell spans 0.4 percent.
CELLS = 256


def _matched(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join on equal ``columns``, nulls being equal to each other."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    conditions = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns]
    joined = left.join(renamed, conditions) if columns else left.crossJoin(renamed)
    return joined.drop(*[f"_right_{c}" for c in columns])


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, probs: list[float],
                    extra: list[Column] | None = None) -> DataFrame:
    """Per group of ``keys``: columns q0, q1, ... with the exact quantiles of ``value``.

    A quantile p lies at place (n - 1) p of the ordered values, between neighbours by
    linear interpolation. Null values are skipped; groups with no value are absent.
    Keys may be null, and without keys all rows are one group. ``extra`` aggregates are
    returned beside the quantiles; they see each distinct ``value`` once, with its
    number of rows in the column ``times``.
    """
    counted = (rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias(value))
               .agg(F.count(F.lit(1)).alias("times")))
    cell = F.signum(value) * F.floor(F.log1p(F.abs(value)) * CELLS)
    valued = counted.withColumn("_cell", cell)

    group = Window.partitionBy(*keys)
    up_to = group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = (valued.groupBy(*keys, "_cell").agg(F.sum("times").alias("_size"))
             .select(*keys, "_cell", "_size", F.sum("_size").over(group).alias("_n"),
                     (F.sum("_size").over(up_to) - F.col("_size")).alias("_before")))
    places = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    ranks = [rank for p in places for rank in (F.floor(p), F.ceil(p))]
    wanted = F.lit(False)
    for rank in ranks:
        wanted = wanted | ((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_size")))

    within = Window.partitionBy(*keys, "_cell").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = (_matched(valued, cells.where(wanted), [*keys, "_cell"])
               .withColumn("_end", F.col("_before") + F.sum("times").over(within)))
    found = ordered.groupBy(*keys, "_n").agg(*[
        F.max(F.when((F.col("_end") - F.col("times") <= rank) & (rank < F.col("_end")), F.col(value))).alias(f"_at{i}")
        for i, rank in enumerate(ranks)])
    quantiles = []
    for i, place in enumerate(places):
        low, high = F.col(f"_at{2 * i}"), F.col(f"_at{2 * i + 1}")
        share = place - F.floor(place)
        quantiles.append(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(f"q{i}"))
    out = found.select(*keys, *quantiles)
    return _matched(counted.groupBy(*keys).agg(*extra), out, keys) if extra else out


def exact_medians(rows: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """The median of the known values of each column; None where there are none."""
    parts = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in columns]))
    found = exact_quantiles(rows.select(parts.alias("part")).select("part.*"), ["name"], "x", [0.5]).collect()
    return dict.fromkeys(columns) | {r["name"]: r["q0"] for r in found}
