"""The rates table: per slice and group, denial rate with its interval and the
comparison with white applicants of the same slice.

One hash aggregate over the input, then a window over the (tiny) aggregate to
bring the white row of each slice beside every group; no second pass over the
rows and no self-join.
"""

from pyspark.sql import DataFrame, Window, functions as F

from lendlens.functions.codes import GROUP_ORDER
from lendlens.functions.reuse import per_session
from lendlens.functions.stats import pooled_z_p, rate_ratio, wilson_interval


def group_counts(rows: DataFrame, slice_cols: list[str], group_col: str = "group_re",
                 outcome_col: str = "is_denied") -> DataFrame:
    """Applications and outcomes per slice and group (groups outside the order dropped)."""
    return (rows.where(F.col(group_col).isin(*GROUP_ORDER))
            .groupBy(*slice_cols, F.col(group_col).alias("grp"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.sum(F.col(outcome_col)).cast("long").alias("denials")))


def rates_from_counts(counts: DataFrame, slice_cols: list[str], reference: str = "white",
                      with_interval: bool = True, with_p: bool = True) -> DataFrame:
    """Rates, Wilson interval, ratio and p against the reference group of the slice."""
    reference_cols, rate_cols = _rate_exprs(tuple(slice_cols), reference, with_interval, with_p)
    out = counts.select(*slice_cols, "grp", "applications", "denials", *reference_cols)
    return out.select(*rate_cols)


@per_session
def _rate_exprs(slice_cols: tuple[str, ...], reference: str, with_interval: bool, with_p: bool):
    """The reference-row window columns and the output columns of ``rates_from_counts``."""
    w = Window.partitionBy(*slice_cols) if slice_cols else Window.partitionBy()
    is_ref = F.col("grp") == reference
    ref_n = F.max(F.when(is_ref, F.col("applications"))).over(w)
    ref_k = F.max(F.when(is_ref, F.col("denials"))).over(w)
    n, k = F.col("applications"), F.col("denials")
    cols = [*slice_cols, "grp", "applications", "denials",
            (F.lit(100.0) * k / n).alias("denial_rate_pct")]
    if with_interval:
        lo, hi = wilson_interval(k, n)
        cols += [(lo * 100.0).alias("ci_low_pct"), (hi * 100.0).alias("ci_high_pct")]
    not_ref = ~is_ref & F.col("_ref_n").isNotNull()
    cols.append(F.when(not_ref, rate_ratio(k, n, F.col("_ref_k"), F.col("_ref_n")))
                .alias("ratio_vs_white"))
    if with_p:
        cols.append(F.when(not_ref, pooled_z_p(k, n, F.col("_ref_k"), F.col("_ref_n")))
                    .alias("p_vs_white"))
    return (ref_n.alias("_ref_n"), ref_k.alias("_ref_k")), tuple(cols)


def group_order_col(c: str = "grp"):
    """Ordinal of a group in the table order (for sorting results)."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, g in enumerate(GROUP_ORDER):
        expr = expr.when(F.col(c) == g, F.lit(i))
    return expr.otherwise(F.lit(len(GROUP_ORDER)))


def rates_table(rows: DataFrame, slice_cols: list[str] | None = None, **kwargs) -> DataFrame:
    """Rates table of ``rows`` (needs ``group_re`` and ``is_denied``)."""
    slice_cols = list(slice_cols or [])
    counts = group_counts(rows, slice_cols)
    return rates_from_counts(counts, slice_cols, **kwargs)
