"""Where denial gaps come from: a search over all slices, and a split by lender and product."""

from itertools import combinations

from pyspark.sql import DataFrame, functions as F

from lendlens.functions import reference_sql as R
from lendlens.functions.codes import GROUP_ORDER
from lendlens.functions.stats import pooled_z_p, rate_ratio
from lendlens.functions.text import clean, is_missing
from lendlens.operators.false_discovery import with_q_value
from lendlens.plans.denials import DEFAULT_YEAR, universe
from lendlens.plans.slices import slice_dimensions
from lendlens.session import shared_dir
from lendlens.sources.tracts import tract_dimension

COMPARED_GROUPS = [g for g in GROUP_ORDER if g not in ("white", "unknown")]
SCANNED = ["state", "county", "band", "incq", "lei", "lt", "purpose", "occ", "amt"]
# A county lies in one state, so the two together say no more than the county.
SCANNED_PAIRS = [pair for pair in combinations(SCANNED, 2) if pair != ("state", "county")]


def _group_counts() -> list:
    """n_<g> and k_<g>: applications and denials of white applicants and of each compared group."""
    is_group = lambda g: F.col("group_re") == g
    return [F.count_if(cond).alias(name) for g in ["white", *COMPARED_GROUPS]
            for name, cond in ((f"n_{g}", is_group(g)), (f"k_{g}", is_group(g) & (F.col("is_denied") == 1)))]


def _compared():
    """One struct (grp, n, k) for each compared group, to be exploded."""
    return F.explode(F.array(*[F.struct(F.lit(g).alias("grp"), F.col(f"n_{g}").alias("n"), F.col(f"k_{g}").alias("k")) for g in COMPARED_GROUPS]))


def denial_gap_scan(register: DataFrame, census_tracts: DataFrame, year: str = DEFAULT_YEAR,
                    min_applications: int = 250, false_alarms: float = 0.05) -> DataFrame:
    """Slices by one or two dimensions in which a group is denied more often than white applicants.

    A slice is tested for a group when both have ``min_applications``. Of the tests
    returned, a share of about ``false_alarms`` is expected to be chance, however many
    slices are searched. Records without a code are in no slice of that dimension.
    """
    shared_dir(register.sparkSession)
    tracts = tract_dimension(census_tracts).select("tract11", "band_order", "income_quintile_state")
    dims = {name: value.cast("string") for name, value in slice_dimensions().items() if name in SCANNED}
    rows = (universe(register, year).join(tracts, "tract11", "left")
            .select("group_re", "is_denied", *[F.when(~is_missing(value), value).alias(name) for name, value in dims.items()])
            .where(F.col("group_re") != "unknown"))

    def part(first: str, second: str | None = None):
        known = F.col(first).isNotNull() if second is None else F.col(first).isNotNull() & F.col(second).isNotNull()
        return F.when(known, F.struct(
            F.lit(first).alias("dim_1"), F.col(first).alias("code_1"), F.lit(second).cast("string").alias("dim_2"),
            (F.col(second) if second else F.lit(None).cast("string")).alias("code_2")))

    slices = F.array_compact(F.array(*[part(d) for d in SCANNED], *[part(*pair) for pair in SCANNED_PAIRS]))
    keys = ["dim_1", "code_1", "dim_2", "code_2"]
    counts = (rows.select("group_re", "is_denied", F.explode(slices).alias("s")).groupBy(*[f"s.{k}" for k in keys]).agg(*_group_counts())
              .where(F.col("n_white") >= min_applications))
    n, k, n_white, k_white = (F.col(c) for c in ("g.n", "g.k", "n_white", "k_white"))
    tests = (counts.select(*keys, "n_white", "k_white", _compared().alias("g")).where(n >= min_applications)
             .select(*keys, "g.grp", n.alias("applications"), k.alias("denials"), (100.0 * k / n).alias("denial_rate_pct"),
                     (100.0 * k_white / n_white).alias("white_rate_pct"), rate_ratio(k, n, k_white, n_white).alias("ratio_vs_white"),
                     (k * n_white > k_white * n).alias("above"), pooled_z_p(k, n, k_white, n_white).alias("p"))
             .where("p is not null").checkpoint())
    return (with_q_value(tests).where(F.col("above") & (F.col("q_value") <= false_alarms))
            .withColumn("q_value", F.round("q_value", 6)).drop("above", "p"))


def denial_gap_decomposition(register: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Each group's denial gap to white applicants in three parts that add up to it.

    White denial rates are weighted anew: first by the lenders that the group applied to,
    then by the products (a lender's loan type and purpose). What is left is the gap
    between applicants for the same product. Only products with applications of both count;
    ``coverage_pct`` tells how many of the group's applications that are.
    """
    product = [F.col("lei"), clean("loan_type").alias("loan_type"), clean("loan_purpose").alias("loan_purpose")]
    known = ~is_missing("lei") & ~is_missing("loan_type") & ~is_missing("loan_purpose")
    cells = universe(register, year).groupBy(*product, known.alias("known")).agg(*_group_counts())
    cells = cells.select("lei", "known", "n_white", "k_white", _compared().alias("g")).where("g.n > 0")
    both = F.col("known") & (F.col("n_white") > 0)
    sums = lambda **columns: [F.sum(c).alias(name) for name, c in columns.items()]
    shared = lambda c: F.when(both, F.col(c)).otherwise(0)
    lenders = cells.groupBy("g.grp", "lei").agg(*sums(
        all=F.col("g.n"), n=shared("g.n"), k=shared("g.k"), n_white=shared("n_white"), k_white=shared("k_white"),
        by_product=F.when(both, F.col("g.n") * F.col("k_white") / F.col("n_white")).otherwise(0.0)))
    by_lender = F.when(F.col("n_white") > 0, F.col("n") * F.col("k_white") / F.col("n_white")).otherwise(0.0)
    groups = lenders.groupBy("grp").agg(*sums(
        all=F.col("all"), n=F.col("n"), k=F.col("k"), n_white=F.col("n_white"), k_white=F.col("k_white"),
        by_product=F.col("by_product"), by_lender=by_lender)).where("n > 0")
    pct = lambda part, whole: 100.0 * F.col(part) / F.col(whole)
    rates = groups.select("grp", F.col("n").alias("applications"), pct("n", "all").alias("coverage_pct"), pct("k", "n").alias("group_rate_pct"),
                          pct("k_white", "n_white").alias("white_rate_pct"), pct("by_lender", "n").alias("a"), pct("by_product", "n").alias("b"))
    gap = lambda high, low: F.when(F.abs(F.col(high) - F.col(low)) < 1e-9, 0.0).otherwise(F.col(high) - F.col(low))
    return rates.select("grp", "applications", "coverage_pct", "group_rate_pct", "white_rate_pct", gap("a", "white_rate_pct").alias("lender_ppt"),
                        gap("b", "a").alias("product_ppt"), gap("group_rate_pct", "b").alias("same_product_ppt"))


# Reference SQL (DuckDB, default parameters) for the two results above.

_CODES = {"state": R.clean("state_code"), "county": R.clean("county_code"), "band": "CAST(t.band_order AS VARCHAR)",
          "incq": "CAST(t.income_quintile_state AS VARCHAR)", "lei": "lei", "lt": R.clean("loan_type"), "purpose": R.clean("loan_purpose"),
          "occ": R.clean("occupancy_type"), "amt": f"CAST({R.amount_band()} AS VARCHAR)"}
_SLICES = [(d, None) for d in SCANNED] + SCANNED_PAIRS
_SLICE_ROWS = " UNION ALL ".join(
    f"SELECT '{a}' AS dim_1, \"{a}\" AS code_1, {repr(b) if b else 'NULL'} AS dim_2, {chr(34) + b + chr(34) if b else 'NULL'} AS code_2, group_re, "
    f"count(*) AS n, sum(is_denied) AS k FROM u WHERE \"{a}\" IS NOT NULL {f'AND {chr(34)}{b}{chr(34)} IS NOT NULL' if b else ''} GROUP BY ALL"
    for a, b in _SLICES)
_D = {c: f"CAST({c} AS DOUBLE)" for c in ("k", "n", "wk", "wn")}

DENIAL_GAP_SCAN_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
u AS (SELECT group_re, is_denied, {', '.join(f'CASE WHEN NOT {R.missing(c)} THEN {c} END AS "{name}"' for name, c in _CODES.items())}
      FROM d LEFT JOIN ({R.TRACT_DIMENSION_SQL}) t USING (tract11) WHERE {R.universe(DEFAULT_YEAR)}),
s AS ({_SLICE_ROWS}),
t AS (SELECT s.*, w.n AS wn, w.k AS wk FROM s JOIN s w ON w.group_re = 'white' AND w.dim_1 = s.dim_1 AND w.code_1 = s.code_1
      AND w.dim_2 IS NOT DISTINCT FROM s.dim_2 AND w.code_2 IS NOT DISTINCT FROM s.code_2
      WHERE s.group_re IN ({R.q(COMPARED_GROUPS)}) AND s.n >= 250 AND w.n >= 250),
p AS (SELECT *, {R.pooled_p(_D['k'], _D['n'], _D['wk'], _D['wn'])} AS p FROM t),
r AS (SELECT *, count(*) OVER () * p / count(*) OVER (ORDER BY p) AS share FROM p WHERE p IS NOT NULL),
q AS (SELECT *, least(1.0, min(share) OVER (ORDER BY p DESC)) AS q FROM r)
SELECT dim_1, code_1, dim_2, code_2, group_re AS grp, n AS applications, CAST(k AS BIGINT) AS denials, 100.0 * k / n AS denial_rate_pct,
       100.0 * wk / wn AS white_rate_pct, CASE WHEN wk > 0 THEN (k / n) / (wk / wn) END AS ratio_vs_white, round(q, 6) AS q_value
FROM q WHERE q <= 0.05 AND k / n > wk / wn"""

DENIAL_GAP_DECOMPOSITION_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}),
u AS (SELECT lei, {R.clean('loan_type')} AS lt, {R.clean('loan_purpose')} AS lp, group_re, is_denied,
             NOT ({R.missing('lei')} OR {R.missing('loan_type')} OR {R.missing('loan_purpose')}) AS known FROM d WHERE {R.universe(DEFAULT_YEAR)}),
c AS (SELECT lei, lt, lp, group_re, count(*) AS n, sum(is_denied) AS k FROM u WHERE known GROUP BY ALL),
m AS (SELECT g.group_re AS grp, lei, g.n, g.k, w.n AS wn, w.k AS wk FROM c g JOIN c w USING (lei, lt, lp)
      WHERE w.group_re = 'white' AND g.group_re IN ({R.q(COMPARED_GROUPS)})),
l AS (SELECT grp, sum(n) * sum(wk) / sum(wn) AS moved FROM m GROUP BY grp, lei),
a AS (SELECT grp, sum(moved) AS moved FROM l GROUP BY grp),
r AS (SELECT grp, sum(n) AS n, 100.0 * sum(k) / sum(n) AS g_rate, 100.0 * sum(wk) / sum(wn) AS w_rate,
             100.0 * any_value(a.moved) / sum(n) AS a, 100.0 * sum(n * wk / wn) / sum(n) AS b FROM m JOIN a USING (grp) GROUP BY grp)
SELECT grp, CAST(n AS BIGINT) AS applications, 100.0 * n / (SELECT count(*) FROM u WHERE group_re = grp) AS coverage_pct, g_rate AS group_rate_pct,
       w_rate AS white_rate_pct, a - w_rate AS lender_ppt, b - a AS product_ppt, g_rate - b AS same_product_ppt FROM r"""
