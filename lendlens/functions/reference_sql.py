"""Reference SQL building blocks (DuckDB dialect) for checking the Spark jobs.

Each builder states in SQL the same rule the matching Spark column function
implements, so a query's reference SQL can be read side by side with its Spark
plan. ``DERIVED_REGISTER_SQL`` is the register with every derived column.
"""

from lendlens.functions.codes import EXEMPT_CODES, HISPANIC_CODES, MINORITY_BAND_UPPER, MINORITY_BANDS, MISSING_CODES, RACE_PARENT
from lendlens.functions.stats import ERFC_POLY

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def clean(c: str) -> str:
    return f"trim({c}, {WS})"


def missing(c: str) -> str:
    return f"coalesce({clean(c)} IN ({q(MISSING_CODES)}), true)"


def number(c: str) -> str:
    t = clean(c)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN CAST({t} AS DOUBLE) END)"


def measure(c: str) -> str:
    return f"(CASE WHEN NOT coalesce({clean(c)} IN ({q(EXEMPT_CODES)}), false) THEN {number(c)} END)"


def year_is(year: str, c: str = "activity_year") -> str:
    return f"({clean(c)} = '{year}')"


def not_business(c: str = "business_or_commercial_purpose") -> str:
    return f"(NOT {missing(c)} AND {clean(c)} <> '1')"


def universe(year: str) -> str:
    return f"({year_is(year)} AND in_decision = 1 AND {not_business()})"


def first_lien_orig(year: str) -> str:
    return f"({year_is(year)} AND is_originated = 1 AND {clean('lien_status')} = '1' AND {not_business()})"


def erfc(x: str) -> str:
    """erfc of a non-negative SQL expression (same polynomial as the Spark side)."""
    t = f"(1.0 / (1.0 + ({x}) * 0.5))"
    h = f"({ERFC_POLY[-1]!r})"
    for a in reversed(ERFC_POLY[:-1]):
        h = f"({h} * {t} + ({a!r}))"
    return f"({t} * exp(-({x}) * ({x}) + {h}))"


def wilson(k: str, n: str) -> tuple[str, str]:
    p = f"(({k}) / ({n}))"
    z = 1.96
    z2 = z * z
    denom = f"(1.0 + {z2!r} / ({n}))"
    centre = f"(({p} + {z2!r} / (2.0 * ({n}))) / {denom})"
    half = f"({z!r} * sqrt({p} * (1.0 - {p}) / ({n}) + {z2!r} / (4.0 * ({n}) * ({n}))) / {denom})"
    return f"greatest(0.0, {centre} - {half})", f"least(1.0, {centre} + {half})"


def pooled_p(k1: str, n1: str, k0: str, n0: str) -> str:
    pooled = f"((({k1}) + ({k0})) / (({n1}) + ({n0})))"
    se = f"sqrt({pooled} * (1.0 - {pooled}) * (1.0 / ({n1}) + 1.0 / ({n0})))"
    z = f"abs((({k1}) / ({n1}) - ({k0}) / ({n0})) / nullif({se}, 0))"
    return f"(CASE WHEN {se} > 0 THEN {erfc(f'{z} / sqrt(2.0)')} END)"


def race_group() -> str:
    eth = clean("applicant_ethnicity_1")
    parts = [f"WHEN {eth} IN ({q(HISPANIC_CODES)}) THEN 'hispanic'"]
    for parent in ("aian", "asian", "black", "nhpi", "white"):
        codes = [c for c, p in RACE_PARENT.items() if p == parent]
        parts.append(f"WHEN _race IN ({q(codes)}) THEN '{parent}'")
    return "CASE " + " ".join(parts) + " ELSE 'unknown' END"


def band(c: str = "minority_pct") -> str:
    parts = [f"WHEN {c} IS NULL THEN NULL"]
    parts += [f"WHEN {c} < {u!r} THEN '{b}'" for u, b in zip(MINORITY_BAND_UPPER, MINORITY_BANDS)]
    return "CASE " + " ".join(parts) + f" ELSE '{MINORITY_BANDS[-1]}' END"


def band_ord(c: str = "minority_pct") -> str:
    parts = [f"WHEN {c} IS NULL THEN NULL"]
    parts += [f"WHEN {c} < {u!r} THEN {i}" for i, u in enumerate(MINORITY_BAND_UPPER, start=1)]
    return "CASE " + " ".join(parts) + f" ELSE {len(MINORITY_BANDS)} END"


def amount_band(c: str = "loan_amount_n") -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} < 0 THEN -1 WHEN {c} / 1000.0 >= 1000 THEN 6 "
            f"WHEN {c} / 1000.0 >= 600 THEN 5 WHEN {c} / 1000.0 >= 400 THEN 4 WHEN {c} / 1000.0 >= 300 THEN 3 "
            f"WHEN {c} / 1000.0 >= 200 THEN 2 WHEN {c} / 1000.0 >= 100 THEN 1 ELSE 0 END")


def file_stem(c: str = "source_file") -> str:
    return f"regexp_extract({c}, '([^/]*?)(\\.txt)?$', 1)"


_r1 = clean("applicant_race_1")
DERIVED_REGISTER_SQL = f"""
SELECT *,
  {race_group()} AS group_re,
  CASE WHEN {clean('action_taken')} = '3' THEN 1 ELSE 0 END AS is_denied,
  CASE WHEN {clean('action_taken')} IN ('1', '2', '3') THEN 1 ELSE 0 END AS in_decision,
  CASE WHEN {clean('action_taken')} = '1' THEN 1 ELSE 0 END AS is_originated,
  CASE WHEN coalesce({clean('rate_spread')} IN ({q(EXEMPT_CODES)}), false) THEN 1 ELSE 0 END AS pricing_exempt,
  {measure('loan_amount')} AS loan_amount_n,
  {measure('income')} AS income_n,
  {measure('rate_spread')} AS rate_spread_n,
  {measure('interest_rate')} AS interest_rate_n,
  {measure('total_loan_costs')} AS total_loan_costs_n,
  {measure('property_value')} AS property_value_n,
  CASE WHEN regexp_full_match({clean('census_tract')}, '[0-9]{{11}}') THEN {clean('census_tract')} END AS tract11
FROM (SELECT *, CASE WHEN {_r1} IS NULL OR {_r1} = '' THEN {clean('applicant_race_2')} ELSE {_r1} END AS _race
      FROM loan_register)
"""

TRACT_DIMENSION_SQL = f"""
SELECT tract11, state_fips, county_fips, total_pop, minority_pct, median_income,
  {band()} AS minority_band, {band_ord()} AS band_order,
  CASE WHEN median_income IS NOT NULL AND n > 1
       THEN greatest(1, CAST(ceil(5.0 * (r - 1) / (n - 1)) AS INTEGER)) END AS income_quintile_state
FROM (
  SELECT *, row_number() OVER (PARTITION BY state_fips, median_income IS NULL ORDER BY median_income, tract11) AS r,
         count(*) OVER (PARTITION BY state_fips, median_income IS NULL) AS n
  FROM (SELECT tract11, state_fips, county_fips,
               CASE WHEN isnan(total_pop) THEN NULL ELSE total_pop END AS total_pop,
               CASE WHEN isnan(minority_pct) THEN NULL ELSE minority_pct END AS minority_pct,
               CASE WHEN isnan(median_income) THEN NULL ELSE median_income END AS median_income
        FROM census_tracts))
"""


def rates_sql(source: str, slice_cols: list[str], with_interval: bool = True, with_p: bool = True,
              groups_filter: str = "") -> str:
    """Rates table over ``source`` (a CTE with group_re, is_denied and the slice columns)."""
    sl = ", ".join(slice_cols)
    sel = (sl + ", ") if sl else ""
    part = f"PARTITION BY {sl}" if sl else ""
    kd, nd, wkd, wnd = "CAST(k AS DOUBLE)", "CAST(n AS DOUBLE)", "CAST(wk AS DOUBLE)", "CAST(wn AS DOUBLE)"
    lo, hi = wilson(kd, nd)
    cols = [f"{sel}grp", "CAST(n AS BIGINT) AS applications", "CAST(k AS BIGINT) AS denials",
            f"100.0 * {kd} / {nd} AS denial_rate_pct"]
    if with_interval:
        cols += [f"100.0 * {lo} AS ci_low_pct", f"100.0 * {hi} AS ci_high_pct"]
    cols.append(f"CASE WHEN grp <> 'white' AND wn IS NOT NULL AND wk > 0 THEN ({kd} / {nd}) / ({wkd} / {wnd}) END AS ratio_vs_white")
    if with_p:
        cols.append(f"CASE WHEN grp <> 'white' AND wn IS NOT NULL THEN {pooled_p(kd, nd, wkd, wnd)} END AS p_vs_white")
    return f"""
SELECT {', '.join(cols)} FROM (
  SELECT *, max(CASE WHEN grp = 'white' THEN n END) OVER ({part}) AS wn,
            max(CASE WHEN grp = 'white' THEN k END) OVER ({part}) AS wk
  FROM (SELECT {sel}group_re AS grp, count(*) AS n, CAST(sum(is_denied) AS BIGINT) AS k FROM {source}
        WHERE group_re IN ('white', 'black', 'hispanic', 'asian', 'aian', 'nhpi', 'unknown') {groups_filter}
        GROUP BY ALL))
"""
