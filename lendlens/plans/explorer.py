"""The explorer's data for one year: three cubes and the label of every value to filter by."""

from pyspark.sql import Column, DataFrame, functions as F

from lendlens.functions.codes import AMOUNT_BAND_LABELS, GROUP_LABELS, LOAN_PURPOSE, LOAN_TYPE, MINORITY_BANDS, OCCUPANCY
from lendlens.functions import reference_sql as R
from lendlens.plans.common import roster_names
from lendlens.plans.cubes import lender_state_cube, loan_cube, tract_cube, write_cube
from lendlens.plans.denials import DEFAULT_YEAR, universe
from lendlens.plans.slices import slice_dimensions
from lendlens.sources.tracts import tract_dimension

# Labels of the dimensions whose codes are fixed; states are their own labels.
FIXED_LABELS = {
    "band": {str(i): band for i, band in enumerate(MINORITY_BANDS, 1)},
    "incq": {str(i): f"Q{i}" for i in range(1, 6)},
    "amt": {str(i): label for i, label in AMOUNT_BAND_LABELS.items()},
    "lt": LOAN_TYPE, "purpose": LOAN_PURPOSE, "occ": OCCUPANCY, "grp": GROUP_LABELS,
}
# What is shown where there is no code; '' for all others.
NO_CODE = {"incq": "(no tract data)", "state": "(none)", "band": "(none)"}


def _lookup(pairs: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair]), key)


def dimension_labels(register: DataFrame, census_tracts: DataFrame, roster: DataFrame, county_names: DataFrame,
                     year: str = DEFAULT_YEAR) -> DataFrame:
    """Every value of every slice dimension among the year's decided applications: dim, code, label and apps.

    One scan counts all ten dimensions: a record is counted once in each, so the counts
    of a dimension sum to all records. A code without a label is its own label.
    """
    tracts = tract_dimension(census_tracts).select("tract11", "band_order", "income_quintile_state")
    dims = slice_dimensions()
    values = F.array(*[F.struct(F.lit(name).alias("dim"), F.nullif(value.cast("string"), F.lit("")).alias("code")) for name, value in dims.items()])
    counted = (universe(register, year).join(tracts, "tract11", "left").select(F.explode(values).alias("v"))
               .groupBy("v.dim", "v.code").agg(F.count("*").alias("apps")))
    names = (roster_names(roster).selectExpr("'lei' AS dim", "_name_key AS code", "_roster_name AS name")
             .unionByName(county_names.selectExpr("'county' AS dim", "county_fips AS code", "county_name AS name")))
    dim, code = F.col("dim"), F.col("code")
    fixed = F.coalesce(*[F.when(dim == name, _lookup(pairs, code)) for name, pairs in FIXED_LABELS.items()])
    label = (F.when(code.isNull(), F.coalesce(_lookup(NO_CODE, dim), F.lit("")))
             .otherwise(F.coalesce(fixed, F.col("name"), code)))
    return counted.join(names, ["dim", "code"], "left").select("dim", "code", label.alias("label"), "apps")


def explorer_build(register: DataFrame, census_tracts: DataFrame, roster: DataFrame, county_names: DataFrame,
                   target: str, year: str = DEFAULT_YEAR) -> DataFrame:
    """Write the tract, lender and loan cubes of ``year`` and the label list into ``target``; return the labels."""
    write_cube(tract_cube(register, census_tracts, year), f"{target}/tract_cube")
    write_cube(lender_state_cube(register, census_tracts, year), f"{target}/lender_state_cube")
    write_cube(loan_cube(register, year), f"{target}/loan_cube")
    labels = dimension_labels(register, census_tracts, roster, county_names, year)
    write_cube(labels, f"{target}/labels")
    return register.sparkSession.read.schema(labels.schema).parquet(f"{target}/labels")


# Reference SQL (DuckDB, default year) for the label list: one query for each dimension.

def _labels_sql(dim: str, code: str, label: str) -> str:
    none = NO_CODE.get(dim, "")
    return (f"SELECT '{dim}' AS dim, code, CASE WHEN code IS NULL THEN '{none}' ELSE coalesce({label}, code) END AS label, apps "
            f"FROM (SELECT nullif(CAST({code} AS VARCHAR), '') AS code, count(*) AS apps FROM u GROUP BY 1)")


def _case_sql(dim: str) -> str:
    return "CASE code " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FIXED_LABELS[dim].items()) + " END"


EXPLORER_BUILD_SQL = f"""
WITH d AS ({R.DERIVED_REGISTER_SQL}), t AS ({R.TRACT_DIMENSION_SQL}),
u AS (SELECT d.*, t.band_order, t.income_quintile_state FROM d LEFT JOIN t ON d.tract11 = t.tract11 WHERE {R.universe(DEFAULT_YEAR)})
""" + " UNION ALL ".join([
    _labels_sql("state", R.clean("state_code"), "NULL"),
    _labels_sql("county", R.clean("county_code"), "(SELECT max(county_name) FROM county_names WHERE county_fips = code)"),
    _labels_sql("lei", "lei", "(SELECT max(name) FROM lender_roster WHERE lender_roster.lei = code AND name <> '')"),
    *[_labels_sql(dim, code, _case_sql(dim)) for dim, code in {
        "band": "band_order", "incq": "income_quintile_state", "lt": R.clean("loan_type"), "purpose": R.clean("loan_purpose"),
        "occ": R.clean("occupancy_type"), "grp": "group_re", "amt": R.amount_band()}.items()]])
