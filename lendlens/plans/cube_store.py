"""The explorer's cubes stored for all years; one year is brought up to date at a time.

Every cube holds counts and sums of single years. When a year's register is loaded anew,
only that year's part of each cube is computed and written again, from its records alone.
"""

from pyspark.sql import DataFrame, functions as F

from lendlens.functions.text import clean, is_missing
from lendlens.plans.cubes import LOAN_MEASURES, lender_state_cube, loan_cube, tract_cube
from lendlens.plans.slices import LOAN_DIMS
from lendlens.sources.register import register_ingest


def store_year(register: DataFrame, census_tracts: DataFrame, year: str, place: str) -> None:
    """Replace ``year`` in the three cubes under ``place`` by what ``register`` has of it, if only nothing."""
    cubes = {"tract_cube": tract_cube(register, census_tracts, year), "lender_state_cube": lender_state_cube(register, census_tracts, year),
             "loan_cube": loan_cube(register, year)}
    for name, cube in cubes.items():
        cube.write.mode("overwrite").parquet(f"{place}/{name}/activity_year={year}")


def store_all_years(register: DataFrame, census_tracts: DataFrame, place: str) -> None:
    """Store the cubes of every year that ``register`` has."""
    years = register.where(~is_missing("activity_year")).select(clean("activity_year").alias("year")).distinct().collect()
    for year in sorted(r["year"] for r in years):
        store_year(register, census_tracts, year, place)


def replace_year(lines: DataFrame, census_tracts: DataFrame, year: str, place: str) -> None:
    """Put the records of ``year`` that ``lines`` has in place of those that the stored cubes were built from."""
    store_year(register_ingest(lines), census_tracts, year, place)


def stored_cube(cube: DataFrame, place: str, name: str) -> DataFrame:
    """A stored cube of all years, with the columns of ``cube`` behind ``activity_year``."""
    fields = ", ".join(f"`{c}` {kind}" for c, kind in [*cube.dtypes, ("activity_year", "string")])
    return cube.sparkSession.read.schema(fields).parquet(f"{place}/{name}").select("activity_year", *cube.columns)


def stored_loan_cube(register: DataFrame, place: str) -> DataFrame:
    """The stored loan cube of all years, an empty code being no code."""
    cube = stored_cube(loan_cube(register), place, "loan_cube")
    keys = [F.nullif(F.col(c), F.lit("")).alias(c) if c != "amt" else F.col(c) for c in LOAN_DIMS]
    return cube.groupBy("activity_year", *keys).agg(*[F.sum(m).alias(m) for m in LOAN_MEASURES])
