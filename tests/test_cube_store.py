"""Stored cubes: replacing a year gives what a rebuild over the changed register gives."""

from pyspark.sql import functions as F

from lendlens.functions.text import clean
from lendlens.plans.cube_store import replace_year, store_all_years, stored_cube, stored_loan_cube
from lendlens.plans.cubes import lender_state_cube, loan_cube, tract_cube
from lendlens.sources.register import register_ingest
from lendlens.sources.tables import Tables


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_equals_a_rebuild(spark, sf_tiny, scratch):
    t = Tables(spark, sf_tiny)
    store_all_years(t.loan_register, t.census_tracts, scratch)
    before = _rows(stored_loan_cube(t.loan_register, scratch).where("activity_year != '2024'"))
    for _ in range(2):  # the second time changes nothing
        replace_year(t.register_lines, t.census_tracts, "2024", scratch)
        new = register_ingest(t.register_lines).where(clean("activity_year") == "2024")
        changed = t.loan_register.where(F.coalesce(clean("activity_year") != "2024", F.lit(True))).unionByName(new.drop("file_lei"))
        for name, build in {"tract_cube": lambda y: tract_cube(changed, t.census_tracts, y), "loan_cube": lambda y: loan_cube(changed, y),
                            "lender_state_cube": lambda y: lender_state_cube(changed, t.census_tracts, y)}.items():
            for year in ("2024", "2025"):
                cube = build(year)
                assert _rows(stored_cube(cube, scratch, name).where(F.col("activity_year") == year).drop("activity_year")) == _rows(cube), (name, year)
    assert _rows(stored_loan_cube(t.loan_register, scratch).where("activity_year != '2024'")) == before
    replace_year(t.register_lines.limit(0), t.census_tracts, "2024", scratch)
    assert stored_loan_cube(t.loan_register, scratch).where("activity_year = '2024'").count() == 0
