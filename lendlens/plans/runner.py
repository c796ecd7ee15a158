"""Run the five analysis modules for one year and write every result table.

Modules run in order (denials, pricing, redlining, institutions, valuation), and one
that fails doesn't stop the others. What they read of the year's records, analysis
columns included, is worked out and cached once (memory, spilling to disk), so the ~30
tables share one scan of the input and parse no field again.
"""

import traceback
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lendlens.functions.derive import DERIVED_COLUMNS, derive_register, year_is
from lendlens.plans import denials, institutions, pricing, redlining, valuation
from lendlens.plans.notes import missing_input_notes
from lendlens.sources.publish import new_run, publish
from lendlens.sources.tables import Tables

MODULE_ORDER = ["denials", "pricing", "redlining", "institutions", "valuation"]

# Register columns read by any module.
REGISTER_COLUMNS = [
    "source_file", "activity_year", "lei", "loan_type", "loan_purpose", "occupancy_type", "loan_amount",
    "action_taken", "state_code", "county_code", "census_tract", "applicant_ethnicity_1",
    "applicant_race_1", "applicant_race_2", "applicant_sex", "applicant_age", "income", "purchaser_type",
    "rate_spread", "hoepa_status", "lien_status", "denial_reason_1", "denial_reason_2", "denial_reason_3",
    "denial_reason_4", "total_loan_costs", "interest_rate", "property_value", "aus_1",
    "business_or_commercial_purpose",
]

# Those that the tables read beside the analysis columns.
KEPT_COLUMNS = [
    "source_file", "activity_year", "lei", "loan_type", "loan_purpose", "occupancy_type", "county_code", "applicant_sex",
    "applicant_age", "purchaser_type", "hoepa_status", "lien_status", "denial_reason_1", "denial_reason_2", "denial_reason_3",
    "denial_reason_4", "total_loan_costs", "aus_1", "business_or_commercial_purpose",
]


def module_tables(t: Tables, register: DataFrame, all_years: DataFrame, year: str) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """The builders of every result; ``register`` has the records of ``year``. Without a roster, lenders go by their key."""
    tracts = lambda: t.census_tracts
    roster = lambda: t.lender_roster if t.exists("lender_roster") else t.spark.createDataFrame([], "lei string, name string")
    stats, records = (lambda: t.appraisal_stats), (lambda: t.appraisal_records)
    return {
        "denials": {
            "denial_by_group": lambda: denials.denial_by_group(register, year),
            "denial_by_group_purpose": lambda: denials.denial_by_group_purpose(register, year),
            "denial_by_group_income": lambda: denials.denial_by_group_income(register, year),
            "denial_reasons_pct": lambda: denials.denial_reasons_pct(register, year),
            "adjusted_denial_odds": lambda: denials.adjusted_denial_odds(register, year),
            "denial_by_sex": lambda: denials.denial_by_sex(register, year),
            "denial_by_age": lambda: denials.denial_by_age(register, year),
        },
        "pricing": {
            "rate_spread_by_group": lambda: pricing.rate_spread_by_group(register, year),
            "interest_rate_by_group": lambda: pricing.interest_rate_by_group(register, year),
            "median_loan_costs": lambda: pricing.median_loan_costs(register, year),
            "high_cost_by_group": lambda: pricing.high_cost_by_group(register, year),
            "pricing_exemption_by_year": lambda: pricing.pricing_exemption_by_year(all_years),
        },
        "redlining": {
            "volume_by_minority_band": lambda: redlining.volume_by_minority_band(register, tracts(), year),
            "volume_by_income_quintile": lambda: redlining.volume_by_income_quintile(register, tracts(), year),
            "lender_mmt_screen": lambda: redlining.lender_mmt_screen(register, tracts(), roster(), year),
            "county_denial_gaps": lambda: redlining.county_denial_gaps(register, year),
        },
        "institutions": {
            "top_lenders": lambda: institutions.top_lenders(register, roster(), year),
            "exemption_summary": lambda: institutions.exemption_summary(register, year),
            "exemption_by_lender": lambda: institutions.exemption_by_lender(register, roster(), year),
            "purchaser_channel_pct": lambda: institutions.purchaser_channel_pct(register, year),
            "aus_usage": lambda: institutions.aus_usage(register, year),
            "county_hhi": lambda: institutions.county_hhi(register, year),
            "lender_group_mix": lambda: institutions.lender_group_mix(register, roster(), year),
        },
        "valuation": {
            "valuation_series_used": lambda: valuation.valuation_series_used(stats()),
            "undervaluation_by_minority_band": lambda: valuation.undervaluation_by_minority_band(stats(), tracts()),
            "undervaluation_by_income": lambda: valuation.undervaluation_by_income(stats(), tracts()),
            "undervaluation_trend": lambda: valuation.undervaluation_trend(stats(), tracts()),
            "county_heat_list": lambda: valuation.county_heat_list(stats()),
            "channel_comparison": lambda: valuation.channel_comparison(stats()),
            "collateral_denial_crosscheck": lambda: valuation.collateral_denial_crosscheck(register, stats(), tracts(), year),
            "appraisal_gap_by_band": lambda: valuation.appraisal_gap_by_band(records(), tracts()),
            "appraisal_adjusted_odds": lambda: valuation.appraisal_adjusted_odds(records(), tracts()),
        },
    }


def sheet_name(module: str, table: str) -> str:
    return f"{module[:10]}_{table}"[:31]


def analysis_run(tables: Tables, out_dir: str, year: str = "2025", progress: Callable[[str], None] | None = None) -> DataFrame:
    """Run every module for one year, publish the tables in ``out_dir`` and return the contents table.

    Each table is written once, into the folder of this run, which readers see as a whole
    when all modules are done (``lendlens.sources.publish``). A module that fails has no
    tables and one row of nulls in the contents; if the run itself breaks off, readers
    keep the run before. ``progress`` is called with a module's name when its tables are
    written.
    """
    spark = tables.spark
    run = new_run(out_dir)
    if tables.exists("loan_register"):
        register = tables.loan_register.select(*REGISTER_COLUMNS)
    else:
        register = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in REGISTER_COLUMNS))
    of_year = derive_register(register.where(year_is(year))).select(*KEPT_COLUMNS, *DERIVED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    if tables.exists("appraisal_stats"):
        valuation.loaded_aggregates(tables.appraisal_stats)  # cached from here on, also for the notes
    notes = {r["table_name"]: r["note"] for r in missing_input_notes(tables).collect()}
    contents = []
    try:
        for module, builders in module_tables(tables, of_year, register, year).items():
            written = []
            try:
                for table, build in builders.items():
                    if table in notes:
                        df = spark.createDataFrame([(table, notes[table])], "table_name string, note string")
                    else:
                        df = build()
                    path = f"{run}/{module}/{table}"
                    df.write.parquet(path)
                    written.append((module, table, sheet_name(module, table), spark.read.parquet(path).count(), year))
                contents += written
            except Exception:
                traceback.print_exc()
                contents.append((module, None, None, None, year))
            if progress:
                progress(module)
    finally:
        of_year.unpersist()
    (spark.createDataFrame(contents, "module string, table_name string, sheet string, rows bigint, activity_year string")
     .coalesce(1).write.parquet(f"{run}/_contents"))
    publish(spark, out_dir, run)
    return spark.read.parquet(f"{run}/_contents").drop("activity_year")
