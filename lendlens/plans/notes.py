"""Explanatory notes for results whose inputs are missing or empty.

A missing or empty input does not fail a run: each dependent result becomes one
row naming what is missing. The checks read table footers and at most one row
per input, so they cost almost nothing at any scale.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlens.sources.appraisal import appraisal_aggregate_load, usable_record_columns
from lendlens.sources.tables import Tables

# Inputs of each redlining and valuation result.
RESULT_INPUTS = {
    "volume_by_minority_band": ["loan_register", "census_tracts"],
    "volume_by_income_quintile": ["loan_register", "census_tracts"],
    "lender_mmt_screen": ["loan_register", "census_tracts", "lender_roster"],
    "county_denial_gaps": ["loan_register"],
    "valuation_series_used": ["appraisal_stats"],
    "undervaluation_by_minority_band": ["appraisal_stats", "census_tracts"],
    "undervaluation_by_income": ["appraisal_stats", "census_tracts"],
    "undervaluation_trend": ["appraisal_stats", "census_tracts"],
    "county_heat_list": ["appraisal_stats"],
    "channel_comparison": ["appraisal_stats"],
    "collateral_denial_crosscheck": ["loan_register", "appraisal_stats", "census_tracts"],
    "appraisal_gap_by_band": ["appraisal_records", "census_tracts"],
    "appraisal_adjusted_odds": ["appraisal_records", "census_tracts"],
}
NEEDS_BELOW_SERIES = {"valuation_series_used", "undervaluation_by_minority_band",
                      "undervaluation_by_income", "undervaluation_trend", "county_heat_list",
                      "channel_comparison", "collateral_denial_crosscheck"}
NEEDS_RECORD_COLUMNS = {"appraisal_gap_by_band", "appraisal_adjusted_odds"}


def input_state(tables: Tables, name: str) -> str | None:
    """None when the table is usable, else 'absent' or 'empty'."""
    if not tables.exists(name):
        return "absent"
    if tables.get(name).limit(1).count() == 0:
        return "empty"
    return None


def missing_input_notes(tables: Tables) -> DataFrame:
    from lendlens.plans.valuation import choose_series

    spark: SparkSession = tables.spark
    state = {name: input_state(tables, name) for name in {t for v in RESULT_INPUTS.values() for t in v}}
    below = None
    if state["appraisal_stats"] is None:
        below, _ = choose_series(appraisal_aggregate_load(tables.appraisal_stats))
    records_ok = state["appraisal_records"] is None and usable_record_columns(tables.appraisal_records.columns)
    notes = []
    for result, inputs in RESULT_INPUTS.items():
        bad = [f"{t} is {state[t]}" for t in inputs if state[t]]
        if bad:
            notes.append((result, f"No result: input table {'; '.join(bad)}."))
        elif result in NEEDS_BELOW_SERIES and below is None:
            notes.append((result, "No result: appraisal_stats has no below-contract series "
                                  "(no series name matches below/under ... contract)."))
        elif result in NEEDS_RECORD_COLUMNS and not records_ok:
            notes.append((result, "No result: appraisal_records has no usable tract column or "
                                  "below-contract flag/ratio column."))
    return spark.createDataFrame(notes, "table_name string, note string")

