"""Runnable jobs: one function per result, each taking (spark, data_dir).

``data_dir`` is the folder holding the landed tables (``<table>.parquet``).
Every function returns a lazy DataFrame over the whole of those tables; the
analysis logic lives in ``lendlens.plans``, ``lendlens.sources`` and
``lendlens.streaming`` and works on any DataFrames with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlens.plans import cube_store, cubes, denials, explorer, file_review, gap_search, institutions, labels, pricing, redlining, register_quality, slices, spread_gap, valuation, views
from lendlens.plans import notes as _notes, refresh as _refresh, runner as _runner
from lendlens.session import run_folder
from lendlens.sources import appraisal as _appraisal, register as _register, tract_refresh as _tract_refresh, tracts as _tracts
from lendlens.sources.tables import Tables

DEFAULT_YEAR = "2025"


def register_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from lendlens.functions.derive import register_derived_columns as derived

    return derived(Tables(spark, data_dir).loan_register)


def denial_by_group(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_group(Tables(spark, data_dir).loan_register, year)


def denial_by_group_purpose(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_group_purpose(Tables(spark, data_dir).loan_register, year)


def denial_by_group_income(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_group_income(Tables(spark, data_dir).loan_register, year)


def denial_reasons_pct(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_reasons_pct(Tables(spark, data_dir).loan_register, year)


def adjusted_denial_odds(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.adjusted_denial_odds(Tables(spark, data_dir).loan_register, year)


def denial_by_sex(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_sex(Tables(spark, data_dir).loan_register, year)


def denial_by_age(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_age(Tables(spark, data_dir).loan_register, year)


def denial_by_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return denials.denial_by_group_year(Tables(spark, data_dir).loan_register)


def denial_reason_any_slot(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_reason_any_slot(Tables(spark, data_dir).loan_register, year)


def denial_by_dti_band(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_dti_band(Tables(spark, data_dir).loan_register, year)


def denial_by_cltv_band(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_by_cltv_band(Tables(spark, data_dir).loan_register, year)


def denial_by_band_and_income(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return denials.denial_by_band_and_income(t.loan_register, t.census_tracts, year)


def denial_gap_significance_by_lender(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return denials.denial_gap_significance_by_lender(Tables(spark, data_dir).loan_register, year)


# ------------------------------------------------------------------ pricing

def rate_spread_by_group(spark, data_dir, year=DEFAULT_YEAR):
    return pricing.rate_spread_by_group(Tables(spark, data_dir).loan_register, year)


def interest_rate_by_group(spark, data_dir, year=DEFAULT_YEAR):
    return pricing.interest_rate_by_group(Tables(spark, data_dir).loan_register, year)


def median_loan_costs(spark, data_dir, year=DEFAULT_YEAR):
    return pricing.median_loan_costs(Tables(spark, data_dir).loan_register, year)


def high_cost_by_group(spark, data_dir, year=DEFAULT_YEAR):
    return pricing.high_cost_by_group(Tables(spark, data_dir).loan_register, year)


def pricing_exemption_by_year(spark, data_dir):
    return pricing.pricing_exemption_by_year(Tables(spark, data_dir).loan_register)


def adjusted_rate_spread(spark, data_dir, year=DEFAULT_YEAR):
    return spread_gap.adjusted_rate_spread(Tables(spark, data_dir).loan_register, year)


# --------------------------------------------------------- register quality


def register_field_profile(spark, data_dir):
    return register_quality.register_field_profile(Tables(spark, data_dir).loan_register)


def lender_identity_map(spark, data_dir):
    t = Tables(spark, data_dir)
    return register_quality.lender_identity_map(t.loan_register, t.lender_roster, t.download_manifest)


# ---------------------------------------------------------------- redlining


def application_flow_by_band(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return redlining.application_flow_by_band(t.loan_register, t.census_tracts, t.tract_housing, year)



def volume_by_minority_band(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return redlining.volume_by_minority_band(t.loan_register, t.census_tracts, year)


def volume_by_income_quintile(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return redlining.volume_by_income_quintile(t.loan_register, t.census_tracts, year)


def lender_mmt_screen(spark, data_dir, year=DEFAULT_YEAR, min_rows=500):
    t = Tables(spark, data_dir)
    return redlining.lender_mmt_screen(t.loan_register, t.census_tracts, t.lender_roster, year, min_rows)


def lender_mmt_screen_by_year(spark, data_dir, min_rows=500):
    t = Tables(spark, data_dir)
    return redlining.lender_mmt_screen_by_year(t.loan_register, t.census_tracts, t.lender_roster, min_rows)


def lender_county_peer_gap(spark, data_dir, year=DEFAULT_YEAR, min_apps=25):
    t = Tables(spark, data_dir)
    return redlining.lender_county_peer_gap(t.loan_register, t.lender_roster, year, min_apps)


def county_denial_gaps(spark, data_dir, year=DEFAULT_YEAR):
    return redlining.county_denial_gaps(Tables(spark, data_dir).loan_register, year)


# ------------------------------------------------------------- institutions


def top_lenders(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return institutions.top_lenders(t.loan_register, t.lender_roster, year)


def exemption_summary(spark, data_dir, year=DEFAULT_YEAR):
    return institutions.exemption_summary(Tables(spark, data_dir).loan_register, year)


def exemption_by_lender(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return institutions.exemption_by_lender(t.loan_register, t.lender_roster, year)


def purchaser_channel_pct(spark, data_dir, year=DEFAULT_YEAR):
    return institutions.purchaser_channel_pct(Tables(spark, data_dir).loan_register, year)


def aus_usage(spark, data_dir, year=DEFAULT_YEAR):
    return institutions.aus_usage(Tables(spark, data_dir).loan_register, year)


def county_hhi(spark, data_dir, year=DEFAULT_YEAR):
    return institutions.county_hhi(Tables(spark, data_dir).loan_register, year)


def lender_group_mix(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return institutions.lender_group_mix(t.loan_register, t.lender_roster, year)


def county_market_summary(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return institutions.county_market_summary(t.loan_register, t.census_tracts, year)


def lender_exemption_trend(spark, data_dir):
    return institutions.lender_exemption_trend(Tables(spark, data_dir).loan_register)


# -------------------------------------------------------------------- cubes


def tract_cube(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return cubes.tract_cube(t.loan_register, t.census_tracts, year)


def lender_state_cube(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return cubes.lender_state_cube(t.loan_register, t.census_tracts, year)


def loan_cube(spark, data_dir, year=DEFAULT_YEAR):
    return cubes.loan_cube(Tables(spark, data_dir).loan_register, year)


# ---------------------------------------------------------- slices and views


def slice_aggregate(spark, data_dir, by="state", filters=None, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return slices.slice_aggregate(t.loan_register, t.census_tracts, by, filters, year)


def slice_metrics_with_total(spark, data_dir, by="grp", year=DEFAULT_YEAR):
    return slices.slice_metrics_with_total(Tables(spark, data_dir).loan_register, by, year)


def loan_pivot(spark, data_dir, by="amt", filters=None, year=DEFAULT_YEAR):
    return slices.loan_pivot(Tables(spark, data_dir).loan_register, by, filters, year)


def explorer_meta(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return labels.explorer_meta(t.loan_register, t.lender_roster, year)


def code_label_decode(spark, data_dir):
    return labels.code_label_decode(Tables(spark, data_dir).loan_register)


def _tract_cube(spark, data_dir, year):
    return tract_cube(spark, data_dir, year)


def tract_view_summary(spark, data_dir, year=DEFAULT_YEAR, g=None, **filters):
    return views.tract_view_summary(_tract_cube(spark, data_dir, year), g=g, **filters)


def tract_delta_vs_county(spark, data_dir, year=DEFAULT_YEAR, g="black"):
    return views.tract_delta_vs_county(_tract_cube(spark, data_dir, year), g)


def tract_scatter_topk(spark, data_dir, year=DEFAULT_YEAR, g=None, k=4000):
    return views.tract_scatter_topk(_tract_cube(spark, data_dir, year), g, k)


def tract_drilldown(spark, data_dir, year=DEFAULT_YEAR, tract=None):
    return views.tract_drilldown(_tract_cube(spark, data_dir, year), tract)


def lender_scope_rollup(spark, data_dir, year=DEFAULT_YEAR, scope=None, min_apps=25, search=None):
    t = Tables(spark, data_dir)
    cube = cubes.lender_state_cube(t.loan_register, t.census_tracts, year)
    return views.lender_scope_rollup(cube, scope, min_apps, search, t.lender_roster)


def lender_market_gaps(spark, data_dir, year=DEFAULT_YEAR, scope=None, min_apps=25, search=None):
    t = Tables(spark, data_dir)
    cube = cubes.lender_state_cube(t.loan_register, t.census_tracts, year)
    return views.lender_market_gaps(cube, scope, min_apps, search, t.lender_roster)


def lender_topk(spark, data_dir, year=DEFAULT_YEAR, k=500, scope=None, scatter=False):
    t = Tables(spark, data_dir)
    return views.lender_topk(cubes.lender_state_cube(t.loan_register, t.census_tracts, year), k, scope, scatter)


def lender_market_profile(spark, data_dir, year=DEFAULT_YEAR, lender=None, scope=None):
    t = Tables(spark, data_dir)
    return views.lender_market_profile(cubes.lender_state_cube(t.loan_register, t.census_tracts, year), lender, scope)


# ------------------------------------------------------------------- ingest


def register_row_accounting(spark, data_dir):
    return _register.register_row_accounting(Tables(spark, data_dir).register_lines)


def institutions_build(spark, data_dir, target_path=None):
    """Build the lender table from landed register lines and write it by year."""
    t = Tables(spark, data_dir)
    table = _register.institutions_table(_register.register_ingest(t.register_lines), t.lender_roster)
    target = target_path or f"{run_folder(spark, 'institutions')}/institutions"
    _register.write_institutions(table, target)
    return spark.read.schema(table.schema).parquet(target).select("file_lei", "activity_year", "name", "rows", "pricing_exempt_share")


def manifest_reconcile(spark, data_dir):
    t = Tables(spark, data_dir)
    return _register.manifest_reconcile(t.download_manifest, t.register_lines)


def tract_load(spark, data_dir, target_path=None):
    """Replace the tract table with the tract dimension and return it."""
    target = target_path or f"{run_folder(spark, 'tracts')}/tracts"
    return _tracts.replace_tract_table(Tables(spark, data_dir).census_tracts, target)


def acs_payload_to_tracts(spark, data_dir):
    return _tracts.acs_payload_to_tracts(Tables(spark, data_dir).acs_payloads)


def appraisal_aggregate_load(spark, data_dir, target_path=None):
    """Load, prune and write the appraisal aggregate table partitioned by channel."""
    target = target_path or f"{run_folder(spark, 'appraisal')}/appraisal_aggregates"
    loaded = _appraisal.write_appraisal_aggregates(
        _appraisal.appraisal_aggregate_load(Tables(spark, data_dir).appraisal_stats), target)
    return loaded.select("channel", "geolevel", "geoid", "series", "purpose", "group_name", "group_value",
                         "year", "quarter", "value")


def appraisal_record_load(spark, data_dir):
    return _appraisal.appraisal_record_load(Tables(spark, data_dir).appraisal_records)


# ---------------------------------------------------------------- valuation


def valuation_series_used(spark, data_dir):
    return valuation.valuation_series_used(Tables(spark, data_dir).appraisal_stats)


def tract_appraisal_frame(spark, data_dir):
    return valuation.tract_appraisal_frame(Tables(spark, data_dir).appraisal_stats)


def undervaluation_by_minority_band(spark, data_dir):
    t = Tables(spark, data_dir)
    return valuation.undervaluation_by_minority_band(t.appraisal_stats, t.census_tracts)


def undervaluation_by_income(spark, data_dir):
    t = Tables(spark, data_dir)
    return valuation.undervaluation_by_income(t.appraisal_stats, t.census_tracts)


def undervaluation_trend(spark, data_dir):
    t = Tables(spark, data_dir)
    return valuation.undervaluation_trend(t.appraisal_stats, t.census_tracts)


def county_heat_list(spark, data_dir):
    return valuation.county_heat_list(Tables(spark, data_dir).appraisal_stats)


def channel_comparison(spark, data_dir):
    return valuation.channel_comparison(Tables(spark, data_dir).appraisal_stats)


def collateral_denial_crosscheck(spark, data_dir, year=DEFAULT_YEAR):
    t = Tables(spark, data_dir)
    return valuation.collateral_denial_crosscheck(t.loan_register, t.appraisal_stats, t.census_tracts, year)


def appraisal_gap_by_band(spark, data_dir):
    t = Tables(spark, data_dir)
    return valuation.appraisal_gap_by_band(t.appraisal_records, t.census_tracts)


def appraisal_adjusted_odds(spark, data_dir):
    t = Tables(spark, data_dir)
    return valuation.appraisal_adjusted_odds(t.appraisal_records, t.census_tracts)


# ------------------------------------------------------------ run and notes


def results_missing_input_notes(spark, data_dir):
    return _notes.missing_input_notes(Tables(spark, data_dir))


def analysis_run(spark, data_dir, year=DEFAULT_YEAR, out_dir=None):
    out = out_dir or run_folder(spark, "analysis")
    return _runner.analysis_run(Tables(spark, data_dir), out, year)


def tract_cube_stream(spark, data_dir, out_dir=None, max_files_per_trigger=None):
    """Stream the register into the per-year tract cube and return the cube."""
    from lendlens.sources.tables import table_path
    from lendlens.streaming.tract_cube_stream import run_tract_cube_stream

    base = out_dir or run_folder(spark, "tract_cube_stream")
    return run_tract_cube_stream(spark, table_path(data_dir, "loan_register"), f"{base}/cube",
                                 f"{base}/checkpoint", max_files_per_trigger)


def year_refresh(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR, place: str | None = None) -> DataFrame:
    """Load all landed tables, analyse one year and publish the results; list every table written."""
    return _refresh.year_refresh(Tables(spark, data_dir), place or run_folder(spark, "refresh"), year)


def explorer_build(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR, target: str | None = None) -> DataFrame:
    """Write the explorer's cubes and list every value of its dimensions with a label."""
    t = Tables(spark, data_dir)
    names = t.county_names if t.exists("county_names") else spark.createDataFrame([], "county_fips string, county_name string")
    return explorer.explorer_build(t.loan_register, t.census_tracts, t.lender_roster, names, target or run_folder(spark, "explorer"), year)


def denied_with_approved_comparator(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return file_review.denied_with_approved_comparator(Tables(spark, data_dir).loan_register, year)


def cube_year_replace(spark: SparkSession, data_dir: str, year: str = "2024", place: str | None = None) -> DataFrame:
    """Store the cubes of all years, load one year anew from its landed lines, and return the loan cube of all years."""
    t, place = Tables(spark, data_dir), place or run_folder(spark, "cubes")
    cube_store.store_all_years(t.loan_register, t.census_tracts, place)
    cube_store.replace_year(t.register_lines, t.census_tracts, year, place)
    return cube_store.stored_loan_cube(t.loan_register, place)


def tract_refresh_by_state(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the tract table from landed survey responses and report on every state."""
    t = Tables(spark, data_dir)
    return _tract_refresh.tract_refresh_by_state(t.acs_payloads, t.census_tracts, target or run_folder(spark, "tracts"))


def denial_gap_scan(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    t = Tables(spark, data_dir)
    return gap_search.denial_gap_scan(t.loan_register, t.census_tracts, year)


def denial_gap_decomposition(spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR) -> DataFrame:
    return gap_search.denial_gap_decomposition(Tables(spark, data_dir).loan_register, year)
