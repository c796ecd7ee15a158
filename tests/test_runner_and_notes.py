"""Module runner isolation, the contents table, and notes for missing inputs."""

import os

import pytest

from lendlens import queries as q
from lendlens.plans import runner
from lendlens.plans.labels import code_label_decode
from lendlens.plans.notes import missing_input_notes
from lendlens.plans.slices import slice_aggregate
from lendlens.sources.publish import published_contents, published_tables
from lendlens.sources.tables import Tables


def test_analysis_run_writes_every_table(spark, sf_tiny, scratch):
    contents = q.analysis_run(spark, sf_tiny, out_dir=os.path.join(scratch, "run")).collect()
    modules = {r.module for r in contents}
    assert modules == set(runner.MODULE_ORDER)
    assert all(r.table_name is not None for r in contents)
    assert len(contents) == sum(len(v) for v in runner.module_tables(Tables(spark, sf_tiny), None, None, "2025").values())
    tables = published_tables(spark, os.path.join(scratch, "run"))
    assert set(tables) == {r.table_name for r in contents}
    for r in contents:
        assert r.sheet == f"{r.module[:10]}_{r.table_name}"[:31]
        assert tables[r.table_name].count() == r.rows


def test_failing_module_is_isolated(spark, sf_tiny, scratch, monkeypatch):
    real = runner.module_tables

    def broken(t, register, all_years, year):
        tables = real(t, register, all_years, year)

        def boom():
            raise RuntimeError("made-up failure for the test")

        tables["pricing"]["median_loan_costs"] = boom
        return tables

    monkeypatch.setattr(runner, "module_tables", broken)
    out = os.path.join(scratch, "run")
    contents = runner.analysis_run(Tables(spark, sf_tiny), out).collect()
    pricing = [r for r in contents if r.module == "pricing"]
    assert len(pricing) == 1 and pricing[0].table_name is None and pricing[0].rows is None
    assert set(published_tables(spark, out)) == {r.table_name for r in contents if r.table_name}
    assert {r.module for r in contents if r.table_name} == {"denials", "redlining", "institutions", "valuation"}


def test_notes_for_missing_and_empty_inputs(spark, sf_tiny, scratch):
    folder = os.path.join(scratch, "data")
    for name in ("loan_register", "census_tracts", "lender_roster"):
        spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    stats = spark.read.parquet(os.path.join(sf_tiny, "appraisal_stats.parquet"))
    stats.limit(0).write.parquet(os.path.join(folder, "appraisal_stats.parquet"))
    notes = {r.table_name: r.note for r in missing_input_notes(Tables(spark, folder)).collect()}
    assert "appraisal_stats is empty" in notes["county_heat_list"]
    assert "appraisal_records is absent" in notes["appraisal_gap_by_band"]
    assert "volume_by_minority_band" not in notes
    assert missing_input_notes(Tables(spark, sf_tiny)).count() == 0


def test_notes_when_no_below_series(spark, sf_tiny, scratch):
    from pyspark.sql import functions as F

    folder = os.path.join(scratch, "data")
    for name in ("loan_register", "census_tracts", "appraisal_records"):
        spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    stats = spark.read.parquet(os.path.join(sf_tiny, "appraisal_stats.parquet"))
    stats.where(~F.lower("series").contains("below")).write.parquet(os.path.join(folder, "appraisal_stats.parquet"))
    notes = {r.table_name: r.note for r in missing_input_notes(Tables(spark, folder)).collect()}
    assert "below-contract series" in notes["undervaluation_trend"]
    assert "appraisal_gap_by_band" not in notes


def test_decode_leaves_unknown_codes(spark):
    from lendlens.functions.schema import REGISTER_FIELDS

    cols = ["source_file", *REGISTER_FIELDS]
    row = {c: None for c in cols}
    row.update(source_file="raw/2025/X.txt", action_taken=" 3", loan_type="9", applicant_ethnicity_1="1")
    df = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    out = code_label_decode(df).first()
    assert out.action_taken_label == "Application denied"
    assert out.loan_type_label == "9"
    assert out.loan_purpose_label is None
    assert out.group_label == "Hispanic or Latino"


def test_slice_rejects_unknown_dimension(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    with pytest.raises(ValueError):
        slice_aggregate(t.loan_register, t.census_tracts, by="zip")
    with pytest.raises(ValueError):
        slice_aggregate(t.loan_register, t.census_tracts, by="state", filters={"color": "1"})


def test_slice_filters_and_tract_dimensions(spark, sf_small):
    t = Tables(spark, sf_small)
    by_band = {r.code: r.apps for r in slice_aggregate(t.loan_register, t.census_tracts, by="band").collect()}
    total = sum(by_band.values())
    by_state = slice_aggregate(t.loan_register, t.census_tracts, by="state").collect()
    assert total == sum(r.apps for r in by_state)
    assert by_state[0].row_count == len(by_state)
    one = slice_aggregate(t.loan_register, t.census_tracts, by="grp", filters={"band": 5, "lt": "1"}).collect()
    assert sum(r.apps for r in one) <= by_band.get("5", 0)


def test_lender_search_matches_lei_or_name(spark, sf_small):
    roster = {r["lei"]: r["name"] for r in spark.read.parquet(f"{sf_small}/lender_roster.parquet").collect()}
    full = {r["lei"]: r for r in q.lender_scope_rollup(spark, sf_small).collect()}
    named = [n for lei, n in roster.items() if n and lei in full]
    assert named, "the data should name some lenders of the roll-up"
    text = named[0].strip()[:4].lower()

    def matches(lei):
        name = roster.get(lei)
        return text in lei.lower() or (name is not None and text in name.lower())

    got = {r["lei"]: r for r in q.lender_scope_rollup(spark, sf_small, search=text).collect()}
    assert set(got) == {lei for lei in full if matches(lei)}
    for lei, row in got.items():
        assert row == full[lei]


def test_second_run_replaces_tables_and_survives_missing_inputs(spark, sf_tiny, scratch):
    import shutil

    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in ("census_tracts", "appraisal_stats", "appraisal_records"):
        shutil.copy(os.path.join(sf_tiny, f"{name}.parquet"), folder)
    out = os.path.join(scratch, "out")
    runner.analysis_run(Tables(spark, folder), out)
    assert published_tables(spark, out)["denial_by_sex"].count() <= 1
    shutil.copy(os.path.join(sf_tiny, "loan_register.parquet"), folder)
    shutil.copy(os.path.join(sf_tiny, "lender_roster.parquet"), folder)
    contents = {r["table_name"]: r["rows"] for r in runner.analysis_run(Tables(spark, folder), out).collect()}
    assert published_tables(spark, out)["denial_by_sex"].count() == contents["denial_by_sex"] > 1


def test_readers_keep_the_last_finished_run(spark, sf_tiny, scratch, monkeypatch):
    class Stopped(BaseException):
        """Ends a run from outside, as a lost driver would."""

    def stop(module):
        if module == "pricing":
            raise Stopped

    tables = lambda t, register, all_years, year: {
        "denials": {"a": lambda: spark.range(int(year))}, "pricing": {"b": lambda: spark.range(2), "top_lenders": lambda: spark.range(3)}}
    monkeypatch.setattr(runner, "module_tables", tables)
    out = os.path.join(scratch, "out")
    assert published_tables(spark, out) == {} and published_contents(spark, out) is None
    runner.analysis_run(Tables(spark, sf_tiny), out, "2024")
    before = published_tables(spark, out)
    with pytest.raises(Stopped):
        runner.analysis_run(Tables(spark, sf_tiny), out, "2025", stop)
    kept = published_contents(spark, out)
    assert {r["activity_year"] for r in kept.collect()} == {"2024"}
    assert set(published_tables(spark, out)) == set(before)
    runner.analysis_run(Tables(spark, sf_tiny), out, "2025")
    assert {r["activity_year"] for r in published_contents(spark, out).collect()} == {"2025"}
    assert before["top_lenders"].count() == {r["table_name"]: r["rows"] for r in kept.collect()}["top_lenders"]
