"""Readers of landed JSON and CSV files, on small files the tests write."""

import json
import os

import pytest

from lendlens.plans.cubes import write_cube
from lendlens.sources.landed import (
    landed_files_load,
    list_files,
    plain_name,
    read_csv_files,
    read_roster_json,
    read_tract_csv,
)

# All file contents below are made up for the tests.


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_header_rules():
    assert plain_name("\ufeffGeo - Level ") == "geo_level"


def test_roster_json(spark, scratch):
    path = _write(scratch, "roster.json", json.dumps(
        [{"lei": "A1", "name": "Bank A"}, {"lei": "B2", "name": ""}, {"lei": "C3"}]))
    rows = sorted(tuple(r) for r in read_roster_json(spark, path).collect())
    assert rows == [("A1", "Bank A"), ("B2", ""), ("C3", None)]


def test_tract_csv_keeps_leading_zeros(spark, scratch):
    path = _write(scratch, "tracts.csv",
                  "tract11,state_fips,county_fips,total_pop,minority_pct,median_income\n"
                  "01001020100,01,01001,1200,35.5,51000\n"
                  "01001020200,01,01001,0,,NaN\n")
    rows = {r["tract11"]: r for r in read_tract_csv(spark, path).collect()}
    assert rows["01001020100"]["county_fips"] == "01001"
    assert rows["01001020100"]["minority_pct"] == 35.5
    assert rows["01001020200"]["minority_pct"] is None


def test_tract_csv_by_column_name(spark, scratch):
    path = _write(scratch, "tracts.csv",
                  "\ufeffMEDIAN_INCOME,MINORITY PCT,TOTAL-POP,COUNTY_FIPS,STATE_FIPS, Tract11 \n51000,35.5,1200,01001,01,01001020100\n")
    assert tuple(read_tract_csv(spark, path).first()) == ("01001020100", "01", "01001", 1200.0, 35.5, 51000.0)


def test_values_arrive_unchanged(spark, scratch):
    values = ['say ""hi""', "a,b", "two\nlines", "two\r\nlines", " spaced ", "héllo 漢字 🙂", "back\\slash", "", "'"]
    _write(scratch, "one file.csv", "Some Value,x\n" + "".join(f'"{v}",{i}\n' for i, v in enumerate(values)))
    _write(scratch, "fha_50%+.csv", '\ufeff"X","EXTRA"\r\n"7",\r\n')
    found = read_csv_files(spark, list_files(spark, os.path.join(scratch, "*.csv")))
    assert set(found.columns) == {"source_file", "some_value", "x", "extra"}
    rows = {(r["source_file"], r["x"]): r for r in found.collect()}
    assert [rows["one file.csv", str(i)]["some_value"] for i in range(len(values))] == [v.replace('""', '"') for v in values]
    assert rows["fha_50%+.csv", "7"]["some_value"] is None and rows["fha_50%+.csv", "7"]["extra"] is None
    assert read_csv_files(spark, [], ["a"]).count() == 0


def test_load_reports_every_file(spark, scratch):
    tracts = _write(scratch, "tracts.csv", "tract11,state_fips,county_fips,total_pop,minority_pct,median_income\n01001020100,01,01001,1,5,\n")
    roster = _write(scratch, "roster.json", json.dumps([{"lei": "A", "name": "Bank, \"A\"\nnorth"}]))
    os.makedirs(os.path.join(scratch, "stats"))
    os.makedirs(os.path.join(scratch, "records"))
    _write(scratch, "stats/ent.csv", "geolevel,geoid,series,purpose,characteristic,category,year,quarter,value\n"
                                     "Tract,01001020100,Appraisal Count,Purchase,No Characteristic,,2023,,40\n"
                                     "Tract,01001020100,Appraisal Count,Purchase,No Characteristic,,2023,,N/A\n")
    _write(scratch, "stats/fha.csv", "VALUE,YEAR,SERIES,GEOID\n0.5,2023.0,Share below contract,01001020100\n")
    _write(scratch, "records/ent_1.csv", "census_tract,appraisal_below_contract_flag\n1001020100.0,1\n")
    load = lambda: landed_files_load(spark, tracts, roster, f"{scratch}/stats/*.csv", f"{scratch}/records/*.csv", f"{scratch}/out")
    want = {("census_tracts", None, 1, 1, 0), ("lender_roster", None, 1, 1, 0), ("appraisal_stats", "ent.csv", 2, 1, 1),
            ("appraisal_stats", "fha.csv", 1, 1, 0), ("appraisal_records", "ent_1.csv", 1, 1, 0)}
    assert {tuple(r) for r in load().collect()} == want
    assert {tuple(r) for r in load().collect()} == want  # replaced, not added to
    assert spark.read.parquet(f"{scratch}/out/lender_roster").first()["name"] == 'Bank, "A"\nnorth'
    assert {(r["channel"], r["value"]) for r in spark.read.parquet(f"{scratch}/out/appraisal_aggregates").collect()} == {("enterprise", 40.0), ("fha", 0.5)}
    _write(scratch, "stats/notes.csv", "geoid,series,year\n01001,x,2023\n")
    with pytest.raises(ValueError, match="notes.csv has no column for value"):
        load()


def test_write_cube_formats(spark, scratch):
    cube = spark.createDataFrame([("01001020100", 3), ("01001020200", 0)], "tract11 string, apps long")
    for fmt in ("parquet", "json"):
        target = os.path.join(scratch, f"cube_{fmt}")
        write_cube(cube, target, fmt)
        back = spark.read.format(fmt).load(target)
        assert sorted((r["tract11"], r["apps"]) for r in back.collect()) == [("01001020100", 3), ("01001020200", 0)]
