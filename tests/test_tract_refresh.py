"""Survey responses that are whole, partly usable or unreadable. All responses here are made up."""

import datetime
import json
import os

from lendlens.sources.tract_refresh import tract_refresh_by_state

HEADER = ["state", "county", "tract", "B03002_001E", "B03002_003E", "B19013_001E"]
EARLIER = [("01001000100", "01", "01001", 100.0, 5.0, 50_000.0), ("01001000200", "01", "01001", 100.0, None, None),
           ("02001000100", "02", "02001", 100.0, 20.0, 50_000.0), ("03001000100", "03", "03001", 100.0, 20.0, 50_000.0)]


def refresh(spark, scratch, payloads):
    at = datetime.datetime(2025, 1, 1)
    answers = spark.createDataFrame([(s, at, p) for s, p in payloads], "state_fips string, fetched_at timestamp, payload string")
    tracts = spark.createDataFrame(EARLIER, "tract11 string, state_fips string, county_fips string, total_pop double, minority_pct double, median_income double")
    place = os.path.join(scratch, "tracts")
    report = {r["state_fips"]: tuple(r)[1:] for r in tract_refresh_by_state(answers, tracts, place).collect()}
    return report, spark.read.parquet(f"{place}/tracts").collect(), spark.read.parquet(f"{place}/rejected").collect()


def test_states_with_usable_rows_are_replaced(spark, scratch):
    usable = [["01", "001", "000100", "200", "100", "60000"], ["01", "001", "000200", "10", "10", "-666666666"],
              ["01", "001", "000100", "200", "20", None]]
    broken = [["01", "001", "000300", "1", "1"], ["01", "001", "00030\n", "1", "1", "1"], ["02", "001", "000100", "1", "1", "1"],
              ["01", None, "000100", "1", "1", "1"], []]
    report, tracts, rejected = refresh(spark, scratch, [("01", json.dumps([HEADER, *usable, *broken])), ("02", json.dumps([HEADER, *broken])),
                                                        ("04", json.dumps([HEADER]))])
    assert report == {"01": (True, 2, 2, 5, 2), "02": (True, 1, 1, 4, 1), "03": (False, 1, 1, None, 0), "04": (False, 0, 0, 0, 0)}
    by_key = {r["tract11"]: r for r in tracts}
    assert sorted(by_key) == ["01001000100", "01001000200", "02001000100", "03001000100"]
    assert (by_key["01001000100"]["minority_pct"], by_key["01001000100"]["median_income"]) == (90.0, None)
    assert {(r["state_fips"], r["position"], r["reason"]) for r in rejected if r["state_fips"] == "01"} == {
        ("01", 4, "wrong number of values"), ("01", 5, "malformed tract key"), ("01", 6, "tract of another state"),
        ("01", 7, "malformed tract key"), ("01", 8, "wrong number of values")}


WHOLE = json.dumps([HEADER, ["01", "001", "000100", "1", "1", "1"]])


UNREADABLE = ["", "null", "[]", "{}", "error: no such key", WHOLE[:-1], WHOLE + "]", WHOLE + "}", WHOLE + " x", WHOLE + ",[]",
              WHOLE[:-1] + ",null]", WHOLE[:-1] + ',{"a": 1}]', WHOLE.replace("B19013_001E", "income")]


def test_states_with_unreadable_responses_keep_their_tracts(spark, scratch):
    payloads = {f"{i:02d}": payload for i, payload in enumerate(UNREADABLE, 1)}
    report, tracts, rejected = refresh(spark, scratch, list(payloads.items()))
    before = {"01": 2, "02": 1, "03": 1}
    assert report == {state: (False, before.get(state, 0), before.get(state, 0), None, 0) for state in payloads}
    assert len(tracts) == len(EARLIER)
    assert {r["state_fips"]: r["record"] for r in rejected} == payloads and all(r["position"] is None for r in rejected)
