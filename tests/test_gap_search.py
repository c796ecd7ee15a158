"""Search for denial gaps: q-values against their definition, and slices below the usual size."""

import math
import os
import random

from lendlens.operators.false_discovery import with_q_value
from lendlens.plans.gap_search import DENIAL_GAP_SCAN_SQL, denial_gap_decomposition, denial_gap_scan
from lendlens.sources.tables import Tables
from tests.compare import assert_same_rows, duck


def test_q_values_equal_their_definition(spark):
    rng = random.Random(5)
    values = [rng.random() ** 4 for _ in range(300)] + [0.0] * 40 + [1.0] * 5 + [0.01] * 30 + [None] * 3
    rng.shuffle(values)
    tests = spark.createDataFrame(list(enumerate(values)), "id int, p double").repartition(7)
    known = [p for p in values if p is not None]
    share = {p: len(known) * p / sum(x <= p for x in known) for p in set(known)}
    got = {r["id"]: r["q_value"] for r in with_q_value(tests).collect()}
    assert len(got) == len(values)
    for i, p in enumerate(values):
        if p is None:
            assert got[i] is None
        else:
            assert math.isclose(got[i], min(1.0, min(s for x, s in share.items() if x >= p)), rel_tol=1e-12)


def test_no_tests_have_no_q_values(spark):
    assert with_q_value(spark.createDataFrame([], "p double")).collect() == []


def test_scan_of_small_slices(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    t = Tables(spark, data_dir)
    expected = duck(data_dir).sql(DENIAL_GAP_SCAN_SQL.replace(">= 250", ">= 15").replace("<= 0.05", "<= 0.5")).df()
    assert len(expected) > 20 and expected["dim_2"].notna().any()
    assert_same_rows(denial_gap_scan(t.loan_register, t.census_tracts, min_applications=15, false_alarms=0.5), expected)


def test_gap_parts_of_two_lenders(spark, sf_tiny):
    schema = Tables(spark, sf_tiny).loan_register.schema
    record = lambda lei, purpose, race, action: tuple({
        "lei": lei, "loan_type": "1", "loan_purpose": purpose, "applicant_race_1": race, "applicant_ethnicity_1": "2", "action_taken": action,
        "activity_year": "2025", "business_or_commercial_purpose": "2", "source_file": "raw/2025/a.txt"}.get(f.name) for f in schema)
    white, black = "5", "3"
    # The strict lender denies half of its white applicants, the other one none.
    rows = ([record("strict", "1", white, a) for a in "13"] + [record("mild", "1", white, "1")] * 6
            + [record("strict", "1", black, a) for a in "133"] + [record("mild", "1", black, "1")]
            + [record("mild", "2", black, "3")] + [record("mild", None, black, "3")] * 3)
    result = denial_gap_decomposition(spark.createDataFrame(rows, schema)).collect()
    assert len(result) == 1
    r = result[0].asDict()
    assert (r["grp"], r["applications"], r["coverage_pct"], r["group_rate_pct"], r["white_rate_pct"]) == ("black", 4, 50.0, 50.0, 12.5)
    assert (r["lender_ppt"], r["product_ppt"], r["same_product_ppt"]) == (25.0, 0.0, 12.5)
