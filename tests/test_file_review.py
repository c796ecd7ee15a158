"""Approved comparators against a look at every pair, on made-up applications of few lenders."""

import random

from lendlens.functions.schema import REGISTER_FIELDS
from lendlens.plans.file_review import denied_with_approved_comparator

BURDENS = ["<20%", "20%-<30%", "30%-<36%", "36", "41", "49", "50%-60%", ">60%"]


def test_equals_looking_at_every_pair(spark):
    draw = random.Random(5)
    race = {"white": "5", "black": "3", "asian": "2"}
    rows = []
    for i in range(900):
        rows.append({"source_file": "raw/2025/X.txt", "activity_year": "2025", "lei": draw.choice(["A"] * 8 + ["B", None]),
                     "county_code": draw.choice(["01001", " 01001 ", "NA"]), "loan_purpose": draw.choice("12"), "loan_type": "1",
                     "occupancy_type": "1", "business_or_commercial_purpose": "2", "action_taken": draw.choice("1233334"),
                     "applicant_race_1": race[draw.choice(list(race))], "income": draw.choice(["NA", "1111", *map(str, range(20, 90, 7))]),
                     "debt_to_income_ratio": draw.choice([*BURDENS, "Exempt", "1111", "high"]),
                     "combined_loan_to_value_ratio": draw.choice(["80", "80.0", "92.5", "60", "Exempt", "101"])})
    known = [r for r in rows if r["lei"] and r["county_code"] != "NA" and r["action_taken"] in "123" and r["income"] not in ("NA", "1111")
             and r["debt_to_income_ratio"] in BURDENS and r["combined_loan_to_value_ratio"] != "Exempt"]
    burden = lambda r: BURDENS.index(r["debt_to_income_ratio"])
    want = {}
    for a in known:
        if a["action_taken"] == "3" and a["applicant_race_1"] != "5":
            found = any(b["action_taken"] != "3" and b["applicant_race_1"] == "5" and b["lei"] == a["lei"] and b["loan_purpose"] == a["loan_purpose"]
                        and int(b["income"]) <= int(a["income"]) and burden(b) >= burden(a)
                        and float(b["combined_loan_to_value_ratio"]) >= float(a["combined_loan_to_value_ratio"]) for b in known)
            count = want.setdefault((a["lei"], {"3": "black", "2": "asian"}[a["applicant_race_1"]]), [0, 0])
            count[0] += 1
            count[1] += found
    columns = ["source_file", *REGISTER_FIELDS]
    register = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))
    result = {(r["lei"], r["grp"]): [r["denied"], r["with_comparator"]] for r in denied_with_approved_comparator(register).collect()}
    assert result == want
    assert 0 < sum(n for _, n in want.values()) < sum(n for n, _ in want.values())
