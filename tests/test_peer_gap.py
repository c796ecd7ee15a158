"""Lender-versus-peers denial gaps per county against a brute-force count."""

import math

from lendlens.plans.redlining import lender_county_peer_gap

# Register rows made up for the test: (county, lender, race code, denied?, count).
# Race codes: '5' white, '3' black; Hispanic is ethnicity '1'.
SPEC = [
    ("01001", "LENDA", "5", False, 24), ("01001", "LENDA", "5", True, 6),
    ("01001", "LENDA", "3", False, 12), ("01001", "LENDA", "3", True, 8),
    ("01001", "LENDB", "5", False, 36), ("01001", "LENDB", "5", True, 4),
    ("01001", "LENDB", "3", False, 12), ("01001", "LENDB", "3", True, 3),
    ("01001", "LENDB", "hisp", False, 10), ("01001", "LENDB", "hisp", True, 2),
    ("01001", "LENDC", "5", False, 5), ("01001", "LENDC", "3", True, 4),
    ("01003", "LENDA", "5", False, 9), ("01003", "LENDA", "3", True, 30),
    ("01003", "LENDB", "5", False, 20), ("01003", "LENDB", "5", True, 5),
    ("", "LENDA", "5", True, 50),
]
FIELDS = ["activity_year", "lei", "action_taken", "county_code", "census_tract", "applicant_ethnicity_1",
          "applicant_race_1", "applicant_race_2", "business_or_commercial_purpose", "rate_spread", "loan_amount",
          "income", "interest_rate", "total_loan_costs", "property_value"]


def _register(spark):
    rows = []
    for county, lei, race, denied, n in SPEC:
        eth, r1 = ("1", "5") if race == "hisp" else ("2", race)
        for _ in range(n):
            rows.append(("2025", lei, "3" if denied else "1", county, "NA", eth, r1, "", "2", "NA", "250000",
                         "90", "6.5", "NA", "NA"))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))


def _brute(min_apps=25):
    cells = {}
    for county, lei, race, denied, n in SPEC:
        if not county:
            continue
        g = {"5": "white", "3": "black", "hisp": "hispanic"}[race]
        c = cells.setdefault((county, lei), {"apps": 0, **{f"{k}_{x}": 0 for x in ("white", "black", "hispanic")
                                                          for k in ("a", "d")}})
        c["apps"] += n
        c[f"a_{g}"] += n
        c[f"d_{g}"] += n if denied else 0

    def rate(k, n):
        return 100.0 * k / n if n >= 10 else None

    def gap(a, b):
        return None if a is None or b is None else a - b

    out = {}
    for (county, lei), c in cells.items():
        if c["apps"] < min_apps:
            continue
        peers = {key: sum(v[key] for (cc, ll), v in cells.items() if cc == county and ll != lei) for key in c}
        own = {g: rate(c[f"d_{g}"], c[f"a_{g}"]) for g in ("white", "black", "hispanic")}
        peer = {g: rate(peers[f"d_{g}"], peers[f"a_{g}"]) for g in ("white", "black", "hispanic")}
        row = {"applications": c["apps"], "peer_applications": peers["apps"]}
        for g in ("black", "hispanic"):
            row[f"{g}_gap"] = gap(own[g], own["white"])
            row[f"peer_{g}_gap"] = gap(peer[g], peer["white"])
            row[f"excess_{g}"] = gap(row[f"{g}_gap"], row[f"peer_{g}_gap"])
        out[(county, lei)] = row
    return out


def test_peer_gap_matches_brute_force(spark):
    roster = spark.createDataFrame([("LENDA", "Lender A"), ("LENDB", "")], "lei string, name string")
    got = {(r["county"], r["lei"]): r for r in lender_county_peer_gap(_register(spark), roster).collect()}
    want = _brute()
    assert set(got) == set(want)
    assert got[("01001", "LENDA")]["institution"] == "Lender A"
    assert got[("01001", "LENDB")]["institution"] == "LENDB"
    assert got[("01001", "LENDA")]["excess_black"] is not None
    for key, row in want.items():
        for c, v in row.items():
            a = got[key][c]
            if v is None:
                assert a is None, (key, c, a)
            else:
                assert math.isclose(a, v, rel_tol=1e-12, abs_tol=1e-12), (key, c, a, v)
