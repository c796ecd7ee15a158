"""Scalar rules on small hand-built rows, including dirty values."""

import math

from pyspark.sql import functions as F

from lendlens.functions.derive import amount_band, band_order, derive_register, minority_band, race_group, tract_key
from lendlens.functions.stats import erfc_python, pooled_z_p, rate_ratio, two_sided_p, wilson_interval
from lendlens.functions.text import clean, directory_year, file_stem, is_exempt, is_missing, parse_number


def test_erfc_approximation_matches_math():
    for i in range(0, 2601):
        x = i / 100.0
        exact = math.erfc(x)
        assert abs(erfc_python(x) - exact) <= 2e-9 * exact + 1e-300


def test_two_sided_p_column(spark):
    df = spark.createDataFrame([(0.0,), (1.96,), (-2.5,), (8.0,)], "z double")
    got = [r[0] for r in df.select(two_sided_p(F.col("z"))).collect()]
    for z, p in zip([0.0, 1.96, -2.5, 8.0], got):
        want = math.erfc(abs(z) / math.sqrt(2))
        assert math.isclose(p, want, rel_tol=1e-8)


def test_wilson_and_z_test_closed_form(spark):
    df = spark.createDataFrame([(12, 100, 30, 150), (0, 5, 0, 7), (5, 5, 1, 10)], "k int, n int, k0 int, n0 int")
    lo, hi = wilson_interval(F.col("k"), F.col("n"))
    rows = df.select(lo.alias("lo"), hi.alias("hi"),
                     pooled_z_p(F.col("k"), F.col("n"), F.col("k0"), F.col("n0")).alias("p"),
                     rate_ratio(F.col("k"), F.col("n"), F.col("k0"), F.col("n0")).alias("rr"), "k", "n", "k0", "n0").collect()
    z = 1.96
    for r in rows:
        p = r.k / r.n
        denom = 1 + z * z / r.n
        centre = (p + z * z / (2 * r.n)) / denom
        half = z * math.sqrt(p * (1 - p) / r.n + z * z / (4 * r.n * r.n)) / denom
        assert math.isclose(r.lo, max(0.0, centre - half), abs_tol=1e-12)
        assert math.isclose(r.hi, min(1.0, centre + half), abs_tol=1e-12)
        pooled = (r.k + r.k0) / (r.n + r.n0)
        se = math.sqrt(pooled * (1 - pooled) * (1 / r.n + 1 / r.n0))
        if se == 0:
            assert r.p is None
        else:
            zz = (p - r.k0 / r.n0) / se
            assert math.isclose(r.p, math.erfc(abs(zz) / math.sqrt(2)), rel_tol=1e-8)
        assert (r.rr is None) == (r.k0 == 0)


def test_text_rules(spark):
    values = [" 12 ", "\t7.5\r", "NA", "N/A", "NULL", "", None, "Exempt", "1111", "1e5", "1.", ".5", "NaN",
              "Infinity", "1d", "1_000", "-3", " exempt"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(clean("v").alias("c"), is_missing("v").alias("m"), is_exempt("v").alias("e"),
                     parse_number("v").alias("n")).collect()
    got = {v: r for v, r in zip(values, rows)}
    assert got[" 12 "].c == "12" and got[" 12 "].n == 12.0
    assert got["\t7.5\r"].n == 7.5
    for v in ("NA", "N/A", "NULL", "", None):
        assert got[v].m is True and got[v].n is None
    assert got["Exempt"].e and got["1111"].e and not got[" exempt"].e
    assert got["1111"].n == 1111.0
    assert got["1e5"].n == 1e5 and got[".5"].n == 0.5 and got["-3"].n == -3.0
    for v in ("1.", "NaN", "Infinity", "1d", "1_000", "Exempt"):
        assert got[v].n is None, v


def test_race_group_rules(spark):
    rows = [
        ("1", "5", None, "hispanic"), ("13", "3", None, "hispanic"), ("2", "5", None, "white"),
        ("2", "", "3", "black"), ("2", None, "21", "asian"), ("2", "  ", "44", "nhpi"),
        ("2", "6", "5", "unknown"), ("2", " 5", None, "white"), ("2", "1", None, "aian"),
        ("4", "27", None, "asian"), (None, None, None, "unknown"), ("2", "", "", "unknown"),
        ("2", "9", None, "unknown"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "applicant_ethnicity_1 string, applicant_race_1 string, applicant_race_2 string")
    got = [r[0] for r in df.select(race_group()).collect()]
    assert got == [r[3] for r in rows]


def test_tract_band_and_amount_rules(spark):
    df = spark.createDataFrame([(" 01001020100 ", 9.99, 99999.0), ("1001020100", 10.0, 100000.0), ("NA", None, None),
                                ("010010201000", 50.0, -5.0), ("01001A20100", 80.0, 1000000.0)],
                               "census_tract string, minority_pct double, loan_amount_n double")
    rows = df.select(tract_key().alias("t"), minority_band().alias("b"), band_order().alias("o"),
                     amount_band().alias("a")).collect()
    assert [r.t for r in rows] == ["01001020100", None, None, None, None]
    assert [r.b for r in rows] == ["<10%", "10-30%", None, "50-80%", "80-100%"]
    assert [r.o for r in rows] == [1, 2, None, 4, 5]
    assert [r.a for r in rows] == [0, 1, -1, -1, 6]


def test_paths(spark):
    df = spark.createDataFrame([("raw/2024/ABC.txt",), ("s3://b/raw/2025/X0L0.txt",), ("odd.csv",)], "p string")
    rows = df.select(file_stem("p").alias("s"), directory_year("p").alias("y")).collect()
    assert [r.s for r in rows] == ["ABC", "X0L0", "odd.csv"]
    assert [r.y for r in rows] == ["2024", "2025", ""]


def test_derived_flags(spark):
    from lendlens.functions.schema import REGISTER_FIELDS

    base = {f: None for f in REGISTER_FIELDS}
    recs = []
    for action, spread in (("3", "NA"), (" 1", "Exempt"), ("2", "1.25"), ("4", "1111")):
        r = dict(base, action_taken=action, rate_spread=spread, source_file="raw/2025/L.txt")
        recs.append(r)
    cols = ["source_file", *REGISTER_FIELDS]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in recs], ", ".join(f"{c} string" for c in cols))
    got = derive_register(df).select("is_denied", "in_decision", "is_originated", "pricing_exempt", "rate_spread_n").collect()
    assert [tuple(r) for r in got] == [(1, 1, 0, 0, None), (0, 1, 1, 1, None), (0, 1, 0, 0, 1.25), (0, 0, 0, 1, None)]


def test_dti_band_rules(spark):
    from lendlens.functions.derive import dti_band, dti_band_order

    values = ["<20%", " 20%-<30% ", "30%-<36%", "36", " 44", "49", "50", "35", "0049", "4",
              "50%-60%", ">60%", "NA", "Exempt", "", None, "36%-<50%"]
    df = spark.createDataFrame([(v,) for v in values], "debt_to_income_ratio string")
    got = [(r["b"], r["o"]) for r in df.select(dti_band().alias("b")).select("b", dti_band_order("b").alias("o")).collect()]
    assert got == [("<20%", 1), ("20%-<30%", 2), ("30%-<36%", 3), ("36%-<50%", 4), ("36%-<50%", 4),
                   ("36%-<50%", 4), (None, None), (None, None), ("36%-<50%", 4), (None, None),
                   ("50%-60%", 5), (">60%", 6), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]


def test_cltv_band_rules(spark):
    from lendlens.functions.derive import cltv_band, cltv_band_order

    values = ["0", "59.99", "60", " 79.5 ", "80", "94.999", "95", "99.99", "100", "250.3", "-1", "NA",
              "Exempt", "1111", "abc", "", None, "8e1"]
    df = spark.createDataFrame([(v,) for v in values], "combined_loan_to_value_ratio string")
    got = [(r["b"], r["o"]) for r in df.select(cltv_band().alias("b")).select("b", cltv_band_order("b").alias("o")).collect()]
    assert got == [("<60%", 1), ("<60%", 1), ("60%-<80%", 2), ("60%-<80%", 2), ("80%-<90%", 3), ("90%-<95%", 4),
                   ("95%-<100%", 5), ("95%-<100%", 5), ("100%+", 6), ("100%+", 6), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (None, None), (None, None), ("80%-<90%", 3)]


def test_derived_rows_are_not_derived_again(spark):
    from lendlens.plans.runner import REGISTER_COLUMNS

    rows = spark.createDataFrame([("3",) * len(REGISTER_COLUMNS)], REGISTER_COLUMNS)
    once = derive_register(rows)
    assert derive_register(once).columns == once.columns
    assert derive_register(once).collect() == once.collect()
