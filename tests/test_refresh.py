"""Loading landed lines year by year, and the whole way from files to results."""

import os

from lendlens.functions.schema import REGISTER_FIELDS
from lendlens.plans import runner
from lendlens.plans.refresh import load_register, year_refresh
from lendlens.sources.publish import published_tables
from lendlens.sources.tables import Tables


def _lines(spark, rows):
    """Made-up register lines; each row is (year folder, stem, loan amounts)."""
    out = []
    for year, stem, amounts in rows:
        for n, amount in enumerate(amounts):
            fields = dict.fromkeys(REGISTER_FIELDS, "") | {"activity_year": year, "lei": stem, "loan_amount": amount}
            out.append((f"raw/{year}/{stem}.txt", n, "|".join(fields[c] for c in REGISTER_FIELDS)))
    return spark.createDataFrame(out, "source_file string, line_no long, line string")


def test_a_reloaded_year_leaves_the_others(spark, scratch):
    roster = spark.createDataFrame([("A", "Bank A")], "lei string, name string")
    amounts = lambda t: sorted((r["activity_year"], r["lei"], r["loan_amount"]) for r in t["register"].collect())
    load_register(_lines(spark, [("2024", "A", ["1", "2"]), ("2025", "A", ["3"])]), roster, scratch)
    again = _lines(spark, [("2024", "B", ["9"])])
    want = [("2024", "B", "9"), ("2025", "A", "3")]
    assert amounts(load_register(again, roster, scratch)) == want
    tables = load_register(again, roster, scratch)
    assert amounts(tables) == want
    assert sorted((r["file_lei"], r["activity_year"], r["name"], r["rows"]) for r in tables["institutions"].collect()) == [
        ("A", "2025", "Bank A", 1), ("B", "2024", "", 1)]


def test_from_landed_files_to_results(spark, sf_tiny, scratch, monkeypatch):
    first = {tuple(r) for r in year_refresh(Tables(spark, sf_tiny), scratch).collect()}
    rows = {name: n for _, name, n in first}
    assert {s for s, _, _ in first} == {"load", "census", "appraisals", "denials", "pricing", "redlining", "institutions", "valuation"}
    assert len(first) == 5 + 7 + 5 + 4 + 7 + 9 and rows["register"] > 0
    results = published_tables(spark, os.path.join(scratch, "results"))
    assert {name: t.count() for name, t in results.items()} == {name: rows[name] for name in results}
    monkeypatch.setattr(runner, "module_tables", lambda *_: {"denials": {"one": lambda: spark.range(1)}})
    again = {tuple(r) for r in year_refresh(Tables(spark, sf_tiny), scratch).collect()}
    assert again == {r for r in first if r[0] in ("load", "census", "appraisals")} | {("denials", "one", 1)}
    assert set(published_tables(spark, os.path.join(scratch, "results"))) == {"one"}
