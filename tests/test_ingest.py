"""Register line parsing, accounting, the lender table and manifest reconciliation."""

import os

from lendlens.functions.schema import REGISTER_FIELDS
from lendlens.sources.register import (classify_lines, institutions_table, manifest_reconcile,
                                       read_landed_lines, register_ingest, register_row_accounting,
                                       write_institutions)


def record(year="2024", lei="LEI0", spread="0.5", n=len(REGISTER_FIELDS)):
    fields = [""] * n
    fields[0], fields[1] = year, lei
    if n > REGISTER_FIELDS.index("rate_spread"):
        fields[REGISTER_FIELDS.index("rate_spread")] = spread
    return "|".join(fields)


# Register lines made up for the test: clean, short, long, header, CRLF, blank,
# quoted, and a record of another year.
LINES = [
    ("raw/2024/A0B.txt", 1, record(lei="AOB")),
    ("raw/2024/A0B.txt", 2, record(lei="AOB", spread="Exempt")),
    ("raw/2024/A0B.txt", 3, record(n=84)),
    ("raw/2024/A0B.txt", 4, record(n=86)),
    ("raw/2024/A0B.txt", 5, "|".join(REGISTER_FIELDS)),
    ("raw/2024/A0B.txt", 6, record(lei="AOB", spread="1111") + "\r"),
    ("raw/2024/A0B.txt", 7, ""),
    ("raw/2024/A0B.txt", 8, "\r"),
    ("raw/2024/A0B.txt", 9, record(lei='"AOB"')),
    ("raw/2024/A0B.txt", 10, record(year="2023")),
    ("raw/2024/ZZZ.txt", 1, record(lei="ZZZ", spread=" Exempt ")),
    ("raw/2025/A0B.txt", 1, record(year="2025", lei="AOB")),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, line string")


def test_classification(spark):
    got = {(r.source_file, r.line_no): r.status for r in classify_lines(lines_df(spark)).collect()}
    assert got[("raw/2024/A0B.txt", 1)] == "accepted"
    assert got[("raw/2024/A0B.txt", 3)] == "bad_field_count"
    assert got[("raw/2024/A0B.txt", 4)] == "bad_field_count"
    assert got[("raw/2024/A0B.txt", 5)] == "header_line"
    assert got[("raw/2024/A0B.txt", 6)] == "accepted"
    assert got[("raw/2024/A0B.txt", 7)] == "blank"
    assert got[("raw/2024/A0B.txt", 8)] == "blank"
    assert got[("raw/2024/A0B.txt", 9)] == "accepted"
    assert got[("raw/2024/A0B.txt", 10)] == "year_mismatch"


def test_records_keep_file_key_and_literal_quotes(spark):
    recs = register_ingest(lines_df(spark)).collect()
    assert len(recs) == 6
    assert {r.file_lei for r in recs} == {"A0B", "ZZZ"}
    assert '"AOB"' in {r.lei for r in recs}
    crlf = [r for r in recs if r.rate_spread == "1111"]
    assert crlf and crlf[0].business_or_commercial_purpose == ""


def test_row_accounting_balances(spark):
    rows = {r.source_file: r for r in register_row_accounting(lines_df(spark)).collect()}
    a = rows["raw/2024/A0B.txt"]
    assert (a.lines, a.accepted, a.bad_field_count, a.header_lines, a.year_mismatch) == (8, 4, 2, 1, 1)
    total = rows[None]
    assert total.lines == 10 and total.accepted == 6
    for r in rows.values():
        assert r.lines == r.accepted + r.bad_field_count + r.header_lines + r.year_mismatch


def test_institutions_names_and_years_side_by_side(spark, scratch):
    # Roster made up for the test: one look-alike key, one name with trailing spaces.
    roster = spark.createDataFrame([("A0B", "ALPHA BANK  "), ("AOB", "Wrong Match")], "lei string, name string")
    table = institutions_table(register_ingest(lines_df(spark)), roster)
    rows = {(r.file_lei, r.activity_year): r for r in table.collect()}
    assert rows[("A0B", "2024")].name == "ALPHA BANK  "
    assert rows[("A0B", "2024")].rows == 4
    assert abs(rows[("A0B", "2024")].pricing_exempt_share - 0.5) < 1e-12
    assert rows[("ZZZ", "2024")].name == ""
    assert rows[("ZZZ", "2024")].pricing_exempt_share == 1.0
    target = os.path.join(scratch, "institutions")
    write_institutions(table.where("activity_year = '2024'"), target)
    write_institutions(table.where("activity_year = '2025'"), target)
    write_institutions(table.where("activity_year = '2025'"), target)
    back = spark.read.schema(table.schema).parquet(target)
    assert sorted((r.file_lei, r.activity_year) for r in back.collect()) == [("A0B", "2024"), ("A0B", "2025"), ("ZZZ", "2024")]


def test_manifest_reconcile(spark):
    from datetime import datetime

    manifest = spark.createDataFrame([
        ("A0B", "ok", 3, "raw/2024/A0B.txt", datetime(2026, 1, 1)),
        ("A0B", "ok", 9, "raw/2024/A0B.txt", datetime(2026, 2, 1)),
        ("NOPE", "missing", None, None, datetime(2026, 2, 1)),
        ("GONE", "ok", 5, "raw/2024/GONE.txt", datetime(2026, 2, 1)),
    ], "lei string, status string, rows bigint, path string, fetched_at timestamp")
    rows = {r.path: r for r in manifest_reconcile(manifest, lines_df(spark)).collect()}
    assert set(rows) == {"raw/2024/A0B.txt", "raw/2024/GONE.txt", "raw/2024/ZZZ.txt", "raw/2025/A0B.txt"}
    assert (rows["raw/2024/A0B.txt"].manifest_rows, rows["raw/2024/A0B.txt"].loaded_rows, rows["raw/2024/A0B.txt"].difference) == (9, 4, -5)
    assert rows["raw/2024/GONE.txt"].loaded_rows is None and rows["raw/2024/GONE.txt"].difference is None
    assert rows["raw/2024/ZZZ.txt"].lei is None and rows["raw/2024/ZZZ.txt"].loaded_rows == 1


def test_landed_text_files(spark, scratch):
    folder = os.path.join(scratch, "raw", "2024")
    os.makedirs(folder)
    with open(os.path.join(folder, "A0B.txt"), "w", newline="") as fh:
        fh.write(record(lei="AOB") + "\r\n" + record(n=3) + "\r\n" + record(lei="AOB"))
    lines = read_landed_lines(spark, scratch)
    rows = {r.source_file: r for r in register_row_accounting(lines).collect()}
    assert rows["raw/2024/A0B.txt"].accepted == 2
    assert rows["raw/2024/A0B.txt"].bad_field_count == 1
