"""Comparison of a Spark result with a DuckDB reference result."""

import math

import duckdb
import pandas as pd

TABLES = ["loan_register", "register_lines", "lender_roster", "download_manifest", "census_tracts",
          "acs_payloads", "appraisal_stats", "appraisal_records", "county_names", "tract_housing"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _sort_key(row):
    exact, approx = [], []
    for v in row:
        if v is None:
            exact.append((0, ""))
        elif isinstance(v, float):
            approx.append(f"{v:.5g}")
        else:
            exact.append((1, str(v)))
    return exact, approx


def rows_of_pandas(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-7) -> None:
    columns = spark_df.columns
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = rows_of_pandas(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} vs reference {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if a is None or b is None:
                assert a is None and b is None, f"{c}: {a!r} vs {b!r} in {g} / {w}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{c}: {a!r} vs {b!r} in {g} / {w}"
            else:
                assert str(a) == str(b), f"{c}: {a!r} vs {b!r} in {g} / {w}"
