"""Order-insensitive comparison of a Spark result with expected results written as DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb

RAW_TABLES = ("feed_members", "agency", "routes", "stops", "shapes", "calendar", "calendar_dates",
              "trips", "stop_times", "frequencies", "fare_attributes", "fare_rules")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6):
    con = duck(data_dir)
    expected_cur = con.execute(sql)
    names = [d[0] for d in expected_cur.description]
    expected = rows_of(expected_cur.fetchall(), digits)
    assert df.columns == names, (df.columns, names)
    got = rows_of([tuple(r) for r in df.collect()], digits)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:5]
        extra = [r for r in got if r not in expected_set][:5]
        raise AssertionError({"missing": missing, "extra": extra})
