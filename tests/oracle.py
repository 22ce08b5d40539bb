"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "complaint_export",
    "intake_queue",
    "feed_snapshots",
    "region_shapes",
    "district_ref",
    "subdistrict_ref",
    "pm_stations",
    "wiki_pages",
    "district_sheet",
    "traffic_lights",
    "workbook_files",
]


def duckdb_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def canon(rows):
    """Rows as normalised tuples, sorted by a key that rounds floats."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_norm(r, 4)))


def assert_matches(df, sql: str, source_dir: str):
    cols, expected = duckdb_rows(sql, source_dir)
    assert df.columns == list(cols), (df.columns, cols)
    got = canon(df.collect())
    exp = canon(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
