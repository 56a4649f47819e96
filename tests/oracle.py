"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "sanpulse" / "plans" / "sql"

TABLES = [
    "perf_samples",
    "export_files",
    "export_archives",
    "device_snapshots",
    "time_index",
    "series_store",
    "stored_rollups",
    "devices",
    "monitor_list",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("seq", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("seq", tuple(_norm(x) for x in v))
    return ("str", v)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] != b[0]:
        return False
    if a[0] == "num" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=1e-12, abs_tol=1e-9)
    if a[0] == "seq" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert that the Spark result and the DuckDB query hold the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    expected_rows = [tuple(row[cols.index(c)] for c in columns) for row in expected]
    got_n = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    exp_n = sorted((tuple(_norm(x) for x in r) for r in expected_rows), key=_key)
    assert len(got_n) == len(exp_n), f"row count: spark {len(got_n)} vs duckdb {len(exp_n)}"
    bad = [(g, e) for g, e in zip(got_n, exp_n) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got_n)


def sql_of(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
