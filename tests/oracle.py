"""Compare a Spark result with a DuckDB reference query over the same input tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["well_header", "facility", "well_roster", "well_daily", "site_weather", "site_wells",
          "station_export", "field_weather_daily", "field_volumes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__"):
        return _norm(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canonical(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-7) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    problems = []
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    if list(spark_df.columns) != ref_cols:
        problems.append(f"columns {spark_df.columns} != {ref_cols}")
        return problems
    got = canonical([tuple(r) for r in spark_df.collect()])
    want = canonical(ref_rows)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
        return problems
    for g, w in zip(got, want):
        if not all(close(x, y, rel) for x, y in zip(g, w)):
            problems.append(f"row {g} != {w}")
            if len(problems) > 5:
                break
    return problems
