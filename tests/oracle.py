"""Compare a Spark query with its DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "ad_log", "ad_log_text", "app_dict", "stop_words", "geo_responses", "district_dict",
    "identity_records", "members", "member_links",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, as_map: bool = True, digits: int = 9):
    """A hashable, order-insensitive-where-it-should-be form of a value.

    ``as_map`` says whether a dict is a map (compared as sorted pairs) or a
    struct (compared as its values in order).
    """
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Sums of prices often end in a 5 just where they are rounded; the shift keeps both sides on one side of it.
        r = float(f"{v * (1 + 1e-12):.{digits}g}")
        return 0.0 if abs(r) < 1e-9 else r
    if isinstance(v, dict):
        if as_map:
            return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
        return tuple(_norm(x, as_map) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, as_map) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    maps = [str(t).upper().startswith("MAP(") for t in rel.types]
    rows = rel.fetchall()
    return cols, Counter(tuple(_norm(x, m) for x, m in zip(r, maps)) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly duckdb ({sum((b - a).values())}): {only_b}"
