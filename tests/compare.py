"""Comparison of a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "search_log", "item", "product", "category", "brand", "served_profiles",
    "item_history", "search_request", "search_action",
)


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def same_value(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-6) -> None:
    """Equal row sets; floats within a relative tolerance. Rows are matched by ``key`` or whole."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        g = {tuple(_norm(v) for v in r[: len(key)]): r for r in rows_of(got, key + [c for c in columns if c not in key])}
        e = {tuple(_norm(v) for v in r[: len(key)]): r for r in rows_of(expected, key + [c for c in columns if c not in key])}
        assert g.keys() == e.keys(), sorted(set(g) ^ set(e))[:5]
        bad = [(k, g[k], e[k]) for k in g if not all(same_value(x, y, rel) for x, y in zip(g[k], e[k]))]
        assert not bad, bad[:5]
    else:
        g, e = rows_of(got, columns), rows_of(expected, columns)
        bad = [(x, y) for x, y in zip(g, e) if not all(same_value(a, b, rel) for a, b in zip(x, y))]
        assert not bad, bad[:5]
