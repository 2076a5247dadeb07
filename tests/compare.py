"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from keytrail import duckdb_sql


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    duckdb_sql.register_tables(con, tables_dir)
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))

    def key(r):
        return tuple((v is None, "" if v is None else (round(float(v), 6) if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v))) for v in r)
    return sorted(out, key=key)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _rows(got, cols), _rows(expected, cols)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if va is None or vb is None:
                assert va is None and vb is None, (c, ra, rb)
            elif isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert va == vb, (c, ra, rb)
