"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ("usage_samples", "export_files", "model_runs", "forecast_points", "epoch_log",
          "model_scores")


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()], list(rel.columns)


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes, datetime.datetime)):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _key(v):
    """Coarse sort key: floats rounded to 4 significant digits."""
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    return ("v", repr(v))


def close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def canon(rows):
    rows = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_rows_close(got, expected):
    a, b = canon(got), canon(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert close(x, y), (x, y)


def assert_same(spark_df, sql, folder):
    expected, cols = duck(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert_rows_close([tuple(r) for r in spark_df.collect()], expected)
