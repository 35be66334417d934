"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["applications", "service_types", "environments", "services", "language_responses",
          "health_responses", "status_history", "application_renames", "service_renames"]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return ("f", float(v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _sort_key(row):
    return tuple(("f", float(f"{x[1]:.6g}")) if x[0] == "f" else x for x in row)


def _same_value(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows_of_spark(df):
    return df.columns, [tuple(r) for r in df.collect()]


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same(spark_df, root: str, sql: str):
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = canon(s_rows), canon(d_rows)
    same = len(a) == len(b) and all(
        len(x) == len(y) and all(_same_value(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))
    if not same:
        set_a, set_b = set(a), set(b)
        only_s = [r for r in a if r not in set_b][:5]
        only_d = [r for r in b if r not in set_a][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} duckdb {len(b)}\nonly spark: {only_s}\nonly duckdb: {only_d}")
