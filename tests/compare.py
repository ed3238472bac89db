"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("circle_months", "circle_revisions", "district_centroids", "circle_forecasts", "model_runs",
          "run_importances", "kit_deliveries")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def _is_float(v) -> bool:
    return isinstance(v, float) and not math.isnan(v) and not math.isinf(v)


def _coarse(row):
    return tuple("<f>" if _is_float(v) else _norm(v, 0) for v in row)


def _close(r1, r2, rel: float) -> bool:
    for a, b in zip(r1, r2):
        if _is_float(a) and _is_float(b):
            if not math.isclose(a, b, rel_tol=rel, abs_tol=rel):
                return False
        elif _norm(a, 0) != _norm(b, 0):
            return False
    return True


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and SQL results, as messages (empty when equal).

    Rows are compared as multisets: non-float fields exactly (dates and
    timestamps as ISO text, NaN equal to NaN), floats within a relative and
    absolute tolerance of ``rel``.
    """
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return [f"columns differ: spark={s_cols} sql={d_cols}"]
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row count: spark={len(s_rows)} sql={len(d_rows)}")
    groups_s, groups_d = {}, {}
    for r in s_rows:
        groups_s.setdefault(_coarse(r), []).append(r)
    for r in d_rows:
        groups_d.setdefault(_coarse(r), []).append(r)
    only_s, only_d = [], []
    for key in set(groups_s) | set(groups_d):
        a = sorted(groups_s.get(key, []), key=lambda r: tuple(v for v in r if _is_float(v)))
        b = sorted(groups_d.get(key, []), key=lambda r: tuple(v for v in r if _is_float(v)))
        unmatched_b = list(b)
        for r in a:
            hit = next((i for i, x in enumerate(unmatched_b) if _close(r, x, rel)), None)
            if hit is None:
                only_s.append(r)
            else:
                unmatched_b.pop(hit)
        only_d.extend(unmatched_b)
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in spark, e.g. {only_s[:2]}")
        problems.append(f"{len(only_d)} rows only in sql, e.g. {only_d[:2]}")
    return problems
