"""Comparison helpers: run reference SQL in DuckDB over the same parquet
tables and compare with a Spark result, ignoring row order."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["garments", "outfit_requests", "attribute_events",
          "annotation_docs", "garment_detections", "box_labels",
          "track_messages", "camera_frames", "face_votes", "wine_samples",
          "image_samples", "registry_users", "embeddings", "events"]


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/{sf}"


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols)


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, digits: int = 6):
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()],
                       columns=sdf.columns)
    return rows_of(pdf, list(sdf.columns), digits)


def close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance of 1e-6."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(sdf, sql: str, folder: str, digits: int = 4) -> None:
    """Same rows in any order; floats are rounded to ``digits`` places for
    pairing rows and then compared with a relative tolerance."""
    expected = duck(sql, folder)
    cols = list(sdf.columns)
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()],
                       columns=cols)
    got = sorted(rows_of(pdf, cols, 12), key=lambda r: _key(r, digits))
    exp = sorted(rows_of(expected, cols, 12), key=lambda r: _key(r, digits))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _key(row, digits):
    def k(x):
        if isinstance(x, float):
            return (False, f"{round(x, digits):.{digits}f}")
        if isinstance(x, tuple):
            return (x is None, str(tuple(k(y) for y in x)))
        return (x is None, str(x))
    return tuple(k(x) for x in row)


def py_mode_first(xs: list) -> object:
    best, best_count = None, -1
    for x in xs:
        c = xs.count(x)
        if c > best_count:
            best, best_count = x, c
    return best


def py_age_estimate(ages: list[int]) -> float:
    """Plain-Python twin of ``seam.functions.votes.age_estimate``."""
    n = len(ages)
    mode = py_mode_first(ages)
    if n in (1, 2, 4):
        return float(mode)

    def damped(a, c):
        return a * (1 - abs(c - a) / 100.0)

    counts = [ages.count(a) for a in ages]
    if n == 5 and counts.count(2) == 4:
        reps = []
        for a, k in zip(ages, counts):
            if k == 2 and a not in reps:
                reps.append(a)
        c = round((reps[0] + reps[1]) / 2.0)
        single = ages[counts.index(1)]
        return (2 * c + damped(single, c)) / 3.0
    c = mode if max(counts) > 1 else sorted(ages)[(n - 1) // 2]
    return sum(damped(a, c) for a in ages) / n
