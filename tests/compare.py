"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b


def register_views(con, tables_dir, names):
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
