"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, ordered: bool = False):
    rows = [tuple(norm(x) for x in r) for r in df.collect()]
    return rows if ordered else sorted(rows, key=_order)


def duck_rows(con, sql: str, ordered: bool = False):
    rows = [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    return rows if ordered else sorted(rows, key=_order)
