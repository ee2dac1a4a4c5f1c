"""Result comparison helpers: rows as multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_plain(x) for x in seq)
        return _plain(seq)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "item"):
        return _plain(v.item())
    return v


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return Counter(tuple(_plain(r[c]) for c in columns) for r in df.select(*columns).collect())


def pandas_rows(pdf: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(_plain(v) for v in rec)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}\nonly in expected: {only_b}"
