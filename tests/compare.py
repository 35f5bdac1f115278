"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["alarm_feed", "counter_feed", "capacity_feed", "route_feed", "traffic_feed", "site_links"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, dict):
        return {k: _norm(x, digits) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x, digits) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return [_norm(x, digits) for x in seq]
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def close(a, b, rel: float = 1e-9) -> bool:
    """Whether two values are equal, numbers in them but for rounding."""
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=rel)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return type(a) is type(b) and a == b


class Rows(list):
    """Rows as sorted JSON texts. Two lists are equal if each row has a partner whose numbers
    differ by rounding only: sums of doubles depend on the order of adding."""

    def __eq__(self, other) -> bool:
        mine, theirs = Counter(self), Counter(other)
        left = [json.loads(r) for r in (theirs - mine).elements()]
        for row in (mine - theirs).elements():
            partner = next((i for i, r in enumerate(left) if close(json.loads(row), r, 2e-9)), None)
            if partner is None:
                return False
            del left[partner]
        return not left

    __ne__ = object.__ne__


def _key(row) -> str:
    return json.dumps(row, sort_keys=True, default=str)


def rows_of_spark(df) -> Rows:
    cols = df.columns
    return Rows(sorted(_key([_norm(r[c]) for c in cols]) for r in df.collect()))


def rows_of_duck(con, sql: str, columns: list[str]) -> Rows:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(_key([_norm(rec[c]) for c in columns]))
    return Rows(sorted(out))


def diff(spark_rows: list[str], duck_rows: list[str], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
