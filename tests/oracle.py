"""Compare a Spark DataFrame with DuckDB SQL over the same delivery logs."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

LOG_TABLES = ("circuits", "constructors", "drivers", "races", "results", "qualifying",
              "pit_stops", "lap_times")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, folder: str, sql: str, ordered_by: list[str] | None = None) -> int:
    """Rows of ``df`` equal the SQL's rows as a multiset; returns the row count.

    With ``ordered_by``, the Spark rows must also be sorted by those keys
    (descending keys are written with a leading '-').
    """
    cols, expected = duckdb_rows(folder, sql)
    actual = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    got, want = bag(actual), bag(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)})")
    if ordered_by:
        keys = [(k.lstrip("-"), k.startswith("-")) for k in ordered_by]
        idx = {c: i for i, c in enumerate(df.columns)}
        values = [[r[idx[k]] for k, _ in keys] for r in actual]
        for a, b in zip(values, values[1:]):
            for (k, desc), x, y in zip(keys, a, b):
                if x == y:
                    continue
                if x is None or y is None:
                    break
                assert (x > y) if desc else (x < y), f"order broken on {k}: {a} then {b}"
                break
    return len(actual)
