"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("pgn_lines", "archive_files", "game_exports", "annotation_lines", "documents", "league_lines")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, con, sql: str):
    got = normalized_rows([tuple(r) for r in df.collect()])
    cur = con.execute(sql)
    want = normalized_rows(cur.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in cur.description], (df.columns, cur.description)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
