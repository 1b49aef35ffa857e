"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

import datetime
import decimal
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = rows(res.fetchall())
    assert df.columns == cols
    got = rows(df.collect())
    if got != expected:
        a, b = set(got), set(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in result {sorted(a - b, key=repr)[:3]}; "
            f"only expected {sorted(b - a, key=repr)[:3]}"
        )
