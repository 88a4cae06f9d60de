import datetime as dt
import math
import os
from collections import Counter

import duckdb


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def bag(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def sql_rows(tables, sql):
    """Columns and rows of ``sql`` run by DuckDB over the Parquet tables in ``tables``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_bag(df, cols, rows):
    assert list(df.columns) == list(cols)
    got = bag(tuple(r) for r in df.collect())
    want = bag(rows)
    assert got == want, (f"missing {list((want - got).elements())[:3]}, "
                         f"extra {list((got - want).elements())[:3]}")
