"""Comparing Spark results with DuckDB's over the same tables."""

import datetime
import glob
import math
import os

import duckdb


def duckdb_over(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if isinstance(v, (list, tuple)):
        return tuple(map(_value, v))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normal(rows):
    """Rows in one order, with numbers rounded and times in UTC."""
    return sorted((tuple(map(_value, r)) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
