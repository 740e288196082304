import datetime
import decimal
import math

import duckdb

TABLES = ["points", "point_sets", "point_lines", "streams", "item_events"]


def norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
