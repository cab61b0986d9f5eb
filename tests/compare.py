"""Multiset comparison of a Spark result with DuckDB rows."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def duck_rows(folder, sql):
    import duckdb
    con = duckdb.connect()
    for name in ["centers", "patients", "visits", "relapses", "treatments", "mri_scans", "value_reviews"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def same_multiset(spark_df, duck_cols, duck_rows_):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_cols], (cols, duck_cols)
    left = Counter(tuple(norm(v) for v in r) for r in spark_df.collect())
    right = Counter(tuple(norm(v) for v in r) for r in duck_rows_)
    only_l = left - right
    only_r = right - left
    assert not only_l and not only_r, (list(only_l.items())[:5], list(only_r.items())[:5])
