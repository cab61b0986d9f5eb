"""Robust outlier bounds (Hampel intervals) for numeric and date columns."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.functions.dates import epoch_day
from mendtab.operators.enforce import Bound
from mendtab.operators.profile import DATE, NUMERIC, ColumnFacts, tables_facts, typed_value
from mendtab.operators.stats import approx_bounds, robust_bounds

KEYS = ["table_name", "column_name"]
EPOCH = date(1970, 1, 1)


def _long(tables: dict[str, DataFrame], facts: list[ColumnFacts], kind: str, to_x) -> DataFrame | None:
    parts = []
    for name, df in tables.items():
        cols = [f for f in facts if f.table_name == name and f.kind == kind]
        if not cols:
            continue
        items = F.array(*[F.struct(F.lit(f.column_name).alias("column_name"), to_x(typed_value(f)).alias("x"))
                          for f in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(items)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _order(facts: list[ColumnFacts], rows: list[dict]) -> list[dict]:
    pos = {(f.table_name, f.column_name): i for i, f in enumerate(facts)}
    return sorted(rows, key=lambda r: pos[(r["table_name"], r["column_name"])])


def numeric_bounds(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> list[dict]:
    """Median, MAD and Hampel interval of every numeric column (text numbers read as numbers)."""
    facts = facts or tables_facts(tables)
    long_df = _long(tables, facts, NUMERIC, lambda v: v.cast("double"))
    return [] if long_df is None else _order(facts, robust_bounds(long_df, KEYS))


BOUNDS_SCHEMA = "table_name string, column_name string, median double, mad double, lo double, hi double"


def outlier_bounds_numeric(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    rows = [(r["table_name"], r["column_name"], r["median"], r["mad"], r["lo"], r["hi"])
            for r in numeric_bounds(tables, facts)]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, BOUNDS_SCHEMA)


def day_to_date(x: float) -> date:
    return EPOCH + timedelta(days=math.floor(x))


def date_bounds(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> list[dict]:
    """Hampel interval on whole day numbers for every date column; bounds rounded down to dates."""
    facts = facts or tables_facts(tables)
    long_df = _long(tables, facts, DATE, lambda v: epoch_day(v).cast("double"))
    if long_df is None:
        return []
    rows = robust_bounds(long_df, KEYS)
    for r in rows:
        r["lo_date"], r["hi_date"] = day_to_date(r["lo"]), day_to_date(r["hi"])
    return _order(facts, rows)


DATE_BOUNDS_SCHEMA = "table_name string, column_name string, median_day double, mad_days double, lo date, hi date"


def outlier_bounds_date(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    rows = [(r["table_name"], r["column_name"], r["median"], r["mad"], r["lo_date"], r["hi_date"])
            for r in date_bounds(tables, facts)]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, DATE_BOUNDS_SCHEMA)


def outlier_bounds_approx(tables: dict[str, DataFrame], columns: list[tuple[str, str]],
                          accuracy: int = 10_000) -> DataFrame:
    """Hampel bounds from approximate medians: two passes, bounded memory, for very large tables."""
    parts = []
    for table, column in columns:
        df = tables[table]
        cf = ColumnFacts(table, column, 0, df.schema[column].dataType, kind=NUMERIC,
                         number_family="fractional")
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                               typed_value(cf).cast("double").alias("x")))
    long_df = parts[0]
    for p in parts[1:]:
        long_df = long_df.unionByName(p)
    order = {c: i for i, c in enumerate(columns)}
    rows = sorted(approx_bounds(long_df, KEYS, accuracy=accuracy),
                  key=lambda r: order[(r["table_name"], r["column_name"])])
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(r["table_name"], r["column_name"], r["median"], r["mad"], r["lo"], r["hi"])
                                  for r in rows], BOUNDS_SCHEMA)


def column_bound(df: DataFrame, column: str, kind: str = "numeric") -> Bound | None:
    """Fit the Hampel interval of one column of a table (NaN as NULL); None without values."""
    x = F.col(f"`{column}`")
    if kind == "date":
        x = epoch_day(x)
    else:
        x = F.when(~F.isnan(x.cast("double")), x.cast("double"))
    rows = robust_bounds(df.select(F.lit(column).alias("column_name"), x.cast("double").alias("x")), ["column_name"])
    if not rows:
        return None
    r = rows[0]
    if kind == "date":
        return Bound(column, day_to_date(r["lo"]), day_to_date(r["hi"]), "date")
    return Bound(column, r["lo"], r["hi"])


def bounds_from_table(bounds: DataFrame, table_name: str | None = None) -> list[Bound]:
    """Read saved numeric bounds (``column_name, lo, hi``) back as rules; the table is column-sized."""
    if table_name is not None and "table_name" in bounds.columns:
        bounds = bounds.where(F.col("table_name") == table_name)
    return [Bound(r["column_name"], r["lo"], r["hi"]) for r in bounds.select("column_name", "lo", "hi").collect()]
