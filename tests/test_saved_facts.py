"""Facts kept from load to load equal those of one scan over all rows so far."""

from datetime import date

import pytest

from mendtab.operators import outliers as O
from mendtab.operators import profile as P
from mendtab.operators.stats import median_of_counts

EPOCH = date(1970, 1, 1)


def _one_scan(df):
    """The same facts by the operators that read whole tables."""
    tables = {"t": df}
    facts = P.tables_facts(tables)
    bounds = {r["column_name"]: (r["median"], r["mad"], r["lo"], r["hi"]) for r in O.numeric_bounds(tables, facts)}
    bounds |= {r["column_name"]: (r["median"], r["mad"], float((r["lo_date"] - EPOCH).days), float((r["hi_date"] - EPOCH).days))
               for r in O.date_bounds(tables, facts)}
    distinct = {r.column_name: r.n_distinct for r in P.distinct_value_stats(tables, facts).collect()}
    return {f.column_name: (f.kind, f.family if f.is_text else None, f.n_rows, f.n_missing, distinct.get(f.column_name, 0),
                            *bounds.get(f.column_name, (None,) * 4)) for f in facts}


def _saved(rows):
    return {r.column_name: (r.kind, r.date_order, r.n_rows, r.n_missing, r.n_distinct, r.median, r.mad, r.lo, r.hi) for r in rows}


def test_median_of_counted_values(spark):
    rows = [("even", 1.0, 3), ("even", 2.0, 2), ("even", 9.0, 1), ("one", -4.0, 10**12), ("two", 5.0, 7), ("two", 8.0, 7), ("none", None, 4)]
    rows += [("many", float(x), 1 + (x == 990) * 5000) for x in range(1000)]
    got = median_of_counts(spark.createDataFrame(rows, "k string, x double, n long").repartition(5), ["k"]).collect()
    assert {r.k: (r.median, r.n) for r in got} == {"even": (1.5, 6), "one": (-4.0, 10**12), "two": (6.5, 14), "many": (990.0, 6000)}
