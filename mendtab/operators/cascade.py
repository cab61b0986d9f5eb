"""Orphans removed from a set of tables until every remaining reference resolves.

A removed row may have been the last parent of others, so removal goes on along the references. Only
the columns that references need are looked at, each combination of their values once, and each round
follows only the keys that have just lost their last row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.operators.enforce import q
from mendtab.session import keep_table

#: Child table, child column, parent table, parent column.
Reference = tuple[str, str, str, str]


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(q(column).alias("key")).where("key IS NOT NULL").distinct()


def _same_rows(df: DataFrame, found: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join ``found`` to the rows with equal values in all ``columns``, NULL equal to NULL."""
    found = found.withColumnsRenamed({c: f"__of_{k}" for k, c in enumerate(columns)})
    return df.join(found, reduce(lambda a, b: a & b, [q(c).eqNullSafe(F.col(f"__of_{k}")) for k, c in enumerate(columns)]), how)


def remove_orphans(tables: dict[str, DataFrame], references: list[Reference],
                   ids: dict[str, str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The rows of each table that remain, and a report of the others.

    A row goes when one of its non-NULL references matches no remaining parent row; no other row goes. A key
    held by several rows stays a valid parent while one of them remains. References may form a circle. The
    report has ``table_name, row_id, n_removed, n_cascaded`` for each id (a whole number, named in ``ids``)
    with removed rows; ``n_cascaded`` counts those that had all their parents at first.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = {t: list(dict.fromkeys([ids[t], *[c for a, c, _, _ in references if a == t], *[c for _, _, b, c in references if b == t]]))
               for t in tables}
    left = {t: keep_table(df.groupBy(*[q(c) for c in columns[t]]).agg(F.count(F.lit(1)).alias("__rows")), "keys") for t, df in tables.items()}
    gone: dict[str, list[DataFrame]] = {t: [] for t in tables}

    def remove(table: str, lost: list[tuple[str, DataFrame]], cascaded: bool) -> DataFrame | None:
        """Take out the rows with a lost key in one of the columns; returns them if there are any."""
        marked, marks = left[table], []
        for k, (column, keys) in enumerate(lost):
            marks.append(f"__lost{k}")
            marked = marked.join(keys.withColumnRenamed("key", marks[-1]), q(column) == F.col(marks[-1]), "left")
        marked = keep_table(marked.withColumn("__gone", F.coalesce(*[F.col(m).cast("string") for m in marks]).isNotNull()).drop(*marks), "keys")
        out = marked.where("__gone").drop("__gone")
        if out.isEmpty():
            return None
        left[table] = marked.where("NOT __gone").drop("__gone")
        gone[table].append(out.withColumn("__cascaded", F.lit(cascaded)))
        return out

    # All tables are first judged as they were received: keys without a parent row from the start.
    lost = {t: [(c, _keys(left[t], c).join(_keys(left[b], k), "key", "left_anti")) for a, c, b, k in references if a == t] for t in tables}
    cascaded = False
    while True:
        removed = {t: remove(t, keys, cascaded) for t, keys in lost.items() if keys}
        cascaded = True
        if all(r is None for r in removed.values()):
            break
        lost = {t: [] for t in tables}
        for child, column, parent, key in references:
            if removed.get(parent) is not None:
                lost[child].append((column, _keys(removed[parent], key).join(_keys(left[parent], key), "key", "left_anti")))

    remaining, parts = {}, []
    for t, df in tables.items():
        found = reduce(DataFrame.unionByName, gone[t]) if gone[t] else None
        remaining[t] = df if found is None else _same_rows(df, found.select(*[q(c) for c in columns[t]]), columns[t], "left_anti")
        if found is not None:
            parts.append(found.groupBy(F.lit(t).alias("table_name"), q(ids[t]).cast("long").alias("row_id")).agg(
                F.sum("__rows").alias("n_removed"), F.sum(F.when(F.col("__cascaded"), F.col("__rows")).otherwise(0)).alias("n_cascaded")))
    none = spark.createDataFrame([], "table_name string, row_id long, n_removed long, n_cascaded long")
    return remaining, reduce(DataFrame.unionByName, parts, none)
