"""Data-quality reports over related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtab.operators.enforce import q

ORPHAN_SCHEMA = "from_table string, from_column string, to_table string, to_column string, value bigint, n_rows bigint"


def fk_orphan_report(tables: dict[str, DataFrame], keys: list[tuple[str, str, str, str]]) -> DataFrame:
    """Orphan values per declared key with the number of child rows holding them.

    Child values are counted first (map-side combine, so a hot value costs one row per task),
    then anti-joined to the distinct parent values.
    """
    parts = []
    for ft, fc, tt, tc in keys:
        child = (tables[ft].where(q(fc).isNotNull()).groupBy(q(fc).alias("value"))
                 .agg(F.count(F.lit(1)).alias("n_rows")))
        parent = tables[tt].select(q(tc).cast(tables[ft].schema[fc].dataType).alias("value")).distinct()
        parts.append(child.join(parent, "value", "left_anti").select(
            F.lit(ft).alias("from_table"), F.lit(fc).alias("from_column"), F.lit(tt).alias("to_table"),
            F.lit(tc).alias("to_column"), F.col("value").cast("bigint").alias("value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_counts(df: DataFrame, group: list[str], checks: dict[str, Column]) -> DataFrame:
    """Per group: rows, rows breaking each check, rows breaking any, and their share in percent."""
    conds = {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    any_c = None
    for c in conds.values():
        any_c = c if any_c is None else any_c | c
    agg = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(c).alias(k) for k, c in conds.items()]
    agg.append(F.count_if(any_c).alias("n_flagged"))
    return (df.groupBy(*group).agg(*agg)
            .withColumn("pct_flagged", F.round(F.lit(100.0) * F.col("n_flagged") / F.col("n_rows"), 2)))


def duplicate_key_report(df: DataFrame, keys: list[str], id_column: str) -> DataFrame:
    """Key values (NULL equal to NULL) held by two or more rows: rows, distinct versions and ids.

    Repeated keys are found with a grouped count (combined map-side); only their rows are then
    gathered, and a version is a distinct row ignoring the id.
    """
    others = [c for c in df.columns if c != id_column]
    rk = [f"_k{i}" for i in range(len(keys))]
    repeated = (df.groupBy(*[q(k).alias(r) for k, r in zip(keys, rk)]).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2))
    cond = None
    for k, r in zip(keys, rk):
        e = q(k).eqNullSafe(F.col(r))
        cond = e if cond is None else cond & e
    rows = df.join(repeated, cond, "left_semi")
    return (rows.groupBy(*[q(k) for k in keys])
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*[q(c) for c in others])).alias("n_versions"),
                 F.array_sort(F.collect_list(q(id_column))).alias(f"{id_column}s")))
