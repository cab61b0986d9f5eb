"""Repairs that can be checked and undone: every removed row and every changed cell is logged."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtab.functions.missing import is_date_type, is_text
from mendtab.operators.enforce import q
from mendtab.session import keep_table

_CHANGE = "struct<step:int,stage:string,column_name:string,old_date:timestamp_ntz,old_text:string,new_text:string>"


@dataclass(frozen=True)
class Removal:
    """Rows where ``broken`` is true are removed; NULL keeps them."""

    stage: str
    broken: Column


@dataclass(frozen=True)
class Change:
    """``column`` takes the given value in every row that is still there."""

    stage: str
    column: str
    value: Column


@dataclass(frozen=True)
class Repaired:
    """``cleaned`` and ``removed`` rows, each complete, and the ``log`` of what was done to them."""

    cleaned: DataFrame
    removed: DataFrame
    log: DataFrame


def repair(df: DataFrame, steps: list[Removal | Change], id_column: str, helpers: list[str] | None = None) -> Repaired:
    """Apply ``steps`` in order, each to the result of the one before.

    ``id_column`` must be unique and never NULL. ``helpers`` are columns that the steps read and the result lacks. The
    log has ``id_column, step, stage, column_name, old_date, old_text, new_text``: one row for a removed row, all NULL
    after ``stage``, and one for each cell whose value changed. Old dates are kept in ``old_date``, all other
    old values as text. Everything is worked out and written once.
    """
    kept = [c for c in df.columns if c not in (helpers or [])]
    gone = F.col("__gone")
    out = df.withColumns({"__gone": F.lit(None).cast("struct<step:int,stage:string>"), "__changes": F.array().cast(f"array<{_CHANGE}>")})
    for number, step in enumerate(steps):
        if isinstance(step, Removal):
            mark = F.struct(F.lit(number).alias("step"), F.lit(step.stage).alias("stage"))
            out = out.withColumn("__gone", F.when(gone.isNull() & F.coalesce(step.broken, F.lit(False)), mark).otherwise(gone))
            continue
        dtype, old = df.schema[step.column].dataType, q(step.column)
        out = out.withColumn("__new", F.when(gone.isNull(), step.value.cast(dtype)).otherwise(old))
        dated, texts = is_date_type(dtype), is_text(dtype)
        change = F.struct(F.lit(number), F.lit(step.stage), F.lit(step.column), (old if dated else F.lit(None)).cast("timestamp_ntz"),
                          (F.lit(None) if dated else old).cast("string"), (F.col("__new") if texts else F.lit(None)).cast("string")).cast(_CHANGE)
        changes = F.when(~old.eqNullSafe(F.col("__new")), F.array_append("__changes", change)).otherwise(F.col("__changes"))
        out = out.withColumn("__changes", changes).withColumn(step.column, F.col("__new")).drop("__new")
    out = keep_table(out.select(*[q(c) for c in kept], "__gone", "__changes"), "repaired")
    none = [F.lit(None).cast(t).alias(c) for c, t in (("column_name", "string"), ("old_date", "timestamp_ntz"), ("old_text", "string"), ("new_text", "string"))]
    log = (out.where(gone.isNotNull()).select(q(id_column), "__gone.step", "__gone.stage", *none)
           .unionByName(out.select(q(id_column), F.inline("__changes"))))
    return Repaired(out.where(gone.isNull()).select(*[q(c) for c in kept]), out.where(gone.isNotNull()).select(*[q(c) for c in kept]), log)


def undo(repaired: Repaired, id_column: str) -> DataFrame:
    """The rows as they were before :func:`repair`."""
    rows, log = repaired.cleaned.unionByName(repaired.removed), repaired.log.where("column_name IS NOT NULL")
    changed = [r.column_name for r in log.select("column_name").distinct().collect()]
    if not changed:
        return rows

    def first(column: str) -> Column:
        """The value before the first change of a cell; NULL if it never changed."""
        old = F.when(F.col("column_name") == column, F.struct("old_date", "old_text"))
        return F.min_by(old, F.when(F.col("column_name") == column, F.col("step"))).alias(f"__old_{changed.index(column)}")

    before = log.groupBy(q(id_column).alias("__id")).agg(*[first(c) for c in changed])
    joined = rows.join(before, q(id_column) == F.col("__id"), "left")

    def restored(column: str) -> Column:
        dtype, old = rows.schema[column].dataType, F.col(f"__old_{changed.index(column)}")
        value = old["old_date"] if is_date_type(dtype) else old["old_text"]
        return F.when(old.isNotNull(), value.cast(dtype)).otherwise(q(column))

    return reduce(lambda d, c: d.withColumn(c, restored(c)), changed, joined).select(*[q(c) for c in rows.columns])
