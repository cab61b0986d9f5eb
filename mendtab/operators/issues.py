"""One list of all broken rules of a table, row by row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A rule by type and name, with a step that flags the rows breaking it in the boolean column ``flag``."""

    rule_type: str
    rule: str
    mark: Callable[[DataFrame], DataFrame]
    flag: str


def broken_rules(df: DataFrame, checks: list[Check]) -> DataFrame:
    """``df`` with one row for each rule that a row breaks, in ``rule_type`` and ``rule``; sound rows are left out."""
    out, marks = df, []
    for i, check in enumerate(checks):
        marked = check.mark(out)
        added = [c for c in marked.columns if c not in out.columns and c != check.flag]
        out = marked.drop(*added).withColumnRenamed(check.flag, f"__broken{i}")
        marks.append(F.when(F.col(f"__broken{i}"), F.struct(F.lit(check.rule_type).alias("rule_type"), F.lit(check.rule).alias("rule"))))
    if not marks:
        return df.where("false").withColumns({"rule_type": F.lit(""), "rule": F.lit("")})
    return out.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array_compact(F.array(*marks))))
