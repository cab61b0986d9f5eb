"""Actions, audit column names and the per-run cleaning policy."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Action codes per stage, as a user picks them: flag, remove, set null or ignore.
FLAG = "flag"
REMOVE = "remove"
SET_NULL = "set_null"
IGNORE = "ignore"
FLAG_ALL = "flag_all"
FLAG_EXCEPT_FIRST = "flag_except_first"
REMOVE_ALL = "remove_all"
REMOVE_EXCEPT_FIRST = "remove_except_first"

# Audit columns written by the flagging stages, in stage order, as (flag, message) pairs.
FK_FLAG, FK_INFO = "FOREIGN_KEY_VIOLATION", "FOREIGN_KEY_VIOLATION_INFO"
ORDER_FLAG, ORDER_INFO = "SMALLER_THAN_VIOLATION", "SMALLER_THAN_VIOLATION_INFO"
FD_FLAG, FD_INFO = "FUNCTIONAL_DEPENDENCY_VIOLATION", "FUNCTIONAL_DEPENDENCY_VIOLATION_INFO"
FUTURE_FLAG, FUTURE_INFO = "FUTURE_DATE_FLAG", "FUTURE_DATE_FLAG_INFO"
DUP_FLAG, DUP_INFO = "DUPLICATE_FLAG", "DUPLICATE_FLAG_MESSAGE"
OUTLIER_FLAG, OUTLIER_INFO = "OUTLIER_FLAG", "OUTLIER_FLAG_INFO"
NULL_FLAG, NULL_INFO = "NULL_FLAG", "NULL_FLAG_INFO"

AUDIT_PAIRS = [
    (FK_FLAG, FK_INFO), (ORDER_FLAG, ORDER_INFO), (FD_FLAG, FD_INFO), (FUTURE_FLAG, FUTURE_INFO),
    (DUP_FLAG, DUP_INFO), (OUTLIER_FLAG, OUTLIER_INFO), (NULL_FLAG, NULL_INFO),
]
AUDIT_COLUMNS = [name for pair in AUDIT_PAIRS for name in pair]


@dataclass(frozen=True)
class Policy:
    """Actions for the eight cleaning stages.

    Stages 1, 2, 3 and 5 take one action for the whole table; stages 4, 6 and 7 take a default
    plus optional per-column overrides. ``date_format`` is the output format code (1-10) applied
    to date columns after all checks. ``as_of`` is the single "now" of the run.
    """

    foreign_keys: str = FLAG
    order: str = FLAG
    dependencies: str = IGNORE
    future_dates: str = FLAG
    future_dates_by_column: dict = field(default_factory=dict)
    duplicates: str = FLAG_ALL
    outliers: str = FLAG
    outliers_by_column: dict = field(default_factory=dict)
    nulls: str = FLAG
    nulls_by_column: dict = field(default_factory=dict)
    date_format: int = 5
    date_format_by_column: dict = field(default_factory=dict)
    as_of: datetime | None = None
    flag_null_keys: bool = False

    def future_action(self, column: str) -> str:
        return self.future_dates_by_column.get(column, self.future_dates)

    def outlier_action(self, column: str) -> str:
        return self.outliers_by_column.get(column, self.outliers)

    def null_action(self, column: str) -> str:
        return self.nulls_by_column.get(column, self.nulls)

    def format_code(self, column: str) -> int:
        return self.date_format_by_column.get(column, self.date_format)


def remove_everything(as_of: datetime | None = None) -> Policy:
    """A policy that removes every violating row and keeps the latest duplicate."""
    return Policy(foreign_keys=REMOVE, order=REMOVE, dependencies=REMOVE, future_dates=REMOVE,
                  duplicates=REMOVE_EXCEPT_FIRST, outliers=REMOVE, nulls=REMOVE, as_of=as_of)
