"""Rule enforcement: flag, blank out or remove rows that break a rule.

Every function takes a DataFrame and returns one. Flags are never NULL: a comparison with NULL
never flags, and a row breaking no rule gets ``False`` and an empty message. Rules that need other
rows (foreign keys, dependencies, duplicates) aggregate first and join the small result back, so a
hot key is combined map-side rather than gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendtab.functions.dates import format_date
from mendtab.functions.missing import is_fractional, is_text, present
from mendtab.functions.numbers import text_to_double
from mendtab.policy import (DUP_FLAG, DUP_INFO, FD_FLAG, FD_INFO, FK_FLAG, FK_INFO, FUTURE_FLAG,
                            FUTURE_INFO, NULL_FLAG, NULL_INFO, ORDER_FLAG, ORDER_INFO, OUTLIER_FLAG,
                            OUTLIER_INFO)

_P = "__mt_"


def q(name: str) -> Column:
    """A column by its exact name, even with dots or spaces."""
    return F.col(f"`{name}`")


def flag_columns(df: DataFrame, flag: str, info: str, violations: list[tuple[Column, str]]) -> DataFrame:
    """Add a flag (OR of the violations) and a message (messages of the violated rules, in order)."""
    if not violations:
        return df.withColumns({flag: F.lit(False), info: F.lit("")})
    conds = [F.coalesce(v, F.lit(False)) for v, _ in violations]
    any_v = conds[0]
    for c in conds[1:]:
        any_v = any_v | c
    msg = F.concat_ws("", *[F.when(c, F.lit(m)) for c, (_, m) in zip(conds, violations)])
    return df.withColumns({flag: any_v, info: msg})


def _keep(df: DataFrame, violations: list[Column]) -> DataFrame:
    if not violations:
        return df
    bad = F.coalesce(violations[0], F.lit(False))
    for v in violations[1:]:
        bad = bad | F.coalesce(v, F.lit(False))
    return df.where(~bad)


def value_present(df: DataFrame, column: str) -> Column:
    """The value unless NULL or NaN."""
    dtype = df.schema[column].dataType
    c = q(column)
    return F.when(~F.isnan(c), c) if is_fractional(dtype) else c


# ---------------------------------------------------------------- foreign keys

@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: DataFrame
    parent_column: str
    parent_table: str

    def message(self) -> str:
        return (f"value in column {self.column} does not exist in column {self.parent_column} "
                f"in table {self.parent_table};")


def _fk_marks(df: DataFrame, rules: list[ForeignKey]) -> tuple[DataFrame, list[Column], list[str]]:
    """Left-join each rule's distinct parent keys; returns the joined frame and violation columns."""
    out = df
    viols, helpers = [], []
    for i, fk in enumerate(rules):
        key, hit = f"{_P}fk{i}", f"{_P}hit{i}"
        ctype = df.schema[fk.column].dataType
        parent = (fk.parent.select(q(fk.parent_column).try_cast(ctype).alias(key))
                  .where(F.col(key).isNotNull()).distinct().withColumn(hit, F.lit(True)))
        out = out.join(parent, q(fk.column) == F.col(key), "left")
        viols.append(q(fk.column).isNotNull() & F.col(hit).isNull())
        helpers += [key, hit]
    return out, viols, helpers


def fk_flag(df: DataFrame, rules: list[ForeignKey], flag_nulls: bool = False) -> DataFrame:
    """Flag values that exist in no parent row; NULL passes unless ``flag_nulls``."""
    joined, viols, helpers = _fk_marks(df, rules)
    if flag_nulls:
        viols = [v | q(fk.column).isNull() for v, fk in zip(viols, rules)]
    out = flag_columns(joined, FK_FLAG, FK_INFO, [(v, fk.message()) for v, fk in zip(viols, rules)])
    return out.drop(*helpers)


def fk_remove(df: DataFrame, rules: list[ForeignKey]) -> DataFrame:
    """Remove rows whose non-NULL key exists in no parent row; rows with NULL keys stay."""
    joined, viols, helpers = _fk_marks(df, rules)
    return _keep(joined, viols).drop(*helpers)


# ---------------------------------------------------------------- order rules

def _larger(df: DataFrame, one: str, two: str) -> Column:
    """Whether ``one`` exceeds ``two``; text that holds two numbers is compared by their values.

    Tokens for missing values, such as ``NA``, are no larger or smaller than anything.
    """
    if is_text(df.schema[one].dataType) and is_text(df.schema[two].dataType):
        a, b = (present(q(c), df.schema[c].dataType) for c in (one, two))
        return F.coalesce(text_to_double(a) > text_to_double(b), a > b)
    return q(one) > q(two)


def order_violations(df: DataFrame, rules: list[tuple[str, str]]) -> list[tuple[Column, str]]:
    return [(_larger(df, small, big), f"{small} > {big};") for small, big in rules]


def order_flag(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Flag rows where ``small > big``; rows with NULL on either side pass."""
    return flag_columns(df, ORDER_FLAG, ORDER_INFO, order_violations(df, rules))


def order_remove(df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    return _keep(df, [v for v, _ in order_violations(df, rules)])


# ---------------------------------------------------------------- functional dependencies

def fd_message(lhs: list[str], rhs: str) -> str:
    return f"violation on rule {lhs!r} -> {rhs};"


def _fd_marks(df: DataFrame, rules: list[tuple[list[str], str]]) -> tuple[DataFrame, list[Column], list[str]]:
    """Mark every row of a left-side group holding two or more distinct non-NULL right values.

    Conflicting groups are found by grouped minima and maxima (combined map-side) and joined back, once for
    all rules with the same left side.
    """
    out = df
    viols: dict[int, Column] = {}
    helpers = []
    for i, lhs in enumerate(dict.fromkeys(tuple(l) for l, _ in rules)):
        own = [n for n, (l, _) in enumerate(rules) if tuple(l) == lhs]
        keys = [f"{_P}fd{i}_{j}" for j in range(len(lhs))]
        hits = [f"{_P}fdhit{n}" for n in own]
        given = reduce(and_, [value_present(df, c).isNotNull() for c in lhs])
        differ = [F.coalesce(F.min(r) != F.max(r), F.lit(False)).alias(hit)
                  for r, hit in zip([value_present(df, rules[n][1]) for n in own], hits)]
        conflicts = df.where(given).groupBy(*[q(c).alias(k) for c, k in zip(lhs, keys)]).agg(*differ).where(reduce(or_, map(F.col, hits)))
        out = out.join(conflicts, reduce(and_, [q(c) == F.col(k) for c, k in zip(lhs, keys)]), "left")
        viols |= {n: F.coalesce(F.col(hit), F.lit(False)) for n, hit in zip(own, hits)}
        helpers += keys + hits
    return out, [viols[n] for n in range(len(rules))], helpers


def fd_flag(df: DataFrame, rules: list[tuple[list[str], str]]) -> DataFrame:
    joined, viols, helpers = _fd_marks(df, rules)
    out = flag_columns(joined, FD_FLAG, FD_INFO, [(v, fd_message(l, r)) for v, (l, r) in zip(viols, rules)])
    return out.drop(*helpers)


def fd_remove(df: DataFrame, rules: list[tuple[list[str], str]]) -> DataFrame:
    """Remove every row of a conflicting group; all rules are judged on the same input."""
    joined, viols, helpers = _fd_marks(df, rules)
    return _keep(joined, viols).drop(*helpers)


# ---------------------------------------------------------------- future dates

def _as_of(as_of: datetime | date) -> Column:
    if isinstance(as_of, datetime):
        return F.lit(as_of).cast("timestamp_ntz")
    return F.lit(datetime(as_of.year, as_of.month, as_of.day)).cast("timestamp_ntz")


def _later(column: str, as_of) -> Column:
    return q(column).cast("timestamp_ntz") > _as_of(as_of)


def future_date_flag(df: DataFrame, columns: list[str], as_of: datetime | date) -> DataFrame:
    return flag_columns(df, FUTURE_FLAG, FUTURE_INFO,
                        [(_later(c, as_of), f"{c} is a date in the future;") for c in columns])


def future_date_set_null(df: DataFrame, columns: list[str], as_of: datetime | date) -> DataFrame:
    return df.withColumns({c: F.when(~F.coalesce(_later(c, as_of), F.lit(False)), q(c)) for c in columns})


def future_date_remove(df: DataFrame, columns: list[str], as_of: datetime | date) -> DataFrame:
    return _keep(df, [_later(c, as_of) for c in columns])


def format_dates(df: DataFrame, columns: dict[str, int] | list[str], code: int = 5) -> DataFrame:
    """Render date columns as text in a format code (1-10); NULL stays NULL."""
    codes = columns if isinstance(columns, dict) else {c: code for c in columns}
    return df.withColumns({c: format_date(q(c), k) for c, k in codes.items()})


# ---------------------------------------------------------------- duplicates

def dup_message(keys: list[str]) -> str:
    return f"combination of columns {keys!r} is not unique;"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str]) -> DataFrame:
    cond = None
    for k, rk in zip(keys, right_keys):
        e = q(k).eqNullSafe(F.col(rk))
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left")


def _key_counts(df: DataFrame, keys: list[str], tag: str, source: DataFrame | None = None) -> tuple[DataFrame, str, list[str]]:
    """``df`` with the number of rows of ``source`` (by default ``df``) that have the row's key."""
    rk = [f"{_P}{tag}k{i}" for i in range(len(keys))]
    n = f"{_P}{tag}n"
    counts = (source or df).groupBy(*[q(k).alias(r) for k, r in zip(keys, rk)]).agg(F.count(F.lit(1)).alias(n))
    return _null_safe_join(df, counts, keys, rk), n, rk


def duplicates_flag_all(df: DataFrame, constraints: list[list[str]]) -> DataFrame:
    """Flag every row whose key value (NULL equal to NULL) occurs on two or more rows."""
    out = df
    viols, helpers = [], []
    for i, keys in enumerate(constraints):
        out, n, rk = _key_counts(out, keys, f"d{i}", df)
        viols.append((F.col(n) > 1, dup_message(keys)))
        helpers += rk + [n]
    return flag_columns(out, DUP_FLAG, DUP_INFO, viols).drop(*helpers)


def duplicates_remove_all(df: DataFrame, constraints: list[list[str]]) -> DataFrame:
    """Remove every row of a repeated key, one constraint after another."""
    out = df
    for i, keys in enumerate(constraints):
        out, n, rk = _key_counts(out, keys, f"d{i}")
        out = out.where(F.col(n) == 1).drop(*rk, n)
    return out


def _order_key(df: DataFrame, order_by: list[tuple[str, bool]]) -> Column:
    """A struct whose ascending order is the requested order, ending with the whole row.

    Descending order is supported for numbers, dates and timestamps. The whole row at the end
    makes the choice deterministic; identical rows are interchangeable.
    """
    parts = []
    for i, (c, asc) in enumerate(order_by):
        dtype = df.schema[c].dataType
        v = q(c)
        if not asc:
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                v = -F.unix_micros(v.cast("timestamp"))
            elif isinstance(dtype, T.DateType):
                v = -F.unix_date(v)
            elif isinstance(dtype, T.NumericType):
                v = -v
            else:
                raise ValueError(f"descending order on {c} ({dtype.simpleString()}) is not supported")
        parts.append(v.alias(f"o{i}"))
    parts.append(F.struct(*[q(c) for c in df.columns]).alias("row"))
    return F.struct(*parts)


def _by_repetition(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key value (NULL equal to NULL) occurs once, and the rows of all other keys."""
    rk = [f"{_P}k{i}" for i in range(len(keys))]
    repeated = df.groupBy(*[q(k).alias(r) for k, r in zip(keys, rk)]).agg(F.count(F.lit(1)).alias(f"{_P}n")).where(F.col(f"{_P}n") > 1).select(rk)
    same = reduce(and_, [q(k).eqNullSafe(F.col(r)) for k, r in zip(keys, rk)])
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def duplicates_remove_except_first(df: DataFrame, keys: list[str], order_by: list[tuple[str, bool]]) -> DataFrame:
    """Keep exactly one row per key value (NULL equal to NULL): the first in ``order_by``.

    Only rows of repeated keys are grouped, by a ``min_by`` with map-side combine, so a hot key never gathers in
    one task. The table is read twice.
    """
    cols = df.columns
    single, repeated = _by_repetition(df, keys)
    best = (repeated.groupBy(*[q(k).alias(f"{_P}k{i}") for i, k in enumerate(keys)])
            .agg(F.min_by(F.struct(*[q(c) for c in cols]), _order_key(df, order_by)).alias(f"{_P}row")))
    return single.unionAll(best.select(*[F.col(f"{_P}row").getField(c).alias(c) for c in cols]))


def duplicates_flag_except_first(df: DataFrame, keys: list[str], order_by: list[tuple[str, bool]]) -> DataFrame:
    """Flag every row of a key after the first in ``order_by``; exactly one row per key stays unflagged.

    Only rows of repeated keys are grouped. Identical ones are collapsed with their count, the first row per key is
    chosen with a grouped ``min_by``, and the counted rows are expanded again, leaving one copy unflagged.
    """
    cols = df.columns
    row = F.struct(*[q(c) for c in cols])
    single, repeated = _by_repetition(df, keys)
    grouped = repeated.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias(f"{_P}n"))
    rk = [f"{_P}k{i}" for i in range(len(keys))]
    first = (grouped.groupBy(*[q(k).alias(r) for k, r in zip(keys, rk)])
             .agg(F.min_by(row, _order_key(df, order_by)).alias(f"{_P}first")))
    joined = _null_safe_join(grouped, first, keys, rk)
    expanded = joined.select(*[q(c) for c in cols],
                             row.eqNullSafe(F.col(f"{_P}first")).alias(f"{_P}isfirst"),
                             F.explode(F.sequence(F.lit(1), F.col(f"{_P}n"))).alias(f"{_P}i"))
    viol = ~(F.col(f"{_P}isfirst") & (F.col(f"{_P}i") == 1))
    flagged = flag_columns(expanded, DUP_FLAG, DUP_INFO, [(viol, dup_message(keys))]).drop(f"{_P}isfirst", f"{_P}i")
    return flag_columns(single, DUP_FLAG, DUP_INFO, []).unionAll(flagged)


# ---------------------------------------------------------------- outliers

@dataclass(frozen=True)
class Bound:
    """A closed interval for one column; values strictly outside are outliers.

    ``kind`` is ``numeric`` (bounds are numbers) or ``date`` (bounds are dates; values are
    compared by calendar day).
    """
    column: str
    lo: float | date
    hi: float | date
    kind: str = "numeric"

    def message(self) -> str:
        if self.kind == "date":
            return f"{self.column} < {self.lo:%Y-%m-%d} or {self.column} > {self.hi:%Y-%m-%d};"
        return f"{self.column} < {self.lo:.4f} or {self.column} > {self.hi:.4f};"


def _outside(df: DataFrame, b: Bound) -> Column:
    if b.kind == "date":
        v = F.to_date(q(b.column))
        return (v < F.lit(b.lo)) | (v > F.lit(b.hi))
    v = value_present(df, b.column)
    if is_text(df.schema[b.column].dataType):
        v = text_to_double(v)
    return (v < F.lit(float(b.lo))) | (v > F.lit(float(b.hi)))


def outlier_flag(df: DataFrame, bounds: list[Bound]) -> DataFrame:
    return flag_columns(df, OUTLIER_FLAG, OUTLIER_INFO, [(_outside(df, b), b.message()) for b in bounds])


def outlier_set_null(df: DataFrame, bounds: list[Bound]) -> DataFrame:
    return df.withColumns({b.column: F.when(~F.coalesce(_outside(df, b), F.lit(False)), q(b.column))
                           for b in bounds})


def outlier_remove(df: DataFrame, bounds: list[Bound]) -> DataFrame:
    return _keep(df, [_outside(df, b) for b in bounds])


# ---------------------------------------------------------------- missing values

def _missing(df: DataFrame, column: str) -> Column:
    return value_present(df, column).isNull()


def null_flag(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flag rows with NULL (or NaN) in the chosen columns and name them in schema order."""
    columns = [c for c in df.columns if c in set(columns)] if columns is not None else list(df.columns)
    return flag_columns(df, NULL_FLAG, NULL_INFO, [(_missing(df, c), f"{c} is NULL;") for c in columns])


def null_remove(df: DataFrame, columns: list[str]) -> DataFrame:
    return _keep(df, [_missing(df, c) for c in columns])


# ---------------------------------------------------------------- value replacement

def canonicalize_values(df: DataFrame, replacements: DataFrame, table_column: dict[str, str] | None = None) -> DataFrame:
    """Replace values by their cluster's replacement in one simultaneous lookup per column.

    ``replacements`` has ``column_name, value, replacement``; each data column is looked up by its
    exact raw value, so a replacement is never replaced again. ``table_column`` maps data column
    names to ``column_name`` values when they differ.
    """
    names = table_column or {c: c for c in df.columns}
    out = df
    for i, (col, label) in enumerate(names.items()):
        if col not in df.columns:
            continue
        v, r = f"{_P}v{i}", f"{_P}r{i}"
        lookup = (replacements.where(F.col("column_name") == label)
                  .select(F.col("value").alias(v), F.col("replacement").alias(r)))
        out = out.join(lookup, q(col) == F.col(v), "left").withColumn(col, F.coalesce(F.col(r), q(col))).drop(v, r)
    return out.select(*[q(c) for c in df.columns])
