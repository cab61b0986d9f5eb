"""Cleaning a table in eight fixed stages, and discovering the rules for a whole table set.

Stages, each on the previous one's output: foreign keys, orderings, dependencies, future dates,
duplicates, outliers, missing values, value replacement; date columns are rendered last. Bounds
are fitted on the original table by the caller. The result is one lazy plan, but for a table written
between stages that read it several times.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mendtab.functions.missing import present
from mendtab.operators import enforce as E
from mendtab.operators.curate import override_bounds
from mendtab.operators.discover import discover_foreign_keys, discover_fds, discover_order_constraints
from mendtab.operators.outliers import date_bounds, numeric_bounds, outlier_bounds_numeric
from mendtab.operators.profile import DATE, NUMERIC, ColumnFacts, profile_tables, tables_facts, typed_value
from mendtab.operators.discover import suggest_cluster_columns
from mendtab.policy import (DUP_FLAG, DUP_INFO, FLAG, FLAG_ALL, FLAG_EXCEPT_FIRST, IGNORE, REMOVE,
                            REMOVE_ALL, REMOVE_EXCEPT_FIRST, SET_NULL, Policy)
from mendtab.session import ensure_checkpoint_dir, keep_table
from mendtab.sources.csv import write_cleaned


@dataclass
class TableRules:
    """The rules a user accepted for one table."""

    foreign_keys: list[E.ForeignKey] = field(default_factory=list)
    orderings: list[tuple[str, str]] = field(default_factory=list)
    dependencies: list[tuple[list[str], str]] = field(default_factory=list)
    date_columns: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    order_by: list[tuple[str, bool]] = field(default_factory=list)
    bounds: list[E.Bound] = field(default_factory=list)
    null_columns: list[str] | None = None
    replacements: DataFrame | None = None


def _by_action(columns, action_of) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for c in columns:
        out.setdefault(action_of(c), []).append(c)
    return out


def _stage_simple(df, action, rules, flag_fn, remove_fn):
    if action == FLAG:
        return flag_fn(df, rules)
    if action == REMOVE:
        return remove_fn(df, rules) if rules else df
    return df


def clean_table(df: DataFrame, rules: TableRules, policy: Policy = Policy()) -> DataFrame:
    """Run the eight stages over a typed table (date columns already timestamps)."""
    as_of = policy.as_of or datetime.now()
    out = df
    # 1-3: one action per table; in flag mode the audit columns appear even without rules.
    if policy.foreign_keys == FLAG:
        out = E.fk_flag(out, rules.foreign_keys, policy.flag_null_keys)
    elif policy.foreign_keys == REMOVE and rules.foreign_keys:
        out = E.fk_remove(out, rules.foreign_keys)
    out = _stage_simple(out, policy.order, rules.orderings, E.order_flag, E.order_remove)
    if policy.dependencies != IGNORE and len({tuple(l) for l, _ in rules.dependencies}) > 1:
        out = keep_table(out, "ordered")  # each left side reads the table: the stages so far run once
    out = _stage_simple(out, policy.dependencies, rules.dependencies, E.fd_flag, E.fd_remove)
    # 4: future dates, per column: remove, then set null, then flag.
    acts = _by_action(rules.date_columns, policy.future_action)
    if acts.get(REMOVE):
        out = E.future_date_remove(out, acts[REMOVE], as_of)
    if acts.get(SET_NULL):
        out = E.future_date_set_null(out, acts[SET_NULL], as_of)
    if acts.get(FLAG):
        out = E.future_date_flag(out, acts[FLAG], as_of)
    # 5: duplicates under declared unique constraints, one constraint after another.
    if rules.unique and policy.duplicates != IGNORE and out is not df:
        out = keep_table(out, "dated")  # each constraint reads the table more than once: the stages so far run once
    out = _duplicates(out, rules, policy.duplicates)
    # 6: outliers against bounds fitted on the original table.
    by_col = {b.column: b for b in rules.bounds}
    acts = _by_action(list(by_col), policy.outlier_action)
    if acts.get(REMOVE):
        out = E.outlier_remove(out, [by_col[c] for c in acts[REMOVE]])
    if acts.get(SET_NULL):
        out = E.outlier_set_null(out, [by_col[c] for c in acts[SET_NULL]])
    if acts.get(FLAG):
        out = E.outlier_flag(out, [by_col[c] for c in acts[FLAG]])
    # 7: missing values, seeing the NULLs made by stages 4 and 6.
    null_cols = list(df.columns) if rules.null_columns is None else rules.null_columns
    acts = _by_action(null_cols, policy.null_action)
    if acts.get(REMOVE):
        out = E.null_remove(out, acts[REMOVE])
    if acts.get(FLAG):
        out = E.null_flag(out, acts[FLAG])
    # 8: accepted value clusters, one simultaneous lookup.
    if rules.replacements is not None:
        ensure_checkpoint_dir(df.sparkSession)
        found = rules.replacements.checkpoint()  # clusters are costly: every column's lookup reads them
        named = {r[0]: r[0] for r in found.select("column_name").distinct().collect()}
        out = E.canonicalize_values(out, found, named)
    codes = {c: policy.format_code(c) for c in rules.date_columns}
    return E.format_dates(out, codes) if codes else out


def _duplicates(df: DataFrame, rules: TableRules, action: str) -> DataFrame:
    if not rules.unique or action == IGNORE:
        return df
    if action == FLAG_ALL:
        return E.duplicates_flag_all(df, rules.unique)
    if action == REMOVE_ALL:
        return E.duplicates_remove_all(df, rules.unique)
    if action == REMOVE_EXCEPT_FIRST:
        for keys in rules.unique:
            df = E.duplicates_remove_except_first(df, keys, rules.order_by)
        return df
    if action == FLAG_EXCEPT_FIRST:
        parts = []
        for i, keys in enumerate(rules.unique):
            df = (E.duplicates_flag_except_first(df, keys, rules.order_by)
                  .withColumnsRenamed({DUP_FLAG: f"__dup{i}", DUP_INFO: f"__dupm{i}"}))
            parts.append(i)
        flag = F.lit(False)
        for i in parts:
            flag = flag | F.col(f"__dup{i}")
        msg = F.concat(*[F.col(f"__dupm{i}") for i in parts])
        return df.withColumns({DUP_FLAG: flag, DUP_INFO: msg}).drop(
            *[f"__dup{i}" for i in parts], *[f"__dupm{i}" for i in parts])
    raise ValueError(f"unknown duplicate action {action}")


RULE_REPORT_SCHEMA = ("table_name string, rule_type string, columns array<string>, target_table string, "
                      "target_columns array<string>, measure double, detail string")


def discover_rules(tables: dict[str, DataFrame], with_dependencies: bool = False) -> DataFrame:
    """Type and profile every table, then report its foreign keys, orderings, outlier bounds, cluster
    columns and (optionally) dependencies as one rule table."""
    spark = next(iter(tables.values())).sparkSession
    facts = tables_facts(tables)
    rows = []
    for f in facts:
        rows.append((f.table_name, "type", [f.column_name], None, None, None, f.kind + (f" {f.family}" if f.family else "")))
    for r in profile_tables(tables, facts).collect():
        figures = [f"{c}={r[c]}" for c in ("n_missing", "min", "mean", "median", "max", "n_true", "n_false") if r[c] is not None]
        rows.append((r["table_name"], "profile", [r["column_name"]], None, None, r["pct_missing"], " ".join(figures)))
    fks = discover_foreign_keys(tables, facts)
    for r in fks.collect():
        rows.append((r["from_table"], "foreign_key", [r["from_column"]], r["to_table"], [r["to_column"]],
                     r["percentage"], r["type"]))
    for r in discover_order_constraints(tables, facts).collect():
        rows.append((r["table_name"], "order", [r["small_column"]], r["table_name"], [r["big_column"]],
                     r["percentage"], f"{r['n_valid']} of {r['n_rows']} rows"))
    for r in numeric_bounds(tables, facts):
        rows.append((r["table_name"], "outlier_bounds", [r["column_name"]], None, None, None,
                     f"lo={r['lo']:.4f} hi={r['hi']:.4f} median={r['median']} mad={r['mad']}"))
    for r in date_bounds(tables, facts):
        rows.append((r["table_name"], "outlier_bounds", [r["column_name"]], None, None, None,
                     f"lo={r['lo_date']:%Y-%m-%d} hi={r['hi_date']:%Y-%m-%d}"))
    for r in suggest_cluster_columns(tables, facts, fks).collect():
        rows.append((r["table_name"], "cluster_column", [r["column_name"]], None, None,
                     float(r["n_singletons"]) / r["n_distinct"] * 100 if r["n_distinct"] else None,
                     "suggested" if r["suggested"] else "optional"))
    if with_dependencies:
        for r in discover_fds(tables, facts).collect():
            rows.append((r["table_name"], "dependency", list(r["lhs"]), r["table_name"], [r["rhs"]],
                         r["percentage"], f"{r['n_violating']} of {r['n_rows']} rows violate"))
    return spark.createDataFrame(rows, RULE_REPORT_SCHEMA)


def typed_table(df: DataFrame, facts, keep_text: Collection[str] = ()) -> DataFrame:
    """Rewrite text dates as timestamps by their detected family and numeric text as numbers.

    Missing tokens in these columns become NULL; other columns and those in ``keep_text`` are unchanged.
    Numeric text with integers beyond 64 bits stays text, so that no digit is lost.
    """
    def typed(f: ColumnFacts) -> Column:
        return typed_value(f) if f.fits_long else present(F.col(f"`{f.column_name}`"), f.dtype)

    changes = {f.column_name: typed(f) for f in facts if f.kind in (DATE, NUMERIC) and f.is_text and f.column_name not in keep_text}
    return df.withColumns(changes) if changes else df


def rule_name(left: list[str], sign: str, right: str) -> str:
    """The name by which reviewers switch a rule off, such as ``start_date<=end_date`` or ``zip->city``."""
    return ",".join(left) + sign + right


def curated_rules(tables: dict[str, DataFrame], facts: list[ColumnFacts], names: list[str] | None = None, reviews: DataFrame | None = None,
                  unique: dict[str, list[list[str]]] | None = None, order_by: dict[str, list[tuple[str, bool]]] | None = None,
                  dependencies: bool = False) -> dict[str, TableRules]:
    """The discovered rules of the tables in ``names`` (by default all), as the reviewers left them.

    ``reviews`` switch rules off (``rule_off`` with the rule's name; a foreign key's is its column) and set bounds.
    ``unique`` holds each table's declared keys, ``order_by`` what makes a row the first of its key.
    """
    names = names or list(tables)
    own, own_facts = {n: tables[n] for n in names}, [f for f in facts if f.table_name in names]
    off = set() if reviews is None else {tuple(r) for r in reviews.where("decision = 'rule_off'").select("table_name", "column_name").distinct().collect()}
    fks = [r for r in discover_foreign_keys(tables, facts).collect() if (r.from_table, r.from_column) not in off]
    orders = [r for r in discover_order_constraints(own, own_facts).collect()
              if (r.table_name, rule_name([r.small_column], "<=", r.big_column)) not in off]
    fds = [r for r in discover_fds(own, own_facts).collect() if (r.table_name, rule_name(r.lhs, "->", r.rhs)) not in off] if dependencies else []
    fitted = outlier_bounds_numeric(own, own_facts)
    bounds = (fitted if reviews is None else override_bounds(fitted, reviews)).collect()
    days = date_bounds(own, own_facts)
    return {n: TableRules(
        foreign_keys=[E.ForeignKey(r.from_column, tables[r.to_table], r.to_column, r.to_table) for r in fks if r.from_table == n],
        orderings=[(r.small_column, r.big_column) for r in orders if r.table_name == n],
        dependencies=[(list(r.lhs), r.rhs) for r in fds if r.table_name == n],
        date_columns=[f.column_name for f in own_facts if f.table_name == n and f.kind == DATE],
        unique=(unique or {}).get(n, []), order_by=(order_by or {}).get(n, []),
        bounds=[E.Bound(r.column_name, r.lo, r.hi) for r in bounds if r.table_name == n]
        + [E.Bound(r["column_name"], r["lo_date"], r["hi_date"], "date") for r in days if r["table_name"] == n]) for n in names}


def clean_all_tables(tables: dict[str, DataFrame], sources: dict[str, str], policy: Policy = Policy(),
                     run_time: datetime | None = None, replacements: DataFrame | None = None, reviews: DataFrame | None = None,
                     unique: dict[str, list[list[str]]] | None = None,
                     order_by: dict[str, list[tuple[str, bool]]] | None = None) -> DataFrame:
    """Clean every table with its own discovered rules and write one cleaned CSV folder per table.

    ``sources`` maps each table to its input file; output folders are written beside them.
    ``replacements`` (table_name, column_name, value, replacement) are spellings to replace. ``reviews``, ``unique`` and
    ``order_by`` are those of :func:`curated_rules`; dependencies are looked for unless the policy ignores them.
    Returns one row per table with the output folder and row counts.
    """
    spark = next(iter(tables.values())).sparkSession
    run_time = run_time or datetime.now()
    facts = tables_facts(tables)
    spelled = set()
    if replacements is not None:
        replacements = keep_table(replacements, "spellings")
        spelled = {tuple(r) for r in replacements.select("table_name", "column_name").distinct().collect()}
    found = curated_rules(tables, facts, None, reviews, unique, order_by, policy.dependencies != IGNORE)
    report = []
    for name, df in tables.items():
        rules = found[name]
        if any(t == name for t, _ in spelled):
            rules.replacements = replacements.where(F.col("table_name") == name).drop("table_name")
        typed = typed_table(df, [f for f in facts if f.table_name == name], {c for t, c in spelled if t == name})
        counted = Observation()
        cleaned = clean_table(typed, rules, policy).observe(counted, F.count(F.lit(1)).alias("n"))
        folder = write_cleaned(cleaned, sources[name], run_time)
        report.append((name, folder, next(f.n_rows for f in facts if f.table_name == name), counted.get["n"]))
    return spark.createDataFrame(report, "table_name string, folder string, n_rows_in bigint, n_rows_out bigint")
