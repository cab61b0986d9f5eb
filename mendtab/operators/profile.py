"""Typing and profiling: column kinds, date layouts, missing values and summary statistics.

Each table is scanned once by a single wide aggregation that gathers every per-column figure;
kinds are then decided from those counts. Medians come from :mod:`mendtab.operators.stats`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendtab.functions import dates as D
from mendtab.functions.missing import (is_date_type, is_fractional, is_integral, is_numeric_type,
                                       is_text, present)
from mendtab.functions.numbers import is_decimal_text, is_integer_text, text_to_double, text_to_long
from mendtab.operators.stats import median_table

EMPTY, BOOLEAN, NUMERIC, DATE, STRING, OTHER = "empty", "boolean", "numeric", "date", "string", "other"

# Present values that count as true or false in a boolean column (text compared case-sensitively).
TRUE_TEXT = ["True", "Y", "1"]
FALSE_TEXT = ["False", "N", "0"]

# No date layout takes more characters, without spaces around the date; true and false are shorter.
MAX_DATE_TEXT = 40


@dataclass
class ColumnFacts:
    table_name: str
    column_name: str
    ordinal: int
    dtype: T.DataType
    n_rows: int = 0
    n_present: int = 0
    n_true: int = 0
    n_false: int = 0
    n_int: int = 0
    n_long: int = 0  # of these, integers of up to 64 bits
    n_num: int = 0
    family_counts: dict = field(default_factory=dict)
    min: float | None = None
    max: float | None = None
    mean: float | None = None
    kind: str = OTHER
    family: str | None = None
    number_family: str | None = None  # integral or fractional, for numeric columns

    @property
    def n_missing(self) -> int:
        return self.n_rows - self.n_present

    @property
    def is_text(self) -> bool:
        return is_text(self.dtype)

    @property
    def fits_long(self) -> bool:
        """Whether no integer of the column needs more than 64 bits."""
        return self.n_int == self.n_long


def telling(v: Column) -> Column:
    """Text that may be a boolean token, number or date; long prose is none and needs no probing."""
    return F.when((F.length(F.trim(v)) <= MAX_DATE_TEXT) | is_decimal_text(v), v)


def _text_facts(parts: list[tuple[int, DataFrame, list[tuple[int, str, T.DataType]]]]) -> dict[tuple, dict]:
    """Counts for the text columns of several tables in one job, probing each distinct value once.

    ``parts`` holds ``(table index, frame, [(column index, name, type)])``. All text columns are
    unpivoted to ``(table, column, value)`` rows (one query for all tables, so the probe expression
    is compiled once) and reduced to distinct values with their row counts, combined map-side. The
    probes (boolean token, number, date layouts) run once per distinct value and are summed with
    the counts, so repeated values such as dates cost nothing extra. Text that can be none of
    these only counts as present.
    """
    longs = []
    for ti, df, text_cols in parts:
        if not text_cols:
            continue
        items = F.array(*[F.struct(F.lit(i).alias("ci"), present(F.col(f"`{name}`"), dt).isNotNull().alias("p"),
                                   telling(present(F.col(f"`{name}`"), dt)).alias("v"))
                          for i, name, dt in text_cols])
        longs.append(df.select(F.lit(ti).alias("ti"), F.inline(items)))
    if not longs:
        return {}
    long_df = longs[0]
    for other in longs[1:]:
        long_df = long_df.unionByName(other)
    distinct = long_df.where(F.col("p")).groupBy("ti", "ci", "v").agg(F.count(F.lit(1)).alias("n"))
    return {(r["ti"], r["ci"]): r.asDict() for r in distinct.groupBy("ti", "ci").agg(*text_figures()).collect()}


def text_figures() -> list[Column]:
    """Aggregates over distinct present texts ``v`` and their numbers of rows ``n``: how many rows can be read as what."""
    v = F.col("v")
    n = F.col("n")
    t = F.trim(v)
    # Every date layout has a four-digit year and at least six characters: one cheap test skips
    # the per-layout checks for text that cannot be a date.
    dated = (F.length(t) >= 6) & t.rlike("[0-9]{4}")
    is_dec = is_decimal_text(v)
    x = F.when(is_dec, v.try_cast("double"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    aggs = [F.sum(n).cast("long").alias("n_present"), weighted(v.isin(TRUE_TEXT)).alias("n_true"),
            weighted(v.isin(FALSE_TEXT)).alias("n_false"), weighted(is_integer_text(v)).alias("n_int"),
            weighted(text_to_long(v).isNotNull()).alias("n_long"),
            weighted(is_dec).alias("n_num"), F.min(x).alias("min"), F.max(x).alias("max"),
            (F.sum(x * n) / F.sum(F.when(x.isNotNull(), n))).alias("mean")]
    aggs += [weighted(dated & D.parse_family(t, fam).isNotNull()).alias(f"date_{fam}") for fam in D.FAMILY_ORDER]
    return aggs


def _wide_facts(name: str, df: DataFrame) -> tuple[list[ColumnFacts], list[tuple[int, str, T.DataType]]]:
    """Row count and the figures of non-text columns in one aggregation; lists the text columns."""
    facts = [ColumnFacts(name, f.name, i + 1, f.dataType) for i, f in enumerate(df.schema.fields)]
    aggs: list[Column] = [F.count(F.lit(1))]
    layout: list[tuple[ColumnFacts, list[str]]] = []
    text_cols = []
    for i, cf in enumerate(facts):
        c = F.col(f"`{cf.column_name}`")
        v = present(c, cf.dtype)
        parts: list[tuple[str, Column]] = []
        if is_text(cf.dtype):
            text_cols.append((i, cf.column_name, cf.dtype))
        elif isinstance(cf.dtype, T.BooleanType):
            parts += [("n_present", F.count(v)), ("n_true", F.count_if(v)), ("n_false", F.count_if(~v))]
        elif is_numeric_type(cf.dtype):
            d = v.cast("double")
            parts += [("n_present", F.count(v)), ("n_true", F.count_if(d == 1)), ("n_false", F.count_if(d == 0)),
                      ("min", F.min(d)), ("max", F.max(d)), ("mean", F.avg(d))]
        else:
            parts += [("n_present", F.count(v))]
        layout.append((cf, [p[0] for p in parts]))
        aggs += [p[1] for p in parts]
    values = list(df.agg(*aggs).first())
    pos = 1
    for cf, names in layout:
        cf.n_rows = values[0]
        for nm in names:
            setattr(cf, nm, values[pos])
            pos += 1
    return facts, text_cols


def tables_facts(tables: dict[str, DataFrame]) -> list[ColumnFacts]:
    """Decide the kind of every column of every table.

    One small aggregation per table for the non-text columns, and one job for the text columns of
    all tables together.
    """
    per_table = []
    for ti, (name, df) in enumerate(tables.items()):
        facts, text_cols = _wide_facts(name, df)
        per_table.append((ti, df, text_cols, facts))
    text = _text_facts([(ti, df, cols) for ti, df, cols, _ in per_table])
    out: list[ColumnFacts] = []
    for ti, _, _, facts in per_table:
        for i, cf in enumerate(facts):
            if is_text(cf.dtype):
                r = text.get((ti, i))
                if r:
                    for nm in ["n_present", "n_true", "n_false", "n_int", "n_long", "n_num", "min", "max", "mean"]:
                        setattr(cf, nm, r[nm])
                    cf.family_counts = {fam: r[f"date_{fam}"] for fam in D.FAMILY_ORDER}
            decide_kind(cf)
        out += facts
    return out


def table_facts(name: str, df: DataFrame) -> list[ColumnFacts]:
    """Decide the kind of every column of one table."""
    return tables_facts({name: df})


def decide_kind(cf: ColumnFacts) -> None:
    dt = cf.dtype
    if cf.n_present == 0:
        cf.kind = EMPTY
    elif (is_text(dt) or is_numeric_type(dt) or isinstance(dt, T.BooleanType)) and \
            cf.n_true + cf.n_false == cf.n_present:
        cf.kind = BOOLEAN
    elif is_date_type(dt):
        cf.kind = DATE
    elif is_text(dt):
        if cf.n_num == cf.n_present:
            cf.kind = NUMERIC
            cf.number_family = "integral" if cf.n_int == cf.n_present else "fractional"
        else:
            cf.family = accepted_family(cf.family_counts, cf.n_present)
            cf.kind = DATE if cf.family else STRING
    elif is_numeric_type(dt):
        cf.kind = NUMERIC
        cf.number_family = "integral" if is_integral(dt) else "fractional"
    else:
        cf.kind = OTHER
    if cf.kind != NUMERIC:
        cf.min = cf.max = cf.mean = None


def accepted_family(counts: dict, n_present: int, threshold_pct: int = 90) -> str | None:
    """First layout family that parses at least ``threshold_pct`` percent of present values."""
    if n_present == 0:
        return None
    for fam in D.FAMILY_ORDER:
        if 100 * counts.get(fam, 0) >= threshold_pct * n_present:
            return fam
    return None


def typed_value(cf: ColumnFacts, prefix: str = "") -> Column:
    """The column's present value in its working type.

    Numeric text becomes bigint, or double if it has fractions or integers beyond 64 bits; text dates
    become timestamps (by the detected family), NaN and missing tokens NULL.
    """
    c = F.col(f"`{prefix}{cf.column_name}`")
    v = present(c, cf.dtype)
    if cf.kind == NUMERIC and cf.is_text:
        return text_to_long(v) if cf.number_family == "integral" and cf.fits_long else text_to_double(v)
    if cf.kind == DATE and cf.is_text:
        return D.parse_family(v, cf.family)
    if cf.kind == DATE:
        return v.cast("timestamp_ntz")
    return v


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _spark(tables: dict[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


INFER_SCHEMA = "table_name string, column_name string, ordinal int, kind string, date_order string"


def infer_types(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    """Label every column empty, boolean, date, numeric or string (one row per column)."""
    facts = facts or tables_facts(tables)
    rows = [(f.table_name, f.column_name, f.ordinal, f.kind, f.family if f.is_text else None) for f in facts]
    return _frame(_spark(tables), rows, INFER_SCHEMA)


DETECT_SCHEMA = ("table_name string, column_name string, n_values bigint, n_compact bigint, "
                 "n_day_first bigint, n_month_first bigint, family string")


def detect_date_columns(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    """Parse counts per layout family for every text column that is neither boolean nor numeric."""
    facts = facts or tables_facts(tables)
    rows = []
    for f in facts:
        if not f.is_text or f.kind in (BOOLEAN, NUMERIC):
            continue
        fc = f.family_counts
        rows.append((f.table_name, f.column_name, f.n_present, fc.get(D.COMPACT, 0),
                     fc.get(D.DAY_FIRST, 0), fc.get(D.MONTH_FIRST, 0),
                     accepted_family(fc, f.n_present)))
    return _frame(_spark(tables), rows, DETECT_SCHEMA)


def parse_dates(df: DataFrame, families: dict[str, str]) -> DataFrame:
    """Rewrite text date columns as timestamps with their family's patterns; failures become NULL."""
    return df.withColumns({c: D.parse_family(present(F.col(f"`{c}`"), df.schema[c].dataType), fam)
                           for c, fam in families.items()})


def _pct(n: int, total: int, digits: int) -> float | None:
    if not total:
        return None
    return float(round_half_up(100.0 * n / total, digits))


def round_half_up(x: float, digits: int) -> float:
    """Round as Spark's ``round`` does (half away from zero on the decimal value)."""
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


MISSING_SCHEMA = "table_name string, column_name string, n_rows bigint, n_missing bigint, pct_missing double"


def profile_missing(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    facts = facts or tables_facts(tables)
    rows = [(f.table_name, f.column_name, f.n_rows, f.n_missing, _pct(f.n_missing, f.n_rows, 4)) for f in facts]
    return _frame(_spark(tables), rows, MISSING_SCHEMA)


def numeric_medians(tables: dict[str, DataFrame], facts: list[ColumnFacts]) -> dict[tuple, float]:
    """Exact median of every numeric-kind column, all tables together."""
    longs = []
    for name, df in tables.items():
        cols = [f for f in facts if f.table_name == name and f.kind == NUMERIC]
        if not cols:
            continue
        items = F.array(*[F.struct(F.lit(f.column_name).alias("column_name"),
                                   typed_value(f).cast("double").alias("x")) for f in cols])
        longs.append(df.select(F.lit(name).alias("table_name"), F.inline(items)))
    if not longs:
        return {}
    long_df = longs[0]
    for other in longs[1:]:
        long_df = long_df.unionByName(other)
    keys = ["table_name", "column_name"]
    return {(r["table_name"], r["column_name"]): r["median"] for r in median_table(long_df, keys).collect()}


NUMERIC_SCHEMA = ("table_name string, column_name string, n_missing bigint, min double, max double, "
                  "mean double, median double")


def profile_numeric(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    facts = facts or tables_facts(tables)
    med = numeric_medians(tables, facts)
    rows = [(f.table_name, f.column_name, f.n_missing, _f(f.min), _f(f.max), _f(f.mean),
             med.get((f.table_name, f.column_name))) for f in facts if f.kind == NUMERIC]
    return _frame(_spark(tables), rows, NUMERIC_SCHEMA)


def _f(x) -> float | None:
    return None if x is None else float(x)


BOOLEAN_SCHEMA = "table_name string, column_name string, n_true bigint, n_false bigint, n_missing bigint"


def profile_boolean(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    facts = facts or tables_facts(tables)
    rows = [(f.table_name, f.column_name, f.n_true, f.n_false, f.n_missing) for f in facts if f.kind == BOOLEAN]
    return _frame(_spark(tables), rows, BOOLEAN_SCHEMA)


PROFILE_SCHEMA = ("table_name string, column_name string, kind string, n_missing bigint, pct_missing double, "
                  "min double, mean double, median double, max double, n_true bigint, n_false bigint")


def profile_tables(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    """Profile every column by kind: missing figures for all, statistics for numeric, counts for boolean."""
    facts = facts or tables_facts(tables)
    med = numeric_medians(tables, facts)
    rows = []
    for f in facts:
        num = f.kind == NUMERIC
        boo = f.kind == BOOLEAN
        rows.append((f.table_name, f.column_name, f.kind, f.n_missing, _pct(f.n_missing, f.n_rows, 4),
                     _f(f.min) if num else None, _f(f.mean) if num else None,
                     med.get((f.table_name, f.column_name)) if num else None, _f(f.max) if num else None,
                     f.n_true if boo else None, f.n_false if boo else None))
    return _frame(_spark(tables), rows, PROFILE_SCHEMA)


def profile_table(df: DataFrame, name: str = "table") -> DataFrame:
    """Profile one table; the columns of :func:`profile_tables` without ``table_name``."""
    return profile_tables({name: df}).drop("table_name")


def value_key(cf: ColumnFacts) -> Column:
    """An identity of a present value as text: numbers by value, text by its SHA-256 digest.

    Shuffles then never move long prose; equal digests stand for equal text.
    """
    v = present(F.col(f"`{cf.column_name}`"), cf.dtype)
    if is_text(cf.dtype):
        return F.sha2(v, 256)
    if is_fractional(cf.dtype) or isinstance(cf.dtype, T.DecimalType):
        d = v.cast("double")
        return F.when(d == 0, F.lit("0.0")).otherwise(d.cast("string"))
    return v.cast("string")


def value_identity(cf: ColumnFacts) -> tuple[Column, Column]:
    """Two integers that stand for a present value as :func:`value_key` does, in a third of its space.

    Numbers and dates fit into the first without loss; text has two different digests of 64 bits.
    """
    v = present(F.col(f"`{cf.column_name}`"), cf.dtype)
    if is_integral(cf.dtype):
        return v.cast("bigint"), F.lit(0).cast("bigint")
    if is_fractional(cf.dtype) or isinstance(cf.dtype, T.DecimalType):
        d = v.cast("double")
        v = F.when(d == 0, F.lit(0.0)).otherwise(d)
    elif not is_text(cf.dtype) and not is_date_type(cf.dtype):
        v = v.cast("string")
    exact = is_numeric_type(cf.dtype) or is_date_type(cf.dtype)
    return F.when(v.isNotNull(), F.xxhash64(v)), F.lit(0).cast("bigint") if exact else F.xxhash64(F.lit(1), v)


def distinct_value_stats(tables: dict[str, DataFrame], facts: list[ColumnFacts], keep=lambda f: True) -> DataFrame:
    """Per column: distinct present values, values on exactly one row, and the largest repeat."""
    chosen = [f for f in facts if f.table_name in tables and keep(f)]
    schema = "table_name string, column_name string, n_distinct bigint, n_singletons bigint, max_repeat bigint"
    if not chosen:
        return _frame(_spark(tables), [], schema)
    parts = []
    for name in dict.fromkeys(f.table_name for f in chosen):
        items = []
        for i, f in enumerate(chosen):
            if f.table_name == name:
                v, w = value_identity(f)
                items.append(F.struct(F.lit(i).alias("i"), v.alias("v"), w.alias("w")))
        parts.append(tables[name].select(F.inline(F.array(*items))).where("v IS NOT NULL"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("i", "v", "w").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("i").agg(F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("n") == 1).alias("n_singletons"), F.max("n").alias("max_repeat"))
    named = F.array(*[F.struct(F.lit(f.table_name).alias("table_name"), F.lit(f.column_name).alias("column_name")) for f in chosen])
    return stats.withColumn("own", F.get(named, F.col("i"))).select("own.*", "n_distinct", "n_singletons", "max_repeat")


def unique_columns(tables: dict[str, DataFrame], facts: list[ColumnFacts] | None = None) -> DataFrame:
    """Columns with at least one present value and no present value twice."""
    facts = facts or tables_facts(tables)
    stats = distinct_value_stats(tables, facts)
    return (stats.where(F.col("max_repeat") == 1)
            .select("table_name", "column_name", "n_distinct"))


APPROX_SCHEMA = "table_name string, column_name string, n_distinct_est double"


def distinct_counts_approx(tables: dict[str, DataFrame], lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct present values per column: HLL sketches in one pass per table.

    Columns whose estimate is below ``exact_below`` are then counted exactly, which is cheap
    because their value sets are small.
    """
    spark = _spark(tables)
    facts = []
    estimates: dict[tuple, float] = {}
    for name, df in tables.items():
        tf = [ColumnFacts(name, f.name, i + 1, f.dataType) for i, f in enumerate(df.schema.fields)]
        facts += tf
        row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(value_key(f), lg_k)) for f in tf]).first()
        for f, est in zip(tf, row):
            estimates[(name, f.column_name)] = float(est or 0)
    small = {k for k, est in estimates.items() if est < exact_below}
    if small:
        # Columns without any present value have no row in the exact counts: their count is 0.
        for k in small:
            estimates[k] = 0.0
        exact = distinct_value_stats(tables, facts, keep=lambda f: (f.table_name, f.column_name) in small)
        for r in exact.collect():
            estimates[(r["table_name"], r["column_name"])] = float(r["n_distinct"])
    rows = [(f.table_name, f.column_name, estimates[(f.table_name, f.column_name)]) for f in facts]
    return _frame(spark, rows, APPROX_SCHEMA)
