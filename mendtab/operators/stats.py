"""Exact and approximate robust statistics (median, MAD) for many columns or groups at once.

Values arrive as a long table ``(key..., x)`` without NaN. Exact medians take two passes: quantile sketches
bracket each median, then counts settle it. No task or driver ever holds a whole column or group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendtab.session import keep_table

MAD_SCALE = 1.4826


def median_table(values: DataFrame, keys: list[str], value: str = "x", accuracy: int = 10_000) -> DataFrame:
    """Exact median of the non-NULL values of any number of groups, as a table ``(keys..., median, n)``.

    Quantile sketches of fixed size first bracket each median between two values. Then only the rows below
    the bracket are counted, and the few values inside it (0.06 percent of a group's rows at the default
    ``accuracy``) are sorted. Neither a group nor its distinct values are ever gathered in one task.
    """
    data = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x"))
    margin = 3 / accuracy  # three times the largest error of a sketch
    bracket = F.percentile_approx("x", F.array(F.lit(0.5 - margin), F.lit(0.5 + margin)), accuracy)
    sketch = keep_table(data.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), bracket.alias("b")), "sketch")
    inside = (data.join(sketch, keys).where(F.col("x") <= F.col("b")[1])
              .groupBy(*keys, "n", F.when(F.col("x") >= F.col("b")[0], F.col("x")).alias("x")).agg(F.count(F.lit(1)).alias("c")))
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("x")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("upto", F.sum("c").over(order))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"upto - c <= {rank} AND upto > {rank}"), F.col("x")))

    return ranked.groupBy(*keys, "n").agg(((at("(n - 1) div 2") + at("n div 2")) / 2).alias("median")).select(*keys, "median", "n")


def median_of_counts(counts: DataFrame, keys: list[str], value: str = "x", count: str = "n") -> DataFrame:
    """Exact median of values that come with their numbers of rows, as a table ``(keys..., median, n)``.

    Distinct values are sorted into ranges over all tasks. Sums of the ranges tell which of them hold a median,
    and only those are ranked, so no task ever holds all values of a group.
    """
    distinct = counts.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("x")).agg(F.sum(count).alias("c"))
    ranges = keep_table(distinct.repartitionByRange(*keys, "x").withColumn("range", F.spark_partition_id()), "ranges")
    group = Window.partitionBy(*keys)
    sizes = ranges.groupBy(*keys, "range").agg(F.sum("c").alias("size")).select(
        *keys, "range", F.sum("size").over(group).alias("n"), (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("before"), "size")
    middle = sizes.where("before <= n div 2 AND before + size > (n - 1) div 2")
    upto = F.col("before") + F.sum("c").over(Window.partitionBy(*keys, "range").orderBy("x"))
    ranked = ranges.join(middle, [*keys, "range"]).withColumn("upto", upto)

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"upto - c <= {rank} AND upto > {rank}"), F.col("x")))

    return ranked.groupBy(*keys, "n").agg(((at("(n - 1) div 2") + at("n div 2")) / 2).alias("median")).select(*keys, "median", "n")


def bounds_table(values: DataFrame, keys: list[str], value: str = "x", width: float = 2.0, scale: float = MAD_SCALE) -> DataFrame:
    """Median, MAD and Hampel interval for any number of groups: ``(keys..., n, median, mad, lo, hi)``."""
    medians = keep_table(median_table(values, keys, value), "medians")
    x = F.col(value).cast("double")
    away = values.join(medians, keys).select(*keys, F.when(x == F.col("median"), 0.0).otherwise(F.abs(x - F.col("median"))).alias("away"))
    mads = median_table(away, keys, "away").select(*keys, F.col("median").alias("mad"))
    reach = F.lit(width * scale) * F.col("mad")
    return medians.join(mads, keys).select(*keys, "n", "median", "mad", (F.col("median") - reach).alias("lo"), (F.col("median") + reach).alias("hi"))


def robust_bounds(long_df: DataFrame, keys: list[str], value: str = "x", width: float = 2.0,
                  scale: float = MAD_SCALE) -> list[dict]:
    """:func:`bounds_table` for groups that are few, such as columns. Keys with no value are absent from the result."""
    return [r.asDict() for r in bounds_table(long_df, keys, value, width, scale).collect()]


def approx_bounds(long_df: DataFrame, keys: list[str], value: str = "x", accuracy: int = 10_000,
                  width: float = 2.0, scale: float = MAD_SCALE) -> list[dict]:
    """Like :func:`robust_bounds` with approximate medians (rank error about 1/accuracy).

    Two passes over the data with bounded memory per key, for very large tables.
    """
    data = long_df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x"))
    med = (data.groupBy(*keys)
           .agg(F.percentile_approx("x", 0.5, accuracy).alias("m"), F.count(F.lit(1)).alias("n")))
    mad = (data.join(F.broadcast(med), keys)
           .groupBy(*keys)
           .agg(F.first("m").alias("m"), F.first("n").alias("n"),
                F.percentile_approx(F.abs(F.col("x") - F.col("m")), 0.5, accuracy).alias("mad")))
    out = []
    for r in mad.collect():
        m, d = float(r["m"]), float(r["mad"])
        out.append({**{k: r[k] for k in keys}, "median": m, "mad": d,
                    "lo": m - width * scale * d, "hi": m + width * scale * d, "n": r["n"]})
    return out
