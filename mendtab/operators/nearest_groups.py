"""Average linkage over many tasks, for blocks of values too large for one.

Groups that are each other's nearest merge, many pairs in each round. For mean distances this gives
the same groups as merging the nearest pair of all again and again, up to ties. The distances
between all values are never stored: each round works them out again, a cell of some values against
others at a time, and only for groups whose nearest one has changed. Sums are taken over whole
numbers, so both sides of a pair see the same distance whatever the order of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.operators import linkage
from mendtab.session import keep_table

#: Points (different sets) on each side of a cell; a larger group is spread over several cells.
SIDE = 1000
#: Similarities are rounded to this part of 1, so that their sums are exact.
UNIT = 1 << 32


def _cell_distances(threshold: float):
    """For the groups at the left side of a cell: sums over the groups at the right side.

    A pair of groups that both lie in this cell entirely gives a row only if it is the left group's nearest;
    the parts of a spread group give a row for each pair, to be added up.
    """
    unit = UNIT

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["is_left", "group"], kind="stable")
        left, right = cell[cell["is_left"]], cell[~cell["is_left"]]
        columns = ["group", "other", "total", "tie"]
        if left.empty or right.empty:
            return pd.DataFrame(columns=columns, dtype="int64")
        alike = linkage.similarities(left["grams"].tolist(), right["grams"].tolist())
        alike = np.rint(alike * unit).astype(np.int64) * np.outer(left["weight"], right["weight"])
        rows, columns_at = (np.flatnonzero(np.r_[True, np.diff(x["group"].to_numpy()) != 0]) for x in (left, right))
        sums = np.add.reduceat(np.add.reduceat(alike, rows, axis=0), columns_at, axis=1)
        one, two = left.iloc[rows], right.iloc[columns_at]
        a, b = one["group"].to_numpy()[:, None], two["group"].to_numpy()[None, :]
        whole = ~one["spread"].to_numpy()[:, None] & ~two["spread"].to_numpy()[None, :]
        mean = 1 - sums / unit / np.outer(one["size"], two["size"])
        candidate = whole & (a != b) & (mean < threshold)
        tie = linkage.pair_order(a, b)
        best = np.where(candidate, mean, np.inf)
        nearest = candidate & (best == best.min(axis=1, keepdims=True))
        tied = np.where(nearest, tie, np.iinfo(np.int64).max)
        nearest &= tied == tied.min(axis=1, keepdims=True)
        i, j = np.nonzero(nearest | (~whole & (a != b)))
        return pd.DataFrame({"group": a[i, 0], "other": b[0, j], "total": sums[i, j], "tie": tie[i, j]})

    return run


def _nearest(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``(group, other, mean, total)``: the nearest group below ``threshold`` of each group marked ``stale``."""
    sized = points.join(groups.select("group", "size", "n_points", "stale"), "group")
    spread = F.col("n_points") > SIDE
    # A group lies in one part, but for those that fill several.
    part = F.when(spread, F.xxhash64("group", F.pmod(F.xxhash64("point"), F.ceil(F.col("n_points") / SIDE)))).otherwise(F.xxhash64("group"))
    sized = sized.withColumns({"spread": spread, "part": part})
    counts = sized.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / SIDE).cast("int").alias("rights"),
                                        F.ceil(F.count_if("stale") / SIDE).cast("int").alias("lefts")).where("lefts > 0")
    placed = sized.join(counts, "block")
    fields = ["block", "group", "size", "spread", "weight", "grams"]
    left = placed.where("stale").select(*fields, F.lit(True).alias("is_left"), F.pmod("part", "lefts").cast("int").alias("i"),
                                        F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("j"))
    right = placed.select(*fields, F.lit(False).alias("is_left"), F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("i"),
                          F.pmod("part", "rights").cast("int").alias("j"))
    found = (left.unionByName(right).groupBy("block", "i", "j")
             .applyInPandas(_cell_distances(threshold), "group long, other long, total long, tie long"))
    sums = found.groupBy("group", "other").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.first("tie").alias("tie"))
    sizes = groups.select("group", "size")
    mean = 1 - F.col("total").cast("double") / UNIT / (F.col("size") * F.col("other_size"))
    # Ties fall in a pseudo-random order that both groups of a pair share, so that many pairs merge at once.
    order = F.struct("mean", "tie", F.least("group", "other"), F.greatest("group", "other"))
    return (sums.join(sizes, "group").join(sizes.toDF("other", "other_size"), "other")
            .withColumn("mean", mean).where(F.col("mean") < threshold)
            .groupBy("group").agg(F.min_by(F.struct("other", "mean", "total"), order).alias("best")).select("group", "best.*"))


def link_groups(points: DataFrame, threshold: float) -> DataFrame:
    """Average-linkage groups of the points of each block: ``(point, group, distance)``.

    ``points`` has ``block``, ``point`` (long, different for all), ``grams`` (a set) and ``weight``, the
    number of values with this set. Groups merge while their mean distance is below ``threshold``.
    ``group`` is the smallest point; ``distance`` the mean over all pairs of values in the group, 0 for one.
    """
    cloudpickle.register_pickle_by_value(linkage)
    points = keep_table(points.select("block", "point", "grams", F.col("weight").cast("long").alias("weight"), F.col("point").alias("group")), "points")
    groups = points.select("group", F.col("weight").alias("size"), F.lit(1).cast("long").alias("n_points"), F.lit(0.0).alias("inner"),
                           F.lit(True).alias("stale"), F.lit(None).cast("long").alias("other"), F.lit(None).cast("double").alias("mean"))
    while True:
        found = _nearest(points, groups, threshold).select("group", F.col("other").alias("new_other"), F.col("mean").alias("new_mean"))
        groups = keep_table(groups.join(found, "group", "left").select(
            "group", "size", "n_points", "inner", F.when(F.col("stale"), F.col("new_other")).otherwise(F.col("other")).alias("other"),
            F.when(F.col("stale"), F.col("new_mean")).otherwise(F.col("mean")).alias("mean")), "groups")
        back = groups.select(F.col("group").alias("other"), F.col("other").alias("group"), F.col("size").alias("other_size"))
        merges = keep_table(groups.join(back, ["group", "other"]).where("group < other").select(
            F.col("other").alias("gone"), F.col("group").alias("into"), (F.col("mean") * F.col("size") * F.col("other_size")).alias("between")), "merges")
        if merges.isEmpty():
            break
        # For each group that merges: its new name, and the distances between its parts, counted once.
        ends = merges.select(F.inline(F.array(F.struct(F.col("gone").alias("group"), "into", "between"),
                                              F.struct(F.col("into").alias("group"), "into", F.lit(0.0).alias("between")))))
        touched = ends.select(F.col("group").alias("other"), F.lit(True).alias("moved"))
        groups = keep_table(groups.join(ends, "group", "left").join(touched, "other", "left").groupBy(F.coalesce("into", "group").alias("group")).agg(
            F.sum("size").alias("size"), F.sum("n_points").alias("n_points"), (F.sum("inner") + F.sum(F.coalesce("between", F.lit(0.0)))).alias("inner"),
            F.coalesce(F.bool_or("moved"), F.lit(False)).alias("stale"), F.first("other").alias("other"), F.first("mean").alias("mean")), "groups")
        points = keep_table(points.join(ends.drop("between"), "group", "left").withColumn("group", F.coalesce("into", "group")).drop("into"), "points")
    pairs = F.col("size") * (F.col("size") - 1) / 2
    return points.join(groups.select("group", F.when(F.col("size") > 1, F.col("inner") / pairs).otherwise(0.0).alias("distance")), "group").select(
        "point", "group", "distance")
