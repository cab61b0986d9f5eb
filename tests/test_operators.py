"""Operators on small hand-built tables, including NULL, NaN and repeated-key rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mendtab.functions import dates as D
from mendtab.functions.text import bigrams, norm_key
from mendtab.operators import enforce as E
from mendtab.operators import stats
from mendtab.operators.linkage import average_linkage, cluster_block, distance_matrix


def test_average_linkage_merges_by_mean_not_max():
    # The second merge averages 0.3333, below the cut; complete linkage would refuse it.
    import pandas as pd
    grams = [sorted({s[i:i + 2] for i in range(len(s) - 1)}) for s in ["abcdefgh", "abcdefghij", "abcdefghijklm"]]
    out = cluster_block(pd.DataFrame({"value": ["abcdefgh", "abcdefghij", "abcdefghijklm"], "grams": grams}))
    assert sorted(out["value"]) == ["abcdefgh", "abcdefghij", "abcdefghijklm"]
    assert set(out["cluster_id"]) == {"abcdefgh"}


def test_average_linkage_stops_at_the_cut():
    # Here the second merge would average 0.3846; single linkage would accept it.
    vals = ["abcdefgh", "abcdefghij", "abcdefghijklmn"]
    grams = [sorted({s[i:i + 2] for i in range(len(s) - 1)}) for s in vals]
    labels = average_linkage(distance_matrix(grams), 0.35)
    assert labels == [0, 0, 2]


def test_exact_medians_match_numpy(spark):
    rnd = random.Random(5)
    xs = [rnd.choice([rnd.gauss(0, 1), rnd.randint(0, 50) * 1.0, 1e9]) for _ in range(4001)] + [None, float("nan")]
    df = spark.createDataFrame([("a", x) for x in xs], "k string, x double")
    clean = [x for x in xs if x is not None and not math.isnan(x)]
    got = stats.robust_bounds(df.select("k", F.when(~F.isnan("x"), F.col("x")).alias("x")), ["k"])[0]
    m = float(np.median(clean))
    assert got["median"] == pytest.approx(m)
    assert got["mad"] == pytest.approx(float(np.median(np.abs(np.array(clean) - m))))


def test_mad_zero_makes_every_other_value_an_outlier(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (6.0,), (None,)], "x double")
    b = stats.robust_bounds(df.select(F.lit("x").alias("k"), "x"), ["k"])[0]
    assert (b["lo"], b["hi"]) == (5.0, 5.0)
    out = E.outlier_flag(df, [E.Bound("x", b["lo"], b["hi"])]).collect()
    assert [r["OUTLIER_FLAG"] for r in out] == [False, False, False, False, True, False]


def test_fd_flag_marks_the_whole_conflicting_group(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "y"), (3, "a", None), (4, "b", "x"), (5, "b", None), (6, None, "x"), (7, None, "y")],
        "id int, l string, r string")
    out = E.fd_flag(df, [(["l"], "r")]).where("FUNCTIONAL_DEPENDENCY_VIOLATION").select("id").collect()
    assert sorted(r["id"] for r in out) == [1, 2, 3]


def test_duplicates_treat_null_as_equal_and_apply_constraints_in_turn(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), (1, "y")], "a int, b string")
    flagged = E.duplicates_flag_all(df, [["a"]]).where("DUPLICATE_FLAG").count()
    assert flagged == 2
    df2 = spark.createDataFrame([(1, "x"), (1, "y"), (2, "y")], "a int, b string")
    assert E.duplicates_remove_all(df2, [["a"], ["b"]]).collect() == [(2, "y")]
    assert E.duplicates_flag_all(df2, [["a"], ["b"]]).where("DUPLICATE_FLAG").count() == 3


def test_flag_except_first_leaves_one_copy_of_exact_repeats(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (1, 20, "b"), (2, 5, None), (2, 5, None)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    out = E.duplicates_flag_except_first(df, ["k"], [("t", True)]).collect()
    assert len(out) == 5
    assert sum(not r["DUPLICATE_FLAG"] for r in out) == 2
    kept = E.duplicates_remove_except_first(df, ["k"], [("t", False)]).collect()
    assert sorted((r["k"], r["t"]) for r in kept) == [(1, 20), (2, 5)]


def test_fk_flag_passes_null_and_ignores_parent_repeats(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    child = spark.createDataFrame([(1,), (3,), (None,)], "pid bigint")
    fk = E.ForeignKey("pid", parent, "id", "parent")
    out = E.fk_flag(child, [fk]).collect()
    assert sorted((r["pid"] or 0, r["FOREIGN_KEY_VIOLATION"]) for r in out) == [(0, False), (1, False), (3, True)]
    assert E.fk_remove(child, [fk]).count() == 2


def test_date_layouts_and_formats(spark):
    df = spark.createDataFrame([("15JAN2020",), ("01/02/2020",), ("31/02/2019",), (" 5/3/2019 ",)], "v string")
    got = df.select(D.parse_family(F.col("v"), D.COMPACT).alias("c"),
                    D.parse_family(F.col("v"), D.DAY_FIRST).alias("d")).collect()
    assert str(got[0]["c"]) == "2020-01-15 00:00:00"
    assert str(got[1]["d"]) == "2020-02-01 00:00:00"
    assert got[2]["d"] is None
    assert str(got[3]["d"]) == "2019-03-05 00:00:00"
    day = spark.createDataFrame([("2020-01-15",)], "v string").select(D.parse_iso(F.col("v")).alias("t"))
    rendered = [day.select(D.format_date(F.col("t"), k)).first()[0] for k in range(1, 11)]
    assert rendered == ["15-01-2020", "15/01/2020", "01-15-2020", "01/15/2020", "2020-01-15", "2020/01/15",
                        "2020-15-01", "2020/15/01", "15 January 2020", "15 Jan 2020"]


def test_keys_and_bigrams(spark):
    df = spark.createDataFrame([("Interféron-Beta",), ("Ærø Holm",), ("Straße",), ("a",)], "v string")
    got = df.select(norm_key(F.col("v")).alias("k")).withColumn("g", bigrams(F.col("k"))).collect()
    assert [r["k"] for r in got] == ["interferonbeta", "aeroholm", "strasse", "a"]
    assert got[3]["g"] == []
    assert got[2]["g"] == sorted(set(["st", "tr", "ra", "as", "ss", "se"]))
