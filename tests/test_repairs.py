"""Cascading removal, the repair log, grouped medians and long integers against plain Python."""

import random
from collections import Counter
from datetime import datetime
from statistics import median

from pyspark.sql import functions as F

from compare import norm
from mendtab.operators.cascade import remove_orphans
from mendtab.operators.repair_log import Change, Removal, repair, undo
from mendtab.operators.stats import bounds_table, median_table


def _plain_removal(tables, references):
    """Rows of each table that stay, found by checking all rows again until nothing changes."""
    left, first = {t: list(rows) for t, rows in tables.items()}, None
    while True:
        def orphan(table, row, among):
            return any(row[c] is not None and all(p[k] != row[c] for p in among[b]) for a, c, b, k in references if a == table)
        bad = {t: [r for r in rows if orphan(t, r, left)] for t, rows in left.items()}
        first = first or bad
        if not any(bad.values()):
            return left, first
        left = {t: [r for r in rows if r not in bad[t]] for t, rows in left.items()}


def test_removal_goes_on_until_every_reference_resolves(spark):
    rng = random.Random(2)
    references = [("scan", "visit", "visit", "id"), ("visit", "person", "person", "id"), ("person", "friend", "person", "id"),
                  ("scan", "person", "person", "id")]

    def pick(n):
        return rng.choice([None, *range(n)])

    tables = {"person": [{"id": k, "friend": pick(45)} for k in range(30)],
              "visit": [{"id": rng.randrange(40), "person": pick(34)} for _ in range(60)],
              "scan": [{"id": k, "visit": pick(44), "person": pick(32)} for k in range(80)] * 2}
    schemas = {"person": "id long, friend long", "visit": "id long, person long", "scan": "id long, visit long, person long"}
    frames = {t: spark.createDataFrame([tuple(r.values()) for r in rows], schemas[t]) for t, rows in tables.items()}
    remaining, report = remove_orphans(frames, references, dict.fromkeys(tables, "id"))
    left, first = _plain_removal(tables, references)
    expected = {}
    for t, rows in tables.items():
        assert Counter(map(tuple, remaining[t].collect())) == Counter(tuple(r.values()) for r in left[t])
        for r in rows:
            if r not in left[t]:
                n, cascaded = expected.get((t, r["id"]), (0, 0))
                expected[t, r["id"]] = n + 1, cascaded + (r not in first[t])
    assert {(r.table_name, r.row_id): (r.n_removed, r.n_cascaded) for r in report.collect()} == expected
    assert any(c for _, c in expected.values())


def test_tables_without_orphans_stay(spark):
    frame = spark.createDataFrame([(1, None), (2, 1)], "id long, parent long")
    remaining, report = remove_orphans({"t": frame}, [("t", "parent", "t", "id")], {"t": "id"})
    assert remaining["t"].count() == 2 and report.count() == 0


def test_repairs_are_logged_and_undone(spark):
    day = datetime(2020, 5, 1)
    rows = [(1, "a", 5, day, 1.5), (2, "b", 7, None, None), (3, "A", None, datetime(2031, 1, 1), float("nan")), (4, None, 9, day, 2.0)]
    df = spark.createDataFrame(rows, "id long, name string, size int, seen timestamp_ntz, x double").withColumn("limit", F.lit(8))
    done = repair(df, [
        Change("shorten", "size", F.col("size") - 1), Removal("size", F.col("size") >= F.col("limit")),
        Change("spelling", "name", F.lower("name")), Change("future", "seen", F.when(F.col("seen") < "2030-01-01", F.col("seen"))),
        Change("shorten", "size", F.col("size") * 2), Removal("never", F.lit(None).cast("boolean")),
    ], "id", helpers=["limit"])
    assert sorted(tuple(norm(v) for v in r) for r in done.cleaned.collect()) == [
        (1, "a", 8, norm(day), 1.5), (2, "b", 12, None, None), (3, "a", None, None, "nan")]
    assert [tuple(r) for r in done.removed.collect()] == [(4, None, 8, day, 2.0)]
    log = sorted(((r.id, r.step, r.stage, r.column_name, r.old_date, r.old_text, r.new_text) for r in done.log.collect()), key=lambda r: r[:2])
    assert log == [(1, 0, "shorten", "size", None, "5", None), (1, 4, "shorten", "size", None, "4", None), (2, 0, "shorten", "size", None, "7", None),
                   (2, 4, "shorten", "size", None, "6", None), (3, 2, "spelling", "name", None, "A", "a"),
                   (3, 3, "future", "seen", datetime(2031, 1, 1), None, None), (4, 0, "shorten", "size", None, "9", None),
                   (4, 1, "size", None, None, None, None)]
    assert sorted(tuple(norm(v) for v in r) for r in undo(done, "id").collect()) == [tuple(norm(v) for v in r) for r in rows]


def test_medians_of_groups(spark):
    rng = random.Random(1)
    groups = {"one": [3.0], "two": [1.0, 2.0], "same": [7.0] * 500, "many": [rng.gauss(0, 1) for _ in range(40_001)],
              "even": [float(rng.randrange(50)) for _ in range(30_000)], "wide": [float("-inf"), -1e300, 5.0, 1e300, float("inf")]}
    rows = [(k, x) for k, v in groups.items() for x in v] + [("one", None), ("none", None)]
    values = spark.createDataFrame(rows, "g string, x double").repartition(5)
    assert {r.g: (r["median"], r.n) for r in median_table(values, ["g"]).collect()} == {k: (median(v), len(v)) for k, v in groups.items()}
    found = {r.g: r.mad for r in bounds_table(values.where("g != 'wide'"), ["g"]).collect()}
    middle = {k: median(v) for k, v in groups.items()}
    assert found == {k: median(abs(x - middle[k]) for x in v) for k, v in groups.items() if k != "wide"}
