"""Whole cleaning runs on small tables that break each rule once, with expected rows worked out by hand."""

from datetime import datetime

import pytest

from mendtab.operators import profile
from mendtab.operators import enforce as E
from mendtab.plans.clean import TableRules, clean_all_tables, clean_table, curated_rules
from mendtab.policy import AUDIT_COLUMNS, FLAG, Policy

AS_OF = datetime(2025, 1, 1)


def _day(text):
    return datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def stays(spark):
    """Made-up hospital stays; the comment beside each row names what is wrong with it."""
    rows = [(1, 10, "2020-01-01", "2020-01-05", "A", "x", 5.0),
            (2, 99, "2020-01-02", "2020-01-05", "A", "x", 5.0),     # unknown person
            (3, 10, "2020-01-09", "2020-01-05", "A", "x", 5.0),     # ends before it starts
            (4, 10, "2020-01-04", "2020-01-05", "B", "y", 5.0),     # ward B in two places
            (5, 10, "2020-01-05", "2020-01-06", "B", "z", 5.0),     # ward B in two places
            (6, 10, "2020-01-06", "2031-01-05", "A", "x", 5.0),     # ends in the future
            (7, 11, "2020-01-07", "2020-01-08", "A", "x", 5.0),     # same person and day as 8
            (8, 11, "2020-01-07", "2020-01-09", "A", "x", 5.0),     # same person and day as 7
            (9, 11, "2020-01-08", "2020-01-09", "A", "x", 77.0),    # score out of bounds
            (10, None, "2020-01-10", None, "A", "x", 5.0)]          # missing values, which break no other rule
    return spark.createDataFrame([(i, p, _day(a), _day(b), w, pl, s) for i, p, a, b, w, pl, s in rows],
                                 "id long, person long, first timestamp_ntz, last timestamp_ntz, ward string, place string, score double")


def test_each_stage_flags_its_own_rows(spark, stays):
    people = spark.createDataFrame([(10,), (11,), (12,)], "person long")
    rules = TableRules(foreign_keys=[E.ForeignKey("person", people, "person", "people")], orderings=[("first", "last")],
                       dependencies=[(["ward"], "place"), (["id"], "place"), (["ward"], "ward")], date_columns=["first", "last"],
                       unique=[["person", "first"]], bounds=[E.Bound("score", 0, 10)])
    got = {r.id: r for r in clean_table(stays, rules, Policy(dependencies=FLAG, as_of=AS_OF)).collect()}
    flagged = {c: {i for i, r in got.items() if r[c]} for c in AUDIT_COLUMNS[::2]}
    assert flagged == {"FOREIGN_KEY_VIOLATION": {2}, "SMALLER_THAN_VIOLATION": {3}, "FUNCTIONAL_DEPENDENCY_VIOLATION": {4, 5},
                       "FUTURE_DATE_FLAG": {6}, "DUPLICATE_FLAG": {7, 8}, "OUTLIER_FLAG": {9}, "NULL_FLAG": {10}}
    assert got[4].FUNCTIONAL_DEPENDENCY_VIOLATION_INFO == "violation on rule ['ward'] -> place;"
    assert got[10].NULL_FLAG_INFO == "person is NULL;last is NULL;" and got[1]["last"] == "2020-01-05"


def test_reviewers_switch_rules_off_and_move_bounds(spark):
    rows = [(k, k % 7, 10 + k % 7, f"w{k % 5}", f"p{k % 5}") for k in range(100)]
    tables = {"t": spark.createDataFrame(rows, "id long, low long, high long, ward string, place string")}
    reviews = spark.createDataFrame(
        [(1, "t", "low<=high", "rule_off", None), (2, "t", "ward->place", "rule_off", None), (3, "t", "low", "bound_hi", "2.5"),
         (4, "t", "high", "bound_lo", "999"), (5, "other", "id<=high", "rule_off", None)],
        "review_id long, table_name string, column_name string, decision string, new_value string").selectExpr("*", "current_timestamp() AS reviewed_at")
    facts = profile.tables_facts(tables)
    free, ruled = (curated_rules(tables, facts, reviews=r, unique={"t": [["id"]]}, dependencies=True)["t"] for r in (None, reviews))
    assert set(free.orderings) - set(ruled.orderings) == {("low", "high")}
    assert [d for d in free.dependencies if d not in ruled.dependencies] == [(["ward"], "place")]
    bounds = [{b.column: (b.lo, b.hi) for b in r.bounds} for r in (free, ruled)]
    assert bounds[1]["low"] == (bounds[0]["low"][0], 2.5)
    assert bounds[1]["high"] == bounds[0]["high"]  # the inverted interval is refused
    assert ruled.unique == [["id"]]


def test_rows_are_counted_and_not_lines(spark, tmp_path):
    tables = {"t": spark.createDataFrame([(1, "two\nlines"), (2, "one"), (2, "one")], "id long, note string")}
    report = clean_all_tables(tables, {"t": str(tmp_path / "t.csv")}, Policy(as_of=AS_OF), unique={"t": [["id"]]}).first()
    assert (report.table_name, report.n_rows_in, report.n_rows_out) == ("t", 3, 3)
    flags = spark.read.csv(report.folder, header=True, multiLine=True, escape='"').select("id", "DUPLICATE_FLAG").collect()
    assert sorted(map(tuple, flags)) == [("1", "false"), ("2", "true"), ("2", "true")]
