"""The list of issues for each centre against the same list in SQL."""

import os

import pytest

from compare import duck_rows, same_multiset
from mendtab.plans.center_issues import CENTER_ISSUES_SQL, list_issues_for_centers


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_issues_of_every_center(spark, data_dir, tmp_path, part):
    folder, target = os.path.join(data_dir, part), str(tmp_path / "issues")
    got = list_issues_for_centers(spark, folder, target)
    same_multiset(got, *duck_rows(folder, CENTER_ISSUES_SQL))
    kinds = {r[0] for r in got.select("rule_type").distinct().collect()}
    assert kinds >= {"foreign_key", "order", "duplicate", "outlier"}
    one = spark.read.parquet(f"{target}/center_id=101")  # a centre's issues can be read alone
    assert one.count() == got.where("center_id = 101").count() > 0
