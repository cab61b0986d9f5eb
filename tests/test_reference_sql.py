"""Registry jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from compare import duck_rows, same_multiset
from mendtab.plans import registry
from mendtab.plans.registry_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    got = getattr(registry, name)(spark, sf001)
    cols, rows = duck_rows(sf001, REFERENCE_SQL[name])
    same_multiset(got, cols, rows)


@pytest.mark.parametrize("name", ["fk_flag", "outlier_flag", "null_flag", "fd_flag", "duplicates_flag_all",
                                  "clean_visits_default_actions", "clean_visits_remove_all",
                                  "clean_visits_set_null_then_flag", "duplicates_flag_except_first",
                                  "duplicates_remove_all", "outlier_remove", "outlier_set_null", "date_outlier_flag",
                                  "duplicate_key_report", "fd_remove", "center_quality_scorecard",
                                  "profile_missing", "unique_columns"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    got = getattr(registry, name)(spark, folder)
    cols, rows = duck_rows(folder, REFERENCE_SQL[name])
    same_multiset(got, cols, rows)
