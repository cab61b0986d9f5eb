"""The records that each centre should look at, because they break a rule that reviewers left on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtab.functions import dates as D
from mendtab.operators import enforce as E
from mendtab.operators.curate import override_bounds
from mendtab.operators.issues import Check, broken_rules
from mendtab.operators.outliers import outlier_bounds_numeric
from mendtab.plans.clean import rule_name
from mendtab.plans.registry import DECLARED_KEYS, MEASUREMENT_COLUMNS, RELAPSE_DATES, SEVERITY_RULE, VISIT_DATES
from mendtab.policy import DUP_FLAG, FD_FLAG, FK_FLAG, ORDER_FLAG, OUTLIER_FLAG
from mendtab.session import scratch_path
from mendtab.sources.tables import REGISTRY_TABLES, read_table_set

ORDERINGS = {"visits": VISIT_DATES, "relapses": RELAPSE_DATES, "treatments": ["start_date", "stop_date"]}
READERS = {"visits": D.parse_day_first, "relapses": D.parse_month_first}
UNIQUE_KEYS = {"visits": ["visit_id"], "relapses": ["patient_id", "onset_date"]}
ISSUE_SCHEMA = "center_id bigint, table_name string, row_id bigint, rule_type string, rule string, n_rows bigint"


def _read_date(column: str) -> str:
    return f"__read_{column}"


def _with_dates(df: DataFrame, name: str) -> DataFrame:
    """The table with its date columns read, beside the columns as received."""
    return df.withColumns({_read_date(c): READERS[name](F.col(c)) for c in ORDERINGS[name]}) if name in READERS else df


def _checks(tables: dict[str, DataFrame], name: str, bounds: list[E.Bound]) -> list[Check]:
    """The declared rules of one table, made ready by :func:`_with_dates`. A dependency compares columns as received."""
    def read(columns: list[str]) -> list[str]:
        return [_read_date(c) if name in READERS and c in ORDERINGS[name] else c for c in columns]

    found = [Check("foreign_key", column, lambda df, key=E.ForeignKey(column, tables[parent], parent_column, parent): E.fk_flag(df, [key]), FK_FLAG)
             for child, column, parent, parent_column in DECLARED_KEYS if child == name]
    found += [Check("outlier", b.column, lambda df, b=b: E.outlier_flag(df, [b]), OUTLIER_FLAG) for b in bounds]
    if name == "relapses":
        found.append(Check("dependency", rule_name(SEVERITY_RULE[0], "->", SEVERITY_RULE[1]), lambda df: E.fd_flag(df, [SEVERITY_RULE]), FD_FLAG))
    if name in ORDERINGS:
        small, big = ORDERINGS[name]
        found.append(Check("order", rule_name([small], "<=", big), lambda df: E.order_flag(df, [tuple(read([small, big]))]), ORDER_FLAG))
    if name in UNIQUE_KEYS:
        keys = UNIQUE_KEYS[name]
        found.append(Check("duplicate", ",".join(keys), lambda df: E.duplicates_flag_all(df, [read(keys)]), DUP_FLAG))
    return found


def list_issues_for_centers(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Every record that breaks a declared rule, with the centre that should mend it.

    A rule that reviewers switched off is left out, and outliers are judged by the bounds as they left them. Visits
    and patients name their centre, other records belong to that of their patient. The list is written to
    ``out_folder``, by default a new one under the checkpoint folder, with one partition for each centre.
    """
    tables = read_table_set(spark, folder, REGISTRY_TABLES)
    reviews = tables["value_reviews"]
    off = {tuple(r) for r in reviews.where("decision = 'rule_off'").select("table_name", "column_name").distinct().collect()}
    measured = {t: tables[t].select([c for other, c in MEASUREMENT_COLUMNS if other == t]) for t, _ in MEASUREMENT_COLUMNS}
    bounds = override_bounds(outlier_bounds_numeric(measured), reviews).collect()
    homes = tables["patients"].groupBy(F.col("patient_id").alias("__patient")).agg(F.min("center_id").alias("center_id"))
    parts = []
    for name in REGISTRY_TABLES[1:-1]:
        df = tables[name]
        checks = [c for c in _checks(tables, name, [E.Bound(r.column_name, r.lo, r.hi) for r in bounds if r.table_name == name]) if (name, c.rule) not in off]
        issues = broken_rules(_with_dates(df, name), checks)
        if "center_id" not in df.columns:
            issues = issues.join(homes, F.col("patient_id") == F.col("__patient"), "left")
        parts.append(issues.groupBy("center_id", F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), "rule_type", "rule")
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    target = out_folder or scratch_path(spark, "center_issues")
    # Rows of a centre come together in few files; adaptive execution splits a very large centre.
    reduce(DataFrame.unionByName, parts).hint("rebalance", "center_id").write.partitionBy("center_id").parquet(target)
    return spark.read.schema(ISSUE_SCHEMA).parquet(target).select("center_id", "table_name", "row_id", "rule_type", "rule", "n_rows")


# The same list as DuckDB SQL over the tables as views.
CENTER_ISSUES_SQL = """
WITH off AS (SELECT DISTINCT table_name, column_name AS rule FROM value_reviews WHERE decision = 'rule_off'),
v AS (SELECT *, try_strptime(trim(start_date), '%d/%m/%Y') AS s, try_strptime(trim(end_date), '%d/%m/%Y') AS e,
             count(*) OVER (PARTITION BY visit_id) AS same FROM visits),
r AS (SELECT *, try_strptime(trim(onset_date), '%m/%d/%Y') AS s, try_strptime(trim(recovery_date), '%m/%d/%Y') AS e FROM relapses),
r2 AS (SELECT *, count(*) OVER (PARTITION BY patient_id, s) AS same,
              min(severity) OVER (PARTITION BY patient_id, onset_date) <> max(severity) OVER (PARTITION BY patient_id, onset_date)
              AND patient_id IS NOT NULL AND onset_date IS NOT NULL AS torn FROM r),
measured AS (SELECT 'visits' AS t, 'edss' AS c, visit_id AS id, patient_id, center_id, edss::DOUBLE AS x FROM visits
    UNION ALL SELECT 'patients', 'height_cm', patient_id, patient_id, center_id, height_cm FROM patients
    UNION ALL SELECT 'relapses', 'edss_change', relapse_id, patient_id, NULL, edss_change FROM relapses
    UNION ALL SELECT 'mri_scans', 't2_lesions', scan_id, patient_id, NULL, t2_lesions FROM mri_scans
    UNION ALL SELECT 'mri_scans', 'brain_volume_ml', scan_id, patient_id, NULL, brain_volume_ml FROM mri_scans),
clean AS (SELECT * FROM measured WHERE x IS NOT NULL AND NOT isnan(x)),
med AS (SELECT t, c, median(x) AS m FROM clean GROUP BY t, c),
fitted AS (SELECT t, c, m, median(abs(x - m)) * 2 * 1.4826 AS reach FROM clean JOIN med USING (t, c) GROUP BY t, c, m),
given AS (SELECT table_name AS t, column_name AS c, arg_max(try_cast(new_value AS DOUBLE), reviewed_at) FILTER (decision = 'bound_lo') AS lo,
                 arg_max(try_cast(new_value AS DOUBLE), reviewed_at) FILTER (decision = 'bound_hi') AS hi FROM value_reviews GROUP BY 1, 2),
moved AS (SELECT t, c, m - reach AS lo0, m + reach AS hi0, coalesce(lo, m - reach) AS lo1, coalesce(hi, m + reach) AS hi1 FROM fitted LEFT JOIN given USING (t, c)),
bounds AS (SELECT t, c, CASE WHEN lo1 > hi1 THEN lo0 ELSE lo1 END AS lo, CASE WHEN lo1 > hi1 THEN hi0 ELSE hi1 END AS hi FROM moved),
keys AS (SELECT 'visits' AS t, visit_id AS id, patient_id, center_id FROM visits
    UNION ALL SELECT 'patients', patient_id, NULL, center_id FROM patients UNION ALL SELECT 'relapses', relapse_id, patient_id, NULL FROM relapses
    UNION ALL SELECT 'treatments', treatment_id, patient_id, NULL FROM treatments UNION ALL SELECT 'mri_scans', scan_id, patient_id, NULL FROM mri_scans),
broken AS (
    SELECT t, id, patient_id, center_id, 'foreign_key' AS rule_type, 'patient_id' AS rule FROM keys
        WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
    UNION ALL SELECT t, id, patient_id, center_id, 'foreign_key', 'center_id' FROM keys WHERE center_id IS NOT NULL AND center_id NOT IN (SELECT center_id FROM centers)
    UNION ALL SELECT 'mri_scans', scan_id, patient_id, NULL, 'foreign_key', 'visit_id' FROM mri_scans
        WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM visits)
    UNION ALL SELECT 'visits', visit_id, patient_id, center_id, 'order', 'start_date<=end_date' FROM v WHERE s > e
    UNION ALL SELECT 'relapses', relapse_id, patient_id, NULL, 'order', 'onset_date<=recovery_date' FROM r WHERE s > e
    UNION ALL SELECT 'treatments', treatment_id, patient_id, NULL, 'order', 'start_date<=stop_date' FROM treatments WHERE start_date > stop_date
    UNION ALL SELECT 'relapses', relapse_id, patient_id, NULL, 'dependency', 'patient_id,onset_date->severity' FROM r2 WHERE torn
    UNION ALL SELECT 'visits', visit_id, patient_id, center_id, 'duplicate', 'visit_id' FROM v WHERE same > 1
    UNION ALL SELECT 'relapses', relapse_id, patient_id, NULL, 'duplicate', 'patient_id,onset_date' FROM r2 WHERE same > 1
    UNION ALL SELECT t, id, patient_id, center_id, 'outlier', c FROM clean JOIN bounds USING (t, c) WHERE x < lo OR x > hi)
SELECT CASE WHEN t IN ('visits', 'patients') THEN b.center_id ELSE p.center_id END AS center_id, t AS table_name, id AS row_id, rule_type, b.rule, count(*) AS n_rows
FROM broken b LEFT JOIN patients p ON b.patient_id = p.patient_id
WHERE NOT EXISTS (FROM off WHERE off.table_name = t AND off.rule = b.rule)
GROUP BY ALL
"""
