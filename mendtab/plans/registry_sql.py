"""Reference SQL (DuckDB dialect) for registry jobs whose result plain SQL can state.

Each statement reads the registry tables as views named after them and returns the same rows as
the job of the same name in :mod:`mendtab.plans.registry`; the tests compare the two.
"""

_VISIT_DATES = """
  try_strptime(trim(start_date), '%d/%m/%Y') AS s, try_strptime(trim(end_date), '%d/%m/%Y') AS e
"""

FK_FLAG_SQL = """
WITH v AS (
  SELECT visit_id, patient_id, center_id,
         patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS bad_p,
         center_id IS NOT NULL AND center_id NOT IN (SELECT center_id FROM centers WHERE center_id IS NOT NULL) AS bad_c
  FROM visits)
SELECT visit_id, patient_id, center_id, bad_p OR bad_c AS FOREIGN_KEY_VIOLATION,
       CASE WHEN bad_p THEN 'value in column patient_id does not exist in column patient_id in table patients;' ELSE '' END ||
       CASE WHEN bad_c THEN 'value in column center_id does not exist in column center_id in table centers;' ELSE '' END
         AS FOREIGN_KEY_VIOLATION_INFO
FROM v
"""

ORDER_FLAG_SQL = f"""
WITH v AS (SELECT visit_id, start_date, end_date, {_VISIT_DATES} FROM visits)
SELECT visit_id, start_date, end_date, coalesce(s > e, false) AS SMALLER_THAN_VIOLATION,
       CASE WHEN coalesce(s > e, false) THEN 'start_date > end_date;' ELSE '' END AS SMALLER_THAN_VIOLATION_INFO
FROM v
"""

FUTURE_DATE_FLAG_SQL = f"""
WITH v AS (SELECT visit_id, {_VISIT_DATES} FROM visits),
f AS (SELECT visit_id, coalesce(s > TIMESTAMP '2025-01-01', false) AS fs,
             coalesce(e > TIMESTAMP '2025-01-01', false) AS fe FROM v)
SELECT visit_id, fs OR fe AS FUTURE_DATE_FLAG,
       CASE WHEN fs THEN 'start_date is a date in the future;' ELSE '' END ||
       CASE WHEN fe THEN 'end_date is a date in the future;' ELSE '' END AS FUTURE_DATE_FLAG_INFO
FROM f
"""

FUTURE_DATE_REMOVE_SQL = f"""
SELECT * EXCLUDE (s, e) FROM (SELECT *, {_VISIT_DATES} FROM visits)
WHERE NOT coalesce(s > TIMESTAMP '2025-01-01', false) AND NOT coalesce(e > TIMESTAMP '2025-01-01', false)
"""

FUTURE_DATE_SET_NULL_SQL = """
SELECT treatment_id, patient_id, drug, route, dose_mg,
       CASE WHEN start_date > TIMESTAMP '2025-01-01' THEN NULL ELSE start_date END AS start_date,
       CASE WHEN stop_date > TIMESTAMP '2025-01-01' THEN NULL ELSE stop_date END AS stop_date,
       stop_reason
FROM treatments
"""

NULL_REMOVE_SQL = "SELECT * FROM visits WHERE patient_id IS NOT NULL AND start_date IS NOT NULL"

ORDER_REMOVE_SQL = "SELECT * FROM treatments WHERE NOT coalesce(start_date > stop_date, false)"

FK_REMOVE_SQL = """
SELECT * FROM relapses r
WHERE patient_id IS NULL OR EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = r.patient_id)
"""

_EDSS_BOUNDS = """
b0 AS (SELECT median(x) AS m FROM (SELECT CASE WHEN isnan(edss) THEN NULL ELSE edss END AS x FROM visits) WHERE x IS NOT NULL),
b1 AS (SELECT m, median(abs(x - m)) AS mad FROM (SELECT CASE WHEN isnan(edss) THEN NULL ELSE edss END AS x FROM visits), b0
       WHERE x IS NOT NULL GROUP BY m),
b AS (SELECT m - 2 * 1.4826 * mad AS lo, m + 2 * 1.4826 * mad AS hi FROM b1)
"""

OUTLIER_FLAG_SQL = f"""
WITH {_EDSS_BOUNDS},
v AS (SELECT visit_id, edss, CASE WHEN isnan(edss) THEN NULL ELSE edss END AS x FROM visits)
SELECT visit_id, edss, coalesce(x < lo OR x > hi, false) AS OUTLIER_FLAG,
       CASE WHEN coalesce(x < lo OR x > hi, false)
            THEN printf('edss < %.4f or edss > %.4f;', lo, hi) ELSE '' END AS OUTLIER_FLAG_INFO
FROM v, b
"""

NULL_FLAG_SQL = """
WITH p AS (
  SELECT patient_id, patient_id IS NULL AS n1, center_id IS NULL AS n2, sex IS NULL AS n3, birth_date IS NULL AS n4,
         diagnosis_date IS NULL AS n5, ms_course IS NULL AS n6, smoker IS NULL AS n7,
         (height_cm IS NULL OR isnan(height_cm)) AS n8, registered_at IS NULL AS n9
  FROM patients)
SELECT patient_id, n1 OR n2 OR n3 OR n4 OR n5 OR n6 OR n7 OR n8 OR n9 AS NULL_FLAG,
  CASE WHEN n1 THEN 'patient_id is NULL;' ELSE '' END || CASE WHEN n2 THEN 'center_id is NULL;' ELSE '' END ||
  CASE WHEN n3 THEN 'sex is NULL;' ELSE '' END || CASE WHEN n4 THEN 'birth_date is NULL;' ELSE '' END ||
  CASE WHEN n5 THEN 'diagnosis_date is NULL;' ELSE '' END || CASE WHEN n6 THEN 'ms_course is NULL;' ELSE '' END ||
  CASE WHEN n7 THEN 'smoker is NULL;' ELSE '' END || CASE WHEN n8 THEN 'height_cm is NULL;' ELSE '' END ||
  CASE WHEN n9 THEN 'registered_at is NULL;' ELSE '' END AS NULL_FLAG_INFO
FROM p
"""

CENTER_QUALITY_SCORECARD_SQL = f"""
WITH v AS (
  SELECT center_id, patient_id, CASE WHEN isnan(edss) THEN NULL ELSE edss END AS x, {_VISIT_DATES} FROM visits),
c AS (
  SELECT center_id,
    coalesce(patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL), false) AS o,
    coalesce(s > e, false) AS eb,
    coalesce(s > TIMESTAMP '2025-01-01', false) OR coalesce(e > TIMESTAMP '2025-01-01', false) AS fu,
    s IS NULL OR e IS NULL AS md,
    coalesce(x < 0 OR x > 10, false) AS eo
  FROM v)
SELECT center_id, count(*) AS n_rows, count(*) FILTER (WHERE o) AS n_orphan_patient,
       count(*) FILTER (WHERE eb) AS n_end_before_start, count(*) FILTER (WHERE fu) AS n_future,
       count(*) FILTER (WHERE md) AS n_missing_date, count(*) FILTER (WHERE eo) AS n_edss_out,
       count(*) FILTER (WHERE o OR eb OR fu OR md OR eo) AS n_flagged,
       round(100.0 * count(*) FILTER (WHERE o OR eb OR fu OR md OR eo) / count(*), 2) AS pct_flagged
FROM c GROUP BY center_id
"""

_DECLARED = [
    ("visits", "patient_id", "patients", "patient_id"), ("relapses", "patient_id", "patients", "patient_id"),
    ("treatments", "patient_id", "patients", "patient_id"), ("mri_scans", "patient_id", "patients", "patient_id"),
    ("visits", "center_id", "centers", "center_id"), ("patients", "center_id", "centers", "center_id"),
    ("mri_scans", "visit_id", "visits", "visit_id"),
]

FK_ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ft}' AS from_table, '{fc}' AS from_column, '{tt}' AS to_table, '{tc}' AS to_column,
       {fc} AS value, count(*) AS n_rows
FROM {ft} WHERE {fc} IS NOT NULL AND {fc} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL) GROUP BY {fc}"""
    for ft, fc, tt, tc in _DECLARED)

INCLUSION_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'integral' AS type, '{ft}' AS from_table, '{fc}' AS from_column, '{tt}' AS to_table,
       '{tc}' AS to_column, count(*) AS n_distinct, count(*) FILTER (WHERE hit) AS n_matched,
       round(100.0 * count(*) FILTER (WHERE hit) / count(*), 1) AS percentage
FROM (SELECT DISTINCT {fc} AS v, {fc} IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL) AS hit
      FROM {ft} WHERE {fc} IS NOT NULL)"""
    for ft, fc, tt, tc in _DECLARED)

ORDER_VALIDITY_SQL = """
SELECT 'visits' AS table_name, 'start_date' AS small_column, 'end_date' AS big_column, count(*) AS n_rows,
       count(*) FILTER (WHERE s <= e) AS n_valid, round(100.0 * count(*) FILTER (WHERE s <= e) / count(*), 1) AS percentage
FROM (SELECT try_strptime(trim(start_date), '%d/%m/%Y') AS s, try_strptime(trim(end_date), '%d/%m/%Y') AS e FROM visits)
WHERE s IS NOT NULL AND e IS NOT NULL
UNION ALL
SELECT 'relapses', 'onset_date', 'recovery_date', count(*), count(*) FILTER (WHERE s <= e),
       round(100.0 * count(*) FILTER (WHERE s <= e) / count(*), 1)
FROM (SELECT try_strptime(trim(onset_date), '%m/%d/%Y') AS s, try_strptime(trim(recovery_date), '%m/%d/%Y') AS e FROM relapses)
WHERE s IS NOT NULL AND e IS NOT NULL
UNION ALL
SELECT 'treatments', 'start_date', 'stop_date', count(*), count(*) FILTER (WHERE start_date <= stop_date),
       round(100.0 * count(*) FILTER (WHERE start_date <= stop_date) / count(*), 1)
FROM treatments WHERE start_date IS NOT NULL AND stop_date IS NOT NULL
"""

DUPLICATES_FLAG_ALL_SQL = """
WITH r AS (SELECT relapse_id, patient_id, try_strptime(trim(onset_date), '%m/%d/%Y') AS o FROM relapses),
k AS (SELECT relapse_id, count(*) OVER (PARTITION BY patient_id, o) AS n FROM r)
SELECT relapse_id, n > 1 AS DUPLICATE_FLAG,
       CASE WHEN n > 1 THEN 'combination of columns [''patient_id'', ''onset_date''] is not unique;' ELSE '' END
         AS DUPLICATE_FLAG_MESSAGE
FROM k
"""

DUPLICATES_REMOVE_EXCEPT_FIRST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn FROM visits)
WHERE rn = 1
"""

FD_FLAG_SQL = """
WITH g AS (SELECT patient_id, onset_date FROM relapses
           WHERE patient_id IS NOT NULL AND onset_date IS NOT NULL AND severity IS NOT NULL
           GROUP BY patient_id, onset_date HAVING count(DISTINCT severity) > 1)
SELECT r.relapse_id, g.patient_id IS NOT NULL AS FUNCTIONAL_DEPENDENCY_VIOLATION,
       CASE WHEN g.patient_id IS NOT NULL
            THEN 'violation on rule [''patient_id'', ''onset_date''] -> severity;' ELSE '' END
         AS FUNCTIONAL_DEPENDENCY_VIOLATION_INFO
FROM relapses r LEFT JOIN g ON r.patient_id = g.patient_id AND r.onset_date = g.onset_date
"""

FD_ERROR_SQL = """
WITH rows AS (
  SELECT 'visits' AS table_name, ['zip'] AS lhs, 'city' AS rhs, [zip] AS l, city AS r FROM visits WHERE zip IS NOT NULL AND city IS NOT NULL
  UNION ALL SELECT 'treatments', ['drug'], 'route', [drug], route FROM treatments WHERE drug IS NOT NULL AND route IS NOT NULL
  UNION ALL SELECT 'treatments', ['drug'], 'dose_mg', [drug], CAST(dose_mg AS VARCHAR) FROM treatments
    WHERE drug IS NOT NULL AND dose_mg IS NOT NULL AND NOT isnan(dose_mg)
  UNION ALL SELECT 'relapses', ['patient_id', 'onset_date'], 'severity', [CAST(patient_id AS VARCHAR), onset_date], severity
    FROM relapses WHERE patient_id IS NOT NULL AND onset_date IS NOT NULL AND severity IS NOT NULL
  UNION ALL SELECT 'centers', ['zip'], 'city', [zip], city FROM centers WHERE zip IS NOT NULL AND city IS NOT NULL),
pc AS (SELECT table_name, lhs, rhs, l, r, count(*) AS n FROM rows GROUP BY ALL),
g AS (SELECT table_name, lhs, rhs, l, sum(n) AS size, max(n) AS top FROM pc GROUP BY ALL)
SELECT table_name, lhs, rhs, sum(size)::BIGINT AS n_rows, sum(size - top)::BIGINT AS n_violating,
       round(100.0 * (1 - sum(size - top) / sum(size)), 1) AS percentage
FROM g GROUP BY ALL
"""

_VISIT_CHECKS = f"""
{_EDSS_BOUNDS},
v AS (SELECT *, {_VISIT_DATES}, CASE WHEN isnan(edss) THEN NULL ELSE edss END AS x,
             count(*) OVER (PARTITION BY visit_id) AS dn FROM visits),
f AS (
  SELECT v.*, lo, hi,
    coalesce(patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL), false) AS bp,
    coalesce(center_id IS NOT NULL AND center_id NOT IN (SELECT center_id FROM centers WHERE center_id IS NOT NULL), false) AS bc,
    coalesce(s > e, false) AS o,
    coalesce(s > TIMESTAMP '2025-01-01', false) AS fs, coalesce(e > TIMESTAMP '2025-01-01', false) AS fe,
    coalesce(x < lo OR x > hi, false) AS ol
  FROM v, b)
"""

_NULL_CHECKS = [("visit_id", "visit_id IS NULL"), ("patient_id", "patient_id IS NULL"),
                ("center_id", "center_id IS NULL"), ("start_date", "s IS NULL"), ("end_date", "e IS NULL"),
                ("zip", "zip IS NULL"), ("city", "city IS NULL"), ("edss", "x IS NULL"),
                ("weight_kg", "weight_kg IS NULL"), ("treatment", "treatment IS NULL"),
                ("relapse_since_last", "relapse_since_last IS NULL"), ("notes", "notes IS NULL"),
                ("received_at", "received_at IS NULL")]

CLEAN_VISITS_DEFAULT_ACTIONS_SQL = f"""
WITH {_VISIT_CHECKS}
SELECT visit_id, patient_id, center_id, strftime(s, '%Y-%m-%d') AS start_date, strftime(e, '%Y-%m-%d') AS end_date,
  zip, city, edss, weight_kg, treatment, relapse_since_last, notes, received_at,
  bp OR bc AS FOREIGN_KEY_VIOLATION,
  CASE WHEN bp THEN 'value in column patient_id does not exist in column patient_id in table patients;' ELSE '' END ||
  CASE WHEN bc THEN 'value in column center_id does not exist in column center_id in table centers;' ELSE '' END
    AS FOREIGN_KEY_VIOLATION_INFO,
  o AS SMALLER_THAN_VIOLATION, CASE WHEN o THEN 'start_date > end_date;' ELSE '' END AS SMALLER_THAN_VIOLATION_INFO,
  fs OR fe AS FUTURE_DATE_FLAG,
  CASE WHEN fs THEN 'start_date is a date in the future;' ELSE '' END ||
  CASE WHEN fe THEN 'end_date is a date in the future;' ELSE '' END AS FUTURE_DATE_FLAG_INFO,
  dn > 1 AS DUPLICATE_FLAG,
  CASE WHEN dn > 1 THEN 'combination of columns [''visit_id''] is not unique;' ELSE '' END AS DUPLICATE_FLAG_MESSAGE,
  ol AS OUTLIER_FLAG, CASE WHEN ol THEN printf('edss < %.4f or edss > %.4f;', lo, hi) ELSE '' END AS OUTLIER_FLAG_INFO,
  {" OR ".join(c for _, c in _NULL_CHECKS)} AS NULL_FLAG,
  {" || ".join(f"CASE WHEN {c} THEN '{n} is NULL;' ELSE '' END" for n, c in _NULL_CHECKS)} AS NULL_FLAG_INFO
FROM f
"""

CLEAN_VISITS_REMOVE_ALL_SQL = f"""
WITH {_VISIT_CHECKS},
kept AS (SELECT * FROM f WHERE NOT (bp OR bc) AND NOT o AND NOT fs AND NOT fe),
firsts AS (SELECT *, row_number() OVER (
             PARTITION BY patient_id, s
             -- Latest received first, then smallest visit_id; remaining ties by the whole row, NULLs first.
             ORDER BY received_at DESC, visit_id ASC, patient_id ASC NULLS FIRST, center_id ASC NULLS FIRST,
                      s ASC NULLS FIRST, e ASC NULLS FIRST, zip ASC NULLS FIRST, city ASC NULLS FIRST,
                      edss ASC NULLS FIRST, weight_kg ASC NULLS FIRST, treatment ASC NULLS FIRST,
                      relapse_since_last ASC NULLS FIRST, notes ASC NULLS FIRST) AS rn
           FROM kept)
SELECT visit_id, patient_id, center_id, strftime(s, '%Y-%m-%d') AS start_date, strftime(e, '%Y-%m-%d') AS end_date,
  zip, city, edss, weight_kg, treatment, relapse_since_last, notes, received_at
FROM firsts
WHERE rn = 1 AND NOT ol AND patient_id IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL
"""


def _bounds(table: str, column: str, alias: str) -> str:
    """CTEs {alias}0/{alias} with the Hampel interval lo/hi of one column (NaN as NULL)."""
    x = f"CASE WHEN isnan({column}::DOUBLE) THEN NULL ELSE {column}::DOUBLE END"
    return f"""{alias}0 AS (SELECT median(x) AS m FROM (SELECT {x} AS x FROM {table}) WHERE x IS NOT NULL),
{alias} AS (SELECT m - 2 * 1.4826 * median(abs(x - m)) AS lo, m + 2 * 1.4826 * median(abs(x - m)) AS hi
       FROM (SELECT {x} AS x FROM {table}), {alias}0 WHERE x IS NOT NULL GROUP BY m)"""


CLEAN_VISITS_SET_NULL_THEN_FLAG_SQL = f"""
WITH {_EDSS_BOUNDS},
v AS (SELECT visit_id, patient_id, edss, CASE WHEN isnan(edss) THEN NULL ELSE edss END AS x, {_VISIT_DATES}
      FROM visits),
n AS (SELECT visit_id, patient_id,
        CASE WHEN s > TIMESTAMP '2025-01-01' THEN NULL ELSE s END AS s2,
        CASE WHEN e > TIMESTAMP '2025-01-01' THEN NULL ELSE e END AS e2,
        CASE WHEN x < lo OR x > hi THEN NULL ELSE edss END AS edss2,
        CASE WHEN x < lo OR x > hi THEN NULL ELSE x END AS x2
      FROM v, b)
SELECT visit_id, strftime(s2, '%Y-%m-%d') AS start_date, strftime(e2, '%Y-%m-%d') AS end_date, edss2 AS edss,
  patient_id IS NULL OR s2 IS NULL OR e2 IS NULL OR x2 IS NULL AS NULL_FLAG,
  CASE WHEN patient_id IS NULL THEN 'patient_id is NULL;' ELSE '' END ||
  CASE WHEN s2 IS NULL THEN 'start_date is NULL;' ELSE '' END ||
  CASE WHEN e2 IS NULL THEN 'end_date is NULL;' ELSE '' END ||
  CASE WHEN x2 IS NULL THEN 'edss is NULL;' ELSE '' END AS NULL_FLAG_INFO
FROM n
"""

DUPLICATES_FLAG_EXCEPT_FIRST_SQL = """
SELECT * EXCLUDE (rn), rn > 1 AS DUPLICATE_FLAG,
  CASE WHEN rn > 1 THEN 'combination of columns [''visit_id''] is not unique;' ELSE '' END AS DUPLICATE_FLAG_MESSAGE
FROM (SELECT *, row_number() OVER (
        PARTITION BY visit_id
        -- Earliest received first; remaining ties by the whole row, NULLs first.
        ORDER BY received_at ASC, visit_id ASC, patient_id ASC NULLS FIRST, center_id ASC NULLS FIRST,
                 start_date ASC NULLS FIRST, end_date ASC NULLS FIRST, zip ASC NULLS FIRST, city ASC NULLS FIRST,
                 edss ASC NULLS FIRST, weight_kg ASC NULLS FIRST, treatment ASC NULLS FIRST,
                 relapse_since_last ASC NULLS FIRST, notes ASC NULLS FIRST) AS rn
      FROM visits)
"""

DUPLICATES_REMOVE_ALL_SQL = """
WITH s1 AS (SELECT * EXCLUDE (n1) FROM (SELECT *, count(*) OVER (PARTITION BY visit_id) AS n1 FROM visits) WHERE n1 = 1),
c2 AS (SELECT *, count(*) OVER (PARTITION BY patient_id, try_strptime(trim(start_date), '%d/%m/%Y')) AS n2 FROM s1)
SELECT * EXCLUDE (n2) FROM c2 WHERE n2 = 1
"""

OUTLIER_SET_NULL_SQL = f"""
WITH {_bounds("mri_scans", "t2_lesions", "bt")}, {_bounds("mri_scans", "brain_volume_ml", "bb")}
SELECT scan_id, patient_id, visit_id, scan_date, field_strength, scanner,
  CASE WHEN t2_lesions < bt.lo OR t2_lesions > bt.hi THEN NULL ELSE t2_lesions END AS t2_lesions, gd_lesions,
  CASE WHEN NOT isnan(brain_volume_ml) AND (brain_volume_ml < bb.lo OR brain_volume_ml > bb.hi) THEN NULL
       ELSE brain_volume_ml END AS brain_volume_ml
FROM mri_scans, bt, bb
"""

OUTLIER_REMOVE_SQL = f"""
WITH {_bounds("relapses", "edss_change", "b")}
SELECT relapses.* FROM relapses, b
WHERE NOT coalesce(NOT isnan(edss_change) AND (edss_change < lo OR edss_change > hi), false)
"""

DATE_OUTLIER_FLAG_SQL = """
WITH v AS (SELECT visit_id, try_strptime(trim(end_date), '%d/%m/%Y')::DATE AS d FROM visits),
m0 AS (SELECT median(date_diff('day', DATE '1970-01-01', d)) AS m FROM v WHERE d IS NOT NULL),
m1 AS (SELECT m, median(abs(date_diff('day', DATE '1970-01-01', d) - m)) AS mad FROM v, m0 WHERE d IS NOT NULL GROUP BY m),
b AS (SELECT DATE '1970-01-01' + CAST(floor(m - 2 * 1.4826 * mad) AS INTEGER) AS lo,
             DATE '1970-01-01' + CAST(floor(m + 2 * 1.4826 * mad) AS INTEGER) AS hi FROM m1)
SELECT visit_id, d AS end_date, coalesce(d < lo OR d > hi, false) AS OUTLIER_FLAG,
  CASE WHEN coalesce(d < lo OR d > hi, false)
       THEN 'end_date < ' || strftime(lo, '%Y-%m-%d') || ' or end_date > ' || strftime(hi, '%Y-%m-%d') || ';'
       ELSE '' END AS OUTLIER_FLAG_INFO
FROM v, b
"""

FORMAT_DATES_SQL = """
SELECT relapse_id, strftime(try_strptime(trim(onset_date), '%m/%d/%Y'), '%d %B %Y') AS onset_date,
       strftime(try_strptime(trim(recovery_date), '%m/%d/%Y'), '%d %B %Y') AS recovery_date
FROM relapses
"""

FD_REMOVE_SQL = """
WITH g AS (
  SELECT patient_id, onset_date FROM relapses
  WHERE patient_id IS NOT NULL AND onset_date IS NOT NULL
  GROUP BY patient_id, onset_date
  HAVING count(DISTINCT severity) > 1 OR count(DISTINCT steroids) > 1)
SELECT r.* FROM relapses r
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.patient_id = r.patient_id AND g.onset_date = r.onset_date)
"""

DUPLICATE_KEY_REPORT_SQL = """
WITH r AS (SELECT *, try_strptime(trim(onset_date), '%m/%d/%Y')::DATE AS o FROM relapses)
SELECT patient_id, o AS onset_date, count(*) AS n_rows,
  count(DISTINCT (patient_id, onset_date, recovery_date, severity, steroids, hospitalized, edss_change)) AS n_versions,
  list(relapse_id ORDER BY relapse_id) AS relapse_ids
FROM r GROUP BY patient_id, o HAVING count(*) >= 2
"""

# Registry columns by storage: text (missing tokens apply), floating (NaN is missing) or other.
REGISTRY_COLUMNS = {
    "centers": [("center_id", "other"), ("center_code", "text"), ("center_name", "text"), ("city", "text"),
                ("zip", "text"), ("country", "text"), ("opened_on", "text")],
    "patients": [("patient_id", "other"), ("center_id", "other"), ("sex", "text"), ("birth_date", "text"),
                 ("diagnosis_date", "text"), ("ms_course", "text"), ("smoker", "text"), ("height_cm", "double"),
                 ("registered_at", "other")],
    "visits": [("visit_id", "other"), ("patient_id", "other"), ("center_id", "other"), ("start_date", "text"),
               ("end_date", "text"), ("zip", "text"), ("city", "text"), ("edss", "double"), ("weight_kg", "text"),
               ("treatment", "text"), ("relapse_since_last", "text"), ("notes", "text"), ("received_at", "other")],
    "relapses": [("relapse_id", "other"), ("patient_id", "other"), ("onset_date", "text"), ("recovery_date", "text"),
                 ("severity", "text"), ("steroids", "text"), ("hospitalized", "other"), ("edss_change", "double")],
    "treatments": [("treatment_id", "other"), ("patient_id", "other"), ("drug", "text"), ("route", "text"),
                   ("dose_mg", "double"), ("start_date", "other"), ("stop_date", "other"), ("stop_reason", "text")],
    "mri_scans": [("scan_id", "other"), ("patient_id", "other"), ("visit_id", "other"), ("scan_date", "text"),
                  ("field_strength", "text"), ("scanner", "text"), ("t2_lesions", "other"), ("gd_lesions", "other"),
                  ("brain_volume_ml", "double")],
    "value_reviews": [("review_id", "other"), ("table_name", "text"), ("column_name", "text"), ("value", "text"),
                      ("decision", "text"), ("new_value", "text"), ("reviewed_at", "other"), ("reviewer", "text")],
}

# Text read as missing, compared exactly.
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])


def _missing(column: str, storage: str) -> str:
    if storage == "text":
        return f"({column} IS NULL OR {column} IN ({_TOKENS}))"
    if storage == "double":
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


PROFILE_MISSING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {_missing(c, k)}) AS n_missing,
       CASE WHEN count(*) = 0 THEN NULL ELSE round(100.0 * count(*) FILTER (WHERE {_missing(c, k)}) / count(*), 4) END
         AS pct_missing
FROM {t}"""
    for t, cols in REGISTRY_COLUMNS.items() for c, k in cols)

UNIQUE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct
FROM {t} WHERE NOT {_missing(c, k)} HAVING count(*) > 0 AND count(*) = count(DISTINCT {c})"""
    for t, cols in REGISTRY_COLUMNS.items() for c, k in cols)

# Job name -> reference SQL.
REFERENCE_SQL = {
    "fk_flag": FK_FLAG_SQL,
    "order_flag": ORDER_FLAG_SQL,
    "future_date_flag": FUTURE_DATE_FLAG_SQL,
    "future_date_remove": FUTURE_DATE_REMOVE_SQL,
    "future_date_set_null": FUTURE_DATE_SET_NULL_SQL,
    "null_remove": NULL_REMOVE_SQL,
    "order_remove": ORDER_REMOVE_SQL,
    "fk_remove": FK_REMOVE_SQL,
    "outlier_flag": OUTLIER_FLAG_SQL,
    "null_flag": NULL_FLAG_SQL,
    "center_quality_scorecard": CENTER_QUALITY_SCORECARD_SQL,
    "fk_orphan_report": FK_ORPHAN_REPORT_SQL,
    "duplicates_flag_all": DUPLICATES_FLAG_ALL_SQL,
    "duplicates_remove_except_first": DUPLICATES_REMOVE_EXCEPT_FIRST_SQL,
    "fd_flag": FD_FLAG_SQL,
    "clean_visits_default_actions": CLEAN_VISITS_DEFAULT_ACTIONS_SQL,
    "clean_visits_remove_all": CLEAN_VISITS_REMOVE_ALL_SQL,
    "clean_visits_set_null_then_flag": CLEAN_VISITS_SET_NULL_THEN_FLAG_SQL,
    "duplicates_flag_except_first": DUPLICATES_FLAG_EXCEPT_FIRST_SQL,
    "duplicates_remove_all": DUPLICATES_REMOVE_ALL_SQL,
    "outlier_set_null": OUTLIER_SET_NULL_SQL,
    "outlier_remove": OUTLIER_REMOVE_SQL,
    "date_outlier_flag": DATE_OUTLIER_FLAG_SQL,
    "format_dates": FORMAT_DATES_SQL,
    "fd_remove": FD_REMOVE_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "profile_missing": PROFILE_MISSING_SQL,
    "unique_columns": UNIQUE_COLUMNS_SQL,
}
