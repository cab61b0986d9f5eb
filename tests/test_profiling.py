"""Column kinds, date layouts and profiles of the registry tables, as their descriptions state them."""

from mendtab.operators import profile as P
from mendtab.sources.tables import read_table_set


def test_kinds_and_date_layouts(spark, sf001):
    kinds = {(r["table_name"], r["column_name"]): (r["kind"], r["date_order"])
             for r in P.infer_types(read_table_set(spark, sf001)).collect()}
    assert kinds[("visits", "zip")] == ("numeric", None)
    assert kinds[("visits", "weight_kg")] == ("string", None)
    assert kinds[("relapses", "steroids")] == ("boolean", None)
    assert kinds[("relapses", "hospitalized")] == ("boolean", None)
    assert kinds[("visits", "relapse_since_last")] == ("boolean", None)
    assert kinds[("patients", "birth_date")] == ("date", "compact")
    assert kinds[("visits", "start_date")] == ("date", "day_first")
    assert kinds[("relapses", "onset_date")] == ("date", "month_first")
    assert kinds[("mri_scans", "scan_date")] == ("date", "day_first")
    assert kinds[("centers", "opened_on")] == ("date", "day_first")
    assert kinds[("visits", "received_at")] == ("date", None)
    assert kinds[("visits", "city")] == ("string", None)


def test_boolean_profile_counts_text_and_numbers(spark, sf001):
    import duckdb
    rows = {r["column_name"]: r for r in P.profile_boolean(read_table_set(spark, sf001, ["visits", "relapses"])).collect()}
    v = duckdb.sql(f"""SELECT count(*) FILTER (WHERE relapse_since_last IN ('Y', '1', 'True')),
                              count(*) FILTER (WHERE relapse_since_last IN ('N', '0', 'False'))
                       FROM '{sf001}/visits.parquet'""").fetchall()[0]
    assert (rows["relapse_since_last"]["n_true"], rows["relapse_since_last"]["n_false"]) == v
    h = duckdb.sql(f"SELECT count(*) FILTER (WHERE hospitalized = 1), count(*) FILTER (WHERE hospitalized = 0) "
                   f"FROM '{sf001}/relapses.parquet'").fetchall()[0]
    assert (rows["hospitalized"]["n_true"], rows["hospitalized"]["n_false"]) == h


def test_numeric_profile_reads_text_numbers(spark, sf001):
    import duckdb
    rows = {r["column_name"]: r for r in P.profile_numeric(read_table_set(spark, sf001, ["visits"])).collect()}
    m = duckdb.sql(f"""SELECT min(z), max(z), avg(z), median(z) FROM
                       (SELECT TRY_CAST(zip AS DOUBLE) AS z FROM '{sf001}/visits.parquet'
                        WHERE zip IS NOT NULL AND zip NOT IN ('', 'NA', 'N/A', 'NULL', 'nan', 'NaN', 'null', 'None'))""").fetchall()[0]
    z = rows["zip"]
    assert (z["min"], z["max"]) == (m[0], m[1])
    assert abs(z["mean"] - m[2]) < 1e-9 and z["median"] == m[3]


_SHARED = ["%Y-%m-%d", "%Y/%m/%d", "%d %b %Y", "%d %B %Y", "%b %d, %Y", "%B %d, %Y"]
_FAMILY_FORMATS = {
    "compact": ["%d%b%Y"],
    "day_first": ["%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y"] + _SHARED,
    "month_first": ["%m/%d/%Y", "%m-%d-%Y", "%m.%d.%Y"] + _SHARED,
}


def _duck_typed(f):
    from mendtab.functions.missing import MISSING_TOKENS
    c = f.column_name
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    if f.is_text:
        v = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
        if f.kind == "numeric":
            return f"CAST({v} AS DOUBLE)"
        fmts = [x + t for x in _FAMILY_FORMATS[f.family] for t in ("", " %H:%M", " %H:%M:%S")]
        return "try_strptime(trim(" + v + "), [" + ", ".join(f"'{x}'" for x in fmts) + "])"
    if f.dtype.typeName() == "double":
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    return c


def test_outlier_bounds_match_duckdb_medians(spark, sf001):
    import math
    import duckdb
    from mendtab.operators.outliers import date_bounds, numeric_bounds
    tables = read_table_set(spark, sf001)
    facts = P.tables_facts(tables)
    by_col = {(f.table_name, f.column_name): f for f in facts}
    for r in numeric_bounds(tables, facts):
        f = by_col[(r["table_name"], r["column_name"])]
        m, mad = duckdb.sql(f"""
            WITH v AS (SELECT CAST({_duck_typed(f)} AS DOUBLE) AS x FROM '{sf001}/{f.table_name}.parquet'),
            m AS (SELECT median(x) AS m FROM v WHERE x IS NOT NULL)
            SELECT m, median(abs(x - m)) FROM v, m WHERE x IS NOT NULL GROUP BY m""").fetchall()[0]
        assert math.isclose(r["median"], m, rel_tol=1e-12, abs_tol=1e-9), (r, m)
        assert math.isclose(r["mad"], mad, rel_tol=1e-12, abs_tol=1e-9), (r, mad)
    for r in date_bounds(tables, facts):
        f = by_col[(r["table_name"], r["column_name"])]
        m, mad = duckdb.sql(f"""
            WITH v AS (SELECT date_diff('day', DATE '1970-01-01', CAST({_duck_typed(f)} AS DATE)) AS x
                       FROM '{sf001}/{f.table_name}.parquet'),
            m AS (SELECT median(x) AS m FROM v WHERE x IS NOT NULL)
            SELECT m, median(abs(x - m)) FROM v, m WHERE x IS NOT NULL GROUP BY m""").fetchall()[0]
        assert (r["median"], r["mad"]) == (m, mad), (r, m, mad)


def test_distinct_estimates_within_five_percent(spark, sf001):
    import duckdb
    from mendtab.plans.registry_sql import REGISTRY_COLUMNS, _missing
    got = {(r["table_name"], r["column_name"]): r["n_distinct_est"]
           for r in P.distinct_counts_approx(read_table_set(spark, sf001)).collect()}
    for table, cols in REGISTRY_COLUMNS.items():
        for col, storage in cols:
            exact = duckdb.sql(f"SELECT count(DISTINCT {col}) FROM '{sf001}/{table}.parquet' "
                               f"WHERE NOT {_missing(col, storage)}").fetchall()[0][0]
            est = got[(table, col)]
            if exact < 100:
                assert est == exact, (table, col, est, exact)
            else:
                assert abs(est - exact) <= 0.05 * exact, (table, col, est, exact)
