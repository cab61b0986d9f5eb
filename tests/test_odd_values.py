"""Values at the edge of what each step accepts: long numbers, padded dates, infinity, line breaks, late rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from mendtab.functions.dates import parse_day_first
from mendtab.operators import enforce as E
from mendtab.operators.outliers import column_bound
from mendtab.operators.profile import infer_types
from mendtab.plans.clean import discover_rules
from mendtab.streaming.visits import append_distinct, drain, read_distinct, read_stream


def test_long_numbers_and_padded_dates_are_typed(spark):
    rows = [("7" * 100, "05/03/2019" + " " * 80, "x" * 90), ("1", "06/03/2019", "y 2019")]
    kinds = {r.column_name: r.kind for r in infer_types({"t": spark.createDataFrame(rows, "n string, d string, s string")}).collect()}
    assert kinds == {"n": "numeric", "d": "date", "s": "string"}


def test_dates_with_a_time_are_no_plain_dates(spark):
    df = spark.createDataFrame([("05/03/2019",), ("05/03/2019 12:30",), ("31/02/2019",), (None,)], "d string")
    assert [r[0] for r in df.select(parse_day_first(F.col("d"))).collect()] == [datetime(2019, 3, 5), None, None, None]


def test_median_of_a_column_with_infinity(spark):
    inf = float("inf")
    values = [-inf, *map(float, range(101)), inf]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bound = column_bound(df, "x")
    assert (bound.lo, bound.hi) == (50 - 2 * 1.4826 * 26, 50 + 2 * 1.4826 * 26)


def test_rules_compare_numeric_text_by_value(spark):
    df = spark.createDataFrame([("9", "10"), ("10", "9"), ("NA", "5"), (None, "5")], "a string, b string")
    assert [r.SMALLER_THAN_VIOLATION for r in E.order_flag(df, [("a", "b")]).collect()] == [False, True, False, False]
    assert [r.OUTLIER_FLAG for r in E.outlier_flag(df, [E.Bound("a", 0, 9)]).collect()] == [False, True, False, False]


def test_rule_report_holds_profile_figures(spark):
    report = discover_rules({"t": spark.createDataFrame([(3, "a"), (5, "b"), (None, "b")], "x long, y string")})
    found = {r["columns"][0]: r.detail for r in report.where("rule_type = 'profile'").collect()}
    assert found == {"x": "n_missing=1 min=3.0 mean=4.0 median=4.0 max=5.0", "y": "n_missing=0"}


def test_stream_stores_each_distinct_row_once_however_late(spark, tmp_path):
    day = datetime(2020, 1, 1)
    rows = [(1, None, day + timedelta(days=90)), (2, "a", day), (2, "a", day), (2, "b", day), (3, "c", None), (3, "c", None)]
    df = spark.createDataFrame(rows, "id long, note string, received_at timestamp_ntz")
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    for part in (df.limit(2), df, df.where("id = 3")):
        part.coalesce(1).write.mode("append").parquet(source)
        drain(append_distinct(read_stream(spark, source, df.schema), out, checkpoint))  # each time a restart
    got = read_distinct(spark, out, df.schema).collect()
    assert len(got) == 4 and set(got) == set(df.distinct().collect())
