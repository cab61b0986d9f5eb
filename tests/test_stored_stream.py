"""Distinct rows of a stream are stored in few files."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from mendtab.streaming.visits import append_distinct, drain, read_distinct, read_stream


def test_rows_of_many_days_fill_few_files(spark, tmp_path):
    rows = spark.createDataFrame([(i % 400, datetime(2020, 1, 1) + timedelta(days=i % 400)) for i in range(800)], "visit_id long, received_at timestamp_ntz")
    for part in range(2):
        rows.withColumn("part", F.lit(part)).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
    schema = rows.withColumn("part", F.lit(0)).schema
    drain(append_distinct(read_stream(spark, str(tmp_path / "source"), schema), str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert read_distinct(spark, str(tmp_path / "out"), schema).count() == 800
    assert len(list(Path(tmp_path / "out").rglob("*.parquet"))) <= 2 * 14 + 1
