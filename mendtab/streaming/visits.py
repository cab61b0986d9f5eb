"""Streaming checks of arriving visit rows.

The source is a folder of Parquet files read as an unbounded stream; results are appended to a
Parquet sink whose commit log, together with the checkpoint, writes every input row exactly once
across stops and restarts.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mendtab.functions.dates import parse_day_first
from mendtab.operators.enforce import ForeignKey, fk_flag

AS_OF = datetime(2025, 1, 1)
EDSS_RANGE = (0.0, 10.0)
#: Partition column of stored rows: the month of their event time.
_MONTH = "event_month"


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Arriving Parquet files of ``source`` as a stream, a few files per micro-batch, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def flag_visit_rows(visits: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Row-local checks: end before start, dates after ``as_of``, edss outside [0, 10], missing keys.

    Each row is judged alone, so batch boundaries and arrival order never change a flag.
    """
    start, end = parse_day_first(F.col("start_date")), parse_day_first(F.col("end_date"))
    now = F.lit(as_of).cast("timestamp_ntz")
    edss = F.when(~F.isnan("edss"), F.col("edss"))
    lo, hi = EDSS_RANGE
    return visits.select(
        "visit_id", "received_at",
        F.coalesce(start > end, F.lit(False)).alias("SMALLER_THAN_VIOLATION"),
        (F.coalesce(start > now, F.lit(False)) | F.coalesce(end > now, F.lit(False))).alias("FUTURE_DATE_FLAG"),
        F.coalesce((edss < lo) | (edss > hi), F.lit(False)).alias("OUTLIER_FLAG"),
        (F.col("patient_id").isNull() | start.isNull() | end.isNull()).alias("NULL_FLAG"))


def _with_month(rows: DataFrame, event_time: str) -> DataFrame:
    return rows.withColumn(_MONTH, F.coalesce(F.date_format(event_time, "yyyy-MM"), F.lit("none")))


def read_distinct(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The rows stored by :func:`append_distinct`."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(_MONTH, T.StringType())])).parquet(output).drop(_MONTH)


def append_distinct(rows: DataFrame, output: str, checkpoint: str, event_time: str = "received_at") -> StreamingQuery:
    """Store each distinct row of a stream once (all columns equal, NULL equal to NULL), however late it comes.

    Copies share their event time, and the output is partitioned by its month. A batch is therefore
    compared only with stored rows of its own months: with copies at most 7 days apart these are one or two
    recent partitions, and nothing else is kept. Rows of one month are written together, so that each batch
    adds few files, however many tasks it has. Rows that come later still, which a watermark would lose,
    read their older partition. A batch that is repeated after a failure finds its own rows stored.
    """
    schema = rows.schema
    spark = rows.sparkSession
    _with_month(spark.createDataFrame([], schema), event_time).write.mode("append").partitionBy(_MONTH).parquet(output)
    stored_schema = T.StructType([*schema.fields, T.StructField(_MONTH, T.StringType())])

    def store(batch: DataFrame, _: int) -> None:
        new = _with_month(batch.distinct(), event_time).persist()
        try:
            months = [r[0] for r in new.select(_MONTH).distinct().collect()]
            known = batch.sparkSession.read.schema(stored_schema).parquet(output).where(F.col(_MONTH).isin(months)).alias("known")
            same = F.lit(True)
            for c in stored_schema.names:
                same = same & F.col(f"new.`{c}`").eqNullSafe(F.col(f"known.`{c}`"))
            unseen = new.alias("new").join(known, same, "left_anti")
            unseen.hint("rebalance", F.col(_MONTH)).write.mode("append").partitionBy(_MONTH).parquet(output)
        finally:
            new.unpersist()

    return (rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def fk_check_visit_rows(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Flag visits whose non-NULL patient_id is unknown, by a stream-static join to patient ids."""
    out = fk_flag(visits, [ForeignKey("patient_id", patients, "patient_id", "patients")])
    return out.select("visit_id", "received_at", "patient_id", "FOREIGN_KEY_VIOLATION", "FOREIGN_KEY_VIOLATION_INFO")


def append_to(df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, committing progress to ``checkpoint``."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", output))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` to process everything, then raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_until_first_commit(query: StreamingQuery, timeout_s: float = 300.0) -> int:
    """Let a running stream commit at least one batch with rows, then stop it; returns batches seen."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if done:
            query.stop()
            return len(done)
        if not query.isActive:
            break
        time.sleep(0.2)
    query.stop()
    raise TimeoutError("no batch was committed in time")
