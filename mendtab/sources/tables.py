"""Named table sets stored as one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables of a patient registry export, in load order.
REGISTRY_TABLES = ["centers", "patients", "visits", "relapses", "treatments", "mri_scans", "value_reviews"]
# The registry tables that carry patient data (no review decisions).
DATA_TABLES = REGISTRY_TABLES[:-1]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_table_set(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Load ``<folder>/<name>.parquet`` for each name, keeping the given order."""
    return {name: read_table(spark, folder, name) for name in (names or REGISTRY_TABLES)}
