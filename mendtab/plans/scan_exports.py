"""Cleaning a raw CSV export of MRI scans into a CSV beside it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtab.functions.dates import parse_with
from mendtab.functions.numbers import text_to_double, text_to_long
from mendtab.operators import cluster as C
from mendtab.operators.enforce import ForeignKey
from mendtab.operators.outliers import column_bound
from mendtab.plans.clean import TableRules, clean_table
from mendtab.policy import FLAG, IGNORE, SET_NULL, Policy
from mendtab.session import keep_table
from mendtab.sources.csv import read_csv_back, read_csv_text, write_cleaned

INTEGERS = ["scan_id", "patient_id", "visit_id", "t2_lesions", "gd_lesions"]
MEASURED = ["t2_lesions", "brain_volume_ml"]


def clean_scan_export(spark: SparkSession, path: str, patients: DataFrame, visits: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Clean the scans in a CSV file, write them beside it and return what was written.

    Columns are read by their known types, whatever a file happens to hold. Unknown patients and visits are flagged,
    implausible lesion counts and volumes become NULL, and field strengths get the spelling most used for them. Bounds
    and spellings come from the whole file. An earlier run's output is never overwritten.
    """
    text = read_csv_text(spark, path)
    scans = keep_table(text.withColumns({**{c: text_to_long(F.col(c)) for c in INTEGERS}, "brain_volume_ml": text_to_double(F.col("brain_volume_ml")),
                                         "scan_date": parse_with(F.col("scan_date"), ["yyyy-MM-dd"])}), "scans")
    spellings = C.summarize([("mri_scans", "field_strength", scans)])["summary"]
    rules = TableRules(
        foreign_keys=[ForeignKey("patient_id", patients, "patient_id", "patients"), ForeignKey("visit_id", visits, "visit_id", "visits")],
        date_columns=["scan_date"], bounds=[b for c in MEASURED if (b := column_bound(scans, c))],
        replacements=spellings.select("column_name", "value", F.col("canonical").alias("replacement")))
    policy = Policy(foreign_keys=FLAG, order=IGNORE, future_dates=IGNORE, duplicates=IGNORE, outliers=SET_NULL, nulls=IGNORE)
    cleaned = clean_table(scans, rules, policy)
    return read_csv_back(spark, write_cleaned(cleaned, path, run_time), cleaned.schema)
