"""Merging exports in file order, against a plain reading of the same files."""

import csv
import random
from mendtab.sources.exports import read_placed


def _write(path, rows):
    with open(path, "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(["id", "a.b", "note"])
        out.writerows(rows)
    return str(path)


def _plainly(files):
    first = {}
    for name, rows in files:
        for number, row in enumerate(rows, 1):
            row = tuple(None if v in ("", "NA") else v for v in row)
            if row[0] not in first:
                first[row[0]] = [name, number, 0, 0, row]
            else:
                first[row[0]][2] += 1
                first[row[0]][3] += first[row[0]][4] != row
    return first


def test_rows_of_a_large_file_are_stored_by_many_tasks(spark, tmp_path):
    path = _write(tmp_path / "large.csv", [(str(i), "x", "note") for i in range(4000)])
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        rows, _ = read_placed(spark, [path])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert rows.count() == 4000 and len(rows.inputFiles()) > 3
