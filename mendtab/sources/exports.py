"""Merging CSV exports of one table in the order of a manifest, by each row's position in its file."""

from __future__ import annotations

import os
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mendtab.session import keep_table
from mendtab.sources.csv import files_with_line_breaks, read_csv_text

# Where a row stands: its file's rank, the start of the piece of the file that a task read, and its rank there.
_PLACE = "__place"


def read_placed(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of several CSV files as text with their places, and the pieces in which the files were read.

    Places sort by file, in the order of ``paths``, then by position in the file. A path given twice counts once;
    a folder stands for its files by name. Files without line breaks inside fields are read in parallel pieces.
    The rows are stored once, since a later read could cut the files into other pieces, and by the tasks that
    read them, so that a large file is no single task. The table of pieces
    (``file_rank, file_name, piece, first_rank, n_before``) turns places into row numbers.
    """
    files = {path: sorted(spark.read.text(path).inputFiles()) for path in dict.fromkeys(paths)}
    ranks = {file: rank for rank, file in enumerate(dict.fromkeys(f for own in files.values() for f in own))}
    named = spark.createDataFrame([(f, r, unquote(os.path.basename(f))) for f, r in ranks.items()], "__file string, __rank int, file_name string")
    broken = files_with_line_breaks(spark, list(files))
    parts = []
    for multi_line in (False, True):
        own = [path for path, held in files.items() if multi_line != broken.isdisjoint(held)]
        if own:
            parts.append(read_csv_text(spark, own, multi_line).select(
                "*", F.input_file_name().alias("__file"), F.input_file_block_start().alias("__piece"), F.monotonically_increasing_id().alias("__row")))
    place = F.struct(F.col("__rank").alias("file_rank"), F.col("__piece").alias("piece"), F.col("__row").alias("rank"))
    rows = keep_table(reduce(DataFrame.unionByName, parts).join(F.broadcast(named), "__file").withColumn(_PLACE, place)
                      .drop("__file", "__piece", "__row", "__rank", "file_name"), "placed")
    sizes = rows.groupBy(f"{_PLACE}.file_rank", f"{_PLACE}.piece").agg(F.min(f"{_PLACE}.rank").alias("first_rank"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_rank").orderBy("piece")) - F.col("n")
    pieces = sizes.withColumn("n_before", before).join(named.withColumnRenamed("__rank", "file_rank"), "file_rank")
    return rows, pieces.select("file_rank", "file_name", "piece", "first_rank", "n_before")


def merge_exports(spark: SparkSession, manifest: str, keys: list[str], target: str) -> DataFrame:
    """Keep the first row of each key over all files of a manifest (one path per line), and say where it stood.

    The kept rows are written to ``target`` as one Parquet table of text columns. The result has one row per key
    (missing equals missing): ``file_name`` and ``row_number`` of the kept row, ``n_dropped``, the other rows of
    the key, and ``n_differing``, those of them that differ from the kept row in any column. All columns compare
    as exact text. Files added at the manifest's end change no kept row.

    Only keys, digests and places are grouped. Whole rows meet nothing but the keys that occur more than once.
    """
    paths = [path for r in spark.read.text(manifest).collect() if (path := r[0].strip())]
    rows, pieces = read_placed(spark, paths)
    columns = [c for c in rows.columns if c != _PLACE]
    content = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"}), 256)
    versions = (rows.select(*[F.col(f"`{k}`") for k in keys], content.alias("__content"), _PLACE).groupBy(*keys, "__content")
                .agg(F.min(_PLACE).alias(_PLACE), F.count(F.lit(1)).alias("__n")))
    firsts = keep_table(versions.groupBy(*keys).agg(F.min(_PLACE).alias(_PLACE), F.sum("__n").alias("__n"), F.min_by("__n", _PLACE).alias("__same")), "firsts")
    repeated = firsts.where("__n > 1").select(*[F.col(f"`{k}`").alias(f"__key{i}") for i, k in enumerate(keys)], F.col(_PLACE).alias("__first"))
    same_key = reduce(and_, [F.col(f"`{k}`").eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)])
    kept = rows.join(repeated, same_key, "left").where(F.col("__first").isNull() | (F.col("__first") == F.col(_PLACE)))
    kept.select(*[F.col(f"`{c}`") for c in columns]).write.parquet(target)
    stood = firsts.select("*", f"{_PLACE}.*").join(F.broadcast(pieces), ["file_rank", "piece"])
    return stood.select(*keys, "file_name", (F.col("n_before") + F.col("rank") - F.col("first_rank") + 1).alias("row_number"),
                        (F.col("__n") - 1).alias("n_dropped"), (F.col("__n") - F.col("__same")).alias("n_differing"))
