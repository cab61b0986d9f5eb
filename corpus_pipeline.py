"""From raw documents to packed training sequences, in five stages that each write their result.

Run it with ``run(spark, folder)``; the folder holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtab.llm.credentials import mask_credentials
from mendtab.llm.line_dedup import dedup_lines_but_first
from mendtab.llm.near_duplicates import drop_near_duplicates
from mendtab.llm.packing import pack_documents
from mendtab.llm.quality_rules import keep_good_documents
from mendtab.session import scratch_path


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted anew where there is one."""
    return docs.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in columns else {}).select(*columns)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each line that ten or more of them share kept in the first only; texts left empty go."""
    kept = dedup_lines_but_first(docs, min_docs=10).where("length(text) > 0 OR n_dropped = 0")
    return _recounted(kept, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def hide_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials masked in their texts."""
    return _recounted(mask_credentials(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), window=1024)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("credentials", hide_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
