"""Matching spellings to a list of known names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.functions.text import bigrams, norm_key
from mendtab.operators.cluster import SIM_DEN, SIM_NUM
from mendtab.session import keep_table


def _rarest(values: DataFrame, frequency: DataFrame, tag: str) -> DataFrame:
    """``(value, grams)`` with the rarest bigrams of each value: any two similar values share one of them."""
    size = F.size("grams")
    kept = size - F.ceil(F.lit(SIM_NUM) * size / SIM_DEN) + 1
    ordered = (values.select("value", "grams", F.explode("grams").alias("gram")).join(frequency, "gram")
               .groupBy("value", "grams").agg(F.array_sort(F.collect_list(F.struct("n", "gram"))).alias("ranked")))
    rare = F.transform(F.slice("ranked", F.lit(1), kept.cast("int")), lambda r: r.gram)
    return ordered.select(F.col("value").alias(f"{tag}"), F.col("grams").alias(f"{tag}_grams"), F.explode(rare).alias("gram"))


def match_names(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """``(value, n_rows, name, similarity)``: each distinct spelling with its rows and the known name most like it.

    Both tables have one text column. Similarity is the share of common bigrams in all bigrams of the normalised
    keys; a name matches above 0.65. Of equally similar names the spelling itself wins, then the smallest by code
    point. Spellings that no name matches, such as those whose key has under two characters, have NULL.
    Only values that share one of their rarest bigrams are compared.
    """
    # Stored, so that keys are made once for each spelling: filters on them would otherwise move down to every row.
    given = keep_table(spellings.select(F.col(spellings.columns[0]).alias("value")).where("value IS NOT NULL")
                       .groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")), "spellings")
    known = names.select(F.col(names.columns[0]).alias("value")).where("value IS NOT NULL").distinct()
    sets = [df.select("value", bigrams(norm_key(F.col("value"))).alias("grams")).where(F.size("grams") > 0) for df in (given, known)]
    frequency = sets[0].unionByName(sets[1]).select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    common = F.size(F.array_intersect("spelling_grams", "name_grams"))
    total = F.size("spelling_grams") + F.size("name_grams") - common
    pairs = (_rarest(sets[0], frequency, "spelling").join(_rarest(sets[1], frequency, "name"), "gram")
             .where(SIM_DEN * common > SIM_NUM * total).select("spelling", "name", (common / total).alias("similarity")))
    best = pairs.groupBy("spelling").agg(F.min_by(F.struct("name", "similarity"), F.struct(-F.col("similarity"), F.col("name") != F.col("spelling"), "name")).alias("best"))
    return given.join(best, F.col("value") == F.col("spelling"), "left").select("value", "n_rows", "best.name", "best.similarity")
