"""City spellings matched to official names, against comparing all of them."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mendtab.functions.text import norm_key
from mendtab.operators.known_names import match_names


def _plainly(spark, spellings, names):
    values = sorted({*spellings, *names} - {None})
    keys = dict(spark.createDataFrame([(v,) for v in values], "v string").select("v", norm_key(F.col("v"))).collect())
    grams = {v: {k[i:i + 2] for i in range(len(k) - 1)} for v, k in keys.items()}
    out = {}
    for v, n in Counter(x for x in spellings if x is not None).items():
        found = []
        for name in {*names} - {None}:
            common, total = len(grams[v] & grams[name]), len(grams[v] | grams[name])
            if 20 * common > 13 * total:
                found.append((-common / total, name != v, name))
        out[v] = (n, min(found)[2], -min(found)[0]) if found else (n, None, None)
    return out


def test_names_of_all_kinds(spark):
    names = ["Nordstadt", "nordstadt", "Nord-Stadt", "Süd am See", "A", "", None, "Weststadt", "Nordstad", "ab"]
    spellings = [*names, "NORDSTADT ", "Norstadt", "Sud am See", "a", "?", "sued see", "Weststadtt", "Oststadt", "ab", "a b", None]
    got = match_names(spark.createDataFrame([(x,) for x in spellings], "city string"), spark.createDataFrame([(x,) for x in names], "name string"))
    assert {r.value: tuple(r)[1:] for r in got.collect()} == _plainly(spark, spellings, names)
