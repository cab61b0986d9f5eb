"""Fuzzy value clustering: group near-identical spellings of the same value.

Work is on distinct values, never rows. Values with identical bigram sets are collapsed before
pairing. Similar pairs come from an exact comparison of sets that share rare bigrams (or, for very
large dictionaries, MinHash bands), components from repeated relinking to smaller nodes,
and average-linkage clusters from a grouped pandas function per component; a component too large for
one task is clustered by many (:mod:`mendtab.operators.nearest_groups`).
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mendtab.functions.text import SIGNATURE_LENGTH, bigrams, jaccard, minhash, norm_key
from mendtab.operators import linkage
from mendtab.operators.components import connected_components
from mendtab.operators.linkage import cluster_block
from mendtab.operators.nearest_groups import link_groups
from mendtab.session import ensure_checkpoint_dir

K = ["table_name", "column_name"]
# Two values are similar when 20 x common bigrams > 13 x all bigrams (Jaccard above 0.65).
SIM_NUM, SIM_DEN = 13, 20
LINKAGE_CUT = 0.35
# Values of a block that one task clusters at most: its distances take 2 MB, its merges under a second.
MOST_IN_TASK = 500
# Bigram sets on each side of a comparison in one task.
CELL = 1000
PAIR_SCHEMA = "table_name string, column_name string, gid_a string, gid_b string, jaccard double"


def column_values(items: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Raw non-NULL values of the chosen text columns: ``(table_name, column_name, value)``."""
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                       F.col(f"`{c}`").cast("string").alias("value")).where(F.col("value").isNotNull())
             for t, c, df in items]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_dictionary(values: DataFrame) -> DataFrame:
    """Distinct raw values with row counts and normalised key; keys under 2 characters are left out."""
    return (values.groupBy(*K, "value").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("norm_key", norm_key(F.col("value")))
            .where(F.length("norm_key") >= 2))


def value_shingles(dictionary: DataFrame) -> DataFrame:
    return dictionary.select(*K, "value", bigrams(F.col("norm_key")).alias("grams"))


def value_signatures(shingles: DataFrame, length: int = SIGNATURE_LENGTH) -> DataFrame:
    return shingles.select(*K, "value", minhash(F.col("grams"), length).alias("signature"))


def _gid(grams: Column) -> Column:
    return F.concat_ws("\u0001", grams)


def gram_sets(shingles: DataFrame) -> DataFrame:
    """Distinct bigram sets per column: ``(table_name, column_name, gid, grams, n)``, n = |grams|."""
    return (shingles.select(*K, _gid(F.col("grams")).alias("gid"), "grams").dropDuplicates([*K, "gid"])
            .withColumn("n", F.size("grams")))


def _prefix_tokens(sets: DataFrame) -> DataFrame:
    """Each set's rarest grams: enough that any pair above the threshold shares one of them."""
    grams = sets.select(*K, "gid", "n", F.explode("grams").alias("gram"))
    freq = grams.groupBy(*K, "gram").agg(F.count(F.lit(1)).alias("df"))
    ranked = grams.join(freq, [*K, "gram"]).withColumn(
        "pos", F.row_number().over(Window.partitionBy(*K, "gid").orderBy("df", "gram")))
    prefix_len = F.col("n") - F.floor((F.lit(SIM_NUM) * F.col("n") + SIM_DEN - 1) / SIM_DEN) + 1
    return ranked.where(F.col("pos") <= prefix_len).select(*K, "gid", "n", "gram")


def _verify(cands: DataFrame, sets: DataFrame) -> DataFrame:
    a = sets.select(*K, F.col("gid").alias("gid_a"), F.col("grams").alias("ga"))
    b = sets.select(*K, F.col("gid").alias("gid_b"), F.col("grams").alias("gb"))
    inter = F.size(F.array_intersect("ga", "gb"))
    union = F.size("ga") + F.size("gb") - inter
    return (cands.join(a, [*K, "gid_a"]).join(b, [*K, "gid_b"])
            .where(F.lit(SIM_DEN) * inter > F.lit(SIM_NUM) * union)
            .select(*K, "gid_a", "gid_b", (inter / union).alias("jaccard")))


def _compare_in_cells(shingles: DataFrame, spanning: bool) -> DataFrame:
    """Pairs of similar bigram sets ``(gid_a, gid_b, jaccard)``, or only enough of them to hold groups together.

    Sets that share one of their rarest bigrams meet. A common bigram's sets are dealt to parts of about
    ``CELL`` sets, and each two parts meet in a task of their own.
    """
    cloudpickle.register_pickle_by_value(linkage)
    sets = gram_sets(shingles)
    tokens = _prefix_tokens(sets).join(sets.select(*K, "gid", "grams"), [*K, "gid"])
    parts = (tokens.groupBy(*K, "gram").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
             .select(*K, "gram", F.ceil(F.col("k") / CELL).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("gid"), "parts").cast("int").alias("own")
    dealt = (tokens.join(parts, [*K, "gram"]).select(*K, "gram", "gid", "grams", own, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    limit = SIM_NUM / SIM_DEN
    pairs = dealt.groupBy(*K, "gram", "low", "high").applyInPandas(lambda cell: linkage.similar_in_cell(cell, limit, spanning), PAIR_SCHEMA)
    return pairs.dropDuplicates([*K, "gid_a", "gid_b"])


def similar_set_pairs(shingles: DataFrame) -> DataFrame:
    """Exact pairs of distinct bigram sets above the threshold (prefix filtering, then comparison in cells)."""
    return _compare_in_cells(shingles, spanning=False)


def set_links(shingles: DataFrame) -> DataFrame:
    """Some similar pairs of bigram sets, with the same connected components as all of them."""
    return _compare_in_cells(shingles, spanning=True)


def banded_set_pairs(shingles: DataFrame, bands: int = 32, rows_per_band: int = 4) -> DataFrame:
    """Approximate pairs of bigram sets through MinHash banding; every pair returned is verified exactly.

    With 32 bands of 4 hashes a pair at Jaccard 0.65 collides in some band with probability
    above 0.99.
    """
    sets = gram_sets(shingles)
    sig = sets.select(*K, "gid", minhash(F.col("grams"), bands * rows_per_band).alias("sig"))
    banded = sig.select(*K, "gid", F.posexplode(F.array(*[
        F.xxhash64(*[F.col("sig")[band * rows_per_band + r] for r in range(rows_per_band)])
        for band in range(bands)])).alias("band", "bucket"))
    a = banded.select(*K, "band", "bucket", F.col("gid").alias("gid_a"))
    b = banded.select(*K, "band", "bucket", F.col("gid").alias("gid_b"))
    cands = (a.join(b, [*K, "band", "bucket"]).where(F.col("gid_a") < F.col("gid_b"))
             .select(*K, "gid_a", "gid_b").distinct())
    return _verify(cands, sets)


def _expand_pairs(set_pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Turn set pairs into value pairs, adding pairs of values that share one bigram set."""
    members = shingles.select(*K, "value", _gid(F.col("grams")).alias("gid"))
    ma = members.select(*K, F.col("gid").alias("gid_a"), F.col("value").alias("va"))
    mb = members.select(*K, F.col("gid").alias("gid_b"), F.col("value").alias("vb"))
    cross = (set_pairs.join(ma, [*K, "gid_a"]).join(mb, [*K, "gid_b"])
             .select(*K, F.least("va", "vb").alias("value_a"), F.greatest("va", "vb").alias("value_b"), "jaccard"))
    sa = members.select(*K, "gid", F.col("value").alias("value_a"))
    sb = members.select(*K, "gid", F.col("value").alias("value_b"))
    same = (sa.join(sb, [*K, "gid"]).where(F.col("value_a") < F.col("value_b"))
            .select(*K, "value_a", "value_b", F.lit(1.0).alias("jaccard")))
    return cross.unionByName(same)


def similar_pairs(shingles: DataFrame, approximate: bool = False) -> DataFrame:
    """Unordered pairs of distinct values (value_a < value_b) with bigram Jaccard above 0.65."""
    set_pairs = banded_set_pairs(shingles) if approximate else similar_set_pairs(shingles)
    return _expand_pairs(set_pairs, shingles)


def similarity_blocks(shingles: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Connected components (two or more values) of the similar-pairs graph.

    ``block_id`` is the smallest value of the component. Components are found on bigram sets and
    expanded to the values that share them.
    """
    set_pairs = set_links(shingles) if pairs is None else pairs
    comps = connected_components(set_pairs.select(*K, F.col("gid_a").alias("a"), F.col("gid_b").alias("b")), K)
    members = shingles.select(*K, "value", _gid(F.col("grams")).alias("gid"))
    # Values that share one bigram set form a component even without an edge to another set.
    shared = (members.groupBy(*K, "gid").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
              .select(*K, F.col("gid").alias("node"), F.col("gid").alias("label")))
    labels = comps.unionByName(shared.join(comps.select(*K, "node"), [*K, "node"], "left_anti"))
    joined = members.join(labels.withColumnRenamed("node", "gid"), [*K, "gid"])
    block = joined.groupBy(*K, "label").agg(F.min("value").alias("block_id"))
    return joined.join(block, [*K, "label"]).select(*K, "value", "block_id")


CLUSTER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("block_id", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("cluster_id", T.StringType()), T.StructField("distance", T.DoubleType()),
])


def cluster_values(shingles: DataFrame, blocks: DataFrame | None = None, threshold: float = LINKAGE_CUT,
                   most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Average-linkage clusters (2+ members) within each block: ``value, cluster_id, distance``.

    Each raw value is one point whatever its row count; distances are recomputed from the bigram
    sets inside the block, so non-edges count towards the means. Blocks of more than ``most_in_task``
    values are spread over tasks; they follow the same rule, but may settle ties in another order.
    """
    blocks = similarity_blocks(shingles) if blocks is None else blocks
    # Ship the small linkage module with the function, so executors need no installed package.
    cloudpickle.register_pickle_by_value(linkage)
    points = blocks.join(shingles.select(*K, "value", "grams"), [*K, "value"]).select(*K, "block_id", "value", "grams")
    large = (blocks.groupBy(*K, "block_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_in_task).drop("n"))
    spread = not large.isEmpty()
    in_task = points.join(large, [*K, "block_id"], "left_anti") if spread else points
    clusters = (in_task.groupBy(*K, "block_id")
                .applyInPandas(lambda pdf: cluster_block(pdf, threshold), CLUSTER_SCHEMA)
                .drop("block_id"))
    return clusters.unionByName(_cluster_large(points.join(large, [*K, "block_id"]), threshold)) if spread else clusters


def _cluster_large(points: DataFrame, threshold: float) -> DataFrame:
    """Clusters of blocks that are too large for one task, from their distinct bigram sets."""
    members = points.withColumns({"block": F.concat_ws("\u0001", *K, "block_id"), "gid": _gid(F.col("grams"))}).checkpoint()
    sets = (members.groupBy("block", "gid").agg(F.first("grams").alias("grams"), F.count(F.lit(1)).alias("weight"))
            .withColumn("point", F.monotonically_increasing_id()).checkpoint())
    found = (members.join(sets.select("block", "gid", "point"), ["block", "gid"])
             .join(link_groups(sets, threshold), "point").select(*K, "value", "group", "distance"))
    named = found.groupBy(*K, "group").agg(F.min("value").alias("cluster_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(named, [*K, "group"]).select(*K, "value", "cluster_id", "distance")


def cluster_summary(dictionary: DataFrame, clusters: DataFrame) -> DataFrame:
    """Members with row counts, the elected replacement, its dominance % and the mean distance."""
    members = clusters.join(dictionary.select(*K, "value", "n_rows"), [*K, "value"])
    per = members.groupBy(*K, "cluster_id").agg(
        F.min_by("value", F.struct(-F.col("n_rows"), F.col("value"))).alias("canonical"),
        F.max("n_rows").alias("top"), F.sum("n_rows").alias("total"))
    return (members.join(per, [*K, "cluster_id"])
            .select(*K, "cluster_id", "value", "n_rows", "canonical",
                    F.round(F.lit(100.0) * F.col("top") / F.col("total"), 2).alias("dominance"),
                    F.round("distance", 4).alias("distance")))


def summarize(items: list[tuple[str, str, DataFrame]]) -> dict[str, DataFrame]:
    """Run the whole clustering for the chosen columns; returns every intermediate table."""
    return summarize_values(column_values(items))


def summarize_values(values: DataFrame) -> dict[str, DataFrame]:
    """:func:`summarize` for values that are already listed (``table_name, column_name, value``)."""
    ensure_checkpoint_dir(values.sparkSession)
    # Each table is written to the checkpoint folder: later steps reuse it without recomputing the
    # lineage, and it survives the loss of an executor.
    dictionary = value_dictionary(values).checkpoint()
    shingles = value_shingles(dictionary).checkpoint()
    blocks = similarity_blocks(shingles).checkpoint()
    clusters = cluster_values(shingles, blocks).checkpoint()
    summary = cluster_summary(dictionary, clusters).checkpoint()
    return {"dictionary": dictionary, "shingles": shingles, "blocks": blocks, "clusters": clusters, "summary": summary}


def cluster_table(summary: DataFrame) -> DataFrame:
    """One row per cluster: canonical, member and row counts, dominance and distance."""
    return summary.groupBy(*K, "cluster_id").agg(
        F.first("canonical").alias("canonical"), F.count(F.lit(1)).alias("n_members"),
        F.sum("n_rows").alias("n_rows"), F.first("dominance").alias("dominance"),
        F.first("distance").alias("distance"))


def rank_clusters(summary: DataFrame) -> DataFrame:
    """Review order per column: rounded distance descending, dominance ascending, cluster_id."""
    w = Window.partitionBy(*K).orderBy(F.round("distance", 1).desc(), F.col("dominance").asc(),
                                       F.col("cluster_id").asc())
    return cluster_table(summary).withColumn("review_rank", F.row_number().over(w))


def filter_clusters(ranked: DataFrame, max_dominance: float = 100.0) -> DataFrame:
    """Hide clusters whose replacement already holds at least ``max_dominance`` % of their rows."""
    return ranked.where(F.col("dominance") < F.lit(max_dominance))
