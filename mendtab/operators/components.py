"""Connected components of a graph held as a table of links.

Every step is a grouped minimum and a join, so a node with very many neighbours is never gathered
in one task. Links are replaced by links to ever smaller nodes of the same component until each
component is a star around its smallest node; long chains shorten geometrically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.session import ensure_checkpoint_dir


def _nearest(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The smallest node that each ``a`` is linked with: ``(keys..., a, low)``."""
    return links.groupBy(*keys, "a").agg(F.min("b").alias("low"))


def _link_larger(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select(*keys, "a", "b").unionByName(links.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest(both, keys), [*keys, "a"]).where(F.col("b") > F.col("a"))
            .select(*keys, F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _link_smaller(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    low = _nearest(links, keys)
    moved = (links.join(low, [*keys, "a"]).where(F.col("b") > F.col("low"))
             .select(*keys, F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(low.select(*keys, "a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each node with the smallest node of its component: ``(keys..., node, label)``.

    ``edges`` has ``keys..., a, b``; components never span different keys. Self-links, repeated
    links and either direction are fine; links with a NULL end are ignored. The loop ends when a
    round changes no link, whatever the length of the longest chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = nodes.select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    proper = links.where(F.col("a") != F.col("b"))
    before = None
    while True:
        state = proper.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*keys, "a", "b")),
                           F.sum(F.xxhash64("b", "a", *keys) % 1_000_003)).first()
        if state == before or not state[0]:
            break
        before = state
        proper = _link_smaller(_link_larger(proper, keys), keys).checkpoint()
    stars = proper.select(*keys, F.col("a").alias("node"), F.col("b").alias("label"))
    roots = proper.select(*keys, F.col("b").alias("node"), F.col("b").alias("label"))
    alone = links.where(F.col("a") == F.col("b")).select(*keys, F.col("a").alias("node"), F.col("a").alias("label"))
    return (stars.unionByName(roots).unionByName(alone)
            .groupBy(*keys, "node").agg(F.min("label").alias("label")))
