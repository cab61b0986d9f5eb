"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and grouping.

Every shingle ranks all registers of a signature in its own pseudo-random order and offers each
register its rank plus a fraction. Ranks of one shingle never repeat, which gives lower variance
than independent hashes, and a text is done once every register holds a rank that later ones can't
beat. Texts that agree in a band of registers are candidates.

A group of near copies may hold a large part of all texts, so pairs within a band's bucket aren't
listed. Texts are first compared with one leader of each bucket, some times over with other leaders;
only texts that this leaves in different groups are compared with each other. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import map_batches, raw, scramble, shingles, slices, words
from mendtab.operators.components import connected_components
from mendtab.session import scratch_path

REGISTERS = 256
#: 42 bands of 6 registers: a pair at similarity 0.8 misses all of them 3 times in a million.
BANDS, BAND_SIZE = 42, 6
_EMPTY = np.uint64((1 << 64) - 1)
#: Shingle codes are kept to 48 bits: two of a thousand shingles share one in 1 of 500 million texts.
CODE_BYTES = 6
#: Places of candidates go to all tasks up to this number (some 100 MB), else texts are joined by a shuffle.
MAX_SENT_ROWS = 2_000_000
#: Members compared with one copy of their leader.
CELL = 250
#: Members of a bucket in one block.
BLOCK = 1000


def signatures(elements: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """SuperMinHash signatures of ``n_sets`` sets of 64-bit ``elements``; ``owner`` is each one's set."""
    best = np.full(n_sets * REGISTERS, _EMPTY, np.uint64)
    mixed = scramble(elements ^ np.uint64(0xA0761D6478BD642F))
    first, step = mixed >> np.uint64(56), (mixed >> np.uint64(40)) | np.uint64(1)
    for rank in range(REGISTERS):
        # An odd step visits all registers of a power of two, each once.
        register = (first + np.uint64(rank) * step) & np.uint64(REGISTERS - 1)
        fraction = scramble(elements + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & int(_EMPTY))) >> np.uint64(8)
        np.minimum.at(best, owner * REGISTERS + register.astype(np.int64), np.uint64(rank << 56) | fraction)
        open_sets = (best.reshape(n_sets, REGISTERS) == _EMPTY).any(axis=1)[owner]
        if not open_sets.any():
            break
        if not open_sets.all():
            elements, owner, first, step = (x[open_sets] for x in (elements, owner, first, step))
    return best.reshape(n_sets, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature[:, :BANDS * BAND_SIZE].reshape(-1, BANDS, BAND_SIZE)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_SIZE):
        key = scramble(key * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, k])
    return key


def _sets(column: pa.Array, size: int) -> Iterator[tuple[list[np.ndarray], int]]:
    """Distinct shingle codes of each text, some texts at a time."""
    data, offsets = raw(column)
    for a, b in slices(offsets):
        found = words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)
        code, text = shingles(found, size)
        code = code & np.uint64((1 << 8 * CODE_BYTES) - 1)
        order = np.argsort(text, kind="stable")
        ends = np.cumsum(np.bincount(text, minlength=b - a))
        yield [np.unique(x) for x in np.split(code[order], ends[:-1])], b - a


def _pack(codes: np.ndarray) -> bytes:
    return codes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // CODE_BYTES, 8), np.uint8)
    out[:, :CODE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, CODE_BYTES)
    return out.view(np.uint64).ravel()


def describe(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)``: the size of each text's set, its digest and band keys.

    A text without words has an empty set: no digest and no bands.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        n, digest, bands = [], [], []
        for sets, n_texts in _sets(columns["text"], shingle_words):
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(n_texts), sizes)
            keys = band_keys(signatures(np.concatenate(sets), owner, n_texts)).view(np.int64)
            n += sizes.tolist()
            digest += [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            bands += [k if len(s) else None for k, s in zip(keys, sets, strict=True)]
        return {"doc_id": columns["doc_id"], "n_shingles": n, "digest": digest, "bands": bands}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets_in_cells(docs: DataFrame, cells: DataFrame, shingle_words: int) -> DataFrame:
    """``cells`` (doc_id and more columns) with ``codes``, the full shingle set of each row's document.

    Sets are made where the texts lie, and each goes straight to its cells: they are shuffled once.
    """
    fields = [c for c in cells.columns if c != "doc_id"]
    places = cells.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("places"))

    def run(columns: dict[str, pa.Array]) -> dict:
        return {"places": columns["places"],
                "codes": [_pack(s) for sets, _ in _sets(columns["text"], shingle_words) for s in sets]}

    if cells.count() <= MAX_SENT_ROWS:
        places = F.broadcast(places)
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(places, "doc_id").select("places", "text")
    found = map_batches(chosen, run, f"places {places.schema['places'].dataType.simpleString()}, codes binary")
    return found.where("length(codes) > 0").select(F.inline("places"), "codes")


def _similar_size(one: str, two: str, percent: int) -> Column:
    """The smaller set can hold at most all of the intersection: most hopeless pairs go by size alone."""
    return F.least(one, two) * 100 >= F.greatest(one, two) * percent


def _confirm(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the groups x and y of those ``pairs`` (member, leader, x, y) that are similar enough.

    A leader's members are dealt to cells, each with a copy of the leader, which comes first.
    """
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("cells"))
    members = pairs.join(sizes, "leader").select(
        F.col("member").alias("doc_id"), "leader", F.pmod(F.xxhash64("member"), "cells").cast("int").alias("cell"), "x", "y")
    leaders = sizes.select(F.col("leader").alias("doc_id"), "leader", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"),
                           F.lit(None).cast("long").alias("x"), F.lit(None).cast("long").alias("y"))
    rows = (_sets_in_cells(docs, members.unionByName(leaders).checkpoint(), shingle_words)
            .repartition("leader", "cell").sortWithinPartitions("leader", "cell", F.col("x").asc_nulls_first()))
    last: dict = {"cell": None, "sets": []}  # the leader seen last: its members may lie in the next batch

    def run(columns: dict[str, pa.Array]) -> dict:
        links = []
        for leader, cell, x, y, codes in zip(*(columns[c].to_pylist() for c in ("leader", "cell", "x", "y")),
                                             columns["codes"], strict=True):
            own = _unpack(codes.as_py())
            if x is None:
                if last["cell"] != (leader, cell):
                    last.update(cell=(leader, cell), sets=[])
                last["sets"].append(own)
            elif last["cell"] == (leader, cell):
                for other in last["sets"]:
                    either = len(np.union1d(own, other))
                    if 100 * (len(own) + len(other) - either) >= percent * either:
                        links.append((x, y))
                        break
        return {"a": [max(x) for x in links], "b": [min(x) for x in links]}

    return map_batches(rows, run, "a long, b long").distinct()


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (a, label) after each linked group took the smallest label next to it, and that one's.

    Longer chains keep several labels; texts of one group are then compared once more than needed.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    next_low = low.toDF("low", "lower")
    target = low.join(next_low, "low", "left").select(F.col("a").alias("label"), F.coalesce("lower", "low").alias("low"))
    return labels.join(target, "label", "left").select("a", F.coalesce("low", "label").alias("label")).checkpoint()


def _placed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one group yet: ``(key, a, size, label)``."""
    placed = members.select("key", "a", "size").join(labels, "a")
    mixed = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return placed.join(mixed.select("key"), "key").checkpoint()


def _left_to_compare(placed: DataFrame) -> tuple[int, int]:
    """Rows of ``placed``, which a turn of leaders reads, and about how many sets a comparison in blocks would copy."""
    groups = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    buckets = groups.groupBy("key").agg(F.sum("n").alias("n"), F.max("n").alias("largest"))
    found = buckets.agg(F.sum("n"), F.sum((F.col("n") - F.col("largest")) * F.ceil(F.col("n") / BLOCK))).first()
    return found[0] or 0, int(found[1] or 0)


def _with_leaders(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of each member and its bucket's leader of this turn, a pseudo-random member, if their groups differ."""
    order = F.xxhash64("a", "key", F.lit(turn))
    leaders = placed.groupBy("key").agg(F.min_by(F.struct("a", "size", "label"), order).alias("leader"))
    return (placed.join(leaders, "key").where("label != leader.label").where(_similar_size("size", "leader.size", percent))
            .select(F.col("a").alias("member"), F.col("leader.a").alias("leader"), F.col("label").alias("x"),
                    F.col("leader.label").alias("y")).distinct())


def _blocks(rows: DataFrame, kind: int) -> DataFrame:
    """Deal the rows (key, a, label) of each key to blocks, and each two blocks to one cell."""
    sizes = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("a"), "blocks").cast("int").alias("own")
    return (rows.join(sizes, "key").select("key", "a", "label", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select(F.col("a").alias("doc_id"), F.lit(kind).alias("kind"), "key", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "label"))


def _compare_rest(placed: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the groups of all members of a bucket that are similar enough.

    The texts of a bucket's largest group may fill many buckets. They are compared with the others
    once for the group, not for each bucket; the others meet in their buckets. Sets are compared in
    place: no pair becomes a row, and no task gets more than two blocks at once.
    """
    counts = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("top"))
    ranked = placed.join(largest, "key").select("key", "a", "label", "top").checkpoint()
    around = ranked.select(F.col("top").alias("key"), "a", "label").distinct()
    others = ranked.where("label != top").select("key", "a", "label")
    several = others.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    cells = _blocks(around, 0).unionByName(_blocks(others.join(several.select("key"), "key"), 1)).checkpoint()

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        labels = cell["label"].to_numpy()
        sets = [_unpack(x) for x in cell["codes"]]
        size = np.array([len(x) for x in sets])
        names, number = np.unique(np.concatenate(sets), return_inverse=True)
        starts, held = np.cumsum(size) - size, np.zeros(len(names), np.int64)
        kinds, counts = np.unique(labels, return_counts=True)
        found = set()
        # The largest group is only compared by the others.
        for u in np.flatnonzero(labels != kinds[counts.argmax()]).tolist():
            mine = number[starts[u]:starts[u] + size[u]]
            held[mine] = 1
            both = np.add.reduceat(held[number], starts)
            held[mine] = 0
            hits = (100 * both >= percent * (size[u] + size - both)) & (labels != labels[u])
            found |= {(max(labels[u], x), min(labels[u], x)) for x in np.unique(labels[hits]).tolist()}
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return (_sets_in_cells(docs, cells, shingle_words).groupBy("kind", "key", "low", "high")
            .applyInPandas(compare, "a long, b long").distinct())


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more, directly or through others.

    Returns ``(doc_id, n_shingles, component_id)`` for each row. ``component_id`` is the smallest id of
    the group. Words ignore the case of A-Z. A text of fewer than ``shingle_words`` words is one
    shingle; texts without words (or NULL) are linked with nothing. Rows that repeat a doc_id count as
    one document. A row without a doc_id joins the group of a text with the same shingles, else its
    ``component_id`` is NULL.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shingles")
    describe(docs, shingle_words).write.parquet(path)
    table = spark.read.parquet(path)

    # Texts with equal sets are one node, named by its smallest id.
    nodes = table.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))
    banded = (table.join(nodes, "digest").where("doc_id = node")
              .select("node", F.col("n_shingles").cast("int").alias("size"), F.explode("bands").alias("key")))
    crowded = (banded.groupBy("key").agg(F.min(F.struct("node", "size")).alias("first"), F.max("node").alias("top"))
               .where("first.node < top").select("key", "first"))
    members = banded.join(crowded, "key").select("key", F.col("node").alias("a"), "size", "first").checkpoint()

    shared = (members.where("a != first.node").where(_similar_size("size", "first.size", percent))
              .groupBy("a", F.col("first.node").alias("b")).agg(F.count(F.lit(1)).alias("shared")))
    nearest = shared.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
    pairs = nearest.select(F.col("a").alias("member"), F.col("b").alias("leader"), F.col("a").alias("x"), F.col("b").alias("y"))
    links = more = _confirm(pairs.checkpoint(), docs, shingle_words, percent).checkpoint()
    labels = members.select("a", F.col("a").alias("label")).distinct()
    # Other leaders join what is left of large groups, as long as that costs less than comparing it in blocks.
    turn, before = 0, None
    while True:
        labels = _merge(labels, more)
        placed = _placed(members, labels)
        rows, copies = _left_to_compare(placed)
        if not rows or before is not None and before - copies <= rows:
            break
        more = _confirm(_with_leaders(placed, turn, percent).checkpoint(), docs, shingle_words, percent).checkpoint()
        links, turn, before = links.unionByName(more), turn + 1, copies
    groups = connected_components(links.unionByName(_compare_rest(placed, docs, shingle_words, percent)))

    named = nodes.join(groups.toDF("node", "label"), "node", "left").select("digest", F.coalesce("label", "node").alias("component_id"))
    return (table.join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the document of smallest id of each group; rows that repeat an id all stay or all go."""
    groups = group_near_duplicates(docs, shingle_words, percent)
    gone = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
