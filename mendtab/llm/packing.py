"""Pack tokenized documents into sequences of one length by non-negative least squares.

Documents are cut into full windows and a remainder. From the histogram of remainders, repeat counts
are solved for all combinations of two or three lengths that fill a window exactly. Groups of pieces
then follow that plan in proportion, and what is left over is packed greedily, longest first.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from mendtab.llm.columns import map_batches
from mendtab.session import scratch_path

#: Pieces that one task packs together; enough for nearly full sequences.
GROUP_PIECES = 50_000
END_ID = 0


@cache
def tokenizer_of(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file, one for each worker process."""
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def cut_documents(docs: DataFrame, ranks_path: str, window: int) -> DataFrame:
    """Pieces of at most ``window`` ids: ``(doc_id, start, length, ids_crc32, doc_tokens)``.

    Each document's ids are followed by an end id. ``ids_crc32`` is the checksum of a piece's ids as
    little-endian 32-bit numbers. NULL texts are empty: just the end id.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        encode = tokenizer_of(ranks_path).encode_to_numpy
        rows: list[tuple[int, int, int, int, int]] = []
        for i, text in enumerate(columns["text"]):
            ids = np.append(encode(text.as_py() or "", disallowed_special=()), END_ID).astype("<u4")
            rows += [(i, k, min(window, len(ids) - k), zlib.crc32(ids[k:k + window]), len(ids))
                     for k in range(0, len(ids), window)]
        index, start, length, crc, total = zip(*rows, strict=True)
        return {"doc_id": columns["doc_id"].take(pa.array(index)), "start": list(start), "length": list(length),
                "ids_crc32": list(crc), "doc_tokens": list(total)}

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                       "start long, length long, ids_crc32 long, doc_tokens long")


def combinations(window: int) -> np.ndarray:
    """All ways to fill ``window`` with two or three lengths, the longest first; 0 where there is no third."""
    two = np.arange(window // 2, 0, -1)
    pairs = np.stack([window - two, two, 0 * two], axis=1)
    a, b = np.meshgrid(np.arange(1, window), np.arange(1, window), indexing="ij")
    c = window - a - b
    whole = (a >= b) & (b >= c) & (c > 0)
    return np.concatenate([pairs, np.stack([a[whole], b[whole], c[whole]], axis=1)])


def solve(histogram: np.ndarray, window: int, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and non-negative repeat counts whose lengths come closest to ``histogram``.

    Accelerated projected gradient steps on the squared error; ``histogram[n]`` counts pieces of length n.
    """
    ways = combinations(window)
    ways = ways[((histogram[ways] > 0) | (ways == 0)).all(axis=1)]
    if not len(ways):
        return ways, np.zeros(0)

    def used(repeats: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(ways[:, k], repeats, window + 1) for k in range(3))
        out[0] = 0
        return out

    target = histogram.astype(float)
    target[0] = 0
    probe = np.ones(len(ways))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = used(probe)[ways].sum(axis=1)
        size = np.linalg.norm(probe)
        probe /= size
    repeats, ahead, pace = np.zeros(len(ways)), np.zeros(len(ways)), 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - (used(ahead) - target)[ways].sum(axis=1) / (1.05 * size))
        faster = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        ahead, repeats, pace = new + (pace - 1) / faster * (new - repeats), new, faster
    return ways[repeats > 0], repeats[repeats > 0]


def assign(lengths: np.ndarray, ways: np.ndarray, repeats: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each piece; full windows are sequences of their own."""
    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(window + 2)).tolist()
    shelves = [order[bounds[n]:bounds[n + 1]].tolist() for n in range(window + 1)]
    sequence[shelves[window]] = np.arange(len(shelves[window]))
    count = len(shelves[window])
    shelves[window] = []
    # Rounding running sums keeps the total of many small counts.
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(int)
    for way, times in zip(ways[whole > 0].tolist(), whole[whole > 0].tolist(), strict=True):
        parts = [n for n in way if n]
        for _ in range(times):
            if any(len(shelves[n]) < parts.count(n) for n in parts):
                break
            at = 0
            for n in parts:
                piece = shelves[n].pop()
                sequence[piece], offset[piece] = count, at
                at += n
            count += 1
    room: list[list[int]] = [[] for _ in range(window + 1)]  # sequences by free places
    for n in range(window, 0, -1):
        free = n
        for piece in shelves[n]:
            while free <= window and not room[free]:
                free += 1
            if free <= window:
                own = room[free].pop()
            else:
                own, free, count = count, window, count + 1
            sequence[piece], offset[piece] = own, window - free
            room[free - n].append(own)
            free = n
    return sequence, offset


def pack_documents(docs: DataFrame, ranks_path: str, window: int = 1024) -> DataFrame:
    """Pack all ids of ``docs`` into sequences of at most ``window`` ids.

    Returns the pieces of :func:`cut_documents` with ``sequence_id`` and ``offset``, the place in that
    sequence; pieces lie there without gaps. Only the last piece of a document is shorter than a window.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    cut_documents(docs, ranks_path, window).write.parquet(path)
    pieces = spark.read.parquet(path)
    found = pieces.groupBy("length").count().collect()  # a row for each length
    histogram = np.zeros(window + 1, np.int64)
    for row in found:
        histogram[row["length"]] = row["count"]
    total = int(histogram.sum())
    ways, repeats = solve(np.where(np.arange(window + 1) < window, histogram, 0), window)
    groups = max(1, -(-total // GROUP_PIECES))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["start", "doc_id", "ids_crc32"]).reset_index(drop=True)
        own, offset = assign(part["length"].to_numpy(), ways, repeats * (len(part) / total), window)
        return part.drop(columns="pack_group").assign(sequence_id=own * groups + part["pack_group"], offset=offset)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("pack_group")
    return pieces.select("*", group).groupBy("pack_group").applyInPandas(pack, schema + ", sequence_id long, offset long")
