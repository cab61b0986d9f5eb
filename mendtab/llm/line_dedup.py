"""Remove lines that many documents share, with an index that documents can join and leave.

The index has two parts. An exact table counts the documents that hold each line. Sharded cuckoo
filters hold the lines counted often enough, so that a pass over texts needs no join: the filters go
to all tasks while they are small, and the few keys that a filter takes for common by mistake are
found beforehand from the exact table. Filters too large to send give way to a join with the table.

A line's key ignores ASCII white space at both ends and the case of A-Z. Lines with an empty key
are always kept. Each row counts as one document, whatever its id.
"""

from __future__ import annotations

import struct
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import map_batches
from mendtab.llm.cuckoo import CuckooFilter
from mendtab.session import ensure_checkpoint_dir, scratch_path

#: Filters are sent to all tasks up to this total size: about 25 million common lines.
MAX_SENT_BYTES = 128 << 20
SHARDS = 64
_KEY = np.dtype([("low", "<i8"), ("high", "<i8")])


@dataclass
class LineIndex:
    """``counts``: (low, high, n_docs) for each line key; ``filters``: (shard, data) of common keys."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int


def line_keys(text: bytes | None) -> list[bytes]:
    """A 128-bit digest for each line of a text; empty for a blank line."""
    return [xxhash.xxh3_128_digest(k) if (k := line.strip().lower()) else b"" for line in (text or b"").split(b"\n")]


def _arrays(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), _KEY)


def _count_batch(columns: dict[str, pa.Array]) -> dict:
    found: Counter[bytes] = Counter()
    for text in columns["text"].cast(pa.binary()):
        found.update(set(line_keys(text.as_py())))
    found.pop(b"", None)
    keys = _arrays(list(found))
    return {"low": pa.array(keys["low"]), "high": pa.array(keys["high"]), "n": list(found.values())}


def count_lines(docs: DataFrame) -> DataFrame:
    """How many documents hold each line: ``(low, high, n_docs)``, the key's two halves and the count."""
    partial = map_batches(docs.select("text"), _count_batch, "low long, high long, n long")
    return partial.groupBy("low", "high").agg(F.sum("n").alias("n_docs"))


def _first_batch(columns: dict[str, pa.Array]) -> dict:
    found: dict[bytes, list] = {}
    for doc_id, text in zip(columns["doc_id"].to_pylist(), columns["text"].cast(pa.binary()), strict=True):
        for key in set(line_keys(text.as_py())):
            known = found.setdefault(key, [0, doc_id])
            known[0] += 1
            if known[1] is None or (doc_id is not None and doc_id < known[1]):
                known[1] = doc_id
    found.pop(b"", None)
    keys, (n, first) = _arrays(list(found)), zip(*found.values(), strict=True) if found else ((), ())
    return {"low": pa.array(keys["low"]), "high": pa.array(keys["high"]), "n": list(n), "first_id": list(first)}


def count_lines_and_holders(docs: DataFrame) -> DataFrame:
    """:func:`count_lines` with ``first_id``, the smallest ``doc_id`` that holds the line."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    partial = map_batches(docs.select("doc_id", "text"), _first_batch, f"low long, high long, n long, first_id {kind}")
    return partial.groupBy("low", "high").agg(F.sum("n").alias("n_docs"), F.min("first_id").alias("first_id"))


def _shard() -> F.Column:
    return F.pmod("high", F.lit(SHARDS)).cast("int").alias("shard")


def _build_filter(keys: pd.DataFrame) -> pd.DataFrame:
    made = CuckooFilter.of(keys["low"].to_numpy().view(np.uint64))
    return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "data": [made.to_bytes()]})


def build_index(docs: DataFrame, min_docs: int = 10) -> LineIndex:
    """Index all lines of ``docs``; those found in ``min_docs`` documents or more are common."""
    ensure_checkpoint_dir(docs.sparkSession)
    return _index_of(count_lines(docs).checkpoint(), min_docs)


def _index_of(counts: DataFrame, min_docs: int) -> LineIndex:
    common = counts.where(F.col("n_docs") >= min_docs).select(_shard(), "low").distinct()
    filters = common.groupBy("shard").applyInPandas(_build_filter, "shard int, data binary").checkpoint()
    return LineIndex(counts, filters, min_docs)


def _change_filter(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    shard = (old if len(old) else changes)["shard"].iloc[0]
    made = CuckooFilter.from_bytes(old["data"].iloc[0]) if len(old) else CuckooFilter.of(np.zeros(0, np.uint64))
    gone = changes.loc[~changes["common"], "low"].to_numpy().view(np.uint64)
    new = changes.loc[changes["common"], "low"].to_numpy().view(np.uint64)
    made.delete(gone)
    if len(new) and not made.insert(new):
        return pd.DataFrame({"shard": [shard], "data": [None]})
    return pd.DataFrame({"shard": [shard], "data": [made.to_bytes()]})


def change_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after documents have joined or left; undoing a change gives the earlier results again.

    Only lines whose count crosses the limit touch the filters. Removing documents that were never
    added leaves counts below zero, which is reported as an error.
    """
    parts = [count_lines(docs).withColumn("n_docs", F.col("n_docs") * sign)
             for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
    delta = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    old = F.sum(F.when(~F.col("new"), F.col("n_docs")).otherwise(0)).alias("before")
    both = index.counts.withColumn("new", F.lit(False)).unionByName(delta.withColumn("new", F.lit(True)))
    merged = both.groupBy("low", "high").agg(old, F.sum("n_docs").alias("n_docs")).checkpoint()
    if merged.where("n_docs < 0").limit(1).count():
        raise ValueError("documents were removed that the index doesn't hold")
    # Two keys of a shard may share the half that the filter stores: it stays while one is common.
    halves = merged.groupBy(_shard(), "low").agg((F.max("before") >= index.min_docs).alias("was"),
                                                 (F.max("n_docs") >= index.min_docs).alias("common"))
    changes = halves.where("was != common").select("shard", "low", "common")
    filters = (index.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
               .applyInPandas(_change_filter, "shard int, data binary").checkpoint())
    counts = merged.where("n_docs > 0").select("low", "high", "n_docs")
    full = filters.where("data IS NULL").select("shard")
    common = counts.where(F.col("n_docs") >= index.min_docs).select(_shard(), "low").distinct().join(full, "shard")
    rebuilt = common.groupBy("shard").applyInPandas(_build_filter, "shard int, data binary")
    return LineIndex(counts, filters.where("data IS NOT NULL").unionByName(rebuilt), index.min_docs)


class _Filters:
    """All shards' filters and the keys that they take for common by mistake."""

    def __init__(self, shards: dict[int, bytes]) -> None:
        self.shards = {k: CuckooFilter.from_bytes(v) for k, v in shards.items()}
        self.mistaken: set[tuple[int, int]] = set()

    def hits(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        shard = high % SHARDS
        out = np.zeros(len(low), bool)
        for k in np.unique(shard).tolist():
            if k in self.shards:
                own = np.flatnonzero(shard == k)
                out[own] = self.shards[k].contains(low[own].view(np.uint64))
        if self.mistaken:
            for i in np.flatnonzero(out).tolist():
                out[i] = (int(low[i]), int(high[i])) not in self.mistaken
        return out


def _spared(columns: dict[str, pa.Array], n: int) -> list[set[bytes]]:
    """Keys of the common lines that each text keeps: those in the column ``__spared_lines``, if there is one."""
    if "__spared_lines" not in columns:
        return [set()] * n
    return [{struct.pack("<qq", k["low"], k["high"]) for k in own or []} for own in columns["__spared_lines"].to_pylist()]


def _keep(text: bytes | None, common: list[bool]) -> tuple[int, int, bytes]:
    lines = (text or b"").split(b"\n")
    dropped = sum(common)
    kept = b"\n".join([x for x, c in zip(lines, common, strict=True) if not c]) if dropped else text or b""
    return len(lines), dropped, kept


def _result(rows: list[tuple[int, int, bytes]], columns: dict[str, pa.Array]) -> dict:
    total, dropped, kept = zip(*rows, strict=True)
    return columns | {"n_lines": list(total), "n_dropped": list(dropped),
                      "text": pa.array(kept, pa.binary()).cast(pa.string())}


def _schema(docs: DataFrame) -> str:
    own = {"n_lines": "long", "n_dropped": "long", "text": "string"}
    rest = {f.name: f.dataType.simpleString() for f in docs.schema.fields if f.name not in {*own, "__spared_lines"}}
    return ", ".join(f"`{name}` {kind}" for name, kind in (rest | own).items())


def drop_common_lines(docs: DataFrame, index: LineIndex, max_sent_bytes: int = MAX_SENT_BYTES) -> DataFrame:
    """``docs`` with common lines taken out of ``text``, and ``n_lines`` and ``n_dropped`` for each row.

    Other columns stay; columns of those two names are replaced. ``n_lines`` counts the lines before; kept lines stay in order and unchanged. A NULL or empty text
    is one empty line and comes out empty. A text of common lines only also comes out empty. A column
    ``__spared_lines`` (low, high) lists common lines that a row keeps all the same; it is not in the result.
    """
    size = index.filters.agg(F.sum(F.length("data"))).first()[0] or 0
    if size > max_sent_bytes:
        return _drop_by_join(docs, index)
    filters = _Filters({r.shard: bytes(r.data) for r in index.filters.collect()})
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def mistaken(columns: dict[str, pa.Array]) -> dict:
        low, high = (columns[c].to_numpy() for c in ("low", "high"))
        hit = sent.value.hits(low, high)
        return {"low": pa.array(low[hit]), "high": pa.array(high[hit])}

    # About one key in 500 million, so this set is far smaller than the filters.
    rare = index.counts.where(F.col("n_docs") < index.min_docs).select("low", "high")
    exceptions = {(r.low, r.high) for r in map_batches(rare, mistaken, "low long, high long").collect()}
    if exceptions:
        filters.mistaken = exceptions
        sent = docs.sparkSession.sparkContext.broadcast(filters)
    final = sent

    def drop(columns: dict[str, pa.Array]) -> dict:
        texts = columns["text"].cast(pa.binary()).to_pylist()
        keys = [line_keys(t) for t in texts]
        found = _arrays([k for own in keys for k in own])
        hits = iter(final.value.hits(found["low"], found["high"]).tolist())
        return _result([_keep(t, [bool(k) and next(hits) and k not in kept for k in own])
                        for t, own, kept in zip(texts, keys, _spared(columns, len(texts)), strict=True)], columns)

    return map_batches(docs, drop, _schema(docs))


def _drop_by_join(docs: DataFrame, index: LineIndex) -> DataFrame:
    """The same result by a join of line keys with the exact table, for any number of common lines.

    Rows are matched by the digest of their text: equal texts lose the same lines.
    """
    def keys(columns: dict[str, pa.Array]) -> dict:
        pairs = {(xxhash.xxh3_128_hexdigest(t or b""), k)
                 for t in columns["text"].cast(pa.binary()).to_pylist() for k in line_keys(t) if k}
        found = _arrays([k for _, k in pairs])
        return {"__text_digest": [d for d, _ in pairs], "low": pa.array(found["low"]), "high": pa.array(found["high"])}

    def digest(columns: dict[str, pa.Array]) -> dict:
        return columns | {"__text_digest": [xxhash.xxh3_128_hexdigest(t or b"")
                                          for t in columns["text"].cast(pa.binary()).to_pylist()]}

    def drop(columns: dict[str, pa.Array]) -> dict:
        rows = []
        texts = columns["text"].to_pylist()
        for text, lost, kept in zip(texts, columns["__common_keys"].to_pylist(), _spared(columns, len(texts)), strict=True):
            data, common = (text or "").encode(), {(k["low"], k["high"]) for k in lost or []}
            rows.append(_keep(data, [bool(k) and tuple(_arrays([k])[0].tolist()) in common and k not in kept
                                     for k in line_keys(data)]))
        return _result(rows, columns)

    common = index.counts.where(F.col("n_docs") >= index.min_docs).select("low", "high")
    held = map_batches(docs.select("text"), keys, "__text_digest string, low long, high long").distinct()
    lost = (held.join(common, ["low", "high"]).groupBy("__text_digest")
            .agg(F.collect_list(F.struct("low", "high")).alias("__common_keys")))
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    marked = map_batches(docs, digest, f"{given}, __text_digest string")
    return map_batches(marked.join(lost, "__text_digest", "left"), drop, _schema(docs))


def dedup_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Drop every line that at least ``min_docs`` of ``docs`` share; see :func:`drop_common_lines`."""
    return drop_common_lines(docs, build_index(docs, min_docs))


def dedup_lines_but_first(docs: DataFrame, min_docs: int = 10, max_sent_bytes: int = MAX_SENT_BYTES) -> DataFrame:
    """As :func:`dedup_lines`, but each common line stays in the document of smallest ``doc_id`` that holds it.

    So no line is lost altogether, and of many copies of a text the first keeps what no earlier text has.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    found = count_lines_and_holders(docs).checkpoint()
    path = scratch_path(spark, "spared-lines")
    (found.where(F.col("n_docs") >= min_docs).groupBy(F.col("first_id").alias("__first_holder"))
     .agg(F.collect_list(F.struct("low", "high")).alias("__spared_lines")).write.parquet(path))
    # Read from files, its size is known, so a small table is sent to the texts and they are not shuffled.
    spared = spark.read.parquet(path)
    marked = docs.join(spared, F.col("doc_id").eqNullSafe(F.col("__first_holder")), "left").drop("__first_holder")
    return drop_common_lines(marked, _index_of(found.drop("first_id"), min_docs), max_sent_bytes)
