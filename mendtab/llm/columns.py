"""Text columns as NumPy bytes: run a function over record batches and find words in them.

Words are runs of bytes other than ASCII white space (space and 0x09 to 0x0D). UTF-8 never uses
those bytes inside a character, so words found in bytes are the words of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes handled at a time: NumPy's working arrays then stay near the processor's cache.
SLICE_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z to a-z; all other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BASE = 0x9E3779B97F4A7C15 | 1
_ALL = (1 << 64) - 1


def let_workers_import(spark: SparkSession) -> None:
    """Python workers on this machine find the package where this process found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def map_batches(df: DataFrame, function: Callable[[dict[str, pa.Array]], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each record batch of ``df`` given as a dict of Arrow columns.

    It returns a dict of the columns of ``schema`` (arrays or lists). Memory is bounded by a batch.
    """
    if df.sparkSession.conf.get(_BATCH_ROWS) == "10000":  # Spark's default, too many for long texts
        df.sparkSession.conf.set(_BATCH_ROWS, "2000")
    let_workers_import(df.sparkSession)
    target = df.sparkSession.createDataFrame([], schema).schema
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in batches:
            if batch.num_rows:
                out = function(dict(zip(batch.schema.names, batch.columns, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [x.cast(t) if isinstance(x := out[n], pa.Array) else pa.array(x, t)
                     for n, t in zip(names, arrow.types, strict=True)], schema=arrow)

    return df.mapInArrow(run, target)


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, one text after another, and the offsets of the texts; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, as many as a slice has bytes."""
    def of(base: int) -> np.ndarray:
        out = np.full(SLICE_BYTES, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def _codes(data: np.ndarray, start: np.ndarray, stop: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit code for each word: polynomial hashes from running sums, a slice at a time."""
    power, inverse = _powers()
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(stop, start[i] + SLICE_BYTES, "right")))
        part = data[start[i]:stop[j - 1]]
        if lower:
            part = LOWER[part]
        if len(part) > SLICE_BYTES:  # a single word longer than a slice
            out[i] = xxhash.xxh64_intdigest(part.tobytes())
        else:
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
            a, b = start[i:j] - start[i], stop[i:j] - start[i]
            out[i:j] = scramble((total[b] - total[a]) * inverse[a])
        i = j
    return out


@dataclass
class Words:
    """Words of several texts in order: byte ranges, the text each lies in, and a 64-bit code."""

    start: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    code: np.ndarray


def word_ranges(offsets: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and text of each run of bytes not marked in ``outside``; a run ends with its text."""
    n = len(outside)
    if not n:
        return (np.zeros(0, np.int64),) * 3
    inside = ~outside
    first, last = np.ones(n, bool), np.ones(n, bool)
    first[1:], last[:-1] = ~inside[:-1], ~inside[1:]
    first[offsets[:-1][offsets[:-1] < n]] = True
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    start, stop = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    return start, stop, np.searchsorted(offsets, start, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash all words of the texts in ``data``; ``lower`` treats A-Z as a-z."""
    start, stop, text = word_ranges(offsets, SPACE[data])
    return Words(start, stop, text, _codes(data, start, stop, lower))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words in one text, and their texts.

    A text with fewer words gives its whole sequence as one run; a text without words gives none.
    """
    n = len(found.code)
    counts = np.bincount(found.text) if n else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    begins = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    code = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        code = code * np.uint64(0xD6E8FEB86659FD93) + found.code[k:k + len(code)]
    whole = found.text[:len(code)] == found.text[size - 1:]
    lone = np.array([_joined(found.code[begins[t]:begins[t + 1]]) for t in short], np.uint64)
    return (scramble(np.concatenate([code[whole], lone])),
            np.concatenate([found.text[:len(code)][whole], short]).astype(np.int64))


def _joined(codes: np.ndarray) -> int:
    total = len(codes)
    for c in codes.tolist():
        total = (total * 0xD6E8FEB86659FD93 + c) & _ALL
    return total


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of per-byte ``values`` for each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def bounded_sample(df: DataFrame, most: int, *by: str) -> DataFrame:
    """At most ``most`` rows of ``df``, those with the smallest hashes of the columns ``by``.

    Rows are thinned out by their hash first, so no partition sends more than its share.
    """
    order, total = F.xxhash64(*by), df.count()
    if total > 2 * most:
        df = df.where(F.pmod(order, F.lit(total)) < 2 * most)
    return df.orderBy(F.pmod(order, F.lit(max(1, total))), order, *by).limit(most)
