"""Phrases whose words stand together far more often than their parts would suggest.

Words are counted first. Runs of two words, then of three, are counted in quotient filters: each
task adds up its own runs, and filters of equal slots are merged across tasks, so a very common phrase
costs one entry for each task. Only runs of words (or pairs) that are common enough can be common
themselves; a bitmap of fixed size tells most others apart before they are counted, and loses none.

Word ids are 64-bit hashes of language and word. All ids are checked to be different, with another
seed if they aren't, so no table of ids has to reach the tasks and all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mendtab.llm.columns import LOWER, let_workers_import, map_batches, raw, slices, word_ranges
from mendtab.llm.quotient_filter import QuotientFilter, permute
from mendtab.session import scratch_path

#: Characters that no phrase crosses, and those between words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Bytes of text handled at a time.
TEXT_BYTES = 1 << 21
#: Runs that a task collects before it adds them up, and entries that it holds before it passes them on. Adding up
#: takes some 150 bytes for each of them, and several tasks share an executor's memory.
MOST_RUNS, MOST_ENTRIES = 1 << 18, 1 << 19
#: Bits of the bitmap of common words or pairs: 8 MB for each task, whatever the size of the corpus.
MAP_BITS = 26
_BREAK = np.isin(np.arange(256), list(BREAKS))
_OUTSIDE = np.isin(np.arange(256), list(BREAKS + BLANKS))


@dataclass
class Tokens:
    """Words of several texts in order: numbers into ``words``, whether the next word continues the piece, language."""

    number: np.ndarray
    continued: np.ndarray
    language: np.ndarray
    words: pa.Array


def _tokens(columns: dict[str, pa.Array]) -> Iterator[tuple[Tokens, list[str]]]:
    """Words of the texts in a batch, some texts at a time, and the names of their languages."""
    named = columns["lang"].dictionary_encode()
    language, names = named.indices.to_numpy(), named.dictionary.to_pylist()
    data, offsets = raw(columns["text"])
    for a, b in slices(offsets, TEXT_BYTES):
        part, own = LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a]
        outside = _OUTSIDE[part]
        start, stop, text = word_ranges(own, outside)
        if not len(start):
            continue
        piece = np.cumsum(_BREAK[part])[start]
        ends = np.concatenate([[0], np.cumsum(stop - start)])
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(part[~outside])]).dictionary_encode()
        continued = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
        yield Tokens(found.indices.to_numpy(), continued, language[a:b][text], found.dictionary), names


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)``: how often each word occurs in the texts of each language."""
    def run(columns: dict[str, pa.Array]) -> dict:
        out: dict[str, list] = {"lang": [], "word": [], "n": []}
        for found, names in _tokens(columns):
            kinds, n = np.unique(found.language.astype(np.int64) * len(found.words) + found.number, return_counts=True)
            out["lang"] += [names[k] for k in (kinds // len(found.words)).tolist()]
            out["word"] += found.words.take(pa.array(kinds % len(found.words))).to_pylist()
            out["n"] += n.tolist()
        return out | {"word": pa.array(out["word"], pa.binary()).cast(pa.string())}

    return map_batches(docs, run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _with_ids(words: DataFrame) -> tuple[DataFrame, int]:
    """``words`` with an ``id`` that differs for all of them, and the seed that gives these ids."""
    for salt in count():
        made = words.withColumn("id", F.xxhash64(F.lit(salt), "lang", "word"))
        shared = made.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR id = 0")
        if shared.isEmpty():
            seed = words.sparkSession.range(1).select(F.xxhash64(F.lit(salt))).first()[0]
            return made, seed % (1 << 64)


def _ids(found: Tokens, names: list[str], seed: int) -> np.ndarray:
    """Ids of all words, as Spark's ``xxhash64`` gives them."""
    digest = xxhash.xxh64_intdigest
    seeds = [digest(name.encode(), seed) for name in names]
    kinds, place = np.unique(found.language.astype(np.int64) * len(found.words) + found.number, return_inverse=True)
    words = found.words.take(pa.array(kinds % len(found.words))).to_pylist()
    languages = (kinds // len(found.words)).tolist()
    return np.fromiter((digest(w, seeds[k]) for w, k in zip(words, languages, strict=True)), np.uint64, len(kinds))[place]


def _bitmap(numbers: DataFrame) -> np.ndarray:
    """A bitmap of the first bits of all ``number`` values; it has the same size for any table."""
    slot = F.shiftrightunsigned("number", 64 - MAP_BITS)
    rows = (numbers.groupBy(F.shiftright(slot, 6).alias("place"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(number, {64 - MAP_BITS}) & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << MAP_BITS - 6, np.uint64)
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _marked(bitmap: np.ndarray, number: np.ndarray) -> np.ndarray:
    slot = number >> np.uint64(58 - (len(bitmap).bit_length() - 1))
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_runs(docs: DataFrame, size: int, seed: int, common: np.ndarray, min_count: int) -> DataFrame:
    """``(a, b, c, n)``: runs of ``size`` words that occur ``min_count`` times or more, as word ids; c is 0 for pairs.

    ``common`` marks the words (for pairs) or pairs (for triples) that are that common.
    """
    spark = docs.sparkSession
    let_workers_import(spark)
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(common)
    most_runs, most_entries = MOST_RUNS, MOST_ENTRIES

    def runs_of(found: Tokens, names: list[str]) -> QuotientFilter:
        ids, bitmap = _ids(found, names, seed), sent.value
        if size == 2:
            likely = _marked(bitmap, ids)
            at = np.flatnonzero(found.continued[:-1] & likely[:-1] & likely[1:])
            return QuotientFilter.of_runs(ids[at], ids[at + 1], np.zeros(len(at), np.uint64))
        likely = found.continued[:-1].copy()
        likely[likely] = _marked(bitmap, permute(ids[:-1][likely], ids[1:][likely], np.zeros(int(likely.sum()), np.uint64)))
        at = np.flatnonzero(likely[:-1] & likely[1:])
        return QuotientFilter.of_runs(ids[at], ids[at + 1], ids[at + 2])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[QuotientFilter] = []

        def passed_on() -> pa.RecordBatch:
            shards = [(k, f.to_bytes()) for k, f in enumerate(QuotientFilter.merge(held).shards(n_shards)) if len(f)]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in shards], pa.int32()),
                                               pa.array([x for _, x in shards], pa.binary())], names=["shard", "entries"])

        for batch in batches:
            for found, names in _tokens(dict(zip(batch.schema.names, batch.columns, strict=True))):
                held.append(runs_of(found, names))
                if sum(map(len, held[1:])) > most_runs:
                    held = [QuotientFilter.merge(held)]
                    if len(held[0]) > most_entries:
                        yield passed_on()
                        held = []
        if held:
            yield passed_on()

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []

        def common_runs() -> pa.RecordBatch:
            total = QuotientFilter.merge(held)
            total = total.where(total.count >= min_count)
            return pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in total.runs()), pa.array(total.count)],
                                              names=["a", "b", "c", "n"])

        for batch in batches:
            for own, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if own != shard and held:
                    yield common_runs()
                    held = []
                shard = own
                held.append(QuotientFilter.from_bytes(entries.as_buffer()))
                if sum(map(len, held[1:])) > max(most_runs, len(held[0])):
                    held = [QuotientFilter.merge(held)]
        if held:
            yield common_runs()

    filters = docs.mapInArrow(within, "shard int, entries binary")
    return (filters.repartition(n_shards, "shard").sortWithinPartitions("shard")
            .mapInArrow(across, "a long, b long, c long, n long"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def find_collocations(docs: DataFrame, min_count: int = 10, held_percent: int = 50) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for phrases of two and three words that occur ``min_count`` times or more.

    Everything is counted within a language (NULL: ``und``). Words ignore the case of A-Z; phrases don't cross
    punctuation or line breaks. A phrase is cut where the score 1,000,000 * a * a / (l * r) is lowest: ``a``
    counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words. A pair goes if a triple that holds
    it occurs ``held_percent`` percent as often or more. Texts that are NULL or empty count for nothing;
    repeated rows count each time.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")

    def kept(df: DataFrame, label: str) -> DataFrame:
        path = scratch_path(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    words, seed = _with_ids(kept(count_words(docs), "words"))
    common = words.where(F.col("n") >= min_count)
    pairs = kept(_count_runs(docs, 2, seed, _bitmap(common.select(F.col("id").alias("number"))), min_count), "pairs")
    first = map_batches(pairs.select("a", "b"), lambda x: {"number": pa.array(permute(
        *(x[k].to_numpy().view(np.uint64) for k in "ab"), np.zeros(len(x["a"]), np.uint64)).view(np.int64))}, "number long")
    triples = kept(_count_runs(docs, 3, seed, _bitmap(first), min_count), "triples")

    def word(name: str) -> DataFrame:
        return common.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))

    named = pairs.drop("c").join(word("a").join(common.select(F.col("id").alias("a"), "lang"), "a"), "a").join(word("b"), "b")
    inner = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair")
    around = triples.select(inner, "n").groupBy("pair.a", "pair.b").agg(F.max("n").alias("longer"))
    two = (named.join(around, ["a", "b"], "left").where(f"longer IS NULL OR 100 * longer < {held_percent} * n")
           .select("lang", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), F.col("n").alias("a"), F.col("a_n").alias("l"), F.col("b_n").alias("r"),
                   _score(F.col("n"), F.col("a_n"), F.col("b_n")).alias("score")))
    left = named.select("a", "b", "lang", F.concat_ws(" ", "a_word", "b_word").alias("start"), "a_n", F.col("n").alias("ab_n"))
    right = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc_n"))
    cuts = F.array(*[F.struct(_score(F.col("n"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
                     for k, (l, r) in enumerate([("a_n", "bc_n"), ("ab_n", "c_n")])])
    three = (triples.join(left, ["a", "b"]).join(right, ["b", "c"]).join(word("c"), "c")
             .select("lang", F.concat_ws(" ", "start", "c_word").alias("phrase"), F.col("n").alias("a"), F.array_min(cuts).alias("cut"))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return two.unionByName(three).join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def best_collocations(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, count and phrase, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
