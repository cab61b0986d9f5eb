"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

A fingerprint has 64 bits; two texts are linked if theirs differ in few of them. The binary Golay code
assigns each word of 23 bits to the one codeword within 3 bits of it. Taking the codewords of a word
and of all words one bit away gives up to 6 keys, and words that differ in 1 or 2 bits share a key.

The bits form 6 blocks. For each two blocks that agree entirely, two others are looked up by these
keys: whatever 4 bits differ, some choice has no error in the first two and at most 2 in the others.
Every pair that meets is compared on all 64 bits.

Large groups of near copies fill some buckets. There each fingerprint is first compared with the
commonest one only; what this leaves apart is compared in blocks, inside tasks, and only groups that
are linked leave them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import LOWER, SPACE, map_batches, raw, slices, word_ranges
from mendtab.operators.components import connected_components
from mendtab.session import scratch_path

#: Seed of the XXH64 hashes of shingles.
SEED = 42
#: The most bits in which linked fingerprints may differ for the keys to bring them together.
MOST_BITS = 4
#: First bit and width of each block of a fingerprint.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
#: Generator polynomial of the Golay code with 23 bits, 12 of them free.
GENERATOR = 0b110001110101
#: Fingerprints of a bucket that one task compares with as many others at most.
CELL = 8000


def _remainder(word: int) -> int:
    for k in range(22, 10, -1):
        if word >> k & 1:
            word ^= GENERATOR << k - 11
    return word


def _code_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits of a word, and the error that each remainder shows."""
    low = np.array([_remainder(x) for x in range(1 << 12)], np.int32)
    high = np.array([_remainder(x << 12) for x in range(1 << 11)], np.int32)
    errors = np.zeros(1 << 11, np.int32)
    for size in (1, 2, 3):
        for bits in combinations(range(23), size):
            error = sum(1 << b for b in bits)
            errors[_remainder(error)] = error
    return low, high, errors


_LOW, _HIGH, _ERRORS = _code_tables()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the codeword within 3 bits of each 23-bit word."""
    return (words ^ _ERRORS[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]) >> 11


def _looked_up() -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """Each pair of blocks that must agree, and the pair after it that may hold 2 errors."""
    return [((a, b), tuple([x % 6 for x in range(b + 1, b + 6) if x % 6 != a][:2])) for a, b in combinations(range(6), 2)]


def _bits(fingerprints: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
    (a, n), (b, m) = BLOCKS[pair[0]], BLOCKS[pair[1]]
    one, two = fingerprints >> np.uint64(a), fingerprints >> np.uint64(b)
    return ((one & np.uint64((1 << n) - 1)) << np.uint64(m) | two & np.uint64((1 << m) - 1)).astype(np.int64)


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all fingerprints and the position of each key's fingerprint.

    Fingerprints that differ in at most 4 bits share a key.
    """
    keys, owners = [], []
    for table, (same, near) in enumerate(_looked_up()):
        word, width = _bits(fingerprints, near), BLOCKS[near[0]][1] + BLOCKS[near[1]][1]
        around = np.sort(nearest_codeword(word[:, None] ^ np.array([0, *(1 << k for k in range(width))])), axis=1)
        new = np.ones(around.shape, bool)
        new[:, 1:] = around[:, 1:] != around[:, :-1]
        owner = np.nonzero(new)[0]
        keys.append(table << 34 | _bits(fingerprints, same)[owner] << 12 | around[new])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _joined(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case with one space after each; start, stop and text of each word there."""
    outside = SPACE[data]
    start, stop, text = word_ranges(offsets, outside)
    size = stop - start
    begin = np.cumsum(size + 1) - size - 1
    out = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    out[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = LOWER[data[~outside]]
    return out.tobytes(), begin, begin + size, text


def simhash(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """Fingerprints of the texts in ``data``: a bit is set if it is in over half of the shingles' hashes."""
    joined, start, stop, text = _joined(data, offsets)
    n_words = np.bincount(text, minlength=len(offsets) - 1)
    # The last shingle of a text starts so many words before its end; a shorter text is one shingle.
    ends = np.cumsum(n_words)
    first = np.arange(len(start))
    last = np.minimum(first + shingle_words, ends[text]) - 1
    whole = (last - first == shingle_words - 1) | (first == ends[text] - n_words[text])
    first, last = first[whole], last[whole]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(start[first].tolist(), stop[last].tolist(), strict=True)),
                         np.uint64, len(first))
    out = np.zeros(len(offsets) - 1, np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        held, begin, count = np.unique(text[first], return_index=True, return_counts=True)
        set_in = np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
        out[held] = np.packbits(2 * set_in > count[:, None], axis=1).view(">u8").ravel()
    return out


def fingerprint_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row; a text without words (or NULL) has fingerprint 0."""
    def run(columns: dict[str, pa.Array]) -> dict:
        data, offsets = raw(columns["text"])
        found = [simhash(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], shingle_words) for a, b in slices(offsets)]
        return {"doc_id": columns["doc_id"], "fingerprint": pa.array(np.concatenate(found).view(np.int64))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def _near(one: str, two: str, most_bits: int) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(two))) <= most_bits


def _compare_rest(members: DataFrame, labels: DataFrame, most_bits: int) -> DataFrame:
    """Links between fingerprints of one bucket that still have different labels."""
    named = members.join(labels.toDF("fingerprint", "label"), "fingerprint", "left").select(
        "key", "fingerprint", F.coalesce("label", "fingerprint").alias("label"))
    # With two members, one was the leader: nothing is left to compare.
    mixed = (named.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
             .where("n > 2 AND low < high").select("key", F.ceil(F.col("n") / CELL).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("own")
    cells = (named.join(mixed, "key").select("key", "fingerprint", "label", own, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "label"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        prints, labels = cell["fingerprint"].to_numpy().view(np.uint64), cell["label"].to_numpy()
        kinds, counts = np.unique(labels, return_counts=True)
        found = set()
        # The others also meet the largest group: it needs no turn of its own.
        for u in np.flatnonzero(labels != kinds[counts.argmax()]):
            near = (np.bitwise_count(prints ^ prints[u]) <= most_bits) & (labels != labels[u])
            found |= {(max(labels[u], x), min(labels[u], x)) for x in np.unique(labels[near])}
        return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")

    return cells.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def bucket_members(nodes: DataFrame) -> DataFrame:
    """``(key, fingerprint, leader)``: the fingerprints in each bucket of two or more, and the bucket's commonest one."""
    def run(columns: dict[str, pa.Array]) -> dict:
        keys, owner = bucket_keys(columns["fingerprint"].to_numpy().view(np.uint64))
        return {"key": pa.array(keys)} | {c: columns[c].take(pa.array(owner)) for c in ("fingerprint", "n")}

    keyed = map_batches(nodes.select("fingerprint", "n"), run, "key long, fingerprint long, n long")
    crowded = (keyed.groupBy("key").agg(F.max_by("fingerprint", F.struct("n", "fingerprint")).alias("leader"), F.count(F.lit(1)).alias("size"))
               .where("size > 1").drop("size"))
    # Each fingerprint has some 90 keys, which Spark's estimate of the size leaves out: without the hint, it may broadcast them all.
    return keyed.join(crowded.hint("merge"), "key").select("key", "fingerprint", "leader")


def group_by_simhash(docs: DataFrame, shingle_words: int = 5, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` bits, directly or through others.

    Returns ``(doc_id, fingerprint, component_id)`` for each row; ``component_id`` is the smallest id of
    the group. Words ignore the case of A-Z; repeated shingles count each time; a text of fewer words
    is one shingle. Texts without words (or NULL) have fingerprint 0 and are linked like all others. Rows
    that repeat a doc_id keep their own fingerprints. A group without any doc_id has component NULL.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    fingerprint_documents(docs, shingle_words).write.parquet(path)
    table = spark.read.parquet(path)
    nodes = table.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).checkpoint()

    members = bucket_members(nodes).checkpoint()
    links = (members.where(F.col("fingerprint") != F.col("leader")).where(_near("fingerprint", "leader", most_bits))
             .select(F.col("fingerprint").alias("a"), F.col("leader").alias("b")).distinct().checkpoint())
    more = _compare_rest(members, connected_components(links).checkpoint(), most_bits)
    groups = connected_components(links.unionByName(more)).toDF("fingerprint", "label")

    named = nodes.join(groups, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")).checkpoint()
    lowest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return (table.join(named.join(lowest, "label").select("fingerprint", "component_id"), "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))
