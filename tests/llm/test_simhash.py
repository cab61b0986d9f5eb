"""SimHash fingerprints and groups against plain Python."""

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from mendtab.llm.simhash import bucket_keys, bucket_members, group_by_simhash, nearest_codeword

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch maple north ocean pines".split()


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most_bits):
    """Smallest id that each id reaches over links, by repeated relabelling."""
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def made_up_texts():
    """Texts made up for the test: copies, near copies, texts without words, short and long ones."""
    rng = np.random.default_rng(3)
    long = [list(rng.choice(WORDS, 200)) for _ in range(12)]
    texts = [None, "", " \t\n", "One", "one", "ONE two", "Grüße ÄÖ x\x0by", "word " * 3000]
    for words in long:
        texts.append(" ".join(words))
        for k in range(6):
            changed = words.copy()
            changed[30 * k] = "other"
            texts.append("  ".join(changed).upper() if k % 2 else "\n".join(changed))
    return texts


def test_groups_equal_plain_computation(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in group_by_simhash(docs, 4, 4).collect()}
    prints = {k: plain_fingerprint(t, 4) for k, t in texts.items()}
    assert {k: f for k, (f, _) in got.items()} == prints
    groups = plain_groups(prints, 4)
    assert {k: c for k, (_, c) in got.items()} == groups
    assert len(set(groups.values())) < len(set(prints.values()))  # some links join different fingerprints


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "c d e f"), (None, "lone words")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in group_by_simhash(docs).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert group_by_simhash(docs.limit(0)).count() == 0


def test_codewords_lie_within_three_bits():
    words = np.arange(1 << 23)
    numbers = nearest_codeword(words)
    # The code is perfect: each of the 4,096 codewords is nearest to as many words, those within 3 bits.
    assert (np.bincount(numbers) == 1 + 23 + 253 + 1771).all()
    own = words[numbers == 5]
    middle = [w for w in own.tolist() if np.bitwise_count(own ^ w).max() == 3]
    assert len(middle) == 1


def test_fingerprints_that_differ_in_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    two = one.copy()
    for k in range(len(two)):
        for bit in rng.choice(64, k % 5, replace=False):
            two[k] ^= np.uint64(1 << int(bit))

    def keys(prints):
        held = [set() for _ in prints]
        for key, owner in zip(*(x.tolist() for x in bucket_keys(prints)), strict=True):
            held[owner].add(key)
        return held

    assert all(a & b for a, b in zip(keys(one), keys(two), strict=True))


def test_a_crowded_bucket_loses_no_link(spark, monkeypatch):
    """Fingerprints in a chain whose ends are far from any common leader, with cells of a few rows."""
    from mendtab.llm import simhash

    rng = np.random.default_rng(9)
    prints = {0: 0}
    for k in range(1, 120):
        base = prints[int(rng.integers(0, k))]
        for bit in rng.choice(24, int(rng.integers(1, 7)), replace=False):
            base ^= 1 << int(bit)
        prints[k] = base
    table = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprint_documents", lambda docs, size: table)
    monkeypatch.setattr(simhash, "CELL", 7)
    got = {r.doc_id: r.component_id for r in group_by_simhash(table, 4, 4).collect()}
    assert got == plain_groups(prints, 4)


def test_keys_are_never_broadcast(spark, capsys):
    bucket_members(spark.range(50).select(F.col("id").alias("fingerprint"), F.lit(1).cast("long").alias("n"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
