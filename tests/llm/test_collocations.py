"""Collocations and their filters against plain counting."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from mendtab.llm import collocations
from mendtab.llm.collocations import best_collocations, find_collocations
from mendtab.llm.quotient_filter import QuotientFilter


def plain_collocations(rows, min_count, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for k, c in f.items() if len(k) == 1), []
        longer = Counter()
        for k, c in f.items():
            if len(k) == 3 and c >= min_count:
                for part in (k[:2], k[1:]):
                    longer[part] = max(longer[part], c)
        for k, a in f.items():
            if len(k) < 2 or a < min_count or len(k) == 2 and 100 * longer[k] >= 50 * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[k[:i]] * f[k[i:]]), i, f[k[:i]], f[k[i:]]) for i in range(1, len(k)))
            found.append((lang, " ".join(k), a, l, r, n, score))
        found.sort(key=lambda x: (-x[6], -x[2], x[1].encode()))
        out += [(*x, i + 1) for i, x in enumerate(found[:most])]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(4)
    words = ["red", "Kite", "über", "sand", "O.K", "x", "ｆｕｌｌ", "😀", "tide", "a'b"]
    rows = [(None, None), ("en", ""), ("en", "  \t"), ("de", "one two three " * 900), ("fr", "y" * 5000), ("", "a b " * 12)]
    for k in range(300):
        text = rng.choice([" ", "  ", "\t", ", ", "\n", "\x0b", " "], 60)
        rows.append((["en", "de", None, "und"][k % 4], "".join(w + s for w, s in zip(rng.choice(words, 60), text))))
    return rows


def found_in(spark, rows, min_count=10, most=40):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(6)
    best = best_collocations(find_collocations(docs, min_count), most)
    return sorted(tuple(r) for r in best.select("lang", "phrase", "a", "l", "r", "n", "score", "rank").collect())


def test_phrases_equal_plain_counts(spark):
    rows = made_up_rows()
    expected = plain_collocations(rows, 10, 40)
    assert len(expected) > 100 and found_in(spark, rows) == expected


def test_small_buffers_and_a_full_bitmap_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_RUNS", 50)
    monkeypatch.setattr(collocations, "MOST_ENTRIES", 100)
    monkeypatch.setattr(collocations, "MAP_BITS", 6)
    rows = made_up_rows()[:60]
    assert found_in(spark, rows, 3) == plain_collocations(rows, 3, 40)


def test_empty_tables(spark):
    assert found_in(spark, [(None, None)]) == []
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_keep_every_run_and_count():
    rng = np.random.default_rng(2)
    for n, kinds in ((0, 1), (1, 1), (700, 40), (9000, 8000), (5000, 1)):
        a, b, c = rng.integers(0, 1 << 63, (3, kinds), dtype=np.uint64)[:, rng.integers(0, kinds, n)]
        whole = QuotientFilter.of_runs(a, b, c)
        halves = [QuotientFilter.of_runs(a[i::2], b[i::2], c[i::2]) for i in (0, 1)]
        merged = QuotientFilter.merge([QuotientFilter.from_bytes(f.to_bytes()) for h in halves for f in h.shards(5)])
        for f in (whole, merged):
            assert dict(zip(zip(*(x.tolist() for x in f.runs())), f.count.tolist())) == Counter(zip(a.tolist(), b.tolist(), c.tolist()))


def test_runs_with_equal_first_numbers_stay_apart():
    first, b = np.array([5, 5, 5, 5], np.uint64), np.array([1, 2, 1, 2], np.uint64)
    made = QuotientFilter(first, b, np.zeros(4, np.uint64), np.ones(4, np.int64)).merged()
    assert made.b.tolist() == [1, 2] and made.count.tolist() == [2, 2]


def test_full_buffers_take_little_memory():
    rng = np.random.default_rng(6)
    held = [QuotientFilter.of_runs(*rng.integers(0, 1 << 63, (3, n), dtype=np.uint64)) for n in (collocations.MOST_ENTRIES, collocations.MOST_RUNS)]
    tracemalloc.start()
    try:
        parts = [f.to_bytes() for f in QuotientFilter.merge(held).shards(8)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(parts) == 8 and peak < 150 << 20
