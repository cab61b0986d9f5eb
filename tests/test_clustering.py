"""Clustering steps against brute force computed in the test over the same distinct values."""

from itertools import combinations

from mendtab.operators import cluster as C
from mendtab.sources.tables import read_table


def _shingles(spark, folder):
    visits = read_table(spark, folder, "visits")
    values = C.column_values([("visits", "city", visits), ("visits", "treatment", visits)])
    return C.value_shingles(C.value_dictionary(values))


def _brute_pairs(rows):
    out = set()
    by_col = {}
    for r in rows:
        by_col.setdefault(r["column_name"], []).append((r["value"], set(r["grams"])))
    for col, items in by_col.items():
        for (va, ga), (vb, gb) in combinations(items, 2):
            inter, union = len(ga & gb), len(ga | gb)
            if 20 * inter > 13 * union:
                a, b = sorted([va, vb])
                out.add((col, a, b))
    return out


def test_similar_pairs_are_exact(spark, sf001):
    shingles = _shingles(spark, sf001)
    got = {(r["column_name"], r["value_a"], r["value_b"]) for r in C.similar_pairs(shingles).collect()}
    assert got == _brute_pairs(shingles.collect())


def test_approximate_pairs_are_true_pairs(spark, sf001):
    shingles = _shingles(spark, sf001)
    truth = _brute_pairs(shingles.collect())
    got = {(r["column_name"], r["value_a"], r["value_b"])
           for r in C.similar_pairs(shingles, approximate=True).collect()}
    assert got <= truth
    assert len(got) >= 0.95 * len(truth)


def test_blocks_are_connected_components(spark, sf001):
    shingles = _shingles(spark, sf001)
    pairs = _brute_pairs(shingles.collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for col, a, b in pairs:
        ra, rb = find((col, a)), find((col, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    expected = {(col, v, min(m[1] for m in members)) for members in comps.values() if len(members) > 1
                for col, v in members}
    got = {(r["column_name"], r["value"], r["block_id"]) for r in C.similarity_blocks(shingles).collect()}
    assert got == expected


def test_signatures_use_twelve_different_hashes(spark):
    from pyspark.sql import functions as F
    from mendtab.functions.text import bigrams, minhash
    df = spark.createDataFrame([("natalizumab",), ("natalizumab",), ("fingolimod",)], "k string")
    sig = df.select(minhash(bigrams(F.col("k"))).alias("s")).collect()
    assert len(sig[0]["s"]) == 12 and len(set(sig[0]["s"])) > 1
    assert sig[0]["s"] == sig[1]["s"] and sig[0]["s"] != sig[2]["s"]


def _naive_linkage(values, grams, cut=0.35):
    """Average linkage recomputing every mean from the members, for comparison."""
    def dist(a, b):
        ga, gb = grams[a], grams[b]
        return 1 - len(ga & gb) / len(ga | gb)
    groups = [[v] for v in sorted(values)]
    while len(groups) > 1:
        best = None
        for i in range(len(groups)):
            for j in range(i + 1, len(groups)):
                d = sum(dist(a, b) for a in groups[i] for b in groups[j]) / (len(groups[i]) * len(groups[j]))
                key = (round(d, 12), min(groups[i]), min(groups[j]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        if not best[0][0] < cut - 1e-12:
            break
        _, i, j = best
        groups[i] = sorted(groups[i] + groups[j])
        del groups[j]
        groups.sort(key=min)
    return [g for g in groups if len(g) > 1]


def test_clusters_match_naive_average_linkage(spark, sf001):
    from itertools import combinations
    shingles = _shingles(spark, sf001)
    rows = shingles.collect()
    grams = {(r["column_name"], r["value"]): set(r["grams"]) for r in rows}
    blocks = {}
    for r in C.similarity_blocks(shingles).collect():
        blocks.setdefault((r["column_name"], r["block_id"]), []).append(r["value"])
    expected = {}
    for (col, _), members in blocks.items():
        g = {v: grams[(col, v)] for v in members}
        for cluster in _naive_linkage(members, g):
            pairs = list(combinations(cluster, 2))
            mean = sum(1 - len(g[a] & g[b]) / len(g[a] | g[b]) for a, b in pairs) / len(pairs)
            for v in cluster:
                expected[(col, v)] = (min(cluster), round(mean, 4))
    dictionary = C.value_dictionary(C.column_values([("visits", "city", read_table(spark, sf001, "visits")),
                                                     ("visits", "treatment", read_table(spark, sf001, "visits"))]))
    summary = C.cluster_summary(dictionary, C.cluster_values(shingles)).collect()
    got = {(r["column_name"], r["value"]): (r["cluster_id"], r["distance"]) for r in summary}
    assert got == expected
    counts = {(r["column_name"], r["value"]): r["n_rows"] for r in dictionary.collect()}
    for r in summary:
        members = [v for (c, v), (cid, _) in expected.items() if c == r["column_name"] and cid == r["cluster_id"]]
        top = max(members, key=lambda v: (counts[(r["column_name"], v)], [-ord(ch) for ch in v]))
        assert r["canonical"] == top
        total = sum(counts[(r["column_name"], v)] for v in members)
        assert r["dominance"] == round(100.0 * counts[(r["column_name"], top)] / total, 2)


def _keeps_both_laws(groups, grams, cut=0.35):
    """Whether groups are on average nearer than ``cut`` inside, and no two of them are to each other."""
    import numpy as np
    names = [v for g in groups for v in g]
    own = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    kinds = sorted({x for v in names for x in grams[v]})
    held = np.array([[k in grams[v] for k in kinds] for v in names], float)
    both = held @ held.T
    far = 1 - both / (held.sum(1)[:, None] + held.sum(1)[None, :] - both)
    member = np.eye(len(groups))[own]
    sizes = member.sum(0)
    sums = member.T @ far @ member
    cross = sums / np.outer(sizes, sizes) + 9 * np.eye(len(groups))
    inner = sums.diagonal() / np.maximum(1, sizes * (sizes - 1))
    return cross.min() >= cut - 1e-9 and inner.max() < cut + 1e-9, dict(zip(map(min, groups), inner.tolist()))


def _numbered(spark, n):
    """Names made up from a template, so that nearly all of them hang together."""
    rows = [("t", "c", f"Supplier#{k * 7919 % 100_000:09d}") for k in range(n)] + [("t", "c", "supplier 000000000")]
    return C.value_shingles(C.value_dictionary(spark.createDataFrame(rows, "table_name string, column_name string, value string")))


def test_a_block_spread_over_tasks_keeps_the_laws_of_average_linkage(spark, monkeypatch):
    from mendtab.operators import nearest_groups
    monkeypatch.setattr(nearest_groups, "SIDE", 40)
    monkeypatch.setattr(C, "CELL", 30)
    shingles = _numbered(spark, 150)
    grams = {r.value: set(r.grams) for r in shingles.collect()}
    blocks = C.similarity_blocks(shingles).checkpoint()
    found = C.cluster_values(shingles, blocks, most_in_task=0).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.cluster_id, []).append(r.value)
    assert all(min(g) == k and len(g) > 1 for k, g in groups.items())
    for block in {r.block_id for r in blocks.collect()}:
        members = {r.value for r in blocks.collect() if r.block_id == block}
        own = [g for g in groups.values() if g[0] in members]
        alone = [[v] for v in members - {v for g in own for v in g}]
        fine, inner = _keeps_both_laws(own + alone, grams)
        assert fine
        assert all(abs(r.distance - inner[r.cluster_id]) < 1e-9 for r in found if r.value in members)
