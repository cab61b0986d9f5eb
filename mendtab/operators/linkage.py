"""Average-linkage clustering of one block of values, run inside a grouped pandas function."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

_EPS = 1e-12


def similarities(left: Sequence[Sequence[str]], right: Sequence[Sequence[str]]) -> np.ndarray:
    """Jaccard similarities of gram sets on the left with those on the right, through one 0/1 matrix product."""
    vocab: dict[str, int] = {}
    for gs in (*left, *right):
        for g in gs:
            vocab.setdefault(g, len(vocab))

    def held(sets: Sequence[Sequence[str]]) -> np.ndarray:
        m = np.zeros((len(sets), max(len(vocab), 1)), dtype=np.float64)
        for i, gs in enumerate(sets):
            m[i, [vocab[g] for g in gs]] = 1.0
        return m

    a, b = held(left), held(right)
    inter = a @ b.T
    union = a.sum(axis=1)[:, None] + b.sum(axis=1)[None, :] - inter
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(union > 0, inter / union, 1.0)


def similar_in_cell(cell: pd.DataFrame, limit: float, spanning: bool) -> pd.DataFrame:
    """Pairs of sets in a cell whose similarity exceeds ``limit``: ``gid_a`` < ``gid_b`` and ``jaccard``.

    The cell holds one part of a bucket, or two parts that meet. With ``spanning``, each set is only paired
    with one other on the way to the first set of its group.
    """
    cell = cell.sort_values("gid", kind="stable")
    names, own = cell["gid"].to_numpy(), cell["own"].to_numpy()
    alike = similarities(cell["grams"].tolist(), cell["grams"].tolist())
    near = np.triu(alike > limit, 1)
    if cell["low"].iloc[0] != cell["high"].iloc[0]:
        near &= own[:, None] != own[None, :]
    if spanning:
        near = _spanning(near)
    i, j = np.nonzero(near)
    first = cell.iloc[0]
    return pd.DataFrame({"table_name": first["table_name"], "column_name": first["column_name"], "gid_a": names[i], "gid_b": names[j],
                         "jaccard": alike[i, j]})


def _spanning(near: np.ndarray) -> np.ndarray:
    """A forest of the links in ``near`` (upper triangle) that reaches all that they reach."""
    out, linked = np.zeros_like(near), near | near.T
    open_nodes = np.ones(len(near), bool)
    for root in range(len(near)):
        if not open_nodes[root]:
            continue
        open_nodes[root], waiting = False, [root]
        while waiting:
            node = waiting.pop()
            new = np.flatnonzero(linked[node] & open_nodes)
            open_nodes[new] = False
            out[np.minimum(node, new), np.maximum(node, new)] = True
            waiting += new.tolist()
    return out


def pair_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A pseudo-random order of pairs of numbers, the same for (a, b) and (b, a)."""
    low, high = np.minimum(a, b).astype(np.uint64), np.maximum(a, b).astype(np.uint64)
    x = low * np.uint64(0x9E3779B97F4A7C15) + high
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(1)).astype(np.int64)


def distance_matrix(grams: list[list[str]]) -> np.ndarray:
    """Pairwise 1 - Jaccard distances of gram sets."""
    return 1.0 - similarities(grams, grams)


def average_linkage(dist: np.ndarray, threshold: float) -> list[int]:
    """Merge the two groups with the smallest mean cross distance while it is below ``threshold``.

    Points must be sorted; a group is stored at the index of its smallest point, so scanning the
    upper triangle row by row breaks ties towards the pair whose smallest members come first.
    Returns, for each point, the index of its group's smallest point.
    """
    n = dist.shape[0]
    sums = dist.copy()
    size = np.ones(n)
    active = np.ones(n, dtype=bool)
    label = np.arange(n)
    upper = np.triu(np.ones((n, n), dtype=bool), k=1)
    while active.sum() > 1:
        mean = sums / np.outer(size, size)
        valid = upper & active[:, None] & active[None, :]
        mean = np.where(valid, mean, np.inf)
        best = mean.min()
        if not best < threshold - _EPS:
            break
        i, j = divmod(int(np.flatnonzero(mean.ravel() <= best + _EPS)[0]), n)
        sums[i, :] += sums[j, :]
        sums[:, i] += sums[:, j]
        size[i] += size[j]
        active[j] = False
        label[label == j] = i
    return label.tolist()


def cluster_block(pdf: pd.DataFrame, threshold: float = 0.35) -> pd.DataFrame:
    """Cluster one block: input ``value, grams`` (plus group columns); output members of clusters of 2+.

    Each output row carries ``cluster_id`` (smallest member) and ``distance``, the mean distance
    over distinct member pairs of its cluster.
    """
    keys = [c for c in pdf.columns if c not in ("value", "grams")]
    pdf = pdf.sort_values("value", kind="stable").reset_index(drop=True)
    values = pdf["value"].tolist()
    dist = distance_matrix([list(g) for g in pdf["grams"]])
    label = np.array(average_linkage(dist, threshold))
    rows = []
    for rep in np.unique(label):
        idx = np.flatnonzero(label == rep)
        if len(idx) < 2:
            continue
        sub = dist[np.ix_(idx, idx)]
        k = len(idx)
        mean = float(sub[np.triu_indices(k, 1)].mean())
        for i in idx:
            rows.append((values[i], values[rep], mean))
    out = pd.DataFrame(rows, columns=["value", "cluster_id", "distance"])
    for k in keys:
        out.insert(0, k, pdf[k].iloc[0] if len(pdf) else None)
    return out[keys + ["value", "cluster_id", "distance"]]
