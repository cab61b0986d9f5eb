"""Fingerprints of texts that can be added to and taken from, paragraph by paragraph.

Each paragraph (line) is hashed to a wide vector and the vectors of a text are summed: the first lanes,
from a cryptographic hash of the whole paragraph, modulo 2**64, the others, signed counts of its word
pairs, modulo 2**16. The order of paragraphs therefore doesn't matter, and paragraphs can join or leave
a fingerprint without the rest of the text. The first lanes tell equal texts from others; the
distance of the other lanes estimates how many word pairs two texts share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mendtab.llm.columns import map_batches, raw, shingles, slices, words

EXACT = 4
SKETCH = 256


def fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes (uint64) and sketch lanes (uint16) of each text in ``column``; NULL is empty."""
    data, offsets = raw(column)
    n = len(column)
    exact, sketch = np.zeros((n, EXACT), np.uint64), np.zeros((n, SKETCH), np.int64)
    for a, b in slices(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        breaks = np.flatnonzero(part == 10) + 1
        # A paragraph ends with its line break, if it has one: each text is cut into whole paragraphs.
        edges = np.union1d(at, breaks)
        owner = np.searchsorted(at, edges[:-1], "right") - 1
        text = part.tobytes()
        ends = edges.tolist()
        digests = b"".join(hashlib.blake2b(text[x:y].rstrip(b"\n"), digest_size=8 * EXACT).digest()
                           for x, y in zip(ends[:-1], ends[1:], strict=True))
        np.add.at(exact[a:b], owner, np.frombuffer(digests, np.uint64).reshape(-1, EXACT))
        code, paragraph = shingles(words(part, edges), 2)
        lane = owner[paragraph] * SKETCH + (code % np.uint64(SKETCH)).astype(np.int64)
        sign = 1 - 2 * (code >> np.uint64(63)).astype(np.int64)
        sketch[a:b] += np.bincount(lane, sign, (b - a) * SKETCH).astype(np.int64).reshape(-1, SKETCH)
    return exact, sketch.astype(np.uint16)


def to_text(exact: np.ndarray, sketch: np.ndarray) -> list[str]:
    """Fingerprints as text, all lanes included."""
    return [base64.b64encode(e.tobytes() + s.tobytes()).decode() for e, s in zip(exact, sketch, strict=True)]


def from_text(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(map(base64.b64decode, values)), np.uint8).reshape(len(values), -1)
    return data[:, :8 * EXACT].copy().view(np.uint64), data[:, 8 * EXACT:].copy().view(np.uint16)


def change(fingerprint: str, added: list[str] | None = None, removed: list[str] | None = None) -> str:
    """The fingerprint after whole paragraphs (lines) have joined or left the text."""
    exact, sketch = from_text([fingerprint])
    for paragraphs, sign in ((added, 1), (removed, -1)):
        if paragraphs:
            e, s = fingerprints(pa.array(["\n".join(paragraphs)]))
            exact, sketch = (exact + e, sketch + s) if sign > 0 else (exact - e, sketch - s)
    return to_text(exact, sketch)[0]


def likeness(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of word pairs that texts have in common, 0 to 1; exactly 1 for equal fingerprints."""
    a, b, apart = (x.view(np.int16).astype(float) for x in (one[1], two[1], one[1] - two[1]))
    total = (a**2).sum(axis=1) + (b**2).sum(axis=1)
    share = np.clip(1 - (apart**2).sum(axis=1) / np.maximum(total, 1), 0, 1)
    same = (one[0] == two[0]).all(axis=1) & (one[1] == two[1]).all(axis=1)
    return np.where(same, 1.0, np.where(total > 0, share, 0.0))


def fingerprint_texts(docs: DataFrame, column: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """All columns of ``docs`` but the texts, with ``fingerprint`` for ``column``.

    For each name in ``others``, another text column, ``<name>_fingerprint`` and ``<name>_likeness``
    compare it with ``column``. NULL texts count as empty; all empty texts are equal. Columns that already
    have one of these names are replaced.
    """
    made = {"fingerprint", *[f"{n}_{x}" for n in others for x in ("fingerprint", "likeness")]}
    rest = [f for f in docs.schema.fields if f.name not in {column, *others} and f.name.lower() not in {m.lower() for m in made}]

    def run(columns: dict[str, pa.Array]) -> dict:
        own = fingerprints(columns[column])
        out = {f.name: columns[f.name] for f in rest} | {"fingerprint": to_text(*own)}
        for name in others:
            other = fingerprints(columns[name])
            out |= {f"{name}_fingerprint": to_text(*other), f"{name}_likeness": likeness(own, other)}
        return out

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return map_batches(docs, run, kept + "fingerprint string" + "".join(
        f", `{n}_fingerprint` string, `{n}_likeness` double" for n in others))
