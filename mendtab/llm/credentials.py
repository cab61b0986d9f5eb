"""Find credentials in texts: by patterns, and by formats learned from what the patterns find.

Credentials found by patterns are read into prefix trees of character classes. States of a tree whose
continuations are statistically alike are merged, which generalises the tree to a probabilistic
automaton of the format. Another automaton learns all other strings that look random, without those
built like credentials. A string that no pattern finds is a credential if the first gives it a
likelihood usual for credentials and far above that of the second.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import bounded_sample, map_batches, raw, slices
from mendtab.session import scratch_path

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_INSIDE = np.array([bool(CANDIDATE.match(chr(b) * 16)) for b in range(256)]) & (np.arange(256) < 128)
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
#: Digits, letters that hexadecimal numbers use, other letters; the rest stands for itself.
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                         **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"), **dict.fromkeys("ABCDEF", "A"),
                         **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "Z")})
_WIDTH = {"0": 10, "a": 6, "z": 20, "A": 6, "Z": 20}
#: Strings that each automaton is learned from, at most; chosen by hash.
MAX_LEARNED = 2000
#: How far below the scores of known credentials one of another length may be.
SLACK = 0.1
#: Scores of two automata that are no further apart don't tell their formats apart.
MARGIN = 0.2


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Sorted (start, end, kind) of what the fixed patterns find; kinds are numbered as in KINDS."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts that may hold a credential: a hint, or a long run of fitting characters with a digit."""
    out = np.zeros(len(offsets) - 1, bool)
    number = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    begins, ends = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    for allowed, least, digits in ((_INSIDE, 16, 1), (_HEX, 32, 0)):
        inside = allowed[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[begins], last[ends] = inside[begins], inside[ends]  # a run ends with its text
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        hit = start[(stop - start >= least) & (number[stop] - number[start] >= digits)]
        out[np.searchsorted(offsets, hit, "right") - 1] = True
    return out


def _scan(columns: dict[str, pa.Array]) -> dict:
    spans: list[list[dict]] = []
    texts = columns["text"]
    data, offsets = raw(texts)
    for a, b in slices(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        flags = _suspects(part, at).tolist()
        text = part.tobytes()
        lower = text.lower()
        hinted = any(h in lower for h in _HINTS) or b"AKIA" in text
        bounds = at.tolist()
        for i, flag in enumerate(flags):
            x, y = bounds[i], bounds[i + 1]
            if not flag and not (hinted and (any(lower.find(h, x, y) >= 0 for h in _HINTS)
                                             or text.find(b"AKIA", x, y) >= 0)):
                spans.append([])
                continue
            own = texts[a + i].as_py() or ""
            found = [{"start": s, "stop": e, "kind": k, "value": own[s:e]} for s, e, k in pattern_spans(own)]
            taken = np.zeros(len(own) + 1, bool)
            for x in found:
                taken[x["start"]:x["stop"]] = True
            found += [{"start": m.start(), "stop": m.end(), "kind": "format", "value": m[0]}
                      for m in CANDIDATE.finditer(own)
                      if not taken[m.start():m.end()].any() and any(map(str.isdigit, m[0]))]
            spans.append(found)
    return {"doc_id": columns["doc_id"], "spans": spans}


@dataclass
class Automaton:
    """States as dicts of counts: next state and count by character class; ``ends`` counts strings that end there."""

    arcs: list[dict[str, tuple[int, int]]]
    ends: list[int]

    def score(self, value: str, shared: int = 1) -> float:
        """The log-likelihood of a string for each of its characters.

        Steps that fewer than ``shared`` learned strings took count as never seen.
        """
        state, total = 0, 0.0
        for char in value:
            kind = char.translate(CLASSES)
            seen = self.ends[state] + sum(n for _, n in self.arcs[state].values())
            if self.arcs[state].get(kind, (0, 0))[1] < shared:
                return -20.0
            state, n = self.arcs[state][kind][0], self.arcs[state][kind][1]
            total += math.log(n / seen / _WIDTH.get(kind, 1))
        seen = self.ends[state] + sum(n for _, n in self.arcs[state].values())
        return (total + math.log((self.ends[state] + 0.01) / (seen + 0.01))) / (len(value) + 1)


def infer_automaton(values: Iterable[str], alpha: float = 0.01) -> Automaton:
    """Merge the compatible states of the prefix tree of ``values``, from the root outwards.

    Two states are compatible if how often strings end there and go on with each class differs by no more than a
    Hoeffding bound at level ``alpha`` allows, for them and for all states that follow.
    """
    arcs: list[dict[str, list[int]]] = [{}]
    ends = [0]
    for value in sorted(values):
        state = 0
        for kind in value.translate(CLASSES):
            if kind not in arcs[state]:
                arcs[state][kind] = [len(arcs), 0]
                arcs.append({})
                ends.append(0)
            arcs[state][kind][1] += 1
            state = arcs[state][kind][0]
        ends[state] += 1

    factor = math.sqrt(0.5 * math.log(2 / alpha))

    def size(s: int) -> int:
        return ends[s] + sum(n for _, n in arcs[s].values())

    def alike(one: int, two: int) -> bool:
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            na, nb = size(a), size(b)
            if not na or not nb:
                continue
            bound = factor * (na**-0.5 + nb**-0.5)
            if abs(ends[a] / na - ends[b] / nb) > bound:
                return False
            for kind in arcs[a].keys() | arcs[b].keys():
                x, y = arcs[a].get(kind), arcs[b].get(kind)
                if abs((x[1] if x else 0) / na - (y[1] if y else 0) / nb) > bound:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def fold(into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            ends[a] += ends[b]
            for kind, (target, n) in arcs[b].items():
                if kind in arcs[a]:
                    arcs[a][kind][1] += n
                    pairs.append((arcs[a][kind][0], target))
                else:
                    arcs[a][kind] = [target, n]

    kept = [0]
    while True:
        # Frontier states still root trees of their own, so folding one always ends.
        frontier = [(arc[1], s, kind) for s in kept for kind, arc in arcs[s].items() if arc[0] not in kept]
        if not frontier:
            break
        _, source, kind = max(frontier, key=lambda x: (x[0], -x[1], x[2]))
        state = arcs[source][kind][0]
        match = next((s for s in kept if alike(s, state)), None)
        if match is None:
            kept.append(state)
        else:
            arcs[source][kind][0] = match
            fold(match, state)
    number = {s: i for i, s in enumerate(kept)}
    return Automaton([{k: (number[t], n) for k, (t, n) in arcs[s].items()} for s in kept], [ends[s] for s in kept])


@dataclass
class Formats:
    """Automata of known credential formats and of other strings, and the least score that counts."""

    known: list[tuple[Automaton, float]]
    other: Automaton
    margin: float = MARGIN

    def accepts(self, value: str) -> bool:
        best = max((a.score(value) for a, least in self.known if a.score(value) >= least), default=None)
        return best is not None and best > self.other.score(value, shared=5) + self.margin


def ordinary_strings(values: Iterable[str], known: list[tuple[Automaton, float]]) -> list[str]:
    """``values`` without those built like the credentials that ``known`` was learned from.

    The known automata also accept a plain number, as each of its digits is likely in a key. So strings of the same
    character classes are judged together: if an automaton of their own fits them hardly better than a known one,
    they are built like credentials.
    """
    groups: dict[frozenset[str], list[str]] = defaultdict(list)
    for value in values:
        groups[frozenset(value.translate(CLASSES))].append(value)
    out = []
    for own in groups.values():
        made = infer_automaton(own)
        fit = np.mean([made.score(v) for v in own])
        alike = [(a, least) for a, least in known if fit - np.mean([a.score(v) for v in own]) < MARGIN]
        out += [v for v in own if not any(a.score(v) >= least for a, least in alike)]
    return out


def learn_formats(found: DataFrame, max_learned: int = MAX_LEARNED) -> Formats:
    """Learn from ``found`` (kind, value), distinct strings: an automaton for each kind with 20 or more examples.

    Each uses at most ``max_learned`` strings, those with the smallest hashes. The least score is what
    99 of 100 credentials of the kind reach.
    """
    examples = {k: [r.value for r in bounded_sample(found.where(F.col("kind") == k).select("value").distinct(),
                                                    max_learned, "value").collect()] for k in KINDS}
    for k, value in enumerate(examples["assign"]):
        match = ASSIGN.match(value)
        examples["assign"][k] = match[2] if match else value
    known = []
    for kind in KINDS[:-1]:
        if len(examples[kind]) >= 20:
            made = infer_automaton(examples[kind])
            known.append((made, float(np.quantile([made.score(v) for v in examples[kind]], 0.01)) - SLACK))
    return Formats(known, infer_automaton(ordinary_strings(examples["format"], known)))


SPANS = "spans array<struct<start: int, stop: int, kind: string, value: string>>"


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _chosen(spans: list[dict], formats: Formats) -> list[dict]:
    """All spans of fixed patterns and those whose format is known, in order."""
    good = [{k: s[k] for k in ("start", "stop", "kind")} for s in spans
            if s["kind"] != "format" or formats.accepts(s["value"])]
    return sorted(good, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def find_credentials(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs``: sorted spans of ``start, stop, kind``.

    Positions count code points, ``stop`` is exclusive. Kinds: ``assign`` (a named secret), ``access``
    (an access key), ``hex`` (a long hexadecimal number) and ``format`` (no pattern fits, but it is
    built like those). NULL and empty texts have no spans. With too few examples to learn from, only
    patterns count.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "spans")
    map_batches(docs.select("doc_id", "text"), _scan, f"doc_id {_kind(docs)}, {SPANS}").write.parquet(path)
    table = spark.read.parquet(path)
    formats = learn_formats(table.select(F.explode("spans").alias("s")).select("s.kind", "s.value"))

    def choose(columns: dict[str, pa.Array]) -> dict:
        return {"doc_id": columns["doc_id"], "spans": [_chosen(own, formats) for own in columns["spans"].to_pylist()]}

    return map_batches(table, choose, f"doc_id {_kind(docs)}, spans array<struct<start: int, stop: int, kind: string>>")


def mask_credentials(docs: DataFrame, mask: str = "[credential]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; rows and other columns stay."""
    found = map_batches(docs.select("doc_id", "text"), _scan, f"doc_id {_kind(docs)}, {SPANS}")
    path = scratch_path(docs.sparkSession, "examples")
    found.select(F.explode("spans").alias("s")).select("s.kind", "s.value").distinct().write.parquet(path)
    formats = learn_formats(docs.sparkSession.read.parquet(path))

    def cover(columns: dict[str, pa.Array]) -> dict:
        out = []
        for text, spans in zip(columns["text"].to_pylist(), _scan(columns)["spans"], strict=True):
            at, parts = 0, []
            for s in _chosen(spans, formats):
                if s["start"] >= at:
                    parts += [text[at:s["start"]], mask]
                at = max(at, s["stop"])
            out.append("".join(parts) + text[at:] if parts else text)
        return columns | {"text": out}

    return map_batches(docs, cover, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields))
