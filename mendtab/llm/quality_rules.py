"""Quality rules learned as a decision list over text statistics.

Sequential covering learns one rule at a time for low-quality texts: a conjunction of thresholds is
grown on two thirds of the labelled texts, pruned on the rest, and kept only if it is precise there;
the texts it covers are then set aside. The list becomes one ordered Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import Words, bounded_sample, map_batches, per_text, raw, scramble, slices, words
from mendtab.session import scratch_path

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), range(65, 91))
#: ASCII punctuation apart from symbols.
MARKS = np.isin(np.arange(256), list(b"!\"'()+,-./:;=?@[\\]^_`{}~"))
STATISTICS = "n_words long, word_chars long, n_symbols long, n_upper long, n_marks long, n_lines long, " \
             "n_dup_lines long, n_repeat_words long"
#: What rules may test: shares, so that they mean the same for short and long texts.
FEATURES = {
    "symbols per character": "n_symbols / greatest(word_chars, 1)",
    "capitals per character": "n_upper / greatest(word_chars, 1)",
    "marks per character": "n_marks / greatest(word_chars, 1)",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "repeated words": "n_repeat_words / greatest(n_words, 1)",
    "repeated lines": "n_dup_lines / greatest(n_lines, 1)",
}
#: Labelled texts that a list is learned from, at most; chosen by a hash of their ids.
MAX_LABELLED = 20_000


def _repeated_words(found: Words, n_texts: int) -> np.ndarray:
    """Words of each text that lie in a run of three words found twice or more in it."""
    n, code = len(found.code), found.code
    if n < 3:
        return np.zeros(n_texts, np.int64)
    run = scramble((code[:-2] * np.uint64(3) + code[1:-1]) * np.uint64(5) + scramble(code[2:]))
    own = np.flatnonzero(found.text[:-2] == found.text[2:])
    key = scramble(run[own] + found.text[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[own[twice] + k] = True
    return np.bincount(found.text[covered], minlength=n_texts)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for each row of ``docs``: ``doc_id`` and the columns of :data:`STATISTICS`.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier line; ``n_repeat_words`` counts words in runs of three that occur twice or more in the
    text. NULL and empty texts have one line and no words.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        data, offsets = raw(columns["text"])
        out: dict[str, list] = {name.split()[0]: [] for name in STATISTICS.split(", ")}
        for a, b in slices(offsets):
            part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            found, text = words(part, at), part.tobytes()
            inside = np.zeros(len(part) + 1, np.int8)
            inside[found.start] += 1
            inside[found.stop] -= 1  # words never touch unless a new text begins there
            marked = np.cumsum(inside[:-1]).astype(bool)
            lines = [text[x:y].split(b"\n") for x, y in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            worded = [[x for x in own if x.strip()] for own in lines]
            for name, values in (
                ("n_words", np.bincount(found.text, minlength=b - a)),
                ("word_chars", per_text(marked & ((part & 0xC0) != 0x80), at)),
                ("n_symbols", per_text(SYMBOLS[part], at)), ("n_upper", per_text(UPPER[part], at)),
                ("n_marks", per_text(MARKS[part], at)), ("n_lines", map(len, lines)),
                ("n_dup_lines", [len(x) - len(set(x)) for x in worded]),
                ("n_repeat_words", _repeated_words(found, b - a)),
            ):
                out[name] += list(values)
        return {"doc_id": columns["doc_id"], **out}

    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {STATISTICS}")


@dataclass(frozen=True)
class Condition:
    """``feature > limit`` if ``above``, else ``feature <= limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.limit) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition of most information gain until the rule covers no good text."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (~bad[inside]).any() and bad[inside].any():
        p, n = bad[inside].sum(), inside.sum()
        best, choice = 0.0, None
        for name, column in values.items():
            for limit in np.unique(np.quantile(column[inside], np.linspace(0.01, 0.99, 60))):
                above = inside & (column > limit)
                for side, size, hits in ((True, above.sum(), bad[above].sum()),
                                         (False, n - above.sum(), p - bad[above].sum())):
                    if hits and (gain := hits * (np.log2(hits / size) - np.log2(p / n))) > best:
                        best, choice = gain, Condition(name, side, float(limit))
        if choice is None:
            break
        column, found = values[choice.feature], inside & bad & choice.holds(values)
        # Towards the texts found: the limit then stays clear of good texts that learning didn't see.
        edge = float(np.quantile(column[found], 0.05 if choice.above else 0.95))
        choice = replace(choice, limit=(choice.limit + edge) / 2)
        rule.append(choice)
        inside &= choice.holds(values)
    return tuple(rule)


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The beginning of ``rule`` that does best on texts it wasn't grown on, its precision and hits."""
    def score(short: Rule) -> tuple[float, float, int]:
        inside = _covers(short, values)
        hits, size = int(bad[inside].sum()), int(inside.sum())
        return (2 * hits - size) / max(1, size), hits / max(1, size), hits

    best = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (score(r)[0], score(r)[2]))
    return best, *score(best)[1:]


def learn_rules(labelled: DataFrame, min_precision: float = 0.95, min_hits: int = 5, max_rules: int = 20,
                max_conditions: int = 4, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules for low quality from ``labelled``: text statistics with ``doc_id`` and ``quality`` (0 or 1).

    Learning uses at most ``max_labelled`` texts, those with the smallest hashes of their ids. A rule must
    be right for ``min_precision`` of the held-back texts that it covers, and find ``min_hits`` of them.
    """
    columns = [F.expr(v).cast("double").alias(k) for k, v in FEATURES.items()]
    usable = (labelled.where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", F.col("quality").cast("int").alias("quality"), *columns))
    rows = bounded_sample(usable, max_labelled, "doc_id").toPandas()
    bad = (rows["quality"] == 0).to_numpy(bool)
    values = {k: rows[k].to_numpy(float) for k in FEATURES}
    held = np.arange(len(bad)) % 3 == 0
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[~held].any():
        rule = _grow({k: v[~held] for k, v in values.items()}, bad[~held], max_conditions)
        if not rule:
            break
        rule, precision, hits = _prune(rule, {k: v[held] for k, v in values.items()}, bad[held])
        if precision < min_precision or hits < min_hits:
            break
        rules.append(rule)
        rest = ~_covers(rule, values)
        bad, held, values = bad[rest], held[rest], {k: v[rest] for k, v in values.items()}
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for texts to keep: the first rule that fits rejects; text that none fits stays."""
    out: Any = F
    for rule in rules:
        out = out.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


#: Too short, or more than half made of repeated runs of words.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics with ``base_failed`` and ``kept`` for each row of ``docs``.

    Texts that fail the base rule go; for the others a decision list is learned from ``labels``
    (doc_id, quality). A document with several labels counts as low quality if one says so. Without
    usable labels only the base rule decides.
    """
    path = scratch_path(docs.sparkSession, "statistics")
    text_statistics(docs).withColumn("base_failed", F.expr(BASE_FAILED)).write.parquet(path)
    table = docs.sparkSession.read.parquet(path)
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn_rules(table.where("NOT base_failed").join(marks, "doc_id"))
    return table.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`judge_quality` rejects; equal ids stand or fall together."""
    gone = judge_quality(docs, labels).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
