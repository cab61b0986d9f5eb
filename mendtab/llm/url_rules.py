"""Allow or block URLs: listed rules first, then rules mined from the URLs that these have judged.

Each URL is a set of tokens: parts of its host and the names in its path. FP-growth finds combinations
of tokens that nearly always come with one verdict. An inverted index from tokens to rules then finds
the rules whose tokens a URL has.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendtab.llm.columns import map_batches

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Tokens of a labelled URL from which rules are learned: the rarest of those that are common enough for rules.
MOST_LEARNED = 10


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL or a URL without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _UPPER.lower()), path


def url_tokens() -> Column:
    """Distinct tokens of ``host`` and ``path``: ``host:...`` and ``path:...``; numbers are all alike."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    names = F.filter(F.split("path", "/"), lambda x: x != "")
    path = F.transform(names, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.concat(host, path))


@dataclass(frozen=True)
class MinedRule:
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.95) -> list[MinedRule]:
    """Rules from ``labelled`` (tokens, verdict): token sets that come with one verdict.

    ``min_support`` is the share of labelled URLs that have the tokens and the verdict. Rarer tokens are in no
    rule and are dropped first. As at most ``MOST_LEARNED`` tokens of a URL are learned from, there are at most
    1,023 / ``min_support`` rules, whatever the number of URLs. A rule goes if a part of its tokens does as well.
    """
    counts = labelled.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    common = [r.token for r in counts.where(F.col("n") >= min_support * labelled.count()).orderBy("n", "token").collect()]
    chosen = F.filter(F.array(*map(F.lit, common)).cast("array<string>"), lambda x: F.array_contains("tokens", x))
    items = labelled.withColumn("tokens", F.slice(chosen, 1, MOST_LEARNED)).select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
             .where(~F.exists("antecedent", lambda x: x.startswith("verdict:"))).collect())
    rules: list[MinedRule] = []
    for row in sorted(found, key=lambda r: (len(r.antecedent), -r.confidence, sorted(r.antecedent))):
        rule = MinedRule(frozenset(row.antecedent), row.consequent[0].removeprefix("verdict:"), row.confidence, row.support)
        if not any(r.tokens <= rule.tokens and r.confidence >= rule.confidence for r in rules):
            rules.append(rule)
    return rules


class RuleIndex:
    """Rules by their tokens."""

    def __init__(self, rules: list[MinedRule]) -> None:
        self.rules = rules
        self.by_token: dict[str, list[int]] = defaultdict(list)
        for i, rule in enumerate(rules):
            for token in sorted(rule.tokens):
                self.by_token[token].append(i)

    def verdict(self, tokens: list[str]) -> str | None:
        """The verdict of the surest rule all of whose tokens are there; ``block`` wins a tie."""
        met: dict[int, int] = defaultdict(int)
        for token in tokens:
            for i in self.by_token.get(token, ()):
                met[i] += 1
        fit = [self.rules[i] for i, n in met.items() if n == len(self.rules[i].tokens)]
        return max(fit, key=lambda r: (r.confidence, r.support, r.verdict)).verdict if fit else None


def judge_urls(pages: DataFrame, listed: list[ListedRule], default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages`` (page_id, url).

    The longest listed rule that fits decides and is named in ``rule``. Other URLs get the verdict of
    mined rules, or ``default`` if none fits. URLs without a host have no tokens and get ``default``.
    """
    host, path = url_parts(F.col("url"))
    order = sorted(listed, key=lambda r: -len(r.host + r.path))
    rule = F.coalesce(*[F.when(r.fits(), F.lit(r.host + r.path)) for r in order], F.lit(None).cast("string"))
    names = F.create_map(*[F.lit(x) for r in listed for x in (r.host + r.path, r.verdict)])
    judged = (pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule)
              .withColumn("verdict", F.when(F.col("rule").isNotNull(), names[F.col("rule")]))
              .withColumn("tokens", F.when(F.col("host") != "", url_tokens()).otherwise(F.array().cast("array<string>"))))
    index = RuleIndex(mine_rules(judged.where("verdict IS NOT NULL").select("tokens", "verdict")))

    def decide(columns: dict[str, pa.Array]) -> dict:
        verdicts = [known or index.verdict(tokens) or default for known, tokens in
                    zip(columns["verdict"].to_pylist(), columns["tokens"].to_pylist(), strict=True)]
        return {k: columns[k] for k in ("page_id", "host", "path", "rule")} | {"verdict": verdicts}

    return map_batches(judged, decide, f"page_id {pages.schema['page_id'].dataType.simpleString()}, "
                       "host string, path string, rule string, verdict string")
