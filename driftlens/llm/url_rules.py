"""Allow and block rules for web addresses, matched in a trie.

A rule is a host and the beginning of a path.  It holds for the host and its subdomains.
Hosts are stored with their labels reversed (``org``, ``example``), so all rules that can
fit an address lie on one way down the trie; each host's node holds a second trie of path
segments.  The longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import ship_package

MAX_RULE_BYTES = 100_000_000
"""Rules are sent to every executor; longer lists are refused."""


@dataclass(frozen=True)
class UrlRule:
    """``action`` is ``allow`` or ``block``; ``prefix`` is a host and a path, like ``example.org/es/``."""

    action: str
    prefix: str


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)
    """Rules that end within the next path segment, by the part of it that they give."""


class RuleTrie:
    """Rules by reversed host label, then by path segment."""

    def __init__(self, rules: Sequence[UrlRule]):
        if sum(len(r.prefix) for r in rules) > MAX_RULE_BYTES:
            raise ValueError(f"the rules have more than {MAX_RULE_BYTES} characters")
        self.root = _Node()
        for rule in rules:
            if rule.action not in ("allow", "block"):
                raise ValueError(f"unknown action {rule.action!r}")
            host, slash, path = rule.prefix.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *segments, rest = (slash + path).split("/")
            for segment in segments:
                node = node.children.setdefault(segment, _Node())
            known = node.ends.get(rest)
            if known is None or rule.action == "block":  # of equal rules, block wins
                node.ends[rest] = (rule.prefix, rule.action)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, and its action; of equally long ones, that of the longer host."""
        best: tuple[str | None, str | None] = (None, None)
        node = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            at = node.paths
            for segment in segments:
                if at is None:
                    break
                if at.ends:
                    for size in range(min(len(segment), max(map(len, at.ends))), -1, -1):
                        rule = at.ends.get(segment[:size])
                        if rule:
                            if best[0] is None or len(rule[0]) >= len(best[0]):
                                best = rule
                            break
                at = at.children.get(segment)
        return best


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], *, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the prefix of the longest rule that fits (null if none does) and
    ``verdict`` its action, else ``default``.  A null url or one without ``://`` has an
    empty host and path, which no rule fits.  Repeated rows are judged alike; columns of
    ``pages`` with the names of added ones are replaced.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        trie = shared.value
        return pd.DataFrame([trie.match(h, p) for h, p in zip(host, path)], columns=["rule", "verdict"])

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    address = F.col(f"`{url}`")
    found = pages.select(*kept, url_host(address).alias("host"), url_path(address).alias("path"),
                         match(url_host(address), url_path(address)).alias("_match"))
    return found.select(*kept, "host", "path", F.col("_match.rule").alias("rule"),
                        F.coalesce("_match.verdict", F.lit(default)).alias("verdict"))
