"""URL filtering with rules indexed by their rarest literal token.

A rule is ``host/path``: it fits its host and all subdomains when the URL's
path starts with the rule's path; ``*`` stands for any characters but ``/``.
Each rule is filed under the one of its literal tokens that fewest URLs hold.
The tokens of a URL fetch the candidate rules, and only those run their
regular expressions. Of the rules that fit, the longest wins (among equally
long ones, the first in alphabetical order).

A URL that is null or has no ``://`` has an empty host and path, so no rule
fits it. Without a fitting rule the verdict is ``allow``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ALLOW, BLOCK = "allow", "block"
#: The index travels to every executor, so the number of rules is bounded.
MAX_RULES = 200_000

#: Sites that only serve advertising, gambling, adult content or spam, under any domain.
SPAM_SITES = ("ads-track.*/", "adult-*", "casino-*", "cheap-pills.*/", "free-bets.*/", "spam-farm.*/")

TOKEN = re.compile(r"[A-Za-z0-9]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


@dataclass(frozen=True)
class UrlRule:
    text: str
    action: str = BLOCK
    #: A rule of a higher rank beats any rule of a lower one.
    rank: int = 0

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL holds: those with a literal separator or an end of the host on both sides."""
        text, found = self.text, []
        for m in TOKEN.finditer(text):
            before, after = text[: m.start()][-1:], text[m.end() :][:1]
            if before != "*" and after != "*" and (after or "/" not in text):
                found.append(m[0])
        return found

    def pattern(self) -> re.Pattern[str]:
        """Fits the URL's host followed by its path."""
        body = r"[^/]*".join(map(re.escape, self.text.split("*")))
        return re.compile(r"(?:[^/]*\.)?" + body + ("" if "/" in self.text else r"(?:/|\Z)"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return host.translate(_LOWER), path


def literal_counts(urls: DataFrame, url: str, rules: Iterable[UrlRule]) -> dict[str, int]:
    """In how many URLs each literal token of the rules occurs; one counter per token comes to the driver."""
    literals = sorted({t for rule in rules for t in rule.tokens()})
    tokens = F.array_union(F.regexp_extract_all(F.col(url), F.lit("[A-Za-z0-9]+"), 0), F.regexp_extract_all(F.lower(F.col(url)), F.lit("[a-z0-9]+"), 0))
    hits = urls.select(F.explode(F.array_intersect(tokens, F.lit(literals).cast("array<string>"))).alias("token"))
    return {r["token"]: r["n"] for r in hits.groupBy("token").agg(F.count("*").alias("n")).collect()}


class RuleIndex:
    """Rules by their rarest token."""

    def __init__(self, rules: Iterable[UrlRule], counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, re.Pattern[str], UrlRule]]] = defaultdict(list)
        self.always: list[tuple[int, re.Pattern[str], UrlRule]] = []
        rules = sorted(set(rules), key=lambda r: (-r.rank, -len(r.text), r.text, r.action))
        if len(rules) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can be indexed, not {len(rules)}")
        for place, rule in enumerate(rules):
            tokens = rule.tokens()
            home = self.by_token[min(tokens, key=lambda t: (counts.get(t, 0), t))] if tokens else self.always
            home.append((place, rule.pattern(), rule))

    def find(self, host: str, path: str) -> UrlRule | None:
        """The winning rule for a URL, if any fits."""
        place = host + path
        candidates = list(self.always)
        for token in set(TOKEN.findall(place)):
            candidates += self.by_token.get(token, ())
        fitting = (c for c in sorted(candidates, key=lambda c: c[0]) if c[1].match(place))
        return next(fitting, (0, None, None))[2]


def url_verdict(url: Column | str, index: RuleIndex) -> Column:
    """Struct of ``host``, ``path``, the winning ``rule`` with its ``rank`` (null if none fits) and the ``verdict``."""

    def judge(column: pa.Array) -> pa.Array:
        rows = []
        for text in column.to_pylist():
            host, path = split_url(text)
            rule = index.find(host, path)
            rows.append({"host": host, "path": path, "rule": rule and rule.text, "rank": rule and rule.rank, "verdict": rule.action if rule else ALLOW})
        return pa.array(rows, pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("rank", pa.int32()), ("verdict", pa.string())]))

    return arrow_udf(judge, "host string, path string, rule string, rank int, verdict string")(url)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url") -> DataFrame:
    """The pages with a column ``url_verdict``, as in :func:`url_verdict`; an existing column of that name is replaced."""
    rules = list(rules)
    return pages.withColumn("url_verdict", url_verdict(url, RuleIndex(rules, literal_counts(pages, url, rules))))
