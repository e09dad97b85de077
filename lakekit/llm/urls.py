"""URL filter: rules for hosts and paths, and a weighted vocabulary for what no rule decides.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL at once. A term counts only as a
word of its own (no letter or digit on either side). One strict term rejects a URL, and so do several
different soft terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Words that mark a URL on their own.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "milf", "camgirls", "sexcam", "escorts", "casino", "viagra", "cialis", "warez", "keygen", "spam")
#: Words that mark a URL only together with others of them.
SOFT_TERMS = ("adult", "sex", "sexy", "nude", "naked", "hot", "teen", "dating", "singles", "bet", "betting", "poker", "slots", "jackpot", "pills", "pharmacy", "loan", "loans", "crack", "torrent", "serial", "free", "cheap", "bets", "win", "ads", "track")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Vocabulary:
    """Terms in lower case; ``soft_limit`` different soft ones reject a URL."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2

    def __reduce__(self):
        return Vocabulary, (self.strict, self.soft, self.soft_limit)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        terms = ahocorasick.Automaton()
        for strict, words in ((False, self.soft), (True, self.strict)):
            for word in words:
                terms.add_word(word, (word, strict))
        terms.make_automaton()
        return terms

    def rejects(self, url: str) -> bool:
        text = unquote(url).lower()
        soft = set()
        if not len(self.automaton):
            return False
        for end, (word, strict) in self.automaton.iter(text):
            start = end - len(word) + 1
            if text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum():
                continue
            if strict:
                return True
            soft.add(word)
            if len(soft) >= self.soft_limit:
                return True
        return False


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``(verdict, host/path)`` that fits, as a struct; null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + domain)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def judge_url(spark: SparkSession, url: Column, rules: Sequence[tuple[str, str]] = (), vocabulary: Vocabulary | None = None) -> Column:
    """A struct of host, path, the rule that decided (or null) and the verdict, ``allow`` or ``block``.

    A null URL and one without ``://`` have an empty host and path; a null URL is allowed.
    """
    terms = spark.sparkContext.broadcast(vocabulary or Vocabulary())

    @F.pandas_udf("boolean")
    def rejected(urls: pd.Series) -> pd.Series:
        return urls.map(terms.value.rejects).astype(bool)

    host, path = url_host(url), url_path(url)
    rule = matching_rule(host, path, rules)
    by_terms = F.when(rejected(F.coalesce(url, F.lit(""))), "block").otherwise("allow")
    return F.struct(host.alias("host"), path.alias("path"), rule["rule"].alias("rule"), F.coalesce(rule["verdict"], by_terms).alias("verdict"))
