"""Judging URLs by pattern rules, found through each rule's rarest literal token.

A rule is a host with an optional path prefix, a word in a host's name, or a pattern with ``*``
wildcards. Most URLs
share no telling token with most rules, so each rule is filed under that one of its literal
tokens that the fewest URLs hold; a URL's tokens fetch the rules filed under them, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``site`` rules are ``host/path``: they fit the host and its subdomains if the path starts
    with theirs, and the longest wins. ``named`` rules are words that fit hosts with that word between
    dots, hyphens or the like. Others are patterns over ``host/path?query``, in which ``*`` stands for any text.
    Both decide only where no site rule fits, ``block`` first."""

    text: str
    verdict: str
    site: bool = False
    named: bool = False

    @property
    def regex(self) -> str:
        if self.named:
            return rf"\A([^/]*[^a-z0-9/])?{re.escape(self.text)}(?![a-z0-9])"
        body = r"[\s\S]*".join(re.escape(p) for p in self.text.split("*"))
        return rf"\A([^/]*\.)?{body}" if self.site else body

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that every URL the rule fits must hold whole: the last of a path prefix
        or next to a wildcard may go on in the URL, so they don't count."""
        text = f"/{self.text}/" if self.named else f"/{self.text}" if self.site else f"*{self.text}*"
        return sorted({m[0].lower() for m in re.finditer(r"[A-Za-z0-9]+", text) if m.end() < len(text) and text[m.end()] != "*" and text[m.start() - 1] != "*"})


#: Pages that hold little prose on any site: account and shop pages, listings, searches, feeds.
PAGE_RULES = tuple(
    Rule(f"/{word}/", "block") for word in ("login", "signin", "register", "cart", "checkout", "search", "tag", "tags", "feed", "wp-admin", "cgi-bin")
) + (Rule("?sessionid=", "block"), Rule("?replytocom=", "block"), Rule("?add-to-cart=", "block"))

#: Words in the names of gambling, pharmacy, adult and loan sites, whose pages are mostly advertising.
SPAM_HOST_WORDS = (
    "bet", "bets", "betting", "bingo", "blackjack", "casino", "casinos", "gambling", "jackpot", "lottery", "lotto", "poker", "roulette", "slots", "sportsbook",
    "cialis", "levitra", "pharmacy", "pills", "steroids", "viagra",
    "adult", "camgirls", "escort", "escorts", "porn", "porno", "sex", "sexy", "webcams", "xxx",
    "cashadvance", "forex", "loans", "payday", "replica", "replicas",
)
HOST_RULES = tuple(Rule(word, "block", named=True) for word in SPAM_HOST_WORDS)


def url_parts(url: str) -> tuple:
    """Columns for a URL's host (after the first ``://``; A-Z lower-cased), path and query."""
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(text, "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(rest, r"\A[^?#]*(\?[^#]*)?", 1)
    return host, path, query


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """One row ``(key, host, path, rule, verdict, pattern)`` for each row of ``pages``.

    ``rule`` is the site rule that fits best, or null; ``pattern`` the pattern rule that decided
    where none does. URLs that no rule fits get the verdict ``otherwise``, as do null URLs and
    URLs without ``://``, whose host and path are empty. Repeated rows and keys are judged one
    by one. The rules are arguments, a list in the caller's program, so their index is small.
    """
    host, path, query = url_parts(url)
    urls = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), query.alias("query"))
    urls = urls.withColumn("whole", F.concat("host", "path", "query")).withColumn(
        "tokens", F.array_distinct(F.regexp_extract_all(F.lower("whole"), F.lit(f"({TOKEN})"), F.lit(1)))
    )
    known = sorted({t for r in rules for t in r.tokens})
    held = urls.select(F.explode("tokens").alias("token")).where(F.col("token").isin(known)).groupBy("token").count() if known else None
    common = {row["token"]: row["count"] for row in held.collect()} if known else {}

    filed: dict[str, list[tuple]] = {}
    for r in rules:
        token = min(r.tokens, key=lambda t: (common.get(t, 0), t), default="")
        rank = (r.site, len(r.text) if r.site else 0, r.verdict == "block", r.text)
        filed.setdefault(token, []).append((rank, re.compile(r.regex), r.verdict))

    @F.pandas_udf("site boolean, rule string, verdict string")
    def judged(site: pd.Series, whole: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        found = []
        for s, w, held in zip(site, whole, tokens):
            fits = [(rank, verdict) for t in ["", *held] for rank, regex, verdict in filed.get(t, ()) if regex.search(s if rank[0] else w)]
            rank, verdict = max(fits, default=((None, 0, 0, None), otherwise), key=lambda f: f[0])
            found.append((rank[0], rank[3], verdict))
        return pd.DataFrame(found, columns=["site", "rule", "verdict"])

    return urls.withColumn("won", judged(F.concat("host", "path"), "whole", "tokens")).select(
        F.col("key").alias(key), "host", "path",
        F.when(F.col("won.site"), F.col("won.rule")).alias("rule"),
        F.col("won.verdict").alias("verdict"),
        F.when(~F.col("won.site"), F.col("won.rule")).alias("pattern"),
    )
