"""URL filters: many pattern rules, of which each URL only tries the few that can fit.

A rule is a regular expression over ``host + path`` with the literal tokens (runs of ASCII
letters and digits) that every fitting URL must hold. Rules are indexed by the token that is
rarest among the URLs at hand. A URL looks up its own tokens in that index, and only the rules
found there run their expression, so cost follows the matches and not the length of the list.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import lower_ascii, text_or_empty

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs whose ``host + path`` the Java expression ``pattern`` finds.

    ``tokens`` are whole lower-case tokens of every URL that fits. A rule without any is tried
    on all URLs. Of the rules that fit, the highest ``rank`` wins, then the longest ``name``.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, name: str) -> UrlRule:
    """The rule for a site and its subdomains, as ``example.net/en/``: host, then path prefix."""
    host, slash, path = name.partition("/")
    host = host.lower()
    tokens = re.findall(TOKEN, host)
    # The last token of a path prefix may go on in the URL, unless a delimiter ends it.
    tokens += re.findall(f"{TOKEN}(?=[^a-z0-9])", (slash + path).lower())
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{'(?=/|$)' if not slash else ''}{re.escape(slash + path)}",
                   tuple(tokens), rank=1)


def word_rule(verdict: str, words: str) -> UrlRule:
    """The rule for hosts with these whole words in a row, as ``free-bets``."""
    tokens = re.findall(TOKEN, words.lower())
    return UrlRule(words, verdict, rf"(?i)^(?:[^/]*[^a-z0-9/])?{'[^a-z0-9/]+'.join(tokens)}(?![a-z0-9])",
                   tuple(tokens), rank=0)


# Words in a host name that mark sites no text corpus wants.
UNWANTED_HOST_WORDS = ("adult", "porn", "xxx", "casino", "poker", "bets", "betting", "pills", "viagra",
                       "payday loans", "ads", "adserver", "spam", "warez", "torrents")
DEFAULT_RULES = tuple(word_rule("block", words) for words in UNWANTED_HOST_WORDS)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = text_or_empty(url)
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


RULES_SCHEMA = "name string, verdict string, pattern string, tokens array<string>, rank int"


def judge_urls(pages: DataFrame, rules: list[UrlRule] | DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (the name of the rule
    that decided, else null), ``rule_rank`` and ``verdict`` (``default`` where no rule fits).

    A list of rules travels with the plan and is sent to every executor. A table of them, with the
    fields of :class:`UrlRule` as columns, may have any size: Spark chooses the join by it.
    Null and malformed URLs have an empty host and path, so only rules that fit an empty string
    can decide them. Repeated rows are judged alike, and an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    sites = parts.select("host", "path").distinct()
    by_token = sites.select("host", "path", F.explode(F.array_append(tokens, F.lit(""))).alias("token"))

    hits = (by_token.join(_rule_index(by_token, rules), "token")
            .where(F.expr("concat(host, path) rlike pattern"))
            .groupBy("host", "path")
            .agg(F.max(F.struct("rank", F.length("name").alias("length"), "name", "verdict")).alias("best")))
    return (parts.join(hits, ["host", "path"], "left")
            .select(id_col, "host", "path", F.col("best.name").alias("rule"), F.col("best.rank").alias("rule_rank"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def _rule_index(by_token: DataFrame, rules: list[UrlRule] | DataFrame) -> DataFrame:
    """Each rule once, under that of its tokens which the fewest URLs hold."""
    few = not isinstance(rules, DataFrame)
    if few:
        rules = by_token.sparkSession.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules], RULES_SCHEMA)
    tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))
    by_rule = rules.select("name", "verdict", "pattern", "rank", F.explode(tokens).alias("token"))
    wanted = by_rule.select("token").distinct()
    seen = by_token.join(F.broadcast(wanted) if few else wanted, "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (by_rule.join(seen, "token", "left")
             .groupBy("name", "verdict", "pattern", "rank")
             .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).getField("token").alias("token")))
    return F.broadcast(index) if few else index
