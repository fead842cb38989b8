"""URL filtering with host and path rules and a weighted vocabulary.

A rule such as ``example.org/en/`` decides for its host and all subdomains when the path
starts with the rule's; the longest rule wins.  URLs without a rule are judged by words: an
Aho-Corasick automaton finds all vocabulary terms in one pass, a term counts only between
non-alphanumeric neighbours, and one strict or ``soft_limit`` distinct soft terms block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_table

#: Terms that block alone.
STRICT_TERMS = ("porn", "porno", "xxx", "viagra", "cialis", "escort", "escorts", "spam", "phishing", "malware", "warez", "hentai")
#: Terms that block together with others.
SOFT_TERMS = ("adult", "bet", "betting", "casino", "cheap", "crack", "dating", "deals", "free", "hot", "jackpot", "keygen", "loan",
              "loans", "nude", "pharmacy", "pills", "poker", "sex", "sexy", "slots", "torrent", "win", "xx")
#: Host and path prefix with the verdict they give.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: dict[str, str] | None = None, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Judge ``(page_id, url)`` rows: ``(page_id, host, path, rule, verdict, terms)``.

    ``terms`` lists the distinct vocabulary terms found, strict ones first.  A null URL has
    no host, path, rule or terms and is allowed.  Repeated rows are judged each.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule in sorted(RULES if rules is None else rules, key=len, reverse=True):
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append(("/" + path, rule))
    verdicts = dict(RULES if rules is None else rules)
    weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, soft_limit)

    def rule_for(host: str, path: str) -> str | None:
        labels = host.split(".")
        fitting = [rule for i in range(len(labels)) for start, rule in by_host.get(".".join(labels[i:]), ()) if path.startswith(start)]
        return max(fitting, key=len, default=None)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def terms_in(url: str | None) -> list[str]:
            low = (url or "").lower()
            found = {term for end, term in automaton.iter(low)
                     if not low[end + 1:end + 2].isalnum() and not (end >= len(term) and low[end - len(term)].isalnum())} if weights else set()
            return sorted(found, key=lambda term: (-weights[term], term))

        for batch in batches:
            rule = [rule_for(h, p) for h, p in zip(batch["host"], batch["path"])]
            terms = [terms_in(u) for u in batch["url"]]
            verdict = [verdicts[r] if r else "block" if sum(weights[t] for t in found) >= soft_limit else "allow" for r, found in zip(rule, terms)]
            yield pd.DataFrame({"page_id": batch["page_id"], "host": batch["host"], "path": batch["path"], "rule": rule, "verdict": verdict, "terms": terms})

    key = urls.schema["page_id"].dataType.simpleString()
    parts = urls.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return parts.mapInPandas(judge, f"page_id {key}, host string, path string, rule string, verdict string, terms array<string>")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the standard rules and vocabulary."""
    return judge_urls(read_table(spark, data_dir, "pages"))
