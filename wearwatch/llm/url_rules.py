"""Verdicts on URLs from pattern rules that are looked up by their rarest token.

Matching every URL with every rule's regular expression costs their product. Here each rule is
filed under that of its literal tokens which the fewest URLs hold. A URL's tokens fetch the
rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = "[^./-]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and the paths below a start."""

    host: str
    path: str
    verdict: str

    @property
    def pattern(self) -> str:
        """Regular expression over host and path; a host never holds a slash."""
        return rf"\A(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every URL it fits has: its host's labels and its path's closed segments."""
        closed = self.path[:self.path.rfind("/") + 1]
        return re.findall(_TOKEN, self.host) + re.findall("[^./-]+(?=[./-])", closed)


@dataclass(frozen=True)
class HostWord:
    """A verdict for hosts that hold a word between dots and hyphens, where no rule fits."""

    word: str
    verdict: str

    @property
    def pattern(self) -> str:
        """Regular expression over host and path that only the host can fit."""
        return rf"\A(?:[^/]*[.-])?{re.escape(self.word)}(?:[./-]|$)"

    @property
    def tokens(self) -> list[str]:
        """The word, which has no dot, slash or hyphen."""
        return [self.word]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null and for URLs without ://."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://(.*)", 1)
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def judge(pages: DataFrame, rules: list[Rule | HostWord], default: str = "allow") -> DataFrame:
    """All rows and columns of `pages` with host, path, rule and verdict of `url`.

    The longest rule that fits decides; where none does, rule is null and the verdict is that of a
    host word, `block` before `allow`, or `default`. A null or malformed URL has no host, so no rule fits it. Existing columns of
    those names are replaced. Every rule needs a host. The rules, a list in memory, are sent to
    all tasks.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    spark, (host, path) = pages.sparkSession, url_parts(F.col("url"))
    urls = pages.where("url is not null").select("url", F.concat(host, path).alias("_address")).distinct()
    tokens = urls.select("*", F.explode(F.array_distinct(
        F.regexp_extract_all("_address", F.lit(f"({_TOKEN})"), F.lit(1)))).alias("_token"))

    literals = spark.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens})], "_token string")
    held = {r["_token"]: r["count"] for r in tokens.join(F.broadcast(literals), "_token").groupBy("_token").count().collect()}
    filed = spark.createDataFrame(
        [(min(r.tokens, key=lambda t: (held.get(t, 0), t)), r.pattern, r.host + r.path if isinstance(r, Rule) else None,
          r.verdict) for r in rules],
        "_token string, _pattern string, rule string, verdict string")
    found = (tokens.join(F.broadcast(filed), "_token").where(F.rlike("_address", F.col("_pattern")))
             .groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("_found")))
    return (pages.join(found, "url", "left")
            .select(*pages.columns, host.alias("host"), path.alias("path"), F.col("_found.rule").alias("rule"),
                    F.coalesce("_found.verdict", F.lit(default)).alias("verdict")))


#: Sites to crawl and sections to leave out.
SITE_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
#: Hosts that are left out unless a rule allows them.
UNWANTED_HOSTS = [HostWord(word, "block") for word in ("adult", "casino", "gambling", "poker", "porn", "sex", "xxx")]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, SITE_RULES + UNWANTED_HOSTS).drop("url")
