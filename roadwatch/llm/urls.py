"""Filter pages by their urls: own rules first, then a list of blocked hosts.

The list is packed into a cascade of Bloom filters. The first one holds the listed
hosts, the second those other hosts of the corpus that the first takes for listed,
the third the listed hosts that the second takes for others, and so on until none
is left. For every host of the corpus the answer is exact, and pages are judged
where they lie: no join, no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadwatch.session import reliable_copy

# A larger list is dealt to several cascades, used one after another. Then no
# filter has more than about 2 million x 1.5 bits x its number of hashes (20 at most): 8 MB.
LISTED_PER_CASCADE = 2_000_000
MOST_HASHES = 20


class Rule(NamedTuple):
    """Pages of a host and its subdomains whose path begins with `path`."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)
# Words in host names that mark advertising, gambling, adult and spam sites.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for a null or a url without `://`."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[Rule], value) -> Column:
    """`value` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, value(rule)).otherwise(found)
    return found


class BloomFilter(NamedTuple):
    """One row with the filter's bits, 64 to a number."""

    bits: DataFrame
    words: int
    hashes: int

    def _places(self, key: Column, level: int) -> list[Column]:
        """Bits of a key; two hashes give them all."""
        one, two = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
        return [F.pmod(F.shiftright(one, 1) + F.shiftright(two, 8) * n, F.lit(64 * self.words)) for n in range(self.hashes)]

    def may_hold(self, key: Column, level: int) -> Column:
        bits, held = self.bits.scalar(), F.lit(True)
        for place in self._places(key, level):
            word = F.get(bits, F.floor(place / 64).cast("int"))
            held = held & (F.getbit(word, (place % 64).cast("int")) == 1)
        return held

    @classmethod
    def of(cls, keys: DataFrame, count: int, others: int, level: int) -> BloomFilter:
        """A filter so sharp that, of `others` keys, an eighth of `count` pass by mistake."""
        hashes = min(MOST_HASHES, 3 + max(0, math.ceil(math.log2(max(1, others) / count))))
        made = cls(None, math.ceil(count * hashes / math.log(2) / 64), hashes)
        places = keys.select(F.explode(F.array(*made._places(F.col("host"), level))).alias("place"))
        one = F.lit(1).cast("long")
        set_bits = places.select(F.floor(F.col("place") / 64).alias("word"), F.call_function("shiftleft", one, (F.col("place") % 64).cast("int")).alias("bit"))
        every = keys.sparkSession.range(made.words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
        words = set_bits.unionByName(every).groupBy("word").agg(F.bit_or("bit").alias("bits"))
        row = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all")).select(F.col("all.bits").alias("bits"))
        return made._replace(bits=reliable_copy(row))


def cascade(hosts: DataFrame) -> list[BloomFilter]:
    """Filters that tell the listed rows of (host, listed) from the others; each host stands once."""
    inside, outside, filters = hosts.filter("listed"), hosts.filter("not listed"), []
    count, others = inside.count(), outside.count()
    while count:
        level = len(filters)
        filters.append(BloomFilter.of(inside, count, others, level))
        passed = reliable_copy(outside.filter(filters[-1].may_hold(F.col("host"), level)))
        inside, outside, others, count = passed, inside, count, passed.count()
    return filters


def is_listed(key: Column, filters: list[BloomFilter]) -> Column:
    """The first filter that lacks a key decides: an odd one says it is not listed, an even one that it is."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(~filters[level].may_hold(key, level), level % 2 == 1).otherwise(answer)
    return answer


def hosts_with_listed(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """(host, listed): each host once; it is listed if it or a domain above it is in `domains` (domain)."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    named = hosts.select("host").distinct().select("host", F.explode(above).alias("domain"))
    listed = domains.select("domain", F.lit(True).alias("listed")).distinct()
    return named.join(listed, "domain", "left").groupBy("host").agg(F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed"))


def judge_urls(pages: DataFrame, domains: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict): allow or block for every page.

    The longest rule that fits decides; without one, pages on a host in `domains`
    (domain: host names, which cover their subdomains) are blocked. A url that is
    null or has no `://` has an empty host and path and is allowed. Repeated pages
    are judged each; other columns are left out. Empty tables are fine.
    """
    host, path = url_parts(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = reliable_copy(hosts_with_listed(read, domains))
    parts = max(1, math.ceil(hosts.filter("listed").count() / LISTED_PER_CASCADE))
    judged, part = read.withColumn("listed", F.lit(False)), F.pmod(F.xxhash64("host"), F.lit(parts))
    for n in range(parts):
        found = is_listed(F.col("host"), cascade(hosts.filter(part == n)))
        judged = judged.withColumn("listed", F.col("listed") | ((part == n) & found))
        if n + 1 < parts:
            judged = reliable_copy(judged)
    rule = first_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path)
    verdict = first_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def domains_with_words(pages: DataFrame, words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """(domain) of the hosts in which one of the words stands between dots or hyphens."""
    host, _ = url_parts(F.col("url"))
    return pages.select(host.alias("domain")).distinct().filter(F.col("domain").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages judged by the rules and by a list of hosts with telling names."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, domains_with_words(pages))
