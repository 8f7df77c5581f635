"""Url filters against plain joins and string functions."""

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import urls

# Urls made up for the test.
URLS = [None, "", "no address", "http://", "HTTP://A.Example.NET/en/x?u=http://b.org/fr/", "https://example.net/en", "https://net/",
        "https://example.com/de/1#top", "https://xexample.com/de/1", "https://a.b.org/fr/?q", "ftp://bad.example.com", "https://www.bad.example.com/de/",
        "https://notbad.example.com/de", "http://x.net?y", "http://É.ORG/fr/a\nb", "https://bad.example.com:80/", "a://b://c/d"]


def plain(url):
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def covered(host, name):
    return host == name or host.endswith("." + name)


def test_pages_match_plain_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash", "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, rule string")
    domains = spark.createDataFrame([("bad.example.com",), ("bad.example.com",), ("unseen.org",), (None,)], "domain string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, domains).collect()}
    assert len(got) == 2 * len(URLS)
    for i, url in enumerate(URLS * 2):
        host, path = plain(url)
        fits = [r for r in urls.RULES if covered(host, r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        verdict = best.verdict if best else "block" if covered(host, "bad.example.com") else "allow"
        assert got[i] == (host, path, best and best.host + best.path, verdict), url
    assert urls.judge_urls(pages.limit(0), domains).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, domains.limit(0), ()).collect()} == {"allow"}


@pytest.mark.parametrize("most", [2_000_000, 700])
def test_every_host_is_told_apart(spark, monkeypatch, most):
    monkeypatch.setattr(urls, "LISTED_PER_CASCADE", most)
    pages = spark.range(30_000).select(F.col("id").alias("page_id"), F.format_string("http://h%d.example.org/", F.col("id")).alias("url"))
    domains = spark.range(0, 60_000, 15).select(F.format_string("h%d.example.org", F.col("id")).alias("domain"))
    judged = urls.judge_urls(pages, domains, ())
    assert judged.filter((F.col("page_id") % 15 == 0) != (F.col("verdict") == "block")).count() == 0
    assert judged.count() == 30_000
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan.split("Subquer")[0]
