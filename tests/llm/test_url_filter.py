"""Hosts, paths and rules against plain Python; templates on a small labelled site."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from catchgrid.llm.url_filter import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def plainly(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def pages(spark):
    return lambda urls: spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_hosts_paths_and_rules(spark, pages, small_root):
    urls = [None, "", "no scheme/en/", "http://", "http://É.COM/A?b#c", "x://www.Example.com/en/1", "x://a.www.example.com/en/",
            "x://example.com/en", "x://notexample.com/en/", "x://com", "x://com/", "x://a.net/es/#/x", "x://a.net?/es/", "a://b://c/d"]
    urls += [r.url for r in spark.read.parquet(f"{small_root}/pages.parquet").collect()]
    found = judge_urls(pages(urls).withColumns({"Host": F.lit(1), "template": F.lit(2)}), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [plainly(u) for u in urls]
    assert all(r.verdict == RULES.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in found)
    assert [r.verdict for r in found[:4]] == ["allow"] * 4


def test_templates_learn_from_rules(pages):
    """Under /shop most labelled pages are blocked, under /news none is; the others follow their template."""
    rules = {f"site.org/shop/item/{i}": "block" for i in range(1, 10)} | {f"site.org/news/{i}": "allow" for i in range(1, 10)}
    urls = [f"http://site.org/shop/item/{i}" for i in range(1, 10)] + [f"http://site.org/news/{i}" for i in range(1, 10)]
    new = ["http://site.org/shop/item/x77", "http://site.org/news/x78", "http://site.org/about", "http://other.org/shop/item/x79"]
    found = judge_urls(pages(urls + new), rules).orderBy("page_id").collect()
    assert [r.verdict for r in found[-4:]] == ["block", "allow", "allow", "allow"]
    assert judge_urls(pages(urls).limit(0), rules).count() == 0


def test_pages_of_a_wide_host_without_labels_stay(pages):
    """One page under a blocked segment says nothing about the 59 other segments, nor about numbered pages."""
    names = [a + b for a in "klmnopqr" for b in "abcdefgh"][:59]
    urls = ["http://wide.net/es/5", "http://wide.net/es/", "http://wide.net/5", *(f"http://wide.net/{n}/5" for n in names)]
    found = judge_urls(pages(urls), RULES).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block"] * 2 + ["allow"] * 60


def test_deep_rules_leave_their_neighbours(pages):
    urls = ["http://site.org/a/b/c/bad/x", "http://site.org/a/b/c/good/x"]
    found = judge_urls(pages(urls), {"site.org/a/b/c/bad/": "block"}).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow"]


def test_branches_follow_the_labelled_ones_they_resemble(pages):
    """/de and /it are built like /es, whose pages are blocked; /music is built like /news, whose pages aren't."""
    rules = {"site.net/es/": "block", "site.net/news/": "allow"}
    urls = [f"http://site.net/es/{i}" for i in range(50)] + [f"http://site.net/news/{i}/photos" for i in range(50)]
    new = {"http://site.net/de/1": "block", "http://site.net/it/2.html": "block", "http://site.net/music/7/photos": "allow",
           "http://site.net/": "allow", "http://site.net/help/contact": "allow", "http://other.net/de/1": "allow"}
    found = judge_urls(pages(urls + list(new)), rules).where("rule is null").collect()
    assert {r.url: r.verdict for r in found} == new


def test_very_long_paths(pages):
    long = "http://site.net/es" + "/a" * 3000
    found = judge_urls(pages([long, long.replace("/es", "/de"), None]), {"site.net/es/": "block"}).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow"]
