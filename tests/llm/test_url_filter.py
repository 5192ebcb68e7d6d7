"""Rules, aliases and precedence of URL decisions."""

from __future__ import annotations

import re

from nutrispark.llm import jobs
from nutrispark.llm.url_filter import judge_urls, page_links

RULES = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("spam.org", "/", "block"), ("good.org", "/", "allow")]


def judge(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "theirs") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules, spark.createDataFrame(list(links), "source string, target string"))
    return {r.page_id: r for r in found.collect()}


def test_parts_and_longest_rule(spark):
    urls = ["HTTPS://A.Bad.COM/x/1?q#f", "http://bad.com/y", "http://notbad.com/x/", "http://bad.com", None, "", "no-scheme.com/x", "x://h?://y/", "http://É.com/é"]
    found = judge(spark, urls)
    parts = [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(len(urls))]
    assert parts == [
        ("a.bad.com", "/x/1", "bad.com/x/", "block"), ("bad.com", "/y", "com/", "allow"), ("notbad.com", "/x/", "com/", "allow"),
        ("bad.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow"),
        ("É.com", "/é", "com/", "allow"),
    ]


def test_aliases_share_blocks_unless_one_is_allowed(spark):
    urls = ["http://a.net/1", "https://www.a.net/1/?utm_source=z", "http://b.net/", "http://c.net/2", "http://d.net/", "http://a.net/1"]
    links = [
        ("http://a.net/1", "http://mid.net/"), ("http://mid.net/", "http://spam.org/p"), ("http://b.net/", "http://spam.org/q"),
        ("http://b.net/", "http://good.org/q"), ("http://d.net/", None), (None, "http://spam.org/"),
    ]
    found = judge(spark, urls, links)
    assert [found[i].verdict for i in range(len(urls))] == ["block", "block", "allow", "allow", "allow", "block"]


def test_links_in_pages(spark):
    """The pages are made up for the test."""
    pages = [
        ("http://a.net/", '<link rel="canonical" href="http://b.net/x">'),
        ("http://c.net/", "<META http-equiv='refresh' content='0; url=http://d.net/'>"),
        ("http://e.net/", "<link rel=stylesheet href=http://f.net/>"), ("http://g.net/", None), (None, '<link rel="canonical" href="http://b.net/">'),
    ]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(tuple(r) for r in found) == [("http://a.net/", "http://b.net/x"), ("http://c.net/", "http://d.net/")]


def test_unclosed_tags_and_encoded_addresses(spark):
    """The pages are made up for the test; the long one takes minutes if each tag is searched to the end."""
    pages = [
        ("http://a.net/", "<link " * 100_000 + "canonical"),
        ("http://b.net/", '<link href="http://c.net/?a=1&amp;b=2&#38;c=3" rel="canonical"><p>x</p><link rel=canonical href=http://d.net'),
    ]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert [tuple(r) for r in found] == [("http://b.net/", "http://c.net/?a=1&b=2&c=3")]


def test_relative_links(spark):
    """The pages are made up for the test."""
    page = "https://a.net/x/y?q=1"
    targets = {
        "/es/x": "https://a.net/es/x", "//spam.org/es/": "https://spam.org/es/", "z?p=/../": "https://a.net/x/z?p=/../", "../../w/./v": "https://a.net/w/v",
        "?p": "https://a.net/x/y?p", "..": "https://a.net/", "http://b.net/": "http://b.net/", "mailto:a": None,
    }
    pages = [(page, f'<meta http-equiv="refresh" content="0; url={t}">') for t in targets] + [("http://c.net", "<link rel=canonical href=d>"), ("c", "<link rel=canonical href=d>")]
    links = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in links) == sorted([*filter(None, targets.values()), "http://c.net/d"])
    assert judge(spark, [page], [tuple(r) for r in links])[0].verdict == "block"


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url").collect()
        found = sorted((tuple(r) for r in jobs.page_url_verdicts(spark, f"{data_root}/{folder}").collect()), key=str)
        expected = []
        for page in pages:
            match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
            host, path = (match[1].lower(), match[2]) if match else ("", "")
            fits = [r for r in jobs.URL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
            best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
            expected.append((page.page_id, host, path, best and best[0] + best[1], best[2] if best else "allow"))
        assert found == sorted(expected, key=str)


def test_empty_table(spark):
    assert judge(spark, []) == {}
