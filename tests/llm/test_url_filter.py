"""Verdicts on addresses: rules of their own first, then those of aliases (all addresses made up)."""

from __future__ import annotations

import pytest

from starforge.llm import url_filter

RULES = [("good.test", "/", "allow"), ("bad.test", "/", "block"), ("bad.test", "/news/", "allow"), ("bad.test", "/news/old", "block")]
PAGES = [
    (1, "http://www.bad.test/a"), (2, "http://www.bad.test/news/1"), (3, "https://BAD.test/news/old?x=1"), (4, "http://notbad.test/a"),
    (5, "http://one.test/a"), (6, "http://two.test/a#top"), (7, "http://three.test/a"), (8, "http://both.test/a?id=1"),
    (9, "http://www.bad.test/b"), (10, None), (11, "no address"), (12, ""), (13, "http://good.test"), (14, "http://two.test/a"),
    (14, "http://two.test/a"), (15, "http://alone.test/"), (16, "http://both.test/a?id=2"),
]
LINKS = [
    ("http://one.test/a", "https://two.test/a"), ("http://two.test/a", "http://gone.test/x"), ("http://gone.test/x", "http://bad.test/x"),
    ("http://three.test/a", "http://three.test/a"), ("http://both.test/a?id=1", "http://bad.test/y"), ("http://both.test/a?id=1", "http://good.test/y"),
    ("http://www.bad.test/b", "http://good.test/z"), (None, "http://bad.test/x"), ("http://alone.test/", None),
]


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(PAGES, "page_id long, url string"), spark.createDataFrame(LINKS, "source string, target string"),
            spark.createDataFrame(RULES, "host string, path string, verdict string"))


def test_verdicts(frames):
    got = url_filter.judge_urls(*frames).collect()
    assert len(got) == len(PAGES)
    verdict = {r.page_id: (r.rule, r.verdict) for r in got}
    assert verdict == {
        1: ("bad.test/", "block"), 2: ("bad.test/news/", "allow"), 3: ("bad.test/news/old", "block"), 4: (None, "allow"),
        5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: ("bad.test/", "block"),
        10: (None, "allow"), 11: (None, "allow"), 12: (None, "allow"), 13: (None, "allow"), 14: (None, "block"),
        15: (None, "allow"), 16: (None, "allow"),
    }
    places = {r.page_id: (r.host, r.path) for r in got}
    assert places[3] == ("bad.test", "/news/old") and places[10] == places[11] == ("", "") and places[13] == ("good.test", "")


def test_empty_tables_and_clashing_columns(frames):
    pages, links, rules = frames
    assert url_filter.judge_urls(pages.where("false"), links, rules).count() == 0
    got = url_filter.judge_urls(pages.selectExpr("*", "'own' as verdict", "1 as a"), links.where("false"), rules.where("false"))
    assert {r.verdict for r in got.collect()} == {"allow"} and "a" in got.columns


def test_links_of_pages(spark):
    html = [
        ("http://a.test/x/y?q", '<html><LINK href="/z" rel="canonical"><link rel=stylesheet href=s.css>'),
        ("http://a.test/x/y", "<meta http-equiv='refresh' content='0; url=next.html'>"),
        ("http://a.test", '<link rel="canonical" href="//b.test/">'),
        ("http://a.test/n", None), ("http://a.test/n", "<" * 100_000), ("http://a.test/n", '<meta charset="utf-8">'),
    ]
    got = url_filter.page_links(spark.createDataFrame(html, "url string, html string"))
    assert {r.target for r in got.collect()} == {"http://a.test/z", "http://a.test/x/next.html", "http://b.test/"}
    assert got.count() == 3
