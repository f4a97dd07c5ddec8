"""Rules, templates and smoothed verdicts on small made-up addresses."""

from __future__ import annotations

import pytest

from ratingsmith.llm.url_templates import RULES, judge_urls

ODD = {
    None: ("", "", None),
    "": ("", "", None),
    "no scheme/en/": ("", "", None),
    "http://Example.ORG/es/1?x=/": ("example.org", "/es/1", "example.org/es/"),
    "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://org": ("org", "", None),
    "http://x.com?/fr/": ("x.com", "", None),
    "a://b://c.com/fr/": ("b:", "//c.com/fr/", None),
    "http://x.com/fr/\nline#frag": ("x.com", "/fr/\nline", "com/fr/"),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, url) for i, url in enumerate(ODD)]
    # a host whose blocked German pages sit beside an unlabelled mirror of them
    rows += [(100 + i, f"http://shop.com/de/{i}") for i in range(40)]
    rows += [(200 + i, f"http://shop.com/nl/{i}.html") for i in range(40)]
    rows += [(300 + i, f"http://news.com/fr/{i}") for i in range(40)]
    rows += [(400 + i, f"http://news.com/it/{i}") for i in range(40)]
    rows += [(400, "http://news.com/it/0")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id int, url string, host string, rule string")
    return judge_urls(table).collect()


def test_hosts_paths_and_longest_rules(judged):
    got = {r.page_id: r for r in judged}
    verdicts = {r.host + r.path: r.verdict for r in RULES}
    for i, (host, path, rule) in enumerate(ODD.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        if rule:
            assert got[i].verdict == verdicts[rule]


def test_unlabelled_branches_follow_their_host(judged):
    assert len(judged) == len(ODD) + 161
    shop = {r.verdict for r in judged if 200 <= r.page_id < 300}
    news = {r.verdict for r in judged if 400 <= r.page_id < 500}
    assert (shop, news) == ({"block"}, {"allow"})
    assert {r.template for r in judged if 200 <= r.page_id < 300} == {"/nl/*"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0
