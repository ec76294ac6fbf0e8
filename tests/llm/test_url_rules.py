import random

import pytest

from pricevault.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("COM", "/fr/", "allow"), ("com", "/de/", "block"), ("a.b.com", None, "block"), (None, "/", "block"),
         ("b.com", "/x/yy", "allow"), ("b.com", "/x/yy", "block")]


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    path = rest[end:]
    return rest[:end].lower(), path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]


def by_force(url):
    host, path = split(url)
    fits = [(len(h + (p or "")), len(h), v == "block", h.lower() + (p or ""), v) for h, p, v in RULES
            if h and ("." + host).endswith("." + h.lower()) and path.startswith(p or "")]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("seed", [1, 2])
def test_verdicts_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    hosts = ["example.org", "Blog.Example.org", "notexample.org", "org", "b.com", "a.b.com", "x.a.b.com", "ab.com", "net"]
    paths = ["", "/", "/es/1", "/en/12?x=/es/", "/en/2", "/fr/#a", "/de/5", "/x/yyz", "/x/y", "?q=://", "#x"]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += ["https://hot.example.org/en/11"] * 300 + [None, "", "no scheme/es/", "://", "a\n://org/x", "http://example.org/es/://b.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: by_force(u) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [r.rule for r in judge_urls(pages, rules.limit(0)).collect()] == [None]
