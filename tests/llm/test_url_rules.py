import random
import re

from cartlane.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.org", "/fr", "block"), ("a.org", "", "allow"), ("a.org", "", "block"), (None, "/", "block"), ("x", None, "allow")]


def expected(page_id, url):
    """Every rule tried on the URL."""
    found = re.match(r"(?s:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h) + len(p), len(h), v == "block", h.lower() + p, v) for h, p, v in RULES if h and p is not None and (f".{host}").endswith(f".{h.lower()}") and path.startswith(p)]
    return (page_id, host, path, *(max(fits)[3:] if fits else (None, "allow")))


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in urls], "page_id long, url string, host string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_equals_every_rule_tried(spark, monkeypatch):
    rng = random.Random(6)
    hosts = ["net", "b.NET", "a.example.net", "example.net", "notexample.com", "w.example.com", "a.org", "b.a.org", "org", "", ".org", "u@a.org:80", "été.org"]
    paths = ["", "/", "/en/x", "/en", "/de/1?q=/fr/", "/fr/#a", "/fra", "?/en/", "/en/é\n/x"]
    urls = [(i, f"http://{rng.choice(hosts)}{rng.choice(paths)}") for i in range(300)]
    urls += [(1, None), (2, ""), (3, "net/"), (None, "a://b://net/"), (4, "x\ny://net/"), urls[0], (5, "http://" + "a." * 5000 + "org/fr/" + "x" * 50000)]
    want = sorted((expected(*u) for u in urls), key=str)
    assert judged(spark, urls) == want
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", 0)
    assert judged(spark, urls) == want


def test_empty_tables(spark):
    assert judged(spark, []) == []
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in url_rules.judge_urls(pages, none, "block").collect()] == ["block"]
