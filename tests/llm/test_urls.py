import re

from clickrank.llm.tables import literal_table
from clickrank.llm.urls import WEB_RULES, bloom_filter, judge_urls, split_url

URLS = [
    None, "", "no scheme", "http://", "http://ORG/", "http://org", "https://a.Example.org/es/1?x#y", "http://example.org/en/1", "http://example.org/en/2",
    "http://badexample.org/es/", "x://m.fr.com/fr/", "x://com/fr", "x://b.com/de/\n/z", "x://b.com?/de/", "http://a.com/fr/://org/", "http://é.com/de/", "http://a..org/x",
    "http://org.net/", "http://example.org/es/" + "a" * 50_000, "http://example.org:80/es/",
]


def judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in WEB_RULES if ("." + host).endswith("." + r["host"]) and path.startswith(r["path"])]
    best = max(fits, key=lambda r: (len(r["host"]), len(r["path"])), default=None)
    return host, path, best and (best["host"] + best["path"], best["verdict"])


def test_rules_fit_hosts_and_path_prefixes(spark):
    urls = spark.createDataFrame([(u,) for u in URLS * 2], "url string")
    host, path = split_url("url")
    parts = {r["url"]: (r["host"], r["path"]) for r in urls.select("url", host.alias("host"), path.alias("path")).collect()}
    rules = literal_table(spark, "host string, path string, verdict string", WEB_RULES)
    found = judge_urls(urls, rules).collect()
    assert {u: (*parts[u], hits.get(u)) for hits in [{r["url"]: (r["rule"], r["verdict"]) for r in found}] for u in URLS} == {u: judged(u) for u in URLS}
    assert len(found) == len({r["url"] for r in found})
    assert judge_urls(urls, rules.limit(0)).count() == judge_urls(urls.limit(0), rules).count() == 0


def test_filter_passes_all_listed_and_few_others(spark):
    listed = spark.range(4000).selectExpr("concat('h', id, '/') as host", "'' as path", "'block' as verdict")
    assert bloom_filter(listed.selectExpr("host as key"), 1000).count() <= 1000
    urls = spark.range(8000).selectExpr("concat('x://h', id, '/a') as url")
    assert judge_urls(urls, listed.selectExpr("rtrim('/', host) as host", "'/' as path", "verdict")).count() == 4000
