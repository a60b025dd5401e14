import random
import re

from cartwright.llm.url_filters import with_verdict


def judged(url, rules, default="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    best = None
    for rule, verdict in rules:
        own, slash, rest = (rule or "").partition("/")
        if own and ("." + host).endswith("." + own) and path.startswith(slash + rest):
            best = max(best or (0,), (len(rule), len(own), verdict == "block", rule))
    return (host, path, best[3], "block" if best[2] else "allow") if best else (host, path, None, default)


def test_longest_rule_wins_as_in_a_full_comparison(spark):
    rng = random.Random(2)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "a.com", "A.b.Com", "com.a", "", "a.org:80"]
    paths = ["", "/", "/e", "/en/", "/en/1", "/en/12?x=/en", "/de#top", "/en/1/2", "?q"]
    urls = [f"{s}://{h}{p}" for s in ("http", "") for h in hosts for p in paths]
    urls += [None, "", "no scheme", "http:/a.org/", "x://y://a.org/en/", "https://a.org/\n/en/", "http://a.org/en/1"] + ["http://b.a.org/en/9"] * 50
    rules = [("org/", "allow"), ("a.org/en/", "block"), ("a.org/en/1", "allow"), ("com", "block"), ("a.com/", "allow"), ("b.a.org/en/", "allow"),
             ("org/en/12", "block"), ("org/", "block"), (None, "block"), ("", "block")]
    rng.shuffle(urls)
    known = dict(sorted(((r, v) for r, v in rules), key=lambda x: x[1] == "block"))
    pages = spark.createDataFrame([(i, u, "x", "y", "z") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string, blocks string, best string")
    found = with_verdict(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id], known.items()), urls[r.page_id]
        assert (r.blocks, r.best) == ("y", "z")


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("org/", "block")], "rule string, verdict string")
    assert with_verdict(pages, rules.limit(0), default="block").first().verdict == "block"
    assert with_verdict(pages.limit(0), rules).count() == 0
