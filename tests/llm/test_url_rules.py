import re

from fiscalink.llm.url_rules import RULES_SCHEMA, judge_urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/"), ("block", "org", "/ab")]


def plain(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_verdicts_equal_a_plain_reading(spark):
    urls = [None, "", "no scheme", "http://", "http://com", "http://COM/", "https://a.Example.com/en/x?y#z", "https://www.example.com/en/", "x://b.www.example.com/en/q/r",
            "http://notexample.com/en/", "ftp://a.net/fr/", "ftp://a.net/fr", "ftp://a.net/x/fr/", "http://É.net/fr/1", "http://a.org/abc/d", "http://a.org/a/", "http://a.org/ab", "http://a..com//en/", "a://b://c.com/", "http://www.example.com/en" + "/x" * 60_000, "http://" + "a." * 60_000 + "net/fr/"] * 2
    pages = spark.createDataFrame([(i if i else None, u, "r") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame([*RULES, ("block", None, "/")], RULES_SCHEMA)
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i if i else None: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
