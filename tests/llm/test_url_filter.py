"""URL rules against plain Python, and the model on held-out URLs. All URLs are made up."""

import random
import re

from reviewscope.llm.url_filter import RULES, judge_urls


def plain(url):
    m = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    best = None
    for rule in RULES:
        name, _, start = rule.prefix.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and (best is None or len(rule.prefix) > len(best.prefix)):
            best = rule
    return host, path, best


URLS = [None, "", "example.com/en/", "http://EXAMPLE.com/en/1", "http://www.example.com/en/1", "http://a.www.example.com/en/", "x://com/",
        "http://com", "http://a.net/es/?q=http://b.com/", "http://a.net/es", "http://notcom/", "http://a.org/fr/#x", "http://\n.com/\n?", "a://b://c.com/"]


def test_rules_and_model(spark):
    rng = random.Random(3)
    make = lambda word, i: f"https://{rng.choice('abcdef')}{rng.choice('xyz')}.{word}.org/{rng.choice(['en', 'de'])}/{i}"
    labelled = [(make(w, i), v) for i in range(150) for w, v in (("casino", "block"), ("library", "allow"))] + [(None, None)]
    held_out = [(make(w, 1000 + i), v) for i in range(100) for w, v in (("casinos", "block"), ("library", "allow"))]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS + [u for u, _ in held_out])] + [(0, None), (None, URLS[3])],
                                  "page_id long, url string").selectExpr("*", "1 as features", "2 as host")
    df = spark.createDataFrame(labelled, "url string, verdict string")
    rows = judge_urls(pages, df).collect()
    assert len(rows) == len(URLS) + 202
    right = 0
    for r in rows:
        if r.page_id is not None and r.page_id < len(URLS):
            host, path, rule = plain(URLS[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule and rule.prefix)
            assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
        elif r.page_id is not None:
            right += r.verdict == held_out[r.page_id - len(URLS)][1]
    assert right >= 195
    assert {r.verdict for r in judge_urls(pages, df.limit(0)).where("rule is null").collect()} == {"allow"}
    assert judge_urls(pages.limit(0), df).count() == 0
