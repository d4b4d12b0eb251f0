"""URL rules against plain text comparisons, and cascades against sets, on URLs made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from keelson.llm.url_rules import build_cascade, is_member, judge_urls

RULES = [("com", "/", "allow"), ("bad.com", "", "block"), ("a.bad.com", "/ok/", "allow"), ("b.com", "/x", "block"), ("x.b.com", "/", "block"),
         ("b.com", "/x", "allow"), ("Org", "/q", "block"), (None, "/", "block"), ("net", None, "block"), ("io", "no-slash", "block"), ("dev", "/", "maybe")]
URLS = [None, "", "no scheme", "http://", "http://com", "http://com/", "http://BAD.com", "https://bad.com?x=/a", "http://a.bad.com/ok/1", "http://a.bad.com/OK/",
        "http://z.a.bad.com/ok/#f", "http://notbad.com/", "http://x.b.com/x", "http://b.com/xy", "http://b.com:80/x", "ftp://w.org/q", "http://org/", "http://net",
        "http://user@net/", "http://a..com/", "http://com./", "http://io/no-slash", "http://dev/", "http://é.com/é?é", "a://b://com/", "http://line\nbreak.com/x", "http://" + "a." * 500 + "com/" + "y" * 5_000]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = min((rest.split(end)[0] for end in "/?#"), key=len)
        path = min((rest[len(host):].split(end)[0] for end in "?#"), key=len)
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in ((h and h.lower(), p or "", v) for h, p, v in RULES)
           if h and v != "maybe" and p[:1] in ("", "/") and (host == h or host.endswith("." + h)) and path.startswith(p)]
    *_, rule, verdict = max(fit, default=(None, "allow"))
    return host, path, rule, verdict


def test_rules_as_plain_text(spark):
    rows = [(i, url, "kept") for i, url in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, RULE string").withColumn("score", F.lit(1))
    out = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert out.columns == ["page_id", "url", "score", "host", "path", "rule", "verdict"]
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()} == {i: expected(url) for i, url, _ in rows}


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u,) for u in URLS], "url string")
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_cascade_is_exact_for_all_keys(spark):
    rng = random.Random(5)
    keys = [f"host{i}.com/{rng.randint(0, 9)}" for i in range(20_000)]
    listed = set(rng.sample(keys, 700))
    cascade = build_cascade(spark.createDataFrame([(k,) for k in listed], "key string"), spark.createDataFrame([(k,) for k in keys], "key string"), 20_000)
    assert len(cascade) > 2
    assert is_member(np.array(keys, dtype=object), cascade).tolist() == [k in listed for k in keys]
