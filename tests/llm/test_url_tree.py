"""The tree of path templates against a plain version; all URLs are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayfarer.llm.url_filter import Rule, judge_urls

RULES = [Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"), Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/y/")]


def _rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def _brute_verdicts(urls):
    """Verdict of each (host, path) by walking down nested counts."""
    places, totals = Counter(), Counter()
    for host, path in urls:
        for k, segment in enumerate(path.split("/")[1:]):
            places[host, k, segment] += 1
            totals[host, k] += 1
    n, hits, templates = Counter(), defaultdict(float), {}
    for host, path in urls:
        segments = path.split("/")[1:]
        template = [s if places[host, k, s] >= 0.02 * totals[host, k] else "*" for k, s in enumerate(segments)]
        templates[host, path] = template
        rule = _rule(host, path)
        for depth in range(len(template) + 1):
            node = (host, *template[:depth])
            n[node] += 1
            hits[node] += 0.2 if rule is None else rule.verdict == "block"
    verdicts = {}
    for (host, path), template in templates.items():
        share = 0.2
        for depth in range(len(template) + 1):
            node = (host, *template[:depth])
            error = (max(share * (1 - share), 0.01) / n[node]) ** 0.5
            if abs(hits[node] / n[node] - share) > 1.96 * error:
                share = (hits[node] + 5 * share) / (n[node] + 5)
        rule = _rule(host, path)
        verdicts[host, path] = rule.verdict if rule else "block" if share >= 0.5 else "allow"
    return verdicts


def _judge(spark, urls):
    pages = spark.createDataFrame([(f"http://{h}{p}",) for h, p in urls], "url string")
    return {(r.host, r.path): r.verdict for r in judge_urls(pages, RULES, []).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_verdicts_equal_a_plain_version(spark, seed):
    rng, urls = random.Random(seed), []
    for _ in range(1500):
        host = rng.choice(["a.net", "b.net", "bad.com", "c.org", "empty.net"])
        depth = rng.choice([0, 1, 2, 2, 3, 14])
        first = rng.choice(["es", "es", "es", "fr", "en"] if host == "a.net" else ["es", "en", "x", str(rng.randrange(500))])
        rest = [rng.choice(["y", "news", str(rng.randrange(900)), ""]) for _ in range(depth - 1)]
        urls.append((host, "".join("/" + s for s in ([first, *rest] if depth else []))))
    expected = _brute_verdicts(urls)
    assert _judge(spark, urls) == expected
    learned = Counter(v for (h, p), v in expected.items() if not _rule(h, p))
    assert learned["block"] and learned["allow"]


def test_the_tree_blocks_what_only_it_can_judge(spark):
    urls = [("shop.net", f"/es/{k}") for k in range(60)] + [("shop.net", f"/en/{k}") for k in range(60)]
    found = _judge(spark, [*urls, ("shop.net", "/es"), ("shop.net", "/en"), ("other.net", "/es")])
    assert found["shop.net", "/es"] == "block"
    assert found["shop.net", "/en"] == found["shop.net", "/en/7"] == found["other.net", "/es"] == "allow"


def test_deep_segments_tell_templates_apart(spark):
    deep = "/".join("abcdefghijk")
    rules = [Rule("block", "d.org", f"/{deep}/bad/")]
    urls = [f"http://d.org/{deep}/{last}{k}" for last in ("bad/", "good/") for k in range(40)] + [f"http://d.org/{deep}/bad", f"http://d.org/{deep}/good"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.path: r.verdict for r in judge_urls(pages, rules, []).collect()}
    assert found[f"/{deep}/bad"] == "block" and found[f"/{deep}/good"] == "allow"
    assert judge_urls(pages.limit(0), rules, []).count() == 0


def test_repeated_and_missing_urls_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None), (1, None), (2, "http://a.net/es/1"), (2, "http://a.net/es/1")], "page_id long, url string")
    found = judge_urls(pages.withColumn("n", F.lit("clash")), RULES, ["page_id"]).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "allow"), (1, "allow"), (2, "block"), (2, "block")]
