"""URL rules against a plain search of the whole rule list."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyhawk.llm import url_rules
from tallyhawk.llm.url_rules import RULES, RuleFile, judge_urls


def expected(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [((len(h + (p or "")), len(h)), h + (p or ""), verdict == "block") for h, p, verdict in rules
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
    longest = max((f[0] for f in fits), default=None)
    best = [f for f in fits if f[0] == longest]
    return host, path, best[0][1].lower() if best else None, "block" if any(f[2] for f in best) else "allow"


def random_case(seed):
    rng = random.Random(seed)
    label = lambda: rng.choice(["a", "b", "www", "example", "com", "é", ""])
    part = lambda: rng.choice(["/", "/x", "/xy/", "/é/z", ""])
    hosts = [".".join(label() for _ in range(rng.randint(1, 4))) for _ in range(40)]
    # Hosts and paths of one rule may add up to the same text as another's only if both are equal.
    rules = [(h, part(), rng.choice(["allow", "block"])) for h in hosts] + [("COM", "/", "block"), (None, "/", "block"), ("b", None, "block")]
    urls = [f"http://{rng.choice(hosts)}{part()}{part()}{rng.choice(['', '?q=/x', '#t', '?a://b/c'])}" for _ in range(400)]
    return rules, urls + [None, "", "no scheme", "://", "http://", "HTTP://A.COM", "x://b\n.com/x\ny?", "http://" + "a." * 3000 + "com/x"]


@pytest.mark.parametrize("mapped", [1000, 0])
def test_matches_a_search_of_the_list(spark, mapped):
    rules, urls = random_case(1)
    pages = spark.createDataFrame([(u, "kept", "old") for u in urls] * 2, "url string, text string, rule string").repartition(3)
    found = judge_urls(pages, spark.createDataFrame(rules, RULES), mapped)
    assert found.columns == ["url", "text", "host", "path", "rule", "verdict"]
    got = Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in found.collect())
    assert got == Counter((u, *expected(u, rules)) for u in urls * 2)


def test_without_rules_or_pages(spark):
    none = spark.createDataFrame([], RULES)
    page = spark.createDataFrame([("http://a.com/x",)], "url string")
    assert [tuple(r) for r in judge_urls(page, none).collect()] == [("http://a.com/x", "a.com", "/x", None, "allow")]
    assert judge_urls(page.limit(0), none).count() == 0


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda name: len(name))
    path = str(tmp_path / "rules")
    RuleFile.write(path, [("aa", "/", "block"), ("bb", "/", "allow"), ("c", "", "block")])
    file = RuleFile(path)
    names = ["aa/", "bb/", "cc/", "c", "d"]
    places = file.find(names)
    assert np.array_equal(places >= 0, [True, True, False, True, False]) and len(set(places[:2])) == 2
    assert file.judge(["aa", "cc", "x.c"], ["/z", "/", ""]) == (["aa/", None, "c"], ["block", "allow", "block"])
