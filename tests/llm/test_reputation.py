"""URL rules on hand-worked addresses, and reputations on made-up labels."""

import random

from tidemark.llm.reputation import Rule, host_reputation, judge_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def test_parts_and_rules(spark):
    cases = {
        "http://a.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net?x": ("example.net", "", None, "allow"),
        "x://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "x://b.example.com/de/1#a": ("b.example.com", "/de/1", "example.com/de/", "block"),
        "x://É.ORG/fr/://y.net/": ("É.org", "/fr/://y.net/", "org/fr/", "allow"),
        "x:\n//a.net/": ("", "", None, "allow"),
        "a\nb://a.net/": ("a.net", "/", "net/", "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, None, 1) for u in cases], "url string, good boolean, host int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == cases
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_bad_hosts_are_found_and_few_labels_are_not_enough(spark):
    rng = random.Random(5)
    rate = {f"www.site{i}.com": 0.1 if i < 10 else 0.95 for i in range(60)}
    labels = [(h, rng.random() < p) for h, p in rate.items() for _ in range(30)]
    labels += [("new.site50.com", False), ("x.site1.com", None), ("far.co.uk", None), (None, True)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(labels, "host string, good boolean")).collect()}
    assert len(found) == 63
    held_out = [(h, rng.random() < p) for h, p in rate.items() for _ in range(50)]
    right = sum((found[h].upper >= 0.5) == good for h, good in held_out)
    assert right / len(held_out) > 0.9
    assert found["new.site50.com"].upper > 0.5 > found["x.site1.com"].reputation
