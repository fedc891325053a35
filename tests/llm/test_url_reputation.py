import random

import pytest
from pyspark.sql import functions as F

from stratum.llm.url_reputation import beta_below, judge_urls, matching_rule, registered_domain, url_host, url_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_splits_urls_and_finds_the_longest_rule(spark):
    cases = [
        (None, "", "", None), ("no scheme/x", "", "", None), ("http://A.Example.NET/en/1?x=/fr/", "a.example.net", "/en/1", "example.net/en/"),
        ("https://example.net/english", "example.net", "/english", "net/"), ("http://notexample.com/de/", "notexample.com", "/de/", None),
        ("http://x.example.com/de/7#top", "x.example.com", "/de/7", "example.com/de/"), ("http://a.net", "a.net", "", None),
        ("http://É.org/fr/?q", "É.org", "/fr/", "org/fr/"), ("http://a.org?u=http://b.net/", "a.org", "", None), ("x://", "", "", None),
    ]
    rows = spark.createDataFrame([(c[0],) for c in cases], "url string").select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    found = rows.select("url", "h", "p", matching_rule(F.col("h"), F.col("p"), list(RULES))).collect()
    assert [tuple(row) for row in found] == cases


def test_beta_probability():
    chance = random.Random(1)
    for a, b in ((2, 3), (0.7, 5.3), (30, 4), (200, 250)):
        share = sum(chance.betavariate(a, b) < 0.5 for _ in range(20_000)) / 20_000
        assert beta_below(0.5, a, b) == pytest.approx(share, abs=0.02)
    assert beta_below(0.1, 1, 1) == pytest.approx(0.1)


def test_blocks_hosts_that_are_surely_bad(spark):
    hosts = [("bad.spam.com", 40, 40), ("once.fine.com", 1, 1), ("good.fine.com", 60, 2), *((f"h{i}.spam.com", 20, 19) for i in range(8)),
             *((f"h{i}.fine.com", 20, 1) for i in range(20)), ("new.spam.com", 0, 0), ("new.fine.com", 0, 0)]
    pages, outcomes = [], []
    for host, known, bad in hosts:
        for i in range(max(1, known)):
            pages.append((len(pages), f"http://{host}/{i}", "x"))
            if known:
                outcomes.append((len(pages) - 1, i < bad))
    pages += [(9000, None, None), (None, "http://bad.spam.com/", None), (0, pages[0][1], "x")]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, verdict string"),
                       spark.createDataFrame(outcomes + [(None, True), (5, None)], "page_id long, bad boolean"), {}).collect()
    assert len(found) == len(pages)
    blocked = {row.host for row in found if row.verdict == "block"}
    assert blocked == {"bad.spam.com", *(f"h{i}.spam.com" for i in range(8)), "new.spam.com"}


def test_finds_the_registered_domain(spark):
    cases = [("www.a.com", "a.com", "com"), ("x.www.a.co.uk:8080", "a.co.uk", "co.uk"), ("co.uk", "co.uk", "co.uk"), ("a.com:80", "a.com", "com"),
             ("me@a.org.", "a.org", "org"), ("10.0.0.1:81", "10.0.0.1", "10.0.0.1"), ("x.me.blogs.example", "me.blogs.example", "blogs.example"),
             ("localhost", "localhost", "localhost"), ("", "", ""), ("taco.uk", "taco.uk", "uk"), ("a.xblogs.example", "xblogs.example", "example")]
    hosts = spark.createDataFrame([case[:1] for case in cases], "host string")
    assert [tuple(row) for row in hosts.select("host", *registered_domain(F.col("host"), ["blogs.example"])).collect()] == cases


def test_bad_sites_of_a_country_suffix_do_not_block_their_neighbours(spark):
    hosts = [("a.co.uk", 40), ("a.co.uk:8080", 40), *((f"h{i}.co.uk", 0) for i in range(30))]
    pages = [(100 * i + j, f"http://{host}/{j}") for i, (host, _) in enumerate(hosts) for j in range(40)]
    outcomes = [(page, page % 100 < hosts[page // 100][1]) for page, _ in pages]
    pages += [(9000, "http://fresh.co.uk/"), (9001, "http://new.a.co.uk/")]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad boolean"), {})
    assert {row.host for row in found.where("verdict = 'block'").collect()} == {"a.co.uk", "a.co.uk:8080", "new.a.co.uk"}


def test_without_outcomes_only_rules_block(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://a.com/")], "page_id int, url string")
    none = spark.createDataFrame([], "page_id int, bad boolean")
    assert {row.page_id: row.verdict for row in judge_urls(pages, none, RULES).collect()} == {1: "block", 2: "allow"}
    assert judge_urls(pages.limit(0), none, RULES).isEmpty()
