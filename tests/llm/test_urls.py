import random
import re
from itertools import product

from moodwire.llm.urls import apply_url_rules
from tests.llm.corpus import assert_same_multiset, with_conflicting_columns
from tests.support import make_df, rows

PAGE = "page_id bigint, url string"
RULE = "host string, path string, verdict string"
HOSTS = [
    "test",
    "a.test",
    "b.a.test",
    "ab.test",
    "a-b.test",
    "É.test",
    "x" * 200 + ".a.test",
]
PATHS = ["", "/", "/a", "/a/", "/a/b", "/é", "/" + "p" * 200, "/" + "p" * 200 + "q"]


def compute_expected(page_id, url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:])


def test_verdicts_match_brute_force_rule_evaluation(spark):
    rng = random.Random(4)
    rules = rng.sample(list(product(HOSTS, PATHS[1:], ["allow", "block"])), 45)
    hosts = [
        *HOSTS,
        "B.A.Test",
        "é.test",
        "a.test:80",
        "test.",
        "other",
        "",
        *["b.a.test"] * 6,
    ]
    suffixes = ["", "x", "?u=http://a.test/a", "#/a"]
    urls = [
        "https://" + "".join(map(rng.choice, (hosts, PATHS, suffixes)))
        for _ in range(900)
    ]
    urls += [None, "", "a.test/a", "://a.test/\n"]
    records = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("other", "/", None)]

    result = apply_url_rules(
        with_conflicting_columns(
            make_df(spark, PAGE, records).repartition(3), "row", "host", "key"
        ),
        make_df(
            spark, RULE, [*rules, *rules, *invalid_rules, ("ab.TEST", None, "block")]
        ),
    )

    rules.append(("ab.test", "", "block"))
    assert_same_multiset(
        rows(result), [compute_expected(*record, rules) for record in records]
    )


def test_default_verdict_applies_without_rules(spark):
    pages_df = make_df(spark, PAGE, [(1, "http://a.test")])

    result = apply_url_rules(pages_df, make_df(spark, RULE, []), default="block")

    assert rows(result) == [(1, "a.test", "", None, "block")]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            apply_url_rules(
                make_df(spark, PAGE, []), make_df(spark, RULE, [("a", "/", "block")])
            )
        )
        == []
    )
