import random
from collections import Counter

from shelfrank.core.frames import create_small_df
from shelfrank.llm.queries import URL_RULES
from shelfrank.llm.url_rules import apply_url_rules
from tests.llm.corpus import to_multiset, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def test_parses_urls_and_applies_expected_rules(spark):
    long_path = "/en/1" + "0" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        (
            "https://WWW.Example.ORG/es/1?x=/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org.net/es/", "example.org.net", "/es/", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("://x.com?/de/", "x.com", "", None, "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
    ]
    cases.append(cases[3])
    urls_df = with_conflicting_columns(
        create_small_df(
            spark, [(case[0], "old") for case in cases], "url string, verdict string"
        )
    )
    verdicts_df = apply_url_rules(
        urls_df, create_small_df(spark, URL_RULES, RULE_SCHEMA)
    )
    assert to_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert set(to_multiset(verdicts_df, "key", "range", "row")) == {("extra",) * 3}


def test_nested_rules_over_many_ranges_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", ""], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [generate_host_and_path(4) for _ in range(2000)] + [
        ("ab.a", generate_host_and_path(1)[1]) for _ in range(1000)
    ]

    def find_longest_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    url_rows = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(pages)]
    urls_df = create_small_df(spark, url_rows, "n int, url string")
    verdicts_df = apply_url_rules(
        urls_df, create_small_df(spark, rules, RULE_SCHEMA), default="block"
    )
    assert to_multiset(verdicts_df, "n", "rule", "verdict") == Counter(
        (n, *find_longest_match(*page)) for n, page in enumerate(pages)
    )


def test_incomplete_rules(spark):
    rules = [
        (None, "/", "block"),
        ("a.com", "/", None),
        ("a.com", "/", "maybe"),
        ("B.com", None, "block"),
    ]
    urls_df = create_small_df(
        spark, [("http://a.com/",), ("http://b.com",)], "url string"
    )
    for rule_rows, expected in (
        (rules, [(None, "allow"), ("b.com", "block")]),
        ([], [(None, "allow")] * 2),
    ):
        assert to_multiset(
            apply_url_rules(urls_df, create_small_df(spark, rule_rows, RULE_SCHEMA)),
            "rule",
            "verdict",
        ) == Counter(expected)
