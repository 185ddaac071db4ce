import random
from importlib.resources import files

import pytest

from daybook.llm.jobs import URL_RULES, classify_page_urls
from daybook.llm.url_filter import index_rules, classify_urls
from daybook.operators.frames import create_local_dataframe
from tests.support import assert_matches_sql, rows

RULE_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(spark, rules, urls, **settings):
    pages_df = create_local_dataframe(
        spark, enumerate(urls), "page_id bigint, url string"
    )
    colliding_columns_df = pages_df.selectExpr("*", "1 AS decision", "2 AS host")
    classified_df = classify_urls(
        colliding_columns_df,
        index_rules(create_local_dataframe(spark, rules, RULE_SCHEMA), **settings),
    )
    assert set(rows(classified_df, "decision")) <= {1}
    return [
        row[1:]
        for row in rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "http://É.example.com/de/": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"a://{'x.' * 50_000}net/{'y' * 100_000}": (
            "x." * 50_000 + "net",
            "/" + "y" * 100_000,
            "net/",
            "block",
        ),
    }
    assert apply_url_rules(spark, URL_RULES, [*cases, None]) == [
        *cases.values(),
        cases[None],
    ]


def test_handles_ties_conflicts_and_nulls_in_rules(spark):
    rules = [
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
        ("c.org", "/", None),
        (None, "/", "block"),
    ]
    actual = apply_url_rules(
        spark, rules, ["x://a.org/xy", "x://b.org", "x://c.org/", "x:///"]
    )
    assert [row[2:] for row in actual] == [
        ("a.org/", "allow"),
        ("b.org", "block"),
        ("c.org/", "block"),
        (None, "allow"),
    ]


def test_multi_segment_index_matches_brute_force(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)}
    urls = [random_host_and_path() for _ in range(500)]

    def expected_row(host, path):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]

    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    actual = apply_url_rules(
        spark, rule_rows, [f"x://{h}{p}" for h, p in urls], segment_bytes=2_000
    )
    assert actual == [expected_row(*url) for url in urls]


def test_handles_empty_inputs_and_rejects_oversized_rule_list(spark):
    assert apply_url_rules(spark, URL_RULES, []) == []
    assert apply_url_rules(spark, [], ["x://a.net/"]) == [("a.net", "/", None, "allow")]
    with pytest.raises(ValueError, match="list_bytes"):
        apply_url_rules(spark, URL_RULES, [], list_bytes=10)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, sample, size):
    sql = files("daybook.llm").joinpath("url_verdicts.sql").read_text()
    assert_matches_sql(classify_page_urls(spark, sample(size)), sql, sample(size))
