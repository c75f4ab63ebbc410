"""Tests for URL verdicts against a brute-force check of every rule on every page."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tallyfence.llm.prefix_sweep import with_prefix_matches
from tallyfence.llm.url_rules import filter_pages, evaluate_url_rules
from tallyfence.storage.settings import session_settings
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def get_reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rules_resolve_to_longest_match(table):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/ü"], k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x', '#/'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "HTTP://AB.É/X",
        "x://a:80/",
        "x://a?y://b/",
        "x://a/\n/x",
    ]
    urls += ["x://b.a/" + "x" * 100_000, "x://" + "a." * 5000 + "b/"]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    verdicts_df = evaluate_url_rules(
        with_clashing_columns(table(pages, PAGES)), table(rules, RULES)
    )
    assert not re.search("Python|Broadcast|Cartesian", get_executed_plan(verdicts_df))
    assert_rows_equal(
        verdicts_df, [(*page, *get_reference_verdict(page[1], rules)) for page in pages]
    )


def test_handles_edge_case_rules_and_ties(table):
    rules = [
        ("Example.ORG", None, "allow"),
        ("example.org", "/a", "allow"),
        ("example.org", "/a", "block"),
        ("w.example.org", "", "allow"),
        (None, "/", "allow"),
        ("example.com", "/", None),
    ]
    urls = [
        "example.org",
        "example.org/ab",
        "w.example.org/ab",
        "badexample.org/",
        "example.com/",
    ]
    pages_df = with_clashing_columns(
        table([(n, f"x://{url}") for n, url in enumerate(urls)], PAGES)
    )
    allowed_df = filter_pages(pages_df, table(rules, RULES), default="block")
    assert allowed_df.columns == pages_df.columns
    assert_rows_equal(allowed_df.select("page_id"), [(0,), (2,)])


def test_handles_empty_pages_or_rules(table):
    assert evaluate_url_rules(
        table([], PAGES), table([("org", "/", "block")], RULES)
    ).isEmpty()
    unmatched_df = evaluate_url_rules(table([(1, "x://a/b")], PAGES), table([], RULES))
    assert_rows_equal(unmatched_df, [(1, "x://a/b", "a", "/b", None, "allow")])


def test_unknown_verdict_raises(table):
    with pytest.raises(PySparkException, match="Unknown verdict"):
        evaluate_url_rules(table([], PAGES), table([("org", "/", "deny")], RULES))


def test_skewed_key_is_spread_across_partitions(spark, table):
    skewed_df = spark.range(20_000).withColumn("key", lit("hot key"))
    prefixes_df = table(
        [("h", 1), ("hot", 2), ("hotel", 3)], "prefix string, value int"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = with_prefix_matches(skewed_df, prefixes_df)
        partition_counts = (
            matched_df.groupBy(spark_partition_id(), "stack").count().collect()
        )
    assert all(row.stack == [1, 2] for row in partition_counts)
    assert (
        sum(row["count"] for row in partition_counts)
        == 20_000
        > 2.5 * max(row["count"] for row in partition_counts)
    )
