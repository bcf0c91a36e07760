"""Test URL classification against a brute-force match of every URL with every rule."""

import re
from random import Random

import pytest

from ordertide.llm.queries import URL_RULES, run_url_filter
from ordertide.llm.url_filter import classify_urls, create_rule_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    get_physical_plan,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string"


def compute_expected_verdict(page_id, url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_handles_edge_case_urls(spark):
    urls = """http://example.com/en/a HTTP://WWW.Example.COM/en/ http://a.www.example.com/en/x?y
        http://example.com/EN/ http://example.com/en http://example.com http://example.com?x=/en/
        http://notexample.com/en/ http://example.com:80/en/ http://u@example.com/en/ ftp://net/es/
        http://a.net/fr/#x http://a.net#/fr/ example.com/en/ http://É.com/ http://com./ :// http:///
        a://b.org/c://d.net/es/ http://.com/ http://a..net/es/""".split()
    urls += [
        None,
        "",
        "http://a.com/\nb",
        "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (0, urls[1]), (None, urls[0]), (None, None)]
    result_df = classify_urls(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)),
        create_rule_table(spark, URL_RULES),
    )
    assert_rows(
        result_df.drop("url"),
        [compute_expected_verdict(*row, URL_RULES) for row in rows],
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_handles_prefix_collisions_and_rule_ties_without_broadcasts(
    spark, no_broadcasts
):
    rng = Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_length + 1)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ] + [("block", "b", "")]
    rows = [(n, "https://{}{}".format(*generate_host_and_path(4))) for n in range(500)]
    rules_df = table(spark, rules, "verdict string, host string, path string")
    result_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), rules_df, prefix_bytes=1
    )
    assert_rows(
        result_df.drop("url"), [compute_expected_verdict(*row, rules) for row in rows]
    )


def test_handles_empty_page_and_rule_tables(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    result_df = classify_urls(
        table(spark, [(1, "a://b/c")], PAGES_SCHEMA),
        create_rule_table(spark, []),
        default="block",
    )
    assert_rows(result_df, [(1, "a://b/c", "b", "/c", None, "block")])


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="not a valid URL rule"):
        classify_urls(table(spark, [], PAGES_SCHEMA), create_rule_table(spark, [rule]))


def test_sample_pages_match_brute_force(spark, shop_data):
    rows = read_sample_rows(shop_data, "pages", "page_id", "url")
    assert_rows(
        run_url_filter(spark, shop_data),
        [compute_expected_verdict(*row, URL_RULES) for row in rows],
    )
