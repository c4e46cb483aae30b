"""Tests for URL rule matching and block propagation through redirects and canonical links."""

import re

import pytest

from staymart.llm import jobs
from staymart.llm.url_filter import filter_urls
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, url string, html string"
RULE_SCHEMA = "host string, path string, action string"


def expected_filter_result(page_id, url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (domain + prefix, action)
        for domain, prefix, action in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    rule, verdict = max(
        matching_rules, key=lambda candidate: len(candidate[0]), default=(None, "allow")
    )
    return page_id, host, path, rule, verdict, None


def test_job_matches_reference_implementation(spark, sample_dir):
    expected = [
        expected_filter_result(row["page_id"], row["url"])
        for row in read_records(sample_dir, "pages")
    ]
    assert_same_rows(rows(jobs.url_verdicts(spark, sample_dir)), expected)


def test_edge_case_urls_match_reference_implementation(spark):
    urls = """HTTP://WWW.Example.COM/en/a http://a.www.example.com/en/ http://example.com/EN/
        http://notexample.com/en/ http://example.com?x=/en/ http://example.com:80/en/
        example.com/en/ http://net/es/#a ftp://É.net/fr/?u=http://com/ :// http://a.net/es
        http://.net/es/""".split()
    urls += [None, "", "http://" + "a." * 20_000 + "net/fr/\n" + "b" * 50_000]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    rules_df = spark.createDataFrame(jobs.URL_RULES, RULE_SCHEMA)
    result_df = filter_urls(
        table(spark, [(*page, None) for page in pages], PAGE_SCHEMA), rules_df
    )
    assert_same_rows(rows(result_df), [expected_filter_result(*page) for page in pages])


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    def canonical_link(target):
        return f"<LINK href='{target}' rel=\"alternate Canonical\">"

    cases = [
        ("http://bad.test/a", canonical_link("//mirror.test/x/a?p=1&amp;q=2"), "block"),
        ("https://MIRROR.test/x/a?p=1&q=2#top", "", "block"),
        ("http://mirror.test/y/b", canonical_link("../x/a?p=1&q=2"), "block"),
        ("http://mirror.test/x/a", "", "allow"),
        (
            "http://hop.test/",
            '<meta http-equiv=refresh content="0; URL=http://t.test/0">',
            "block",
        ),
        (
            "http://based.test/",
            '<base href="http://bad.test/">' + canonical_link("unseen"),
            "block",
        ),
        ("http://good.test/a", canonical_link("http://bad.test/a"), "allow"),
        ("http://beyond.test/", canonical_link("http://good.test/a"), "block"),
        ("http://bad.test/fine/a", canonical_link("/a"), "allow"),
        ("http://tie.test/", "", "allow"),
        ("http://loop.test/1", canonical_link("2"), "allow"),
        (
            "http://loop.test/2",
            canonical_link("1") + canonical_link("http://[broken"),
            "allow",
        ),
        (
            "http://quiet.test/",
            f"<!-- {canonical_link('http://bad.test/a')} -->",
            "allow",
        ),
        (None, canonical_link("http://bad.test/a"), "allow"),
    ]
    rules = [
        ("BAD.test", None, "block"),
        ("bad.test", "/fine/", "allow"),
        (None, "/", "block"),
    ]
    rules += [
        ("good.test", "/", "allow"),
        ("tie.test", "/", "block"),
        ("tie.test", "/", "allow"),
    ]
    redirects = [(f"http://t.test/{n}", f"http://t.test/{n + 1}") for n in range(12)]
    redirects += [
        ("http://t.test/12", "http://bad.test/z"),
        (None, "http://loop.test/1"),
    ]
    result_df = filter_urls(
        table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGE_SCHEMA),
        spark.createDataFrame(rules, RULE_SCHEMA),
        spark.createDataFrame(redirects, "source string, target string"),
    )
    actual = sorted(result_df.collect())
    assert [row.verdict for row in actual] == [verdict for _, _, verdict in cases]
    assert [row.blocked_alias for row in actual[:2]] == [None, "bad.test/a"]


def test_handles_empty_input_and_rejects_unknown_action(spark):
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    pages_df = table(spark, [(1, "http://a/", "")], PAGE_SCHEMA)
    assert not filter_urls(table(spark, [], PAGE_SCHEMA), empty_rules_df).collect()
    assert rows(filter_urls(pages_df, empty_rules_df)) == [
        (1, "a", "/", None, "allow", None)
    ]
    with pytest.raises(Exception, match="must be allow or block"):
        filter_urls(pages_df, spark.createDataFrame([("a", "/", "deny")], RULE_SCHEMA))
