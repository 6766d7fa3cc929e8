"""All hosts and pages here are made up for the tests."""

from urllib.parse import urlsplit

import numpy as np
from pyspark.sql.functions import col

from hearthwatch.llm.queries import URL_RULES, read_table, url_verdicts
from hearthwatch.llm.url_filter import (
    UrlRule,
    compute_host_reputation,
    is_junk_page,
    classify_urls,
)
from tests.llm.corpus import collect_sorted_rows

SCHEMA = "page_id long, url string, bad boolean"
OUTCOME_SCHEMA = "host string, is_bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/http://b.org/": ("net", "/fr/http://b.org/", "net/fr/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(page_id, url, None) for page_id, url in enumerate(cases)], SCHEMA
    )
    classified_rows = collect_sorted_rows(
        classify_urls(pages_df, col("bad"), URL_RULES)
    )
    assert [row[1:5] for row in classified_rows] == list(cases.values())


def test_host_reputation_requires_enough_labels_and_inherits_from_domain(spark):
    labels_by_host = {
        **{f"h{i}.fine{i % 5}.org": [False] * 19 + [True] for i in range(20)},
        **{f"h{i}.spam.co.uk": [True] * 19 + [False] for i in range(5)},
        "new.spam.co.uk": [None],
        "new.other.org": [None],
        "unlucky.fine0.org": [True],
    }
    rows = [
        (0, f"http://{host}/", is_bad)
        for host, labels in labels_by_host.items()
        for is_bad in labels
    ]
    rules = [UrlRule("allow", "h0.spam.co.uk")]
    classified_df = classify_urls(
        spark.createDataFrame(rows, SCHEMA), col("bad"), rules
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {
        f"{name}.spam.co.uk" for name in ("h1", "h2", "h3", "h4", "new")
    }
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(1)
    true_rates = {
        f"h{host}.d{domain}.org": rng.beta(20 * mean, 20 * (1 - mean))
        for domain, mean in enumerate(rng.beta(2, 4, 60))
        for host in range(8)
    }
    rows = [
        (host, bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(8)
    ]
    reputations = compute_host_reputation(
        spark.createDataFrame(rows, OUTCOME_SCHEMA)
    ).collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in reputations]
    )
    raw_mse = np.mean(
        [(row.bad / row.labelled - true_rates[row.host]) ** 2 for row in reputations]
    )
    assert shrinkage_mse < raw_mse / 2
    assert (
        0.88
        < np.mean([row.lower_bound <= true_rates[row.host] for row in reputations])
        < 0.99
    )


def test_extracts_domain_and_suffix_from_host(spark):
    expected = [
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.disco.uk.", "disco.uk", "uk"),
        ("localhost", "localhost", "localhost"),
        ("me@a.b.org:8080", "b.org", "org"),
    ]
    outcomes_df = spark.createDataFrame(
        [(row[0], None) for row in expected], OUTCOME_SCHEMA
    )
    assert [
        row[:3] for row in collect_sorted_rows(compute_host_reputation(outcomes_df))
    ] == expected


def test_classifies_edge_case_rows_with_html_derived_labels(spark):
    valid_html = "<script>$$$" + "%" * 500 + "</script><p>" + "word " * 200_000
    pages = [
        (None, None),
        (1, ""),
        *[(2, valid_html)] * 2,
        (3, "ab## " * 99),
        (4, "<" * 100_000),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "*", "'http://a.org/' AS url", "0 AS host", "0 AS verdict"
    )
    is_junk = is_junk_page("html")
    labels = [
        row[1] for row in collect_sorted_rows(pages_df.select("page_id", is_junk))
    ]
    assert labels == [None, True, False, False, True, True]
    classified_rows = collect_sorted_rows(classify_urls(pages_df, is_junk))
    assert [row[:5] for row in classified_rows] == [
        (page_id, "a.org", "/", None, "allow") for page_id, _ in pages
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            classify_urls(spark.createDataFrame([], SCHEMA), col("bad"), URL_RULES)
        )
        == []
    )


def test_sample_data_verdicts_match_url_rules(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    urls_by_page_id = dict(
        read_table(spark, data_dir, "pages").select("page_id", "url").collect()
    )
    for row in url_verdicts(spark, data_dir).collect():
        _, host, path, *_ = urlsplit(urls_by_page_id.pop(row.page_id))
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, default=(0, None, "allow"))[1:],
        )
    assert not urls_by_page_id
