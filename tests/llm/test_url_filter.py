from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from deskmart.llm.queries import URL_RULES, url_verdicts
from deskmart.llm.url_filter import (
    Rule,
    host_reputation,
    classify_urls,
    estimate_prior_strength,
)
from deskmart.statements import get_statement
from tests.llm.made_up import make_documents_df, sort_rows, collect_checked_rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def pages(spark, urls):
    return make_documents_df(spark, enumerate(urls)).withColumns(
        {"url": col("text"), "rule": lit(1)}
    )


def test_url_verdicts_match_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/pages.parquet").create_view("pages")
    expected = sorted(connection.sql(get_statement("url_rule_matches")).fetchall())
    actual = sorted(url_verdicts(spark, sample_tables).collect())
    assert [(*row[:4], row.rule and row.verdict) for row in actual] == expected
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_classifies_edge_case_urls_without_reputation_data(spark):
    long_path = "/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "HTTP://Ü.Example.ORG/es/A?b#c",
            "Ü.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("x://example.org/ES/\n", "example.org", "/ES/\n", "org/", "allow"),
        ("x://notexample.org/en/12", "notexample.org", "/en/12", "org/", "allow"),
        ("x://com/de/#x://a.org/", "com", "/de/", "com/de/", "block"),
        ("x://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (f"://{long_path}", "", long_path, None, "allow"),
    ] * 2
    reputation = host_reputation(spark.createDataFrame([], OUTCOMES_SCHEMA))
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), reputation, URL_RULES
    )
    assert collect_checked_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert classify_urls(pages(spark, []), reputation).collect() == []


def test_reputation_uses_host_history_with_parent_domain_prior(large_scale_spark):
    # Synthetic hosts mapped to their (bad, good) page counts.
    page_counts = {f"{n}.farm.co.uk": (9, 1) for n in range(8)}
    page_counts |= {f"{n}.paper{m}.co.uk": (1, 19) for n in range(4) for m in range(6)}
    page_counts |= {"unlucky.paper0.co.uk": (2, 0), "new.farm.co.uk": (2, 0)}
    page_counts |= {"hacked.paper1.co.uk": (300, 5)}
    outcomes = [
        (f"http://{host}/", page < bad_count)
        for host, (bad_count, good_count) in page_counts.items()
        for page in range(bad_count + good_count)
    ]
    verdicts = {
        "http://0.farm.co.uk/": "block",
        "http://new.farm.co.uk/": "block",
        "http://me@0.farm.co.uk.:8080/": "block",
        "http://0.farm.co.uk/about": "allow",
        "http://hacked.paper1.co.uk/": "block",
        "http://unlucky.paper0.co.uk/": "allow",
        "http://0.paper1.co.uk/": "allow",
        "http://stranger.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    outcomes += [(url, None) for url in [*verdicts, None]]
    reputation = host_reputation(
        large_scale_spark.createDataFrame(outcomes, OUTCOMES_SCHEMA)
    )
    rules = [Rule("allow", "farm.co.uk", "/about")]
    classified_df = classify_urls(pages(large_scale_spark, verdicts), reputation, rules)
    assert dict(collect_checked_rows(classified_df, "url", "verdict")) == verdicts

    for host in reputation.where("pages >= 10").collect():
        samples = np.random.default_rng(0).beta(host.alpha, host.beta, 20_000)
        assert host.lower_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.05)


def test_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 80, 3000)
    bad_counts = rng.binomial(page_counts, rng.beta(6, 14, len(page_counts)))
    counts_df = spark.createDataFrame(
        [("all", float(n), float(k)) for n, k in zip(page_counts, bad_counts)],
        ["parent", "pages", "bad"],
    )
    assert estimate_prior_strength(counts_df, "parent") == pytest.approx(20, rel=0.15)
