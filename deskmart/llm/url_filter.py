"""URL filtering by explicit rules, falling back to host reputation.

Reputation is the fraction of a host's pages that are bad, estimated by hierarchical empirical
Bayes. A host's beta prior is centred on the estimate for its registered domain, the domain's on
the estimate for its suffix, and the suffix's on the global rate. The prior strength at each level
is estimated from the variance between its groups. A host with few labelled pages therefore shrinks
towards its domain, while one with many is scored mostly on its own data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    ifnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    when,
)

from deskmart.llm.frames import with_fields
from deskmart.operators.joins import join_lookup
from deskmart.sources import scratch

# Common multi-label public suffixes. Any top-level domain is also treated as a suffix.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Prior strength in pseudo-counts: minimum, maximum, and the default when it cannot be estimated.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_UNINFORMED = 10.0

_LEVELS = ("suffix", "domain", "site")


class Rule(NamedTuple):
    """A `verdict` for URLs with the prefix `path` on `host` or any of its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host_and_path(url: Column) -> Column:
    """Extract the ASCII-lowercased `host` and `path` after the first `://`, or empty strings."""
    host, path = (
        ifnull(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    lower_host = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return struct(lower_host.alias("host"), path.alias("path"))


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_share: float = 0.5,
) -> DataFrame:
    """Add the `host`, `path`, longest matching `rule` and `verdict` for each `url`.

    Also adds the host's `bad_share` and its `lower_bound`. If no rule matches, a page is blocked
    when `lower_bound` exceeds `max_bad_share`; hosts without a reputation are allowed. Ties between
    rules of equal length go to the longer host, then to the earlier rule.
    """
    host, path = col("host"), col("path")
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    with_rules = with_fields(
        with_fields(pages, extract_host_and_path(col("url"))),
        coalesce(*rule_matches, no_match),
    )
    # Pack the page columns into a struct to avoid name collisions with the reputation columns.
    packed = with_rules.drop("bad_share", "lower_bound").select(
        "host", struct("*").alias("page")
    )
    host_scores = reputation.select("host", "bad_share", "lower_bound")
    reputation_verdict = when(col("lower_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return (
        join_lookup(packed, host_scores, ["host"], spread_by=["string(page)"])
        .select("page.*", "bad_share", "lower_bound")
        .withColumn("verdict", ifnull("verdict", reputation_verdict))
    )


def host_reputation(
    page_labels: DataFrame,
    *,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate reputation per `host` from pages' `url` and `bad` (boolean; null if unlabelled).

    `alpha` and `beta` parameterize the posterior of the host's bad-page rate, `bad_share` is its
    mean, and `lower_bound` is its one-sided bound at the given confidence. Hosts that differ only
    in user info, port or a trailing dot are pooled. Pages without a host use the empty string.
    """
    with scratch.temporary(page_labels.sparkSession) as retain:
        host_counts = scratch.materialize(
            page_labels.groupBy(extract_host_and_path(col("url"))["host"].alias("host"))
            .agg(count("bad").alias("pages"), count_if("bad").alias("bad"))
            .transform(with_fields, _host_hierarchy(col("host"), compound_suffixes))
        )
        estimates = host_counts.groupBy("world").agg(
            expr("(sum(bad) + 0.5D) / (sum(pages) + 1) AS bad_share")
        )
        for parent_level, level in zip(("world", *_LEVELS), _LEVELS):
            group_counts = host_counts.groupBy(parent_level, level).agg(
                expr("double(sum(pages)) AS pages"), expr("double(sum(bad)) AS bad")
            )
            prior_strength = estimate_prior_strength(group_counts, parent_level)
            priors = estimates.selectExpr(parent_level, "bad_share AS prior")
            estimates = scratch.materialize(
                join_lookup(
                    group_counts, priors, [parent_level], spread_by=[level]
                ).selectExpr(
                    level,
                    f"bad + {prior_strength}D * prior AS alpha",
                    f"pages - bad + {prior_strength}D * (1 - prior) AS beta",
                    "alpha / (alpha + beta) AS bad_share",
                )
            )
        return retain(
            join_lookup(host_counts, estimates, ["site"], spread_by=["host"]).select(
                "host",
                "domain",
                "suffix",
                "pages",
                "bad",
                "alpha",
                "beta",
                "bad_share",
                _wilson_lower_bound(confidence).alias("lower_bound"),
            )
        )


def estimate_prior_strength(group_counts: DataFrame, parent_level: str) -> float:
    """Estimate the prior strength, in pseudo-counts, from per-group `pages` and `bad` counts.

    In a beta-binomial model this is (1 - r) / r, where r is the intraclass correlation.
    r is estimated by an analysis of variance (ANOVA) across groups that share a parent.
    """
    anova_terms = (
        group_counts.where("pages > 0")
        .groupBy(parent_level)
        .agg(
            expr("sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages) AS among"),
            expr("sum(bad - bad * bad / pages) AS inside"),
            expr("count(*) - 1 AS among_degrees"),
            expr("sum(pages - 1) AS inside_degrees"),
            expr("sum(pages) - sum(pages * pages) / sum(pages) AS size"),
        )
        .drop(parent_level)
    )
    ss_between, ss_within, dof_between, dof_within, adjusted_n = (
        anova_terms.groupBy().sum().first()
    )
    if not dof_between or not dof_within:
        return _UNINFORMED
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / adjusted_n
    return (
        _STRONGEST
        if var_between <= 0
        else min(max(var_within / var_between, _WEAKEST), _STRONGEST)
    )


def _wilson_lower_bound(confidence: float) -> Column:
    """Approximate a lower quantile of the beta posterior by a Wilson bound on its pseudo-counts."""
    z = NormalDist().inv_cdf(confidence)
    p = col("bad_share")
    n = col("alpha") + col("beta") + 1
    margin = z * sqrt(n * p * (1 - p) + z * z / 4)
    return greatest((n * p + z * z / 2 - margin) / (n + z * z), lit(0.0))


def _host_hierarchy(host: Column, compound_suffixes: Sequence[str]) -> Column:
    """Derive a host's hierarchy levels. An IP address is its own domain, with an empty suffix."""
    site = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)\z")
    suffix_pattern = "|".join([*map(re.escape, compound_suffixes), "[^.]*"])
    suffix = regexp_extract(site, rf"(?:^|\.)({suffix_pattern})\z", 1)
    num_labels = size(split(suffix, r"\.")) + 1
    domain = call_function("substring_index", site, lit("."), -num_labels)
    return struct(
        site.alias("site"),
        when(is_ip_address, site).otherwise(domain).alias("domain"),
        when(is_ip_address, "").otherwise(suffix).alias("suffix"),
        lit("").alias("world"),
    )
