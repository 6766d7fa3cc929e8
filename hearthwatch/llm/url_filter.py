"""Filter URLs by rules and empirical-Bayes host reputation, using DataFrame functions.

A host's bad-page rate has a beta prior. The prior mean comes from the other hosts in its registered
domain, shrunk towards the other domains under its suffix, and in turn towards all remaining pages.
Each page therefore counts at only one level. The prior strength at each level is estimated from the
variance of the rates at that level. A host is blocked only if its posterior lower bound exceeds the
threshold, so a few bad pages do not block it, while a new host inherits a bad domain's reputation.
"""

import re
from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    when,
)

from hearthwatch.operators.joins import join_lookup
from hearthwatch.storage import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1000.0
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def is_junk_page(
    html: Column | str, min_letters: int = 100, max_symbol_ratio: float = 0.2
) -> Column:
    """Flag pages with too little visible text or too many symbols, as a proxy for missing labels.

    ``max_symbol_ratio`` is in symbols per letter. Returns null if the HTML is null.
    """
    visible_text = regexp_replace(html, _MARKUP_PATTERN + r"|\s+", "")
    symbol_count = length(regexp_replace(visible_text, r"[\p{L}\p{M}\p{N}]+", ""))
    letter_count = length(visible_text) - symbol_count
    return (
        greatest(
            min_letters - letter_count, symbol_count - max_symbol_ratio * letter_count
        )
        > 0
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, bad_rate, lower_bound`` per ``page_id, url`` row.

    The longest matching rule applies, with ties going to the first. If none matches, a page is
    blocked when its lower bound from :func:`compute_host_reputation` exceeds ``max_bad_rate``.
    ``is_bad`` is the page's label, or null if unknown.

    The host follows the first ``://``, with A-Z lowercased. A URL that is null or has no ``://``
    gets an empty host and path, and such pages share the reputation of the empty host. Every row is
    classified and counted, including duplicates and rows with a null id. Other columns are ignored,
    and an empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = materialize(
        pages.select(
            "page_id",
            translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
            path.alias("path"),
            is_bad.cast("boolean").alias("is_bad"),
        )
    )
    matched_rule = _match_rule(rules)
    reputation_verdict = when(col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    reputation = compute_host_reputation(parsed_pages, confidence, compound_suffixes)
    return join_lookup(parsed_pages, reputation, "host").select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Aggregate ``host, is_bad`` to ``host, domain, suffix, labelled, bad, bad_rate, lower_bound``.

    ``bad_rate`` is the posterior mean, and ``lower_bound`` is an approximate one-sided Wilson bound
    on the true rate at the given ``confidence``. With no labels, every host has a rate of 0.5.
    """
    hosts = materialize(_count_by_host_hierarchy(page_labels, compound_suffixes))
    labelled, bad = hosts.agg(F.sum("host_labelled"), F.sum("host_bad")).first()
    effective_count = 1 + (labelled or 0) - col("suffix_labelled")
    rate = (0.5 + (bad or 0) - col("suffix_bad")) / effective_count
    for level, child_level in (
        ("suffix", "domain"),
        ("domain", "host"),
        ("host", None),
    ):
        labelled = col(f"{level}_labelled")
        bad = col(f"{level}_bad")
        groups = hosts.select(
            level, labelled.alias("n"), bad.alias("k"), rate.alias("prior")
        )
        # Combine the between-group variance with the uncertainty in the parent's rate.
        prior_strength = 1 / (
            1 / _estimate_prior_strength(groups.distinct()) + 1 / effective_count
        )
        if child_level:
            labelled = labelled - col(f"{child_level}_labelled")
            bad = bad - col(f"{child_level}_bad")
        effective_count = prior_strength + labelled
        rate = (prior_strength * rate + bad) / effective_count

    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (effective_count + 1)
    lower_bound = (
        rate + z2_over_n / 2 - sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    return hosts.select(
        "host",
        "domain",
        "suffix",
        col("host_labelled").alias("labelled"),
        col("host_bad").alias("bad"),
        rate.alias("bad_rate"),
        lower_bound.alias("lower_bound"),
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    dotted_host = concat(lit("."), col("host"))
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


def _count_by_host_hierarchy(
    page_labels: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """For each host, count labelled and bad pages at the host, domain and suffix levels."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    suffix_pattern = "|".join([*map(re.escape, compound_suffixes), "[^.]*"])
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
    domain = regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))\z", 1
    )
    suffix = regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1)
    hosts = (
        page_labels.groupBy(coalesce("host", lit("")).alias("host"))
        .agg(
            count("is_bad").alias("host_labelled"), count_if("is_bad").alias("host_bad")
        )
        .withColumn("domain", when(is_ip_address, hostname).otherwise(domain))
        .withColumn("suffix", when(is_ip_address, "").otherwise(suffix))
    )
    hierarchy_counts = hosts
    for level in ("domain", "suffix"):
        sums = [
            F.sum(f"host_{metric}").alias(f"{level}_{metric}")
            for metric in ("labelled", "bad")
        ]
        hierarchy_counts = join_lookup(
            hierarchy_counts, hosts.groupBy(level).agg(*sums), level
        )
    return hierarchy_counts


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior's pseudo-count by the method of moments.

    Each group has ``k`` bad pages out of ``n`` and an expected rate of ``prior``. Groups are
    weighted equally, so that one very large host does not dominate the estimate.
    """
    n, prior = col("n"), col("prior")
    variance = prior * (1 - prior)
    excess_variance = F.sum((col("k") / n - prior) ** 2 - variance / n)
    [correlation] = (
        groups.filter(n > 1)
        .agg(excess_variance / F.sum(variance * (1 - 1 / n)))
        .first()
    )
    if correlation is None:
        return _WEAKEST_PRIOR
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    # Round so that the result does not depend on task completion order.
    return round(min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 3)
