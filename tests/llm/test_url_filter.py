"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from stockcast.llm.queries import URL_RULES, url_verdicts
from stockcast.llm.queries_sql import URL_RULE_VERDICTS
from stockcast.llm.url_filter import (
    UNSEEN_CHARACTER,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.support import assert_same_rows

URL_PARSE_CASES = {
    None: ("", "", None, None),
    "": ("", "", None, None),
    "example.com/en/": ("", "", None, None),
    "http://com": ("com", "", None, None),
    "http://com/": ("com", "/", "com/", "allow"),
    "http://telecom/": ("telecom", "/", None, None),
    "HTTP://A.Example.COM/en/X?q=/es/#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "x://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "://Ä.net/fr/a\nb": ("Ä.net", "/fr/a\nb", "net/fr/", "block"),
    "http://a.net?next=http://b.com/": ("a.net", "", None, None),
    "http://a.net#/es/": ("a.net", "", None, None),
    "http://a.org/" + "😀x" * 50_000: ("a.org", "/" + "😀x" * 50_000, None, None),
}


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def generate_urls(count, domain_suffix, words, seed=0):
    rng = random.Random(seed)
    return [
        f"https://{'-'.join(rng.sample(words, 2))}.{domain_suffix}/{rng.randint(1, 999)}"
        for _ in range(count)
    ]


BENIGN_WORDS = ["library", "garden", "history", "recipes", "science", "museum"]
SPAM_WORDS = ["casino", "jackpot", "pillz", "xxx", "win4u", "betz"]


def test_apply_rules_parses_and_matches_urls(spark):
    assert {
        row[0]: row[1:]
        for row in apply_rules(pages(spark, URL_PARSE_CASES), URL_RULES).collect()
    } == URL_PARSE_CASES


def test_scores_match_reference_smoothed_markov_models(spark):
    order, min_share = 3, 0.002
    rows = [(url, "allow") for url in generate_urls(60, "a", BENIGN_WORDS)] + [
        (url, "block") for url in generate_urls(40, "a", SPAM_WORDS)
    ]
    examples_df = spark.createDataFrame(rows, "url string, verdict string").distinct()
    counts = {"allow": Counter(), "block": Counter()}

    def extract_ngrams(url):
        padded = "\x02" * order + url + "\x03"
        return [padded[start : start + order + 1] for start in range(len(url) + 1)]

    for url, verdict in examples_df.filter("pmod(xxhash64(url), 5) != 0").collect():
        counts[verdict].update(
            ngram[offset:]
            for ngram in extract_ngrams(url)
            for offset in range(order + 1)
        )
    total_counts = counts["allow"] + counts["block"]
    min_count = min_share * sum(
        count for ngram, count in total_counts.items() if len(ngram) == 1
    )

    def smoothed_prob(verdict, ngram):
        backoff_prob = (
            smoothed_prob(verdict, ngram[1:]) if len(ngram) > 1 else UNSEEN_CHARACTER
        )
        continuations = {
            candidate: count
            for candidate, count in counts[verdict].items()
            if candidate[:-1] == ngram[:-1]
        }
        frequent = {
            candidate: count
            for candidate, count in continuations.items()
            if total_counts[candidate] >= min_count
        }
        denominator = sum(continuations.values()) + len(continuations)
        return (
            (
                frequent.get(ngram, 0)
                + (denominator - sum(frequent.values())) * backoff_prob
            )
            / denominator
            if denominator
            else backoff_prob
        )

    test_urls = ["https://garden-casino.b/7", "https://xxx-betz.a/1", "ftp://😀", ""]
    log_ratios = {
        url: [
            math.log(smoothed_prob("block", g) / smoothed_prob("allow", g))
            for g in extract_ngrams(url)
        ]
        for url in test_urls
    }
    scored_rows = filter_urls(
        pages(spark, test_urls), [], fit_url_model(examples_df, order, min_share)
    ).collect()
    assert {row.url: row.score for row in scored_rows} == pytest.approx(
        {u: sum(r) / len(r) for u, r in log_ratios.items()}
    )


def test_unmatched_urls_get_verdict_of_similar_urls(spark):
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    matched_urls = (
        generate_urls(300, "good.test", BENIGN_WORDS)
        + generate_urls(200, "bad.test", SPAM_WORDS)
        + ["https://xxx-betz.good.test/1"]
    )
    expected = {url: "allow" for url in generate_urls(50, "example", BENIGN_WORDS, 1)}
    expected |= {
        url: "block" for url in generate_urls(50, "example", SPAM_WORDS, 2)
    } | {matched_urls[-1]: "allow"}
    verdicts = {
        row.url: row.verdict
        for row in filter_urls(
            pages(spark, [*matched_urls, *expected]), rules
        ).collect()
    }
    assert {url: verdicts[url] for url in expected} == expected


@pytest.mark.parametrize("rules", [URL_RULES, URL_RULES[1:2], ()])
def test_edge_case_urls_all_get_a_verdict(spark, rules):
    rows = filter_urls(
        pages(spark, [*URL_PARSE_CASES, *URL_PARSE_CASES]), rules
    ).collect()
    assert Counter(row.url for row in rows) == Counter(
        [*URL_PARSE_CASES, *URL_PARSE_CASES]
    ) and len(set(rows)) == len(URL_PARSE_CASES)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in rows
    )
    if len(rules) < 2:
        assert all(row.verdict == "allow" for row in rows if row.rule is None)


def test_query_matches_reference_sql_and_model_agrees_with_rules(
    spark, corpus, run_sql
):
    verdicts_df = url_verdicts(spark, corpus)
    rule_verdicts_df = verdicts_df.select(
        *verdicts_df.columns[:4],
        when(col("rule").isNotNull(), col("verdict")).alias("verdict"),
    )
    assert_same_rows(rule_verdicts_df.toArrow(), run_sql(URL_RULE_VERDICTS))
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in verdicts_df.collect()
        if row.rule
    ]
    assert sum(agreements) / len(agreements) > 0.8
