"""Tests for URL parsing, rules, lexical features and tree model holdout accuracy. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import prose, with_conflicting_columns, write_corpus
from tests.support import create_df, collect_sorted_rows
from wardpost.llm.queries import URL_RULES, url_verdicts
from wardpost.llm.urls import (
    SEED_WORDS,
    fit_url_model,
    extract_host,
    classify_urls,
    label_by_seed_words,
    lexical_features,
    extract_path,
)

# Each case is (URL, host, path, matching rule, rule verdict).
CASES = [
    (
        "https://WWW.Example.NET/en/A?x=/de/#f",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    (
        "ftp://a.b.example.com/de/1",
        "a.b.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    ("://Ä.org/fr/\nx", "Ä.org", "/fr/\nx", "org/fr/", "allow"),
    ("x?u=http://a.org/fr/b://c", "a.org", "/fr/b://c", "org/fr/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
    ("http://internet/", "internet", "/", None, None),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("http://a.com/" + "x1" * 50_000, "a.com", "/" + "x1" * 50_000, None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def labelled_url(seed):
    rng = random.Random(seed)
    words = prose(seed, 3).split()
    if seed % 2:
        return (
            f"https://{words[0]}.{rng.choice(['org', 'com'])}/{words[1]}/{words[2]}.html",
            False,
        )
    if seed % 4:
        return f"https://{words[0]}.top/{words[1]}/{words[2]}.html", True
    return (
        f"http://{rng.getrandbits(48):x}.com/{words[1]}.html?id={rng.getrandbits(30)}&r=1",
        True,
    )


def test_url_parsing_and_rule_matching(spark, tmp_path):
    pages = [{"page_id": page_id, "url": case[0]} for page_id, case in enumerate(CASES)]
    classified_rows = collect_sorted_rows(
        url_verdicts(
            spark, write_corpus(tmp_path, pages=[*pages, *[{"url": CASES[0][0]}] * 2])
        )
    )
    assert [row[0] for row in classified_rows] == [None, None, *range(len(CASES))]
    for (_, *actual, verdict, score), (_, *expected, rule_verdict) in zip(
        classified_rows, [CASES[0], CASES[0], *CASES]
    ):
        assert actual == expected
        assert verdict == (rule_verdict or ("block" if score >= 0.5 else "allow"))


def test_lexical_features(spark):
    url = col("url")
    features = lexical_features(url, extract_host(url), extract_path(url))
    actual = (
        create_df(spark, "url string", [("h://a1-b.a1./x/y%20?p=1&q&r#s=2",)])
        .withColumns(features)
        .first()
        .asDict()
    )
    assert {
        name: actual[name] for name in features if name != "entropy"
    } == pytest.approx(
        {
            **{
                "length": 31,
                "host_length": 8,
                "path_length": 7,
                "query_length": 7,
                "host_depth": 2,
                "path_depth": 2,
            },
            **{
                "host_hyphens": 1,
                "digit_ratio": 6 / 31,
                "host_digit_ratio": 1 / 4,
                "host_entropy": 2.25,
            },
            **{"parameters": 3, "escapes": 1},
        }
    )


def test_held_out_accuracy(spark, as_if_large):
    train_df = with_conflicting_columns(
        create_df(
            spark, "url string, blocked boolean", [*map(labelled_url, range(400))]
        )
    )
    model = fit_url_model(train_df, sample_rows=300, trees=4)
    holdout = {seed: labelled_url(seed) for seed in range(1000, 1200)}
    pages_df = create_df(
        spark,
        "page_id long, url string",
        [(seed, url) for seed, (url, _) in holdout.items()],
    )
    verdicts = collect_sorted_rows(
        classify_urls(with_conflicting_columns(pages_df), [], model),
        "page_id",
        "verdict",
    )
    assert len(verdicts) == 200
    assert (
        sum((verdict == "block") == holdout[seed][1] for seed, verdict in verdicts)
        >= 195
    )


@pytest.mark.parametrize(
    ("blocked", "verdict"), [(None, "allow"), (False, "allow"), (True, "block")]
)
def test_model_handles_unlabelled_or_single_class_training_data(
    spark, blocked, verdict
):
    rows = [(1, "http://a.com/", blocked), (2, "http://b.com/", None)]
    pages_df = create_df(spark, "page_id long, url string, blocked boolean", rows)
    model = fit_url_model(pages_df, trees=2)
    assert collect_sorted_rows(
        classify_urls(pages_df, URL_RULES, model), "page_id", "verdict"
    ) == [(1, verdict), (2, verdict)]


def test_seed_words_match_only_whole_words_in_host(spark):
    expected = {
        "http://Top-BETS.test/": True,
        "http://casino24.test": True,
        "http://alphabets.test/": False,
    }
    expected |= {"http://a.test/casino": False, "casino": None, None: None}
    pages_df = with_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in expected])
    )
    assert dict(collect_sorted_rows(label_by_seed_words(pages_df))) == expected


def test_query_blocks_spam_hosts_and_allows_others_when_no_rule_matches(
    spark, large_data_dir
):
    classified_rows = collect_sorted_rows(
        url_verdicts(spark, large_data_dir).filter("rule IS NULL"), "host", "verdict"
    )
    for is_spam, expected in ((True, "block"), (False, "allow")):
        verdicts = [
            verdict
            for host, verdict in classified_rows
            if bool({*re.split("[.-]", host)} & {*SEED_WORDS}) == is_spam
        ]
        assert verdicts.count(expected) >= 0.98 * len(verdicts) > 0
