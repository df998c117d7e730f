"""URL filtering tests. All URLs below are synthetic test data."""

import itertools

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_multiset, make_df, collect_list
from tillroll.llm import queries, urls

SPAM_WORDS = "casino poker viagra warez xxx payday".split()
BENIGN_WORDS = [
    "museum",
    "library",
    "weather",
    "recipes",
    *generate_text(30, 1).split(),
]
URL_TEMPLATES = (
    "{0}-{1}.example.com/en/1",
    "www.{1}{0}.example.net/",
    "{1}.example.org/{0}/2.html",
)


@pytest.fixture(scope="module")
def examples(spark):
    combinations = itertools.product(
        SPAM_WORDS + BENIGN_WORDS, ("best", "my", "world", "hub"), URL_TEMPLATES
    )
    rows = [
        (f"https://{template.format(topic, word)}", topic in SPAM_WORDS)
        for topic, word, template in combinations
    ]
    return make_df(spark, "url string, blocked boolean", rows)


@pytest.fixture(scope="module")
def model(examples):
    return urls.fit(examples.filter("crc32(url) % 5 > 0"))


def pages(spark, page_urls):
    return make_df(spark, "url string", [[url] for url in page_urls])


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.org/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://an-example.org/es/": ("an-example.org", "/es/", "org/", "allow"),
        "x://com/de/://y": ("com", "/de/://y", "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.example.net/de/": ("É.example.net", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = urls.judge(pages(spark, cases), queries.URL_RULES, None)
    assert collect_list(verdicts_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_holdout_error_rates_are_low(examples, model):
    holdout_df = examples.filter("crc32(url) % 5 = 0")
    confusion_matrix = collect_multiset(
        urls.judge(holdout_df, [], model), "blocked", "verdict"
    )
    assert confusion_matrix[True, "allow"] < 0.2 * confusion_matrix[True, "block"]
    assert confusion_matrix[False, "block"] < 0.02 * confusion_matrix[False, "allow"]


def test_model_classifies_unseen_hosts_unless_a_rule_matches(spark, model):
    cases = {
        "https://grand-casino24.example.net/play": "block",
        "https://example.net/cheap-viagra/": "block",
        "https://grand-casino24.example.org/play": "allow",
        "https://harbour.example.net/en/17": "allow",
        "https://museum.example.com/de/17": "block",
    }
    assert collect_list(
        urls.judge(pages(spark, cases), queries.URL_RULES, model), "verdict"
    ) == list(cases.values())


def test_edge_case_urls_get_a_verdict(spark, model):
    page_urls = [
        *EDGE_CASE_TEXTS,
        *(f"http://{text}/{text}" for text in EDGE_CASE_TEXTS),
    ] * 2
    pages_df = with_conflicting_columns(
        pages(spark, page_urls),
        "host path rule score verdict features probability prediction",
    )
    verdicts_df = urls.judge(pages_df, queries.URL_RULES, model)
    assert verdicts_df.columns == pages_df.columns
    assert verdicts_df.filter(
        "verdict IN ('allow', 'block') AND score BETWEEN 0 AND 1"
    ).count() == len(page_urls)


def test_fit_handles_null_labels_and_single_class(spark):
    schema = "url string, blocked boolean"
    assert urls.fit(make_df(spark, schema, [("http://example.com/", None)])) is None
    single_class_model = urls.fit(
        make_df(spark, schema, [("http://example.com/", False), (None, False)])
    )
    assert collect_list(
        urls.judge(pages(spark, ["http://example.net/"]), [], single_class_model),
        "verdict",
    ) == ["allow"]


def test_empty_input_returns_no_verdicts(spark, examples):
    assert (
        queries.url_verdicts(
            make_df(spark, "page_id long, url string", []), examples
        ).collect()
        == []
    )
