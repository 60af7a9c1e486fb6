import re

import pytest

from kinlake.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpus import get_physical_plan, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of

LABELLED = "url string, blocked boolean"
PAGES = "page_id bigint, url string"
RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]


def generate_labelled_urls(seeds):
    templates = {
        "https://casino-{}.com/a/1": True,
        "http://{}.com/cheap-pills/7": True,
        "https://garden-{}.com/a/1": False,
        "http://{}.com/city-news/7": False,
        "http://{}.com/": False,
    }
    return [
        (template.format(generate_text(seed, 1)), blocked)
        for seed in seeds
        for template, blocked in templates.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_df(
            spark,
            LABELLED,
            [*generate_labelled_urls(range(40)), (None, True), ("http://a.b/", None)],
        )
    )


def test_classifies_held_out_urls(spark, model):
    held_out = generate_labelled_urls(range(100, 140))
    predictions = sorted(
        rows_of(
            classify_urls(
                create_df(spark, PAGES, enumerate(url for url, _ in held_out)), model
            )
        )
    )
    assert [row[4] == "block" for row in predictions] == [
        blocked for _, blocked in held_out
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "\u00e9x" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.NET/en/Casino?x=/#y",
            "www.example.net",
            "/en/Casino",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://casino-x.org/fr/", "casino-x.org", "/fr/", "org/fr/", "allow"),
        ("http://casino-x.planet/", "casino-x.planet", "/", None, "block"),
        ("x://garden-\u00c9.net?a=b://c.net/", "garden-\u00c9.net", "", None, "allow"),
        ("://net/a\nb#c", "net", "/a\nb", "net/", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", "block"),
    ]
    pages_df = create_df(
        spark,
        PAGES,
        [(None, url) for url, *_ in cases]
        + [(1, None), (1, ""), (1, "example.net/en/")],
    )
    classified_df = classify_urls(with_conflicting_columns(pages_df), model, RULES)
    rows = rows_of(classified_df)
    assert_same_rows(
        [row[1:5] for row in rows if row[0] is None], [case[1:] for case in cases]
    )
    assert [row[1:4] for row in rows if row[0] == 1] == [("", "", None)] * 3
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(classified_df))


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_verdict_is_constant_when_training_set_lacks_a_class(spark, labels, verdict):
    constant_model = train_url_model(
        create_df(spark, LABELLED, [("http://a.b/", label) for label in labels])
    )
    assert [
        row[4]
        for row in rows_of(
            classify_urls(create_df(spark, PAGES, [(1, "http://c.d/")]), constant_model)
        )
    ] == [verdict]


def test_empty_input_returns_no_verdicts(spark, model):
    assert rows_of(classify_urls(create_df(spark, PAGES, []), model, RULES)) == []
