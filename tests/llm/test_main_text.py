from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kinlake.llm.main_text import extract_main_text, sum_product, train_content_model
from kinlake.llm.page_tree import PageTree
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of

LABELLED = "html string, main_text string"
PAGES = "page_id bigint, html string"


def page(seed, paragraphs=None):
    """Return a synthetic HTML page and its expected main text."""
    rng = Random(seed)

    def random_text(max_words):
        return generate_text(rng.random(), rng.randint(1, max_words))

    blocks = [
        random_text(6),
        *(random_text(60) for _ in range(paragraphs or rng.randint(1, 6))),
    ]
    body = [f"<p>{block}</p>" for block in blocks[1:]]
    body.insert(
        rng.randrange(len(body)),
        f'<div class="ad">{random_text(20)}</div>' * rng.randrange(2),
    )
    sections = [
        f"<article><h1>{blocks[0]}</h1>{''.join(body)}</article>",
        f"<aside><p>{random_text(60)}</p></aside>",
        f'<div id="comments"><div><b>{random_text(1)}</b><p>{random_text(150)}</p></div></div>',
    ]
    rng.shuffle(sections)
    menu = "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4))
    return (
        f"<nav><ul>{menu}</ul></nav><div>{''.join(sections)}</div><footer>{random_text(30)}</footer>",
        "\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(
        create_df(
            spark,
            LABELLED,
            [*map(page, range(100)), (None, "x"), ("<p>x", None), ("", "")],
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> <i>c<br>d</i>\n\t e&nbsp;f<p>g", ["ab c d e f", "g"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&#x1F600;", ["<p> &amp; \u00e9\U0001f600"]),
        ("&copy 1 < 2 &bogus;", ["\u00a9 1 < 2 &bogus;"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>no -->b',
            ["ab"],
        ),
        (
            "<div title='a>b' x=\"'\">one<p>two</p>three</div>four",
            ["one", "two", "three", "four"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>a <span hidden>x<span>y</span>z</span>b<svg/> c<button>no</button>",
            ["a b c"],
        ),
        (
            '<div style="DISPLAY: none"><div>x</div>y</div></span></div>shown<script>never closed',
            ["shown"],
        ),
        ("a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "65;<a href='", ["a\ufffdbA"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in PageTree(html).nodes if node.text] == blocks


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1])
    levels = list(map(np.array, ([0, 6], [1, 2], [3, 4], [5])))
    unary_scores = rng.normal(size=(7, 3))
    pairwise_scores = rng.normal(size=(7, 3, 3))
    expected = np.zeros((7, 3))
    expected_joint = np.zeros((7, 3, 3))
    nodes = np.arange(7)
    children = np.arange(1, 6)
    for states in map(np.array, product(range(3), repeat=7)):
        edges = (children, states[parents[children]], states[children])
        weight = np.exp(
            unary_scores[nodes, states].sum() + pairwise_scores[edges].sum()
        )
        expected[nodes, states] += weight
        expected_joint[edges] += weight
    marginals, joint = sum_product(parents, levels, unary_scores, pairwise_scores)
    assert marginals == pytest.approx(expected / expected[0].sum())
    assert joint == pytest.approx(expected_joint / expected[0].sum())


def test_extracts_main_text_from_held_out_pages(spark, model):
    extracted_df = extract_main_text(
        create_df(spark, LABELLED, map(page, range(1000, 1100))), model
    )
    assert (
        sum(
            text == expected.replace("\n", " ")
            for _, expected, text in rows_of(extracted_df)
        )
        >= 98
    )


def test_extracts_edge_case_pages_without_truncation(spark, model):
    long_page, long_text = page(1, paragraphs=8000)
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "<script>x"),
        (3, long_page),
        (4, "<div>" * 5000),
    ]
    pages_df = with_conflicting_columns(create_df(spark, PAGES, rows)).withColumn(
        "text", lit(1)
    )
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns
    expected = [
        (1, ""),
        (1, ""),
        (None, ""),
        (2, ""),
        (3, long_text.replace("\n", " ")),
        (4, ""),
    ]
    assert_same_rows(rows_of(extracted_df.select("page_id", "text")), expected)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert rows_of(extract_main_text(create_df(spark, PAGES, []), model)) == []
    untrained_model = train_content_model(create_df(spark, LABELLED, []))
    assert rows_of(
        extract_main_text(create_df(spark, PAGES, [(1, "<p>x")]), untrained_model)
    ) == [(1, "<p>x", "")]
