import re

import pyarrow.parquet as pq
import pytest

from kinlake.llm import queries
from kinlake.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows_of

ITEMS_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to the market and back, while {} rides {} {} by bus. How much farther does {} have to go?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 12, "miles", "Alice"
)
STOCK_PHRASE = "which of the following statements about the passage above is"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, generate_text(1, 40)),
    (3, "why is the sky blue today?"),
    (4, "too short"),
    (5, None),
    (6, ""),
    (7, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (None, generate_text(2, 20)),
    *(
        (
            100 + i,
            f"{generate_text(100 + i, 4)} {STOCK_PHRASE} {generate_text(500 + i, 9)}",
        )
        for i in range(50)
    ),
]
CASES = {
    "verbatim": (
        f"{generate_text(3, 30)} {ORIGINAL_QUESTION} {generate_text(4, 30)}",
        (1, "verbatim", 24),
    ),
    "other case and punctuation": (
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        (1, "verbatim", 24),
    ),
    "other numbers": (
        QUESTION_TEMPLATE.format(
            "Alice", "4.5", "miles", "Bob", "ten", "miles", "Alice"
        ),
        (1, "template", 24),
    ),
    "everything other": (
        QUESTION_TEMPLATE.format("Mary Ann", 1, "hour", "Li", 7, "hours", "Mary Ann"),
        (1, "template", 24),
    ),
    "a third name": (
        QUESTION_TEMPLATE.format("Carol", 5, "km", "Dave", 9, "km", "Erin"),
        None,
    ),
    "one name for two": (
        QUESTION_TEMPLATE.format("Carol", 5, "km", "Carol", 9, "km", "Carol"),
        None,
    ),
    "mixed units": (
        QUESTION_TEMPLATE.format("Carol", 5, "km", "Dave", 9, "hours", "Carol"),
        None,
    ),
    "two instances": (
        QUESTION_TEMPLATE.format("Jo", 5, "km", "Al", 9, "km", "Jo")
        + " "
        + QUESTION_TEMPLATE.format("Al", 2, "m", "Jo", 8, "m", "Al"),
        (1, "template", 48),
    ),
    "ten words of an item": (
        " ".join(generate_text(1, 40).split()[7:17]),
        (2, "verbatim", 10),
    ),
    "nine words of an item": (" ".join(generate_text(1, 40).split()[7:16]), None),
    "a short item": ("I wonder: Why is the sky blue today", (3, "verbatim", 6)),
    "an item too short to tell": ("this is too short to count", None),
    "other bare numbers": ("21 22 23 24 25 26 27 28 29 30 31 32", None),
    "an item without an id": (generate_text(2, 20), (None, "verbatim", 20)),
    "one of many items with a stock phrase": (BENCHMARK[-1][1], (149, "verbatim", 23)),
    "the end of a very long text": (
        f"{generate_text(5, 150_000)} {generate_text(1, 40)}",
        (2, "verbatim", 40),
    ),
    **{f"odd text {i}": (text, None) for i, text in enumerate(EDGE_CASE_TEXTS)},
}


@pytest.fixture(scope="module")
def verdicts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [text for text, _ in CASES.values()])
    )
    flagged_rows = sorted(
        rows_of(
            flag_contamination(
                docs_df,
                with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, BENCHMARK)),
            )
        )
    )
    return dict(zip(CASES, (row[1:] for row in flagged_rows), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_flag_contamination_returns_expected_match(verdicts, case):
    expected_match = CASES[case][1]
    assert verdicts[case] == (
        (True, *expected_match) if expected_match else (False, None, None, 0)
    )


def test_drop_contaminated_filters_by_text_regardless_of_doc_id(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None), (2, "")]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
        ],
    )
    assert_same_rows(
        rows_of(
            drop_contaminated(docs_df, create_df(spark, ITEMS_SCHEMA, BENCHMARK[:1]))
        ),
        clean_rows,
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        documents(spark, [ORIGINAL_QUESTION]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert rows_of(flagged_df) == [(0, False, None, None, 0)]


def test_sample_corpus_matches_naive_ngram_search(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    docs, benchmark = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark["text"]))
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_ngrams(text)))
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True)
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        [row[:2] for row in rows_of(queries.contaminated_documents(spark, sample_dir))],
        expected,
    )
