"""All addresses, numbers and names in this module are synthetic test data."""

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from kinlake.llm.char_tagger import (
    LstmForwardPass,
    viterbi_decode,
    compute_crf_gradients,
    init_parameters,
)
from kinlake.llm.personal_data import (
    CORE,
    find_personal_data,
    mask_personal_data,
    train_span_tagger,
)
from kinlake.llm.personal_patterns import passes_luhn, find_pattern_spans
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, create_df, rows_of

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def example(seed):
    rng = Random(seed)
    prefix = generate_text(seed, rng.randint(1, 4)) + " "
    suffix = " " + generate_text(-seed, rng.randint(1, 4))
    if seed % 3 == 0:
        return f"{prefix}{rng.randrange(10 ** rng.randint(1, 9))}{suffix}", []
    kind, value = rng.choice(
        [
            ("badge", f"B-{rng.randrange(10**4, 10**5)}"),
            ("name", generate_text(seed, 1).title()),
        ]
    )
    return prefix + value + suffix, [(kind, len(prefix), len(prefix + value))]


def path_score(emissions, transitions, path):
    transition_score = sum(
        transitions[prev_tag, next_tag]
        for prev_tag, next_tag in pairwise((0, *path, 0))
    )
    return transition_score + sum(
        emissions[position, tag] for position, tag in enumerate(path)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, []),
        ("", None),
        ("abc", None),
        ("abc", [None, (None, 0, 1), ("name", 7, 9)]),
    ]
    return train_span_tagger(
        spark.createDataFrame(
            [*map(example, range(900)), *edge_cases], LABELLED_SCHEMA
        ),
        steps=250,
    )


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    fragments = [
        *"@@..--++  ()_%a\u00e9\n019",
        "b.c",
        "255",
        "256.1",
        "0001.2.3",
        "4111 1111 1111 1111",
        "+44 20",
        "x@y.z",
    ]
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        assert find_pattern_spans(text) == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_luhn_rejects_wrong_check_digit():
    assert [passes_luhn(f"7992739871{digit}") for digit in range(10)] == [
        digit == 3 for digit in range(10)
    ]


def test_adversarial_input_is_scanned_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @ " + "1" * 10**6 + " " + "9" * 5000 + ".1.1.1"
        )
        == []
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(size=value.shape)
        for name, value in init_parameters(rng, 5, 3).items()
    }
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss(params):
        total = 0
        for emissions, gold_path in zip(
            LstmForwardPass(params, symbols).emissions.transpose(2, 0, 1),
            tags.T,
            strict=True,
        ):
            scores = [
                path_score(emissions, params["transitions"], path)
                for path in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(scores) - path_score(
                emissions, params["transitions"], gold_path
            )
        return total

    forward_pass = LstmForwardPass(parameters, symbols, learning=True)
    d_emissions, d_transitions = compute_crf_gradients(
        forward_pass.emissions, parameters["transitions"], tags
    )
    assert_gradients_match(
        compute_loss,
        parameters,
        forward_pass.gradients(d_emissions) | {"transitions": d_transitions},
        rng,
    )


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 5, 5, 6, 11])
    for _ in range(150):
        emissions = 2 * rng.normal(size=(11, 3)) + [rng.uniform(0, 5), 0, 0]
        transitions = rng.normal(size=(3, 3)) + np.eye(3)
        expected = []
        for start, end in pairwise(offsets):
            paths = list(product(range(3), repeat=end - start))
            expected += paths[
                np.argmax(
                    [
                        path_score(emissions[start:end], transitions, path)
                        for path in paths
                    ]
                )
            ]
        assert viterbi_decode(emissions, transitions, offsets).tolist() == expected


def test_detects_spans_in_held_out_texts(spark, tagger):
    held_out = list(map(example, range(2000, 2300)))
    actual = sorted(
        rows_of(
            find_personal_data(documents(spark, [text for text, _ in held_out]), tagger)
        )
    )
    assert (
        sum(
            [span[:3] for span in spans] == held_out[doc_id][1]
            for doc_id, spans in actual
        )
        >= 294
    )


def test_spans_are_not_split_at_window_boundaries(spark, tagger):
    starts = [*range(CORE - 10, CORE + 3), 700_000]
    filler = generate_text(1, 100) * 1000
    texts = [
        f"{filler[: start - 1]} B-12345 {generate_text(2, 60)}" for start in starts
    ]
    actual = sorted(rows_of(find_personal_data(documents(spark, texts), tagger)))
    assert [spans for _, spans in actual] == [
        (("badge", start, start + 7, False),) for start in starts
    ]


def test_pattern_spans_take_precedence_over_tagger_spans(spark, tagger):
    text = "\U0001f600 badge B-54321 at 10.0.0.1 or B-12345@site.org"
    rows = [(1, text), (1, text), (None, None), (2, "")]
    expected_spans = (
        ("email", 31, 47, True),
        ("ip", 19, 27, True),
        ("badge", 8, 15, False),
    )
    spans_df = find_personal_data(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)), tagger
    )
    assert_same_rows(
        rows_of(spans_df),
        [(1, expected_spans), (1, expected_spans), (None, ()), (2, ())],
    )
    masked = evaluate(
        spark,
        lambda column: mask_personal_data(column, tagger),
        "string",
        [text, None, "+1.22.33.44.55 x"],
    )
    assert masked == ["\U0001f600 badge [BADGE] at [IP] or [EMAIL]", "", "[PHONE] x"]


def test_handles_empty_inputs_and_edge_case_texts(spark, tagger):
    assert rows_of(find_personal_data(documents(spark, []), tagger)) == []
    assert len(
        rows_of(find_personal_data(documents(spark, EDGE_CASE_TEXTS), tagger))
    ) == len(EDGE_CASE_TEXTS)
    untrained_tagger = train_span_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    assert rows_of(
        find_personal_data(documents(spark, ["a@b.c"]), untrained_tagger)
    ) == [(0, (("email", 0, 5, True),))]
