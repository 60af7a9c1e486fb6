from os.path import commonprefix
from random import Random

from pyspark.sql.functions import array, lit, struct

from kinlake.llm.fingerprints import (
    BASES,
    PRIMES,
    longest_common_extensions,
    compare_texts,
    fingerprint,
    fingerprint_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import evaluate, create_df, rows_of


def plain_fingerprint(text):
    residues = [0] * len(PRIMES)
    for character in reversed(text or ""):
        residues = [
            (acc * base + ord(character) + 1) % p
            for acc, base, p in zip(residues, BASES, PRIMES, strict=True)
        ]
    return "".join(f"{residue:08x}" for residue in residues)


def pairs_column(pairs):
    return array(
        *(
            struct(lit(first).alias("a"), lit(second).alias("b"))
            for first, second in pairs
        )
    )


def test_fingerprint_matches_reference_polynomial_hash(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "\0",
        "\0\0",
        *("\U0010ffff" * length for length in (2047, 2048, 2049)),
        generate_text(1, 9000),
    ]
    assert evaluate(spark, fingerprint, "string", texts) == list(
        map(plain_fingerprint, texts)
    )


def test_span_fingerprints_match_substring_fingerprints(spark):
    text = "\U0001f600" + generate_text(2, 900)
    spans = [(0, 0), (0, 5), (2040, 2056), (1, 6000), (9, 3), (6000, 10**9)]
    (actual,) = evaluate(
        spark,
        lambda column: fingerprint_spans(column, pairs_column(spans)),
        "string",
        [text],
    )
    assert actual == tuple(plain_fingerprint(text[start:end]) for start, end in spans)


def test_longest_common_extensions_match_linear_scan(spark):
    rng = Random(0)
    texts = ["".join(rng.choices("a\u00e9", [200, 1], k=5000)), "abab", "", None]
    starts = [
        (0, 0),
        (0, 2),
        *((rng.randrange(5001), rng.randrange(5001)) for _ in range(40)),
    ]
    actual = evaluate(
        spark,
        lambda text: longest_common_extensions(text, text, pairs_column(starts)),
        "string",
        texts,
    )
    assert actual == [
        tuple(len(commonprefix([(t or "")[a:], (t or "")[b:]])) for a, b in starts)
        for t in texts
    ]


def test_null_positions_return_empty_array(spark):
    null_positions = lit(None).cast("array<struct<a: int, b: int>>")
    assert evaluate(
        spark, lambda text: fingerprint_spans(text, null_positions), "string", ["abc"]
    ) == [()]
    assert evaluate(
        spark,
        lambda text: longest_common_extensions(text, text, null_positions),
        "string",
        ["abc"],
    ) == [()]


def test_similarity_is_based_on_common_prefix_and_suffix(spark):
    long_text = generate_text(3, 100) * 5000
    cases = [
        (None, "", (0, 0, 1.0)),
        ("abc", None, (0, 0, 0.0)),
        ("same", "same", (4, 0, 1.0)),
        ("aaaa", "aa", (2, 0, 0.5)),
        ("a\U0001f600cdXYgh", "a\U0001f600cdZgh", (4, 2, 0.75)),
        (
            f"{long_text}1x",
            f"{long_text}2x",
            (len(long_text), 1, (len(long_text) + 1) / (len(long_text) + 2)),
        ),
    ]
    pairs_df = create_df(
        spark,
        "number int, left string, right string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    comparisons = sorted(
        rows_of(
            with_conflicting_columns(pairs_df).select(
                "number", compare_texts("left", "right")
            )
        )
    )
    assert [result[2:] for _, result in comparisons] == [case[2] for case in cases]
    assert [result[0] == result[1] for _, result in comparisons] == [
        case[2][2] == 1 for case in cases
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert rows_of(documents(spark, []).select(fingerprint("text"))) == []
