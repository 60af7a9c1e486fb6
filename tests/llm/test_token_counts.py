import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from kinlake.llm import queries
from kinlake.llm.batches import slice_by_size
from kinlake.llm.token_counts import ENCODERS, JsonEncoder, TokenCounter, count_tokens
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows_of

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_counts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=str(get_tokenizer_path(name))).encode(
                    texts
                ),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(str(get_tokenizer_path(name))).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_preserves_token_counts(name):
    rng = Random(0)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        *"  \n.,!'",
        "<|endoftext|>",
        "'s",
        "The",
        " the",
        "ing",
        "42",
    ] * 2
    fragments += [" ", "<|endoftext|>", " word", "Word"] * 30
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    counter = TokenCounter(
        ENCODERS[get_tokenizer_path(name).suffix](get_tokenizer_path(name).read_bytes())
    )
    actual = [
        count
        for batch in (texts[:999], texts[999:])
        for count in counter.count(pa.array(batch))
    ]
    assert actual == reference_token_counts(name, texts)


def test_unrecognized_tokenizer_pipeline_disables_splitting():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Replace("one two", "three")
    tokenizer.enable_truncation(1)
    counter = TokenCounter(JsonEncoder(tokenizer.to_str().encode()))
    assert counter.count(pa.array(["one two four"])).tolist() == [2]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50) * 13_000, "ab" * 5000]),
        (None, "no id"),
        (4, "x"),
        (4, "x"),
    ]
    expected = reference_token_counts(name, [text for _, text in rows])
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)), name
    )
    assert_same_rows(
        rows_of(counts_df),
        [
            (doc_id, len((text or "").encode()), n)
            for (doc_id, text), n in zip(rows, expected, strict=True)
        ],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_counts(spark):
    assert (
        rows_of(
            count_tokens(create_df(spark, DOCUMENTS_SCHEMA, []), TOKENIZER_FILES[0])
        )
        == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(create_df(spark, DOCUMENTS_SCHEMA, []), "byte_bpe_50k.tiktoken")


def test_batches_fit_size_limit_or_contain_single_item():
    batches = slice_by_size(np.array([4, 4, 4, 30, 0, 10]), 10)
    assert list(batches) == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    reference_rows = zip(
        docs["doc_id"],
        docs["text"],
        reference_token_counts(TOKENIZER_FILES[0], docs["text"]),
        strict=True,
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 2048) for doc_id, text, n in reference_rows
    ]
    assert_same_rows(
        rows_of(queries.document_token_counts(spark, sample_dir)), expected
    )
