from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sequence, transform

from kinlake.llm import near_duplicates, queries
from kinlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from kinlake.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, count_calls, create_df, rows_of


def edited(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_on_adversarial_corpus(spark):
    rng = Random(0)
    source_words = generate_text(1, 600).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "two words",
            "TWO\twords",
            "two words more",
            "\u00c9t\u00e9",
            "\u00e9t\u00e9",
        ),
        *[generate_text(2, 40)] * 150,
        *(edited(generate_text(3, 300), 1, rng) for _ in range(100)),
        *(edited(generate_text(4, 130), 2, rng) for _ in range(250)),
        *(
            f"{generate_text(5, 60)} {generate_text(100 + i, rng.randrange(1, 30))}"
            for i in range(150)
        ),
        *(" ".join(source_words[start : start + 100]) for start in range(0, 480, 6)),
        *(" ".join(generate_text(6, 22).split()[:length]) for length in (22, 19, 15)),
        *(
            generate_text(7, 60_000),
            edited(generate_text(7, 60_000), 1500, rng),
            generate_text(7, 30_000) + generate_text(8, 30_000),
        ),
    ]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(documents(spark, texts)).repartition(5)
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(shingle_words=3, percent=85), tile_nodes=32
    )
    assert_same_rows(rows_of(groups_df), brute_force_duplicate_groups(texts, 3, 85))


def test_skewed_corpus_is_grouped_without_pairwise_search(spark, monkeypatch):
    """Use equal shares of exact duplicates, near duplicates and templated pages just below the similarity threshold."""
    search_calls = count_calls(monkeypatch, near_duplicates, "_best_partners")
    category = col("id") % 3
    unique_words = transform(
        sequence(lit(1), lit(8)), lambda position: concat_ws("-", "id", position)
    )
    suffix = F.slice(unique_words, 1, lit([0, 1, 8])[category])
    text = concat_ws(
        " ", lit([generate_text(seed, 54) for seed in range(3)])[category], suffix
    )
    groups_df = find_near_duplicate_groups(
        spark.range(18_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert dict(rows_of(groups_df.select("doc_id", "component_id"))) == {
        n: (0, 1, n)[n % 3] for n in range(18_000)
    }
    assert not search_calls


def test_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_same_rows(
        rows_of(queries.near_duplicate_documents(spark, sample_dir)),
        brute_force_duplicate_groups(texts, 3, 85),
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    third = generate_text(3, 200)
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    duplicate_rows = [
        (1, first),
        (2, first + " more"),
        (None, first),
        (3, second.upper()),
        (None, third),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        rows_of(deduplicated_df),
        rows_of(
            with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, expected_rows))
        ),
    )


def test_empty_input_returns_no_groups(spark):
    assert rows_of(find_near_duplicate_groups(documents(spark, []))) == []


def test_half_band_collision_rate_matches_lsh_assumption():
    config = SimilarityConfig(shingle_words=1, percent=80)
    word_lists = [generate_text(seed, 100).split() for seed in range(2000)]
    left, right = (
        np.array(
            config.sketches(pa.array([" ".join(words[window]) for words in word_lists]))
            .field("halves")
            .to_pylist()
        )
        for window in (slice(0, 90), slice(10, 100))
    )
    assert (left == right).mean() == pytest.approx(0.8**4, abs=0.01)
    assert (left == right).sum(axis=1).min() >= 2


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
