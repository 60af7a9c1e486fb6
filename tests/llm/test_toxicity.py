from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kinlake.llm import queries
from kinlake.llm.attention_gru import GruForwardPass, init_parameters
from kinlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, create_df, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults used as test data.
INSULTS = ["zorkface", "zorkhead", "zorkbrain", "blurgh", "snivvel"]
VOCABULARY = generate_text(0, 3000).split()


def generate_comment(seed, num_insults):
    rng = Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(5, 200)) + rng.choices(
        INSULTS, k=num_insults
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *(generate_comment(doc_id, 3 * (doc_id % 5 == 0)) for doc_id in range(500)),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = [(doc_id, int(doc_id < 500 and doc_id % 5 == 0)) for doc_id in range(510)]
    edge_case_labels = [(None, 1), (3, None), (0, 0), (9999, 1)]
    return train_toxicity_model(
        with_conflicting_columns(docs_df),
        create_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(size=value.shape)
        for name, value in init_parameters(rng, 3, 4).items()
    }
    parameters["inputs"], weights = rng.normal(size=(6, 3, 5)), rng.normal(size=5)
    gradients, d_inputs = GruForwardPass(parameters, parameters["inputs"]).gradients(
        weights
    )

    def compute_loss(params):
        return GruForwardPass(params, params["inputs"]).logits @ weights

    assert_gradients_match(
        compute_loss, parameters, gradients | {"inputs": d_inputs}, rng
    )


def test_classifies_held_out_texts(spark, model):
    scores = evaluate(
        spark,
        model.score,
        "string",
        [generate_comment(1000 + i, 3 * (i % 2)) for i in range(200)],
    )
    assert sum((score >= 0.5) == i % 2 for i, score in enumerate(scores)) >= 196


def test_character_features_detect_unseen_spellings(spark, model):
    text = f"{generate_comment(1, 0)} ZORKFACES!!! you zorkheaded,snivvelling blurghs"
    (score,) = evaluate(spark, model.score, "string", [text])
    assert score > 0.5


def test_classifies_long_clean_and_toxic_texts(spark, model):
    long_text = " ".join(generate_comment(seed, 0) for seed in range(3000))
    clean_score, toxic_score = evaluate(
        spark, model.score, "string", [long_text, f"{long_text} {' '.join(INSULTS)}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_scores_are_independent_of_partitioning(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(INSULTS)),
        (None, "fine"),
        (21, generate_comment(7, 0)),
        (21, generate_comment(7, 0)),
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    baseline_scores, partitioned_scores = (
        dict(rows_of(score_toxicity(docs_df.repartition(n), model))) for n in (1, 8)
    )
    assert baseline_scores == pytest.approx(partitioned_scores, abs=1e-5)
    assert baseline_scores[0] == pytest.approx(baseline_scores[1])
    assert_same_rows(
        rows_of(drop_toxic(docs_df, model)),
        rows_of(docs_df.filter(~col("doc_id").eqNullSafe(20))),
    )
    assert rows_of(score_toxicity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_scores_are_zero_when_training_set_lacks_a_class(spark, labels):
    docs_df = documents(spark, [generate_comment(0, 3)])
    assert rows_of(
        score_toxicity(
            docs_df,
            train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
        )
    ) == [(0, 0.0)]


def test_scores_are_zero_when_all_training_texts_are_empty(spark):
    docs_df = documents(spark, ["", None])
    scores = rows_of(
        score_toxicity(
            docs_df,
            train_toxicity_model(
                docs_df, create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
            ),
        )
    )
    assert sorted(scores) == [(0, 0.0), (1, 0.0)]


def test_training_excludes_held_out_labels(spark):
    docs_df = documents(spark, [generate_comment(seed, 3) for seed in range(50)])
    labels_df = docs_df.select(
        "doc_id", queries.is_held_out().cast("int").alias("toxic")
    )
    assert not queries.train_outside_held_out_fold(docs_df, labels_df).parameters


def test_held_out_sample_has_high_recall_and_few_false_positives(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = rows_of(queries.document_toxicity(spark, sample_dir))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 0.8 * sum(label for label, _ in outcomes) > 0
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
