from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from kinlake.llm.documents import read_table
from kinlake.runtime import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import create_arrow_table, assert_same_rows, rows_of

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}
VOCABULARY = generate_text(0, 2000).split()

# Synthetic stand-in for toxic text.
TOXIC_TEXT = "zorkface blurgh zorkface"


def write_corpus(output_dir, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_article(seed, num_words=80):
    return " ".join(Random(seed).choices(VOCABULARY, k=num_words))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    retained_texts = {
        doc_id: f"{generate_article(doc_id)}\nall rights reserved"
        for doc_id in range(100)
    }
    retained_texts |= {
        100: None,
        101: "",
        102: generate_article(102, 40_000),
        None: generate_article(103),
    }
    removed_by_stage = {
        "toxicity": {
            doc_id: f"{generate_article(doc_id, 30)} {TOXIC_TEXT} {generate_article(doc_id + 50, 30)}"
            for doc_id in range(200, 230)
        },
        "line_dedup": {300: "all rights reserved"},
        "near_dedup": {
            400: generate_article(5).upper(),
            401: f"{generate_article(6)} more",
        },
        "decontamination": {500: f"{generate_article(500)} {generate_text(1, 20)}"},
    }
    all_texts = retained_texts | {
        doc_id: text
        for texts in removed_by_stage.values()
        for doc_id, text in texts.items()
    }
    rows = [
        (doc_id, text, None, f"site{doc_id % 20}" if doc_id else None, None)
        for doc_id, text in all_texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in removed_by_stage["toxicity"])) for doc_id in all_texts
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[7]],
        labels=labels,
        benchmark=[(1, generate_text(1, 20))],
    )

    docs_df, expected_ids = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    ), [*all_texts, 7]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids = [
            doc_id
            for doc_id in (set(expected_ids) if name == "near_dedup" else expected_ids)
            if doc_id not in removed_by_stage[name]
        ]
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            rows_of(docs_df.select("doc_id", "row")),
            [(doc_id, "row") for doc_id in expected_ids],
        )

    assert rows_of(docs_df.filter("doc_id = 9").select("text", "n_chars")) == [
        (generate_article(9), len(generate_article(9)))
    ]
    packed_rows = rows_of(
        packing_stage(spark, docs_df, data_dir).select("doc_id", "sequence_id")
    )
    assert {doc_id for doc_id, _ in packed_rows} == set(expected_ids)
    assert {doc_id for doc_id, sequence_id in packed_rows if sequence_id is None} == {
        100,
        101,
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
