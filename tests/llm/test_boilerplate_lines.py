import duckdb
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from kinlake.llm import queries
from kinlake.llm.boilerplate_lines import (
    drop_boilerplate,
    remove_boilerplate_lines,
    find_boilerplate_lines,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def test_sample_corpus_matches_exact_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(
        rows_of(queries.documents_without_boilerplate(spark, sample_dir)), expected
    )


def test_removes_only_lines_meeting_min_sites(spark):
    long_text = "".join(f"own {i}\nmenu\n" for i in range(40_000))
    cases = [
        ((1, "menu\nfirst\n\nmenu", "a"), ("first\n", 4, 2)),
        ((1, "second\r\n menu\t\r\nMenu", "b"), ("second\r\nMenu", 3, 1)),
        ((None, "menu", "c"), ("", 1, 1)),
        ((3, "pair\n\nmenu", None), ("pair\n", 3, 1)),
        *[((4, "pair\n\npair", "a"), ("pair\n\npair", 3, 0))] * 50,
        ((5, "pair\n", "b"), ("pair\n", 2, 0)),
        ((6, None, "a"), (None, 0, 0)),
        ((6, "", "c"), ("", 0, 0)),
        ((7, long_text, "d"), (long_text.replace("menu\n", ""), 80_001, 40_000)),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SOURCED_DOCUMENTS_SCHEMA, [row for row, _ in cases])
    ).withColumn("n_lines", lit("old"))
    cleaned_df = remove_boilerplate_lines(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert_same_rows(
        rows_of(
            cleaned_df.select("doc_id", "text", "n_lines", "n_removed_lines", "key")
        ),
        [(row[0], *expected, "key") for row, expected in cases],
    )


def test_drop_boilerplate_keeps_one_copy_of_syndicated_article(spark):
    duplicates = [(doc_id, "story\nend", f"site{doc_id}") for doc_id in range(3, 9)]
    docs_df = create_df(
        spark,
        SOURCED_DOCUMENTS_SCHEMA,
        [*duplicates, (9, "own\nend", "x"), (10, None, "x"), (11, " ", "x")],
    )
    expected = [
        (3, "story\nend", "site3"),
        (9, "own", "x"),
        (10, None, "x"),
        (11, " ", "x"),
    ]
    assert_same_rows(rows_of(drop_boilerplate(docs_df, min_sites=3)), expected)


def test_threshold_is_exact_with_low_precision_sketch(spark):
    lines_df = spark.range(1, 900).select(
        col("id").alias("line"), explode(sequence(lit(1), "id")).alias("n")
    )
    actual = rows_of(
        find_boilerplate_lines(
            lines_df.withColumn("site", xxhash64("line", "n")),
            min_sites=300,
            precision=7,
        )
    )
    assert sorted(line for line, _, _ in actual) == list(range(300, 900))
    assert all(line == site_count for line, site_count, is_exact in actual if is_exact)
    assert any(
        line != site_count for line, site_count, is_exact in actual if not is_exact
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(
            remove_boilerplate_lines(create_df(spark, SOURCED_DOCUMENTS_SCHEMA, []))
        )
        == []
    )
