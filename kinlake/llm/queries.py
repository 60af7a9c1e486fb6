"""Predefined queries over a corpus directory containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kinlake.llm.boilerplate_lines import remove_boilerplate_lines
from kinlake.llm.decontamination import flag_contamination
from kinlake.llm.documents import read_table, repartition_if_needed
from kinlake.llm.near_duplicates import find_near_duplicate_groups
from kinlake.llm.packing import pack_sequences
from kinlake.llm.shingles import SimilarityConfig
from kinlake.llm.token_counts import count_tokens
from kinlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
NUM_FOLDS = 5

# DuckDB equivalent of documents_without_boilerplate, using exact counts throughout.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT *, string_split(text, chr(10)) AS lines FROM documents),
widespread AS (
    SELECT trim(line, E' \t\r') AS content FROM (SELECT source, unnest(lines) AS line FROM split)
    GROUP BY content HAVING content <> '' AND count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT *, list_filter(lines, lambda line: NOT list_contains(unwanted, trim(line, E' \t\r'))) AS kept
    FROM (SELECT *, (SELECT coalesce(list(content), []) FROM widespread) AS unwanted FROM split)
)
SELECT doc_id, source, if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text,
    if(text <> '', len(lines), 0) AS n_lines, coalesce(len(lines) - len(kept), 0) AS n_removed_lines
FROM cleaned
"""


def document_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(_read_documents(spark, corpus_dir), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity of three-word shingles, and flag the documents to keep."""
    return find_near_duplicate_groups(
        _read_documents(spark, corpus_dir),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def packed_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Return the position of each document's tokens in packed training sequences of several lengths."""
    return pack_sequences(
        count_tokens(_read_documents(spark, corpus_dir), tokenizer_file)
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    scores = score_toxicity(
        repartition_if_needed(docs),
        train_outside_held_out_fold(docs, read_table(spark, corpus_dir, "labels")),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def contaminated_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, verbatim or with other numbers, names and units."""
    return flag_contamination(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def documents_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document's text."""
    cleaned = remove_boilerplate_lines(read_table(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed_lines")


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes to the evaluation fold (one fifth of all ids). Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        0
    )


def train_outside_held_out_fold(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return train_toxicity_model(docs, labels.filter(~is_held_out()))


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, corpus_dir, "documents"))
