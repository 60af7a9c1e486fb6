"""Pipeline that converts raw documents into packed training sequences.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the
previous stage's output, and all but the last preserve the input columns. Null and empty texts pass every
filter but are excluded from the sequences. Duplicate rows are deduplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kinlake.llm.boilerplate_lines import drop_boilerplate
from kinlake.llm.decontamination import drop_contaminated
from kinlake.llm.documents import read_table, repartition_if_needed
from kinlake.llm.near_duplicates import drop_near_duplicates
from kinlake.llm.packing import pack_sequences
from kinlake.llm.queries import TOKENIZER_FILE, train_outside_held_out_fold
from kinlake.llm.token_counts import count_tokens
from kinlake.llm.toxicity import drop_toxic
from kinlake.runtime import materialize


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(
        repartition_if_needed(docs),
        train_outside_held_out_fold(docs, read_table(spark, sf_dir, "labels")),
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more sources, keeping each in one document, and drop documents left empty."""
    return drop_boilerplate(docs).withColumn("n_chars", length("text").cast("long"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised."""
    return drop_contaminated(
        repartition_if_needed(docs), read_table(spark, sf_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count each document's tokens and pack them into training sequences."""
    return pack_sequences(count_tokens(repartition_if_needed(docs), TOKENIZER_FILE))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
