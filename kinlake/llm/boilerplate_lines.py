"""Removal of boilerplate lines that appear on many distinct sites."""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from kinlake.llm.documents import with_document_key
from kinlake.operators.joins import skew_join
from kinlake.runtime import materialize

MIN_SITES = 10
SKETCH_PRECISION = 10
MARGIN_STANDARD_ERRORS = 6
LINE_TRIM_CHARS = " \t\r"


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every document.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines are kept, as are lines found on only a few sites, however often they repeat there.

    Every row is returned, including duplicates and rows with a null id, with its cleaned text, original ``n_lines``
    and ``n_removed_lines``. Input columns with those two names are overwritten. Null or empty text is unchanged and
    has zero lines. Null sites are not counted. The texts are shuffled once; all counting uses 64-bit hashes.
    """
    cleaned = _strip_boilerplate(
        with_document_key(docs, id_column, text_column),
        min_sites,
        text_column,
        site_column,
        spare_first=False,
    )
    row = (
        col("row")
        .withField("n_lines", col("n_lines"))
        .withField("n_removed_lines", col("n_removed"))
    )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Filter boilerplate like :func:`remove_boilerplate_lines`, returning only the input columns.

    Each boilerplate line is kept in the document with the smallest id (nulls first), so an article copied by many
    sites is not lost entirely. Documents that lose all their non-blank lines are dropped.
    """
    cleaned = _strip_boilerplate(
        with_document_key(docs, id_column, text_column),
        min_sites,
        text_column,
        site_column,
        spare_first=True,
    )
    has_text = btrim(col("row")[text_column], lit(LINE_TRIM_CHARS + "\n")) != ""
    return cleaned.filter((col("n_removed") == 0) | has_text).select("row.*")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values, plus ``n_sites`` and ``is_exact``.

    Distinct sites are estimated with HyperLogLog sketches of ``2 ** precision`` registers, built per task and then
    merged, so a line on a million sites costs one small sketch per task. An exact distinct count is computed only
    for lines whose estimate is within the error margin of the threshold.
    """
    error_margin = max(
        2.0, MARGIN_STANDARD_ERRORS * 1.04 / sqrt(2**precision) * min_sites
    )
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", precision))
    approx_counts = lines.groupBy("line").agg(approx_sites.alias("n_sites"))
    candidates = materialize(
        approx_counts.filter(col("n_sites") >= min_sites - error_margin)
    )

    is_above_margin = col("n_sites") > min_sites + error_margin
    borderline_lines = skew_join(
        lines, candidates.filter(~is_above_margin), "line", "left_semi"
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        count_distinct("site").alias("n_sites"), lit(True).alias("is_exact")
    )
    accepted_estimates = candidates.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return accepted_estimates.unionByName(
        exact_counts.filter(col("n_sites") >= min_sites)
    )


def _strip_boilerplate(
    keyed_docs: DataFrame,
    min_sites: int,
    text_column: str,
    site_column: str,
    spare_first: bool,
) -> DataFrame:
    """Return each ``row`` with boilerplate removed from its text, plus ``n_lines`` and ``n_removed``."""
    text = col("row")[text_column]
    site = col("row")[site_column]
    site_hash = when(site.isNotNull(), xxhash64(site))
    trimmed_line = btrim("col", lit(LINE_TRIM_CHARS))
    exploded = keyed_docs.select("key", site_hash.alias("site"), "text").select(
        "key", "site", posexplode(_split_lines("text"))
    )
    lines = materialize(
        exploded.filter(trimmed_line != "").select(
            "key", "site", "pos", xxhash64(trimmed_line).alias("line")
        )
    )

    boilerplate = skew_join(
        lines,
        materialize(find_boilerplate_lines(lines, min_sites)),
        "line",
        "left_semi",
    )
    if spare_first:
        first_doc_keys = boilerplate.groupBy("line").agg(F.min("key").alias("first"))
        boilerplate = skew_join(boilerplate, first_doc_keys, "line").filter(
            col("key") != col("first")
        )
    removed_positions = boilerplate.groupBy("key").agg(
        collect_set("pos").alias("removed")
    )

    # Explode a one-element array so the optimizer does not re-evaluate the split for every retained line.
    annotated_docs = skew_join(
        keyed_docs.select("key", "row"), removed_positions, "key", "left"
    )
    annotated_docs = annotated_docs.withColumn(
        "lines", explode_outer(array(_split_lines(text)))
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    return annotated_docs.select(
        col("row")
        .withField(
            text_column, when(col("removed").isNull(), text).otherwise(cleaned_text)
        )
        .alias("row"),
        when(text != "", size("lines")).otherwise(0).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")
