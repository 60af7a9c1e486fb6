"""Set similarity join on group memberships using prefix filtering (Xiao et al., 2008)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kinlake.functions.numbers import WIDE_INTEGER_TYPE
from kinlake.operators.joins import fan_out_join, skew_join
from kinlake.operators.rows import union_all
from kinlake.runtime import checkpoint

ORDER_BUCKETS = 1024
SIZE_CLASS_RATIO = 1.25

# Keeps floating-point error from shortening a prefix; a longer prefix only adds candidates.
FLOAT_TOLERANCE = 1e-6


def find_similar_groups(memberships: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all group pairs with a Jaccard similarity of at least ``threshold``. Memberships must be distinct.

    Groups with identical members are deduplicated before the search. The rest are compared only if they share
    one of their least frequent members, as every qualifying pair must. This keeps users in very many groups
    from generating candidates, without introducing false negatives.
    """
    memberships = checkpoint(memberships)
    group_sets = checkpoint(_twins(memberships))
    distinct_sets = group_sets.filter(col("group_id") == col("set_id")).select(
        "group_id", "size"
    )
    tokens = checkpoint(
        _with_frequency_offset(skew_join(memberships, distinct_sets, "group_id"))
    )
    overlaps = _count_shared_members(
        _find_candidate_pairs(tokens, threshold), memberships
    )

    jaccard = col("shared_members") / (
        col("small_size") + col("large_size") - col("shared_members")
    )
    similar_pairs = overlaps.withColumn("similarity", jaccard).filter(
        col("similarity") >= threshold
    )
    duplicated_sets = (
        group_sets.filter(col("group_id") != col("set_id"))
        .select("set_id", "size")
        .distinct()
    )
    identical_pairs = duplicated_sets.select(
        col("set_id").alias("small"),
        col("set_id").alias("large"),
        col("size").alias("shared_members"),
        lit(1.0).alias("similarity"),
    )

    # Expand each set pair to the cross product of its groups last, since only the output needs it.
    set_to_group = group_sets.select("set_id", "group_id")
    left_expanded = checkpoint(
        skew_join(
            union_all([similar_pairs, identical_pairs]),
            set_to_group.toDF("small", "one"),
            "small",
        )
    )
    pairs = fan_out_join(
        left_expanded, set_to_group.toDF("large", "other"), "large", rows_per_part=100
    )
    return pairs.filter(
        (col("small") != col("large")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("group_a"),
        greatest("one", "other").alias("group_b"),
        "shared_members",
        "similarity",
    )


def _twins(memberships: DataFrame) -> DataFrame:
    """Return each group's ``size`` and ``set_id``, the lowest group id with the same 128-bit member digest."""
    hash_sums = [
        F.sum(xxhash64("user_id", lit(salt)).cast(WIDE_INTEGER_TYPE))
        for salt in range(2)
    ]
    digests = memberships.groupBy("group_id").agg(
        count("*").alias("size"), struct(*hash_sums).alias("digest")
    )
    canonical_ids = digests.groupBy("size", "digest").agg(
        F.min("group_id").alias("set_id")
    )
    return skew_join(digests, canonical_ids, ["size", "digest"]).drop("digest")


def _with_frequency_offset(tokens: DataFrame) -> DataFrame:
    """Add ``ahead``, a lower bound on the user's offset in the group when sorted by ascending frequency.

    Members are pre-aggregated into buckets by frequency and hash, and only the buckets are sorted, so
    the window partition size is bounded even for the largest group.
    """
    frequency_bucket = floor(log2(count("*"))) * ORDER_BUCKETS + pmod(
        xxhash64("user_id"), lit(ORDER_BUCKETS)
    )
    bucketed_tokens = checkpoint(
        skew_join(
            tokens,
            tokens.groupBy("user_id").agg(frequency_bucket.alias("cell")),
            "user_id",
        )
    )
    offset = F.sum("count").over(Window.partitionBy("group_id").orderBy("cell")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed_tokens.groupBy("group_id", "cell")
        .count()
        .select("group_id", "cell", offset.alias("ahead"))
    )
    return bucketed_tokens.join(bucket_offsets, ["group_id", "cell"]).select(
        "user_id", "group_id", "size", "ahead"
    )


def _find_candidate_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Find (smaller, larger) group pairs that pass the prefix, positional and size filters.

    The overlap is at most each group's suffix length (``rest``) from their first common member, which bounds the
    larger group's size. Joining only on the size classes within that bound prunes most other pairs.
    """
    min_overlap_ratio = threshold / (1 + threshold)

    def select_prefix(side: str, min_shared_fraction: float) -> DataFrame:
        suffix_length = col("size") - col("ahead") + FLOAT_TOLERANCE
        prefix_tokens = tokens.filter(
            suffix_length >= col("size") * min_shared_fraction
        )
        return prefix_tokens.select("user_id", "group_id", "size", suffix_length).toDF(
            "user_id", side, f"{side}_size", f"{side}_rest"
        )

    def size_class(size: Column) -> Column:
        return floor(log(SIZE_CLASS_RATIO, size))

    # Identical groups were deduplicated, so two groups of the same size differ by at least one member each.
    small_size = col("small_size")
    large_size = col("large_size")
    min_size = when(
        small_size - 1 + FLOAT_TOLERANCE >= 2 * small_size * min_overlap_ratio,
        small_size,
    ).otherwise(small_size + 1)
    max_size = floor(col("small_rest") / min_overlap_ratio) - small_size
    size_classes = explode(sequence(size_class(min_size), size_class(max_size)))
    small_prefixes = (
        select_prefix("small", 2 * min_overlap_ratio)
        .filter(min_size <= max_size)
        .withColumn("class", size_classes)
    )
    large_prefixes = select_prefix("large", threshold).withColumn(
        "class", size_class(large_size)
    )

    join_sides = (
        side.withColumn("key", struct("user_id", "class")).drop("user_id", "class")
        for side in (small_prefixes, large_prefixes)
    )
    is_ordered = array("small_size", "small") < array("large_size", "large")
    is_within_bounds = large_size.between(min_size, max_size) & (
        col("large_rest") >= (small_size + large_size) * min_overlap_ratio
    )
    candidates = fan_out_join(*join_sides, "key").filter(is_ordered & is_within_bounds)
    return candidates.select("small", "small_size", "large", "large_size").distinct()


def _count_shared_members(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    probes = skew_join(
        candidates, memberships.withColumnRenamed("group_id", "small"), "small"
    )
    matches = skew_join(
        probes,
        memberships.withColumnRenamed("group_id", "large"),
        ["large", "user_id"],
        "left_semi",
    )
    return matches.groupBy(*candidates.columns).agg(count("*").alias("shared_members"))
