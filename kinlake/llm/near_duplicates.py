"""Near-duplicate document detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets ``m`` half keys of a few minhashes each, and each pair of half keys forms the key of one hash
table. This yields ``m * (m - 1) / 2`` tables from only ``m`` half keys. Documents that share a table key are
candidate pairs, and a pair becomes an edge only after verification against the full shingle sets.

The algorithm avoids both capping bucket sizes and materializing all pairs in a bucket:

1. Deduplicate documents with identical shingle sets into one node.
2. Compare each node with a single pivot, the most central node in its buckets. This resolves a typical duplicate
   group of any size in linear time.
3. In buckets that still contain multiple groups, compare the nodes outside the largest group with the other nodes
   in bounded-size tiles. Prefilter with a bound that has no false negatives, then verify the best candidates first.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from kinlake.graph.components import compute_component_labels, contract_edges
from kinlake.llm.batches import make_batched_text_udf
from kinlake.llm.documents import join_key_table, with_document_key
from kinlake.llm.shingles import SimilarityConfig
from kinlake.operators.joins import broadcast_if_small, skew_join
from kinlake.operators.ranking import top_per_group
from kinlake.runtime import materialize, get_shuffle_partitions

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_NODES = 1024
PARTNERS_AT_FIRST, PARTNERS_GROWTH = 4, 256
SKETCH_SCHEMA = "size long, digest binary, halves array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    ``kept`` is true when the row's id equals its ``component_id``. Null texts and texts without words never match.
    There is one output row per input row, and rows with duplicate ids are each evaluated on their own text.
    ``component_id`` is null only if the component has no non-null id. Other columns are ignored.
    ``tile_nodes`` controls task size and does not affect the result.
    """
    components = _assign_components(
        with_document_key(docs, id_column, text_column), similarity, tile_nodes
    )
    return components.select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Keep exactly one row per component from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    rows = with_document_key(docs, id_column, text_column)
    key_counts = (
        _assign_components(rows, similarity, tile_nodes).groupBy("key", "first").count()
    )
    is_canonical = col("key") == col("first")
    duplicate_keys = materialize(
        key_counts.filter(~is_canonical | (col("count") > 1)).select(
            "key", is_canonical.alias("stays")
        )
    )
    deduplicated = join_key_table(rows.drop("text"), duplicate_keys, "key", "left_anti")
    if not duplicate_keys.filter("stays").isEmpty():
        canonical_duplicates = join_key_table(
            rows.drop("text"), duplicate_keys.filter("stays"), "key", "left_semi"
        )
        deduplicated = deduplicated.union(canonical_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _assign_components(
    rows: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size`` and its component's canonical key (``first``)."""
    sketched = rows.select(
        "key",
        make_batched_text_udf(similarity.sketches, SKETCH_SCHEMA)("text").alias(
            "sketch"
        ),
    )
    sketches = materialize(sketched.select("key", "sketch.*"))
    is_empty = col("size") == 0

    canonical_row = F.min(
        struct(col("key.id").isNull().alias("lacks_id"), "key", "size", "halves")
    )
    distinct_sketches = (
        sketches.filter(~is_empty).groupBy("digest").agg(canonical_row.alias("first"))
    )
    nodes = materialize(
        distinct_sketches.select(
            monotonically_increasing_id().alias("id"), "digest", "first.*"
        )
    )

    labelled = nodes.join(
        _label_candidate_nodes(nodes, rows, similarity, tile_nodes), "id", "left"
    )
    labelled = labelled.select(
        "digest", "lacks_id", "key", coalesce("label", "id").alias("label")
    )
    canonical_keys = labelled.groupBy("label").agg(
        F.min(struct("lacks_id", "key"))["key"].alias("first")
    )
    canonical_by_digest = skew_join(
        labelled.select("digest", "label"), canonical_keys, "label"
    )
    components = skew_join(sketches, canonical_by_digest, "digest", "left")
    return components.select("key", "size", coalesce("first", "key").alias("first"))


def _label_candidate_nodes(
    nodes: DataFrame, rows: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Return the connected component ``label`` for each candidate node ``id``."""
    candidates = materialize(_filter_shared_half_keys(nodes))
    pivots = materialize(_select_pivots(candidates))
    candidate_keys = materialize(
        nodes.select("key", "id", "size").join(pivots, "id", "left_semi")
    )
    texts = (
        join_key_table(rows.select("key", "text"), candidate_keys, "key")
        .drop("key")
        .distinct()
    )
    texts = materialize(
        texts.withColumn(
            "bitmap", make_batched_text_udf(similarity.bitmaps, "array<long>")("text")
        )
    )

    pivot_pairs = pivots.filter(col("id") != col("pivot")).toDF("src", "dst")
    pivot_labels = _verify_candidate_pairs(pivot_pairs, texts, similarity).toDF(
        "id", "label"
    )
    labels = materialize(
        pivots.join(pivot_labels, "id", "left").select(
            "id", coalesce("label", "id").alias("label")
        )
    )

    members = materialize(
        _find_unresolved_buckets(join_key_table(candidates, labels, "id"))
    )
    return _merge_bucket_labels(
        _prune_oversized_buckets(members, texts, similarity, tile_nodes),
        labels,
        texts,
        similarity,
        tile_nodes,
    )


def _merge_bucket_labels(
    members: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Merge component labels across all remaining edges between ``members`` of the same bucket.

    A few candidates per node are enough to merge most groups, which avoids verifying the other edges between them.
    """
    members = materialize(members.join(texts.drop("text"), "id"))
    top_k = PARTNERS_AT_FIRST
    while not members.isEmpty():
        candidate_pairs = materialize(
            _best_partners(members, similarity, tile_nodes, top_k)
        )
        edges = _verify_candidate_pairs(candidate_pairs, texts, similarity)
        label_edges = materialize(
            contract_edges(edges, broadcast_if_small(labels, labels.count()))
        )
        if not label_edges.isEmpty():
            merged = join_key_table(
                labels,
                materialize(compute_component_labels(label_edges)).toDF(
                    "label", "merged"
                ),
                "label",
                "left",
            )
            labels = materialize(
                merged.select("id", coalesce("merged", "label").alias("label"))
            )

        # A node that reached the top-k limit may have more candidates, so search its buckets again.
        nodes_at_limit = candidate_pairs.filter(col("rank") == top_k).select(
            col("src").alias("id")
        )
        if nodes_at_limit.isEmpty():
            break
        buckets = (
            join_key_table(members, nodes_at_limit, "id", "left_semi")
            .select("bucket")
            .distinct()
        )
        members = materialize(
            join_key_table(
                skew_join(members, buckets, "bucket", "left_semi").drop("label"),
                labels,
                "id",
            )
        )
        top_k *= PARTNERS_GROWTH
    return labels


def _filter_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Keep the shared half keys of nodes that have at least two; an unshared half key cannot produce a collision.

    A node's ``centrality`` increases with the number of nodes sharing its half keys. A fractional hash breaks ties.
    """
    half_keys = nodes.select("id", explode("halves").alias("half"))
    shared_half_keys = skew_join(
        half_keys, half_keys.groupBy("half").count().filter(col("count") > 1), "half"
    )
    centrality = F.sum("count") + xxhash64("id") / 2.0**64
    half_keys_by_node = shared_half_keys.groupBy("id").agg(
        collect_list("half").alias("halves"), centrality.alias("centrality")
    )
    return half_keys_by_node.filter(size("halves") > 1)


def _build_lsh_keys(candidates: DataFrame) -> DataFrame:
    """Return one row per pair of a node's half keys, with the smaller as ``bucket`` and their hash as ``table_key``."""
    pairs = candidates.withColumn("bucket", explode("halves")).withColumn(
        "other", explode("halves")
    )
    ordered_pairs = pairs.filter(col("bucket") < col("other"))
    return ordered_pairs.withColumn("table_key", xxhash64("bucket", "other")).drop(
        "halves", "other"
    )


def _select_pivots(candidates: DataFrame) -> DataFrame:
    """Select a ``pivot`` for each colliding ``id``: the most central node with which it shares a table key."""
    lsh_keys = _build_lsh_keys(candidates)
    pivots_by_key = lsh_keys.groupBy("table_key").agg(
        max_by("id", "centrality").alias("pivot"),
        F.max("centrality").alias("best"),
        count("*").alias("nodes"),
    )
    collisions = skew_join(
        lsh_keys.select("table_key", "id"),
        pivots_by_key.filter(col("nodes") > 1),
        "table_key",
    )
    return collisions.groupBy("id").agg(max_by("pivot", "best").alias("pivot"))


def _find_unresolved_buckets(candidates: DataFrame) -> DataFrame:
    """Return the nodes of every table key that has multiple labels.

    Table keys with the same smaller half key are searched together as one ``bucket``, so a node is shuffled
    once per half key instead of once per table.
    """
    lsh_keys = _build_lsh_keys(candidates)
    unresolved = skew_join(
        lsh_keys, _find_multi_label_keys(lsh_keys, "table_key"), "table_key"
    )
    return unresolved.select("bucket", "id", "label").distinct()


def _find_multi_label_keys(rows: DataFrame, key_column: str) -> DataFrame:
    return (
        rows.groupBy(key_column)
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .filter("mixed")
        .select(key_column)
    )


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Remove nodes that cannot match another group from buckets with more than ``tile_nodes`` groups.

    Only shingles that occur under multiple labels can be in a cross-group intersection; the rest only enlarge the
    union. The resulting upper bound on Jaccard similarity prunes, in linear time, large sets of documents that
    share a passage or template but fall below the threshold.
    """
    group_counts = members.groupBy("bucket").agg(
        count_distinct("label").alias("groups")
    )
    oversized_buckets = materialize(
        group_counts.filter(col("groups") > tile_nodes).select("bucket")
    )
    if oversized_buckets.isEmpty():
        return members

    def compute_shingle_hashes(batch: pa.Array) -> pa.Array:
        hashes, offsets = similarity.sets(batch)
        return pa.ListArray.from_arrays(offsets, hashes.view("int64"))

    oversized_members = skew_join(members, oversized_buckets, "bucket", "left_semi")
    nodes = join_key_table(
        texts, materialize(oversized_members.select("id", "label").distinct()), "id"
    )
    shingle = explode(
        make_batched_text_udf(compute_shingle_hashes, "array<long>")("text")
    )
    shingles = nodes.select("id", "label", "size", shingle.alias("shingle"))
    shared_counts = (
        skew_join(shingles, _find_multi_label_keys(shingles, "shingle"), "shingle")
        .groupBy("id", "size")
        .count()
    )
    eligible = materialize(
        oversized_members.join(
            shared_counts.filter(
                100 * col("count") >= similarity.percent * col("size")
            ),
            "id",
        )
    )
    min_unshared = eligible.groupBy("bucket").agg(
        F.min(col("size") - col("count")).alias("least_unshared")
    )
    min_union_size = col("size") + col("least_unshared")
    eligible = skew_join(eligible, min_unshared, "bucket").filter(
        100 * col("count") >= similarity.percent * min_union_size
    )
    return skew_join(members, oversized_buckets, "bucket", "left_anti").unionByName(
        eligible.select(*members.columns)
    )


def _best_partners(
    members: DataFrame, similarity: SimilarityConfig, tile_nodes: int, wanted: int
) -> DataFrame:
    """Return the top ``wanted`` candidate matches (``dst``) for each query node (``src``), with their ``rank``.

    Query nodes are those outside their bucket's largest group. Each bucket is partitioned into a grid of tiles,
    with query nodes hashed across its rows and all members hashed across its columns.
    """
    grid_shapes = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / tile_nodes).alias("rows"),
            ceil(F.sum("count") / tile_nodes).alias("columns"),
        )
    )
    members_with_grid = skew_join(
        members, grid_shapes.filter(col("rows") > 0), "bucket"
    )
    is_query = col("label") != col("largest")
    assignments = members_with_grid.withColumn(
        "seeks", explode(array_distinct(array(lit(False), is_query)))
    )
    for axis, is_hash_partitioned in (("row", col("seeks")), ("column", ~col("seeks"))):
        hashed_index = array(pmod(xxhash64("id"), f"{axis}s"))
        all_indices = sequence(lit(0), col(f"{axis}s") - 1)
        assignments = assignments.withColumn(
            axis,
            explode(when(is_hash_partitioned, hashed_index).otherwise(all_indices)),
        )

    node = struct("id", "label", "size", "bitmap")
    tile_keys = ["bucket", "row", "column"]
    tiles = (
        assignments.repartition(
            get_shuffle_partitions(members.sparkSession), *tile_keys
        )
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(col("seeks"), node)).alias("seekers"),
            collect_list(when(~col("seeks"), node)).alias("members"),
        )
    )

    def find_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from similarity.best_partners(batch, wanted)

    candidate_pairs = tiles.mapInArrow(
        find_candidate_pairs, "src long, dst long, differing long"
    ).distinct()
    return top_per_group(candidate_pairs, ["src"], ["differing", "dst"], wanted)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized (``src``, ``dst``) pairs to those whose full shingle sets meet the similarity threshold.

    Only ``dst`` can have hot keys. It is joined second, when the rows include text and Spark can detect skew by size.
    """
    with_texts = pairs.select("src", "dst")
    for endpoint in ("src", "dst"):
        endpoint_texts = texts.select(
            col("id").alias(endpoint), col("text").alias(f"{endpoint}_text")
        )
        with_texts = skew_join(
            with_texts,
            join_key_table(
                endpoint_texts, pairs.select(endpoint), endpoint, "left_semi"
            ),
            endpoint,
        )
    is_match = make_batched_text_udf(similarity.confirm, "boolean", texts=2)(
        "src_text", "dst_text"
    )
    return with_texts.filter(is_match).select("src", "dst")
