"""Best-fit bin packing of documents into training sequences with multiple allowed lengths."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from operator import neg
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kinlake.llm.batches import lengths_to_segment_ids, concat_ranges
from kinlake.runtime import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
PIECES_PER_SHARD = 8192
PLACEMENT_COLUMNS = (
    "copy",
    "token_start",
    "n_tokens",
    "sequence_id",
    "position",
    "capacity",
)


def training_cost(length: int, overhead: int = 64, model_width: int = 4096) -> float:
    """Estimate a sequence's transformer training cost in tokens: fixed overhead, length and quadratic attention."""
    return overhead + length + length**2 / (6 * model_width)


def pack_sequences(
    token_counts: DataFrame,
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = training_cost,
    pieces_per_shard: int = PIECES_PER_SHARD,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Pack all document tokens into sequences of the allowed ``lengths``.

    Only documents that exceed the maximum length are split, into full-length chunks and a remainder. The output
    has one row per chunk: the document id, the chunk's ``token_start`` and ``n_tokens`` within the document, its
    ``sequence_id``, its ``position`` in that sequence and the sequence's ``capacity``.

    Chunks are hash-partitioned into shards of about ``pieces_per_shard``. Shards are packed independently, so task
    size does not grow with the corpus. Ties are broken by id, and the result is independent of input partitioning.

    Duplicate rows are all packed and numbered from 0 in ``copy``. Null ids are treated like any other id. Rows with
    a null or non-positive count are returned with zero tokens and no sequence. Other columns are ignored.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones.")
    costs = {length: cost(length) for length in sorted(lengths)}
    max_length = max(lengths)

    total_tokens = greatest(col(tokens_column).cast("long"), lit(0))
    doc_sizes = token_counts.groupBy(
        col(id_column).alias("id"), total_tokens.alias("total")
    ).agg(count("*").alias("copies"))
    chunk_starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    chunks = materialize(doc_sizes.withColumn("token_start", explode(chunk_starts)))
    num_shards = (chunks.agg(F.sum("copies")).first()[0] or 0) // pieces_per_shard + 1

    # Assign duplicate rows to shards round-robin, deferring their full expansion until each shard is packed.
    sharded = chunks.withColumn(
        "copy", explode(sequence(lit(0), least("copies", lit(num_shards)) - 1))
    )
    base_shard = pmod(xxhash64("id", "total", "token_start"), lit(num_shards))
    n_tokens = least(col("total") - col("token_start"), lit(max_length))
    sharded = sharded.withColumns(
        {"shard": (base_shard + col("copy")) % num_shards, "n_tokens": n_tokens}
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, num_shards, costs)

    schema = sharded.select(
        "id", *(lit(None).cast("long").alias(name) for name in PLACEMENT_COLUMNS)
    ).schema
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack, schema)
        .withColumnRenamed("id", id_column)
    )


class PackingResult(NamedTuple):
    """The bin index and offset of each item, and the capacity of each bin."""

    bins: list[int]
    positions: list[int]
    capacities: list[int]


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> PackingResult:
    """Pack items into variable-size bins using best-fit decreasing.

    ``sizes`` must be positive and sorted in descending order. ``costs`` maps each allowed capacity to its cost.
    Each item goes into the open bin with the tightest fit. If none fits, a new bin is opened with the capacity that
    minimizes cost per expected token. Finally, each bin is resized to the cheapest capacity that fits its load.
    """
    prefix_sums = [0, *accumulate(sizes)]
    open_bins: list[tuple[int, int]] = []
    loads = []
    bins = []
    positions = []
    total_free_space = 0
    for index, size in enumerate(sizes):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
            total_free_space -= free_space
        else:
            # Exclude the smallest items from the estimate, since they are needed to fill the open bins.
            unreserved_end = max(
                index + 1, bisect_left(prefix_sums, prefix_sums[-1] - total_free_space)
            )
            capacity_options = [
                (
                    cost
                    / _estimate_bin_load(
                        capacity, sizes, prefix_sums, index, unreserved_end
                    ),
                    capacity,
                )
                for capacity, cost in costs.items()
                if capacity >= size
            ]
            free_space = min(capacity_options)[1]
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space - size >= sizes[-1]:
            insort(open_bins, (free_space - size, bin_id))
            total_free_space += free_space - size
    capacities = [
        min((capacity for capacity in costs if capacity >= load), key=costs.get)
        for load in loads
    ]
    return PackingResult(bins, positions, capacities)


def _estimate_bin_load(
    capacity: int,
    sizes: Sequence[int],
    prefix_sums: Sequence[int],
    start: int,
    end: int,
) -> int:
    """Estimate a bin's load by greedily adding the largest items in ``sizes[start:end]`` that still fit."""
    free_space = capacity
    while (start := bisect_left(sizes, -free_space, start, end, key=neg)) < end:
        stop = min(end, bisect_right(prefix_sums, prefix_sums[start] + free_space) - 1)
        free_space = free_space - (prefix_sums[stop] - prefix_sums[start])
        start = stop
    return capacity - free_space


def _pack_shard(
    shard: pa.Table, num_shards: int, costs: Mapping[int, float]
) -> pa.Table:
    first_copy = shard["copy"].to_numpy()
    copy_counts = (shard["copies"].to_numpy() - first_copy - 1) // num_shards + 1
    copy_indices = np.repeat(first_copy, copy_counts) + num_shards * concat_ranges(
        0, copy_counts
    )
    chunks = (
        shard.drop_columns("copy")
        .take(lengths_to_segment_ids(copy_counts))
        .append_column("copy", pa.array(copy_indices))
    )
    tie_breakers = [
        (name, "ascending") for name in ("id", "total", "token_start", "copy")
    ]
    chunks = chunks.sort_by([("n_tokens", "descending"), *tie_breakers])

    packing = pack_best_fit(
        [size for size in chunks["n_tokens"].to_pylist() if size], costs
    )
    base_sequence_id = shard["shard"][0].as_py() << 32
    null_padding = [None] * (len(chunks) - len(packing.bins))
    placement = {
        "sequence_id": [base_sequence_id + bin_id for bin_id in packing.bins],
        "position": packing.positions,
        "capacity": [packing.capacities[bin_id] for bin_id in packing.bins],
    }
    for name, values in placement.items():
        chunks = chunks.append_column(name, pa.array(values + null_padding, pa.int64()))
    return chunks.select(["id", *PLACEMENT_COLUMNS])
