from collections import Counter, defaultdict
from random import Random

import pytest

from kinlake.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    pack_sequences,
    training_cost,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint"
COSTS = {length: training_cost(length) for length in SEQUENCE_LENGTHS}


def test_assigns_item_to_best_fit_bin():
    assert pack_best_fit([8, 6, 3, 2, 1], {10: 1}) == (
        [0, 1, 1, 0, 1],
        [0, 0, 6, 8, 9],
        [10, 10],
    )


def test_new_bin_uses_most_cost_efficient_capacity():
    assert pack_best_fit([600] * 6, {1024: 1024, 2048: 2100}).capacities == [2048, 2048]
    assert pack_best_fit([500] * 4, {1024: 1024, 2048: 2100}).capacities == [1024, 1024]


def test_bins_use_smallest_capacity_that_fits_load():
    rng = Random(0)
    for _ in range(300):
        sizes = sorted(
            (rng.randint(1, 4096) // rng.choice([1, 9]) + 1 for _ in range(12)),
            reverse=True,
        )
        packing, loads = (
            pack_best_fit([min(size, 4096) for size in sizes], COSTS),
            Counter(),
        )
        for size, bin_id in zip(sizes, packing.bins, strict=True):
            loads[bin_id] += min(size, 4096)
        assert packing.capacities == [
            min(size for size in COSTS if size >= loads[bin_id])
            for bin_id in sorted(loads)
        ]


def test_mixed_lengths_cost_less_than_max_length_only():
    rng = Random(1)
    sizes = sorted(
        (min(4096, 1 + int(rng.lognormvariate(6.2, 1))) for _ in range(5000)),
        reverse=True,
    )
    mixed_capacities = pack_best_fit(sizes, COSTS).capacities
    fixed_capacities = pack_best_fit(sizes, {4096: 1}).capacities
    assert sum(map(training_cost, mixed_capacities)) < sum(
        map(training_cost, fixed_capacities)
    )
    assert sum(sizes) > 0.99 * sum(mixed_capacities)


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = Random(2)
    counts = [(doc_id, rng.randrange(3000)) for doc_id in range(600)]
    counts += [
        (700, 4096),
        (701, 4097),
        (702, 1_000_000),
        (703, None),
        (704, -5),
        (None, 9),
        *[(705, 77)] * 400,
    ]
    counts_df = with_conflicting_columns(create_df(spark, TOKEN_COUNTS_SCHEMA, counts))
    pieces = rows_of(pack_sequences(counts_df, pieces_per_shard=200))
    assert_same_rows(
        rows_of(pack_sequences(counts_df.repartition(7), pieces_per_shard=200)), pieces
    )

    spans_by_document = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for (
        doc_id,
        copy_index,
        token_start,
        n_tokens,
        sequence_id,
        position,
        capacity,
    ) in pieces:
        spans_by_document[doc_id, copy_index].append((token_start, n_tokens))
        assert (sequence_id is None) == (n_tokens == 0)
        if n_tokens:
            spans_by_sequence[sequence_id, capacity].append((position, n_tokens))

    def sum_contiguous_spans(spans):
        total = 0
        for start, length in sorted(spans):
            assert start == total
            total += length
        return total

    packed_counts = [
        (doc_id, sum_contiguous_spans(spans))
        for (doc_id, _), spans in spans_by_document.items()
    ]
    assert_same_rows(
        packed_counts, [(doc_id, max(count or 0, 0)) for doc_id, count in counts]
    )
    assert all(
        sum_contiguous_spans(spans) <= capacity in SEQUENCE_LENGTHS
        for (_, capacity), spans in spans_by_sequence.items()
    )
    assert len(dict(spans_by_sequence.keys())) == len(spans_by_sequence)
    assert max(Counter(piece[4] >> 32 for piece in pieces if piece[3]).values()) < 300


def test_empty_input_returns_no_sequences(spark):
    assert rows_of(pack_sequences(create_df(spark, TOKEN_COUNTS_SCHEMA, []))) == []


def test_lengths_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_sequences(create_df(spark, TOKEN_COUNTS_SCHEMA, []), lengths=[0, 8])
