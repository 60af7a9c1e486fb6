"""Build and compare word shingle sets, MinHash sketches and parity bitmaps, one batch of texts at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinlake.llm.batches import (
    slice_by_size,
    mix_in,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    split_words,
    to_struct_array,
)

BITS_PER_SHINGLE = 4
SCREENING_BATCH_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the recall required of LSH banding.

    A shingle set holds 64-bit hashes of a text's distinct n-grams of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter text is one shingle. Texts match if their Jaccard similarity is at
    least ``percent``. For a pair exactly at the threshold, the false negative probability is at most ``miss``.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss: float = 1e-5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.hashes_per_half) < 1
            or not 0 < self.percent <= 100
            or self.miss <= 0
        ):
            raise ValueError(
                "Sizes and the miss probability must be positive, and percent between 1 and 100."
            )

    @property
    def halves(self) -> int:
        """The number of half keys needed for matching texts to share two. Each pair of halves keys one LSH table."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        return next(
            n
            for n in count(2)
            if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1) <= self.miss
        )

    def allows(self, total_size: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their combined size and symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes as a flat array with offsets."""
        words = split_words(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.ids]

        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = np.repeat(words.offsets[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(self.shingle_words):
            shingles = mix_in(
                shingles,
                word_hashes.take(starts + step, mode="clip") * (starts + step < ends),
            )

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each set's ``size``, 128-bit ``digest`` and ``halves`` (LSH half keys of a few MinHashes each)."""
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        hashes32 = (shingles >> 32).astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        halves = np.zeros((len(texts), self.halves), np.uint64)
        for half_index in range(halves.shape[1]):
            key = np.full(len(starts), half_index << 32, np.uint64)
            for hash_index in range(self.hashes_per_half):
                multiplier, increment = divmod(
                    xxhash.xxh3_64_intdigest(f"{half_index}/{hash_index}".encode()),
                    1 << 32,
                )
                key = mix_in(
                    key,
                    np.minimum.reduceat(
                        hashes32 * (multiplier | 1) + increment, starts
                    ),
                )
            halves[sizes > 0, half_index] = key
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        ]
        keys = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * halves.shape[1], halves.view(np.int64).ravel()
        )
        return to_struct_array(
            size=sizes, digest=pa.array(digests, pa.binary()), halves=keys
        )

    def bitmaps(self, texts: pa.Array) -> pa.Array:
        """Return each set's parity bitmap: a power-of-two number of 64-bit words in which each shingle flips one bit.

        The bitmaps' Hamming distance is a lower bound on the size of the sets' symmetric difference
        (Sandes, Teodoro and Melo, 2020).
        """
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        widths = 1 << np.ceil(
            np.log2(np.maximum(sizes * BITS_PER_SHINGLE / 64, 1))
        ).astype(np.int64)
        bitmap_offsets = lengths_to_offsets(widths)
        rows = lengths_to_segment_ids(sizes)
        words = np.zeros(bitmap_offsets[-1], np.uint64)
        word_indices = bitmap_offsets[rows] + (
            (shingles >> 6).view(np.int64) & (widths[rows] - 1)
        )
        np.bitwise_xor.at(words, word_indices, np.uint64(1) << (shingles & 63))
        return pa.ListArray.from_arrays(bitmap_offsets, words.view(np.int64))

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the threshold, comparing their full shingle sets."""
        (left, left_offsets), (right, right_offsets) = self.sets(left_texts), self.sets(
            right_texts
        )
        pairs = zip(
            np.split(left, left_offsets[1:-1]),
            np.split(right, right_offsets[1:-1]),
            strict=True,
        )
        diff_sizes = np.array(
            [len(np.setxor1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        return pa.array(self.allows(np.diff(left_offsets + right_offsets), diff_sizes))

    def best_partners(
        self, tiles: pa.RecordBatch, top_k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate edges from each of a tile's probe nodes (``seekers``) to the ``top_k`` nearest ``members``.

        Members that share the probe's label are skipped, as are those pruned by the size or bitmap filter.
        """
        probes = _TileSide(tiles["seekers"])
        members = _TileSide(tiles["members"])
        tile_ids = lengths_to_segment_ids(probes.counts)
        starts = lengths_to_offsets(members.counts)[tile_ids]
        counts = members.counts[tile_ids]
        for batch in slice_by_size(counts * probes.widths, SCREENING_BATCH_WORDS):
            left = batch.start + lengths_to_segment_ids(counts[batch])
            right = concat_ranges(starts[batch], counts[batch])
            total_sizes = probes.sizes[left] + members.sizes[right]
            size_gaps = np.abs(probes.sizes[left] - members.sizes[right])
            is_eligible = (probes.labels[left] != members.labels[right]) & self.allows(
                total_sizes, size_gaps
            )
            left = left[is_eligible]
            right = right[is_eligible]
            total_sizes = total_sizes[is_eligible]

            widths = np.minimum(probes.widths[left], members.widths[right])
            distances = np.empty_like(total_sizes)
            for width in np.unique(widths):
                has_width = widths == width
                diff_bits = probes.folded(left[has_width], width) ^ members.folded(
                    right[has_width], width
                )
                distances[has_width] = np.bitwise_count(diff_bits).sum(axis=1)

            candidates = np.flatnonzero(self.allows(total_sizes, distances))
            candidates = candidates[
                np.lexsort(
                    (
                        members.nodes[right[candidates]],
                        distances[candidates],
                        left[candidates],
                    )
                )
            ]
            best = candidates[
                np.arange(len(candidates))
                - np.searchsorted(left[candidates], left[candidates])
                < top_k
            ]
            yield pa.record_batch(
                {
                    "src": probes.nodes[left[best]],
                    "dst": members.nodes[right[best]],
                    "differing": distances[best],
                }
            )


class _TileSide:
    """The flattened (node, label, size, bitmap) lists for one side of a batch of tiles."""

    def __init__(self, node_lists: pa.ListArray):
        *numeric_columns, bitmaps = node_lists.flatten().flatten()
        self.counts = node_lists.value_lengths().to_numpy().astype(np.int64)
        self.nodes, self.labels, self.sizes = (
            column.to_numpy() for column in numeric_columns
        )
        self.widths = bitmaps.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self.widths)
        self._words = bitmaps.flatten().to_numpy().view(np.uint64)

    def folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Return the bitmaps of the given rows, XOR-folded down to ``width`` words."""
        encoded = pa.array(rows).dictionary_encode()
        distinct_rows = encoded.dictionary.to_numpy()
        n_chunks = self.widths[distinct_rows] // width
        chunks = self._words[
            concat_ranges(self._starts[distinct_rows], self.widths[distinct_rows])
        ].reshape(-1, width)
        return np.bitwise_xor.reduceat(chunks, lengths_to_offsets(n_chunks)[:-1]).take(
            encoded.indices.to_numpy(), axis=0
        )
