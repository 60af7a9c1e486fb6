"""Text and substring fingerprints based on polynomial prefix hashes.

These column functions operate on whole texts. Positions are zero-based code point offsets, ends are exclusive, and
null text is treated as empty. Rows are processed independently with no shuffle, so duplicate rows give duplicate
results. The hashes are 96-bit with fixed bases: they resist accidental collisions, but not adversarial ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kinlake.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_struct_array,
    make_batched_text_udf,
)

# The three largest primes below 2 ** 32, and an arbitrary base for each.
PRIMES = (4294967291, 4294967279, 4294967231)
BASES = (2654435761, 2246822519, 3266489917)
MODULI = np.array(PRIMES, np.uint64)[:, None]

# This many products of a code point and a residue can be summed without overflowing 64 bits.
BLOCK_SIZE = 2048
BLOCKS_PER_BATCH = 16

COMPARISON_SCHEMA = (
    "left string, right string, common_prefix long, common_suffix long, likeness double"
)


def fingerprint(text: Column | str) -> Column:
    """Hash the whole text to 24 hex digits. Equal texts have equal fingerprints."""
    return make_batched_text_udf(
        lambda texts: PrefixHashes(texts).fingerprints(), "string"
    )(text)


def fingerprint_spans(text: Column | str, spans: Column | str) -> Column:
    """Fingerprint each span in an array of (start, end) structs as if it were a standalone text.

    Spans can therefore be compared across texts by fingerprint. Spans are clipped to the text bounds. A null
    array is treated as empty, and a null position as 0.
    """

    def hash_spans(texts: pa.Array, pairs: pa.Array) -> pa.Array:
        hashes, (counts, starts, ends) = PrefixHashes(texts), _unpack_position_pairs(
            pairs
        )
        starts = hashes.locate(lengths_to_segment_ids(counts), starts)
        ends = hashes.locate(lengths_to_segment_ids(counts), ends)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            _to_hex(hashes.span(starts, np.maximum(starts, ends))),
        )

    return make_batched_text_udf(hash_spans, "array<string>")(text, spans)


def longest_common_extensions(
    left: Column | str, right: Column | str, starts: Column | str
) -> Column:
    """Return the common prefix length, in code points, at each (left start, right start) struct in an array.

    Positions are clipped to the text bounds. A null array is treated as empty, and a null position as 0.
    """

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, pairs: pa.Array
    ) -> pa.Array:
        left_hashes, right_hashes, (counts, left_pos, right_pos) = (
            PrefixHashes(left_texts),
            PrefixHashes(right_texts),
            _unpack_position_pairs(pairs),
        )
        row_ids = lengths_to_segment_ids(counts)
        left_pos = left_hashes.locate(row_ids, left_pos)
        right_pos = right_hashes.locate(row_ids, right_pos)
        max_lengths = np.minimum(
            left_hashes.ends[row_ids] - left_pos, right_hashes.ends[row_ids] - right_pos
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            left_hashes.extension(left_pos, right_hashes, right_pos, max_lengths),
        )

    return make_batched_text_udf(compute_extensions, "array<long>", texts=2)(
        left, right, starts
    )


def compare_texts(left: Column | str, right: Column | str) -> Column:
    """Return a struct of ``left`` and ``right`` fingerprints, ``common_prefix``, ``common_suffix`` and ``likeness``.

    The suffix never overlaps the prefix. ``likeness`` is their combined length divided by that of the longer text:
    the fraction left unchanged if one contiguous edit turns one text into the other. It is 1 if and only if the
    texts are equal, including when both are empty.
    """

    def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left_hashes = PrefixHashes(left_texts)
        right_hashes = PrefixHashes(right_texts)
        min_len, max_len = np.sort(
            [
                left_hashes.ends - left_hashes.starts,
                right_hashes.ends - right_hashes.starts,
            ],
            axis=0,
        )
        prefix_len = left_hashes.extension(
            left_hashes.starts, right_hashes, right_hashes.starts, min_len
        )
        suffix_len = left_hashes.extension(
            left_hashes.ends,
            right_hashes,
            right_hashes.ends,
            min_len - prefix_len,
            backwards=True,
        )
        return to_struct_array(
            left=left_hashes.fingerprints(),
            right=right_hashes.fingerprints(),
            common_prefix=prefix_len,
            common_suffix=suffix_len,
            likeness=np.where(
                max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
            ),
        )

    return make_batched_text_udf(compare_batch, COMPARISON_SCHEMA, texts=2)(left, right)


class PrefixHashes:
    """Modular prefix hashes over a batch of concatenated texts, for hashing any span in constant time.

    The prefix hash at ``i`` is the sum of ``(code point + 1) * base ** position`` over the positions before ``i``.
    It is stored as a sum over preceding blocks plus a sum within the block, so each position needs only one
    modular reduction.
    """

    def __init__(self, texts: pa.Array):
        code_points, offsets = to_code_points(texts)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        n_blocks = len(code_points) // BLOCK_SIZE + 1
        # Shift right by one to make the prefix sums exclusive; the inverse powers undo the shift.
        symbols = np.pad(
            code_points + 1, (1, n_blocks * BLOCK_SIZE - len(code_points) - 1)
        ).reshape(n_blocks, BLOCK_SIZE)

        inverses = [
            pow(base, -1, prime) for base, prime in zip(BASES, PRIMES, strict=True)
        ]
        self._block_powers = _build_power_table(BASES, BLOCK_SIZE, n_blocks)
        powers = _build_power_table(BASES, 1, BLOCK_SIZE)
        self._block_inverses = _build_power_table(inverses, BLOCK_SIZE, n_blocks)
        self._inverses = _build_power_table(inverses, 1, BLOCK_SIZE + 1)[:, 1:]
        self._within = np.empty((len(PRIMES), n_blocks, BLOCK_SIZE), np.uint32)
        for start_block in range(0, n_blocks, BLOCKS_PER_BATCH):
            batch_slice = slice(start_block, start_block + BLOCKS_PER_BATCH)
            self._within[:, batch_slice] = (
                np.cumsum(symbols[batch_slice] * powers[:, None], axis=2)
                % MODULI[:, None]
            )
        block_sums = self._within[:, :, -1] * self._block_powers % MODULI
        self._before = (np.cumsum(block_sums, axis=1) - block_sums) % MODULI

    def locate(self, row_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert positions within the given texts to batch positions, clipping to the text bounds."""
        return self.starts[row_ids] + np.clip(
            positions, 0, self.ends[row_ids] - self.starts[row_ids]
        )

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span as one column of residues."""
        block, offset = np.divmod(starts, BLOCK_SIZE)
        inverse_powers = (
            self._block_inverses[:, block] * self._inverses[:, offset] % MODULI
        )
        return (
            (self._prefix(ends) + MODULI - self._prefix(starts))
            % MODULI
            * inverse_powers
            % MODULI
        )

    def fingerprints(self) -> pa.Array:
        """Return the hex-encoded hash of each whole text."""
        return _to_hex(self.span(self.starts, self.ends))

    def extension(
        self,
        positions: np.ndarray,
        other: "PrefixHashes",
        other_positions: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Binary search for the longest common extension of each pair of positions, up to ``max_lengths``."""
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            length = (low + high + 1) // 2
            starts, other_starts = (
                (positions - length, other_positions - length)
                if backwards
                else (positions, other_positions)
            )
            is_match = (
                self.span(starts, starts + length)
                == other.span(other_starts, other_starts + length)
            ).all(axis=0)
            low = np.where(is_match, length, low)
            high = np.where(is_match, high, length - 1)
        return low

    def _prefix(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, BLOCK_SIZE)
        return (
            self._before[:, block]
            + self._within[:, block, offset] * self._block_powers[:, block]
        ) % MODULI


def _build_power_table(
    bases: tuple[int, ...] | list[int], step: int, count: int
) -> np.ndarray:
    """Compute each base's modular powers for exponents 0, ``step``, ``2 * step``, ... by repeated table doubling."""
    table = np.ones((len(PRIMES), 1), np.uint64)
    while table.shape[1] < count:
        factors = [
            [pow(base, step * table.shape[1], prime)]
            for base, prime in zip(bases, PRIMES, strict=True)
        ]
        table = np.hstack([table, table * np.array(factors, np.uint64) % MODULI])
    return table[:, :count]


def _to_hex(residues: np.ndarray) -> pa.Array:
    return pa.array(
        [row.tobytes().hex() for row in residues.T.astype(">u4")], pa.string()
    )


def _unpack_position_pairs(
    pairs: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of pairs per row, and flat arrays of their first and second positions."""
    first, second = (
        field.fill_null(0).to_numpy().astype(np.int64)
        for field in pairs.flatten().flatten()
    )
    return pairs.value_lengths().fill_null(0).to_numpy(), first, second
