"""Helpers for processing whole texts with NumPy inside Spark tasks, in size-limited batches.

A batch is stored as one flat array plus ``offsets``: the start of each text, followed by the end of the last.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from kinlake.llm.documents import text_or_empty

BATCH_BYTES = 1 << 20
SENT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SENT_BYTES = "3800k"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_batched_text_udf(
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    texts: int = 1,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF whose first ``texts`` arguments are text columns, with nulls treated as empty strings.

    ``batch_fn`` receives at most ``batch_bytes`` of text per call, or a single oversized row. Unless the session
    already sets a limit, Spark's Arrow batch size is capped too, since those buffers are allocated off-heap.
    """

    def process_in_batches(*columns: pa.Array) -> pa.Array:
        row_sizes = sum(byte_lengths(column) for column in columns[:texts])
        batch_slices = slice_by_size(row_sizes, batch_bytes)
        results = [
            batch_fn(*(column[batch_slice] for column in columns))
            for batch_slice in batch_slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    def apply_udf(*columns: Column | str) -> Column:
        conf = SparkSession.active().conf
        conf.set(SENT_BYTES_SETTING, conf.get(SENT_BYTES_SETTING, SENT_BYTES))
        sanitized_texts = [
            make_valid_utf8(text_or_empty(column)) for column in columns[:texts]
        ]
        return arrow_udf(process_in_batches, return_type)(
            *sanitized_texts, *columns[texts:]
        )

    return apply_udf


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses workers, which would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix_in(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update a 64-bit hash state with the next value, vectorized over many sequences."""
    mixed = (state + values) * HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their offsets."""
    utf32_bytes = str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch: ``ids`` index into a ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[word_lists.offsets],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
