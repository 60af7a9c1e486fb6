"""Compute exact token counts for whole texts.

Texts are split into chunks at boundaries that no token can cross, so long texts can be encoded incrementally
and repeated chunks are encoded only once. Chunks are sent to the tokenizer in batches of similar byte size,
and only their token counts are kept.
"""

import json
import os
from collections.abc import Callable, Sized
from functools import partial, reduce
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kinlake.llm.batches import (
    slice_by_size,
    byte_lengths,
    from_utf8_bytes,
    mix_in,
    lengths_to_offsets,
    make_batched_text_udf,
    to_utf8_bytes,
)
from kinlake.llm.documents import text_or_empty

ENCODE_BATCH_BYTES = 2 << 10
MEMO_SLOT_BITS, MEMO_KEY_BYTES = 21, 24

SPACE_MARKER = "▁"
# The last two UTF-8 bytes of each non-ASCII whitespace character and of SentencePiece's space marker.
WHITESPACE_BYTE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == SPACE_MARKER
]

# Tokenizer pipeline steps that process each word independently of its context.
LOWERCASE = {"type": "Lowercase"}
SPLIT_SAFE_NORMALIZERS = (
    LOWERCASE,
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORD_DELIMITERS = " \n.,;:!?"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 size ``n_bytes`` and token count ``n_tokens``, without a shuffle.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``; relative
    paths are resolved against ``TOKENIZER_DIR``. No BOS or EOS token is added, and nothing is truncated or
    padded. Null or empty text has zero bytes and zero tokens. Text without a safe boundary is encoded as one
    chunk, regardless of length. Each input row produces one output row, including duplicates and rows with a
    null id; other columns are ignored.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", "")) / tokenizer_file
    if path.suffix not in ENCODERS:
        raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer.")
    encoder_cls = ENCODERS[path.suffix]
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(vocabulary=path.read_bytes(), counter=None)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Workers retain broadcast values between tasks, so the counter's cache is reused too.
        state = broadcast_state.value
        state.counter = state.counter or TokenCounter(encoder_cls(state.vocabulary))
        return pa.array(state.counter.count(texts))

    n_bytes = octet_length(text_or_empty(text_column)).cast("long")
    n_tokens = make_batched_text_udf(count_batch, "long")(text_column)
    return docs.select(id_column, n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


class JsonEncoder:
    """Wrapper for a Hugging Face tokenizer. Texts are split only if its pipeline steps are known to be split-safe."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        config = json.loads(vocabulary)
        normalizer = config.get("normalizer")
        pre_tokenizer = config.get("pre_tokenizer") or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        pre_tokenizers = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
        added_tokens = config.get("added_tokens", [])
        is_split_safe = (
            all(step in SPLIT_SAFE_NORMALIZERS for step in normalizers)
            and (
                pre_tokenizers[0].get("use_regex", False)
                or pre_tokenizers[0] == WORD_SPLITTER
            )
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
            and not any(step.get("add_prefix_space") for step in pre_tokenizers)
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or set(token["content"]) & set(WORD_DELIMITERS)
                for token in added_tokens
            )
        )
        self.cut_before = WORD_DELIMITERS if is_split_safe else ""
        self._drops_spaces = pre_tokenizers[0] == WORD_SPLITTER
        self._drops_case = LOWERCASE in normalizers and not any(
            token["content"].isalpha() for token in added_tokens
        )
        can_skip_preprocessing = (
            is_split_safe and self._drops_spaces and self._drops_case
        )
        self._bare = (
            Tokenizer(self._tokenizer.model)
            if can_skip_preprocessing
            else self._tokenizer
        )

    def simplest(self, chunks: pa.Array) -> pa.Array:
        """Normalize leading whitespace and case where the tokenizer ignores them, so that more chunks deduplicate."""
        if self._drops_spaces:
            chunks = pc.ascii_ltrim(chunks, " \n")
        return (
            pc.if_else(pc.utf8_is_alpha(chunks), pc.ascii_lower(chunks), chunks)
            if self._drops_case
            else chunks
        )

    def lengths(self, chunks: pa.Array, opening: bool) -> np.ndarray:
        """Return each chunk's token count, which does not depend on whether the chunk starts a text.

        Words containing only a-z skip normalization and pre-tokenization when those steps cannot change them.
        """
        is_word = pc.match_substring_regex(chunks, r"\A[a-z]+\z").to_numpy(
            zero_copy_only=False
        )
        counts = np.empty(len(chunks), np.int64)
        for tokenizer, mask in ((self._bare, is_word), (self._tokenizer, ~is_word)):
            encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
            counts[mask] = count_tokens_in_batches(chunks.filter(mask), encode)
        return counts


class SentencePieceEncoder:
    """Wrapper for a SentencePiece model. Texts are split before spaces unless one of its tokens spans two words."""

    def __init__(self, vocabulary: bytes):
        self._model = SentencePieceProcessor(model_proto=vocabulary)
        tokens = map(self._model.id_to_piece, range(len(self._model)))
        self.cut_before = (
            ""
            if any(SPACE_MARKER in token.lstrip(SPACE_MARKER) for token in tokens)
            else " "
        )

    def simplest(self, chunks: pa.Array) -> pa.Array:
        """Return the chunks unchanged, since whitespace and case are significant."""
        return chunks

    def lengths(self, chunks: pa.Array, opening: bool) -> np.ndarray:
        """Return each chunk's token count. The model marks the start of a text, so later chunks get a dummy prefix."""
        prefix = "" if opening else "a"

        def encode(batch: list[str]) -> list[list[int]]:
            return self._model.encode(
                [prefix + chunk for chunk in batch], num_threads=1
            )

        return count_tokens_in_batches(chunks, encode) - len(self._model.encode(prefix))


ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


class TokenCounter:
    """Counts tokens per chunk, caching the counts of short chunks in a fixed-size, direct-mapped hash table."""

    def __init__(self, encoder: JsonEncoder | SentencePieceEncoder):
        self._encoder = encoder
        self._keys = np.zeros((1 << MEMO_SLOT_BITS, MEMO_KEY_BYTES // 8), np.uint64)
        self._lengths = np.zeros(1 << MEMO_SLOT_BITS, np.uint8)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = to_utf8_bytes(texts)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        is_chunk_start = is_text_start.copy()
        is_chunk_start[find_safe_boundaries(data, self._encoder.cut_before)] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = from_utf8_bytes(data, chunk_offsets)
        is_first = is_text_start[chunk_offsets[:-1]]

        counts = np.empty(len(chunks), np.int64)
        counts[is_first] = self._encoder.lengths(chunks.filter(is_first), opening=True)
        inner_chunks = chunks.filter(~is_first).dictionary_encode()
        normalized = self._encoder.simplest(inner_chunks.dictionary).dictionary_encode()
        counts[~is_first] = self._recall(normalized.dictionary)[
            normalized.indices.to_numpy()
        ][inner_chunks.indices.to_numpy()]
        return np.diff(
            lengths_to_offsets(counts)[np.searchsorted(chunk_offsets, offsets)]
        )

    def _recall(self, chunks: pa.Array) -> np.ndarray:
        """Look up token counts in the cache, encoding any misses and caching the short ones.

        A key is the padded chunk itself with its size in the last byte, so hash collisions cannot cause false hits.
        """
        (data, offsets), sizes = to_utf8_bytes(chunks), byte_lengths(chunks)
        keys = sliding_window_view(np.pad(data, (0, MEMO_KEY_BYTES)), MEMO_KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.arange(MEMO_KEY_BYTES) < sizes[:, None]
        keys[:, -1] = np.minimum(sizes, MEMO_KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = reduce(mix_in, keys.T, 0) >> (64 - MEMO_SLOT_BITS)

        counts = self._lengths[slots].astype(np.int64)
        is_miss = (self._keys[slots] != keys).any(axis=1)
        counts[is_miss] = self._encoder.lengths(chunks.filter(is_miss), opening=False)
        cacheable = np.flatnonzero(is_miss & (sizes < MEMO_KEY_BYTES))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._keys[slots], self._lengths[slots] = (
            keys[cacheable[first_indices]],
            counts[cacheable[first_indices]],
        )
        return counts


def count_tokens_in_batches(
    chunks: pa.Array, encode: Callable[[list[str]], list[Sized]]
) -> np.ndarray:
    """Encode the chunks in batches of similar byte size and return only their token counts."""
    strings = chunks.to_numpy(zero_copy_only=False).tolist()
    counts = np.empty(len(chunks), np.int64)
    for batch in slice_by_size(byte_lengths(chunks), ENCODE_BATCH_BYTES):
        counts[batch] = list(map(len, encode(strings[batch])))
    return counts


def find_safe_boundaries(data: np.ndarray, delimiters: str) -> np.ndarray:
    """Return the byte offsets of ``delimiters`` that end a word.

    Whitespace qualifies after a visible character, and punctuation after an ASCII letter or digit.
    """
    is_delimiter = np.array([chr(byte) in delimiters for byte in range(256)])
    is_alphanumeric = np.array([bytes([byte]).isalnum() for byte in range(256)])
    positions = np.flatnonzero(is_delimiter[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    after_visible = (prev_bytes > ord(" ")) & ~np.isin(
        data[positions - 2].astype(np.int32) << 8 | prev_bytes, WHITESPACE_BYTE_SUFFIXES
    )
    return positions[
        np.where(
            data[positions] <= ord(" "), after_visible, is_alphanumeric[prev_bytes]
        )
    ]
