"""Detect and mask personal data (PII) using regex patterns, plus a character-level tagger for free-form entities.

The tagger processes text in overlapping windows. Each character takes its emission scores from the window
that gives it the most context, and Viterbi decoding runs once over the whole text, so a span can cross
window boundaries.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kinlake.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    make_batched_text_udf,
)
from kinlake.llm.char_tagger import (
    LstmForwardPass,
    viterbi_decode,
    compute_crf_gradients,
    init_parameters,
    find_nonzero_runs,
)
from kinlake.llm.learning import Adam, Parameters, fit_on_sample, softmax
from kinlake.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans

SAMPLE_ROWS, SAMPLE_BYTES = 16_000, 4 << 20
TRAINING_STEPS = 1400
CROP = 64
CROPS_PER_STEP = 48
LEARNING_RATE = 0.08
LOCAL_LOSS = 0.3

CORE, MARGIN = 320, 32
WINDOWS_PER_BATCH = 1024
TAGGING_BATCH_BYTES = 512 << 10
SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)

PADDING, OTHER_UPPER, OTHER_LETTER, OTHER_SIGN = range(128, 132)
MAX_CLASSIFIED_CODE_POINT = 0x3400


@dataclass(frozen=True)
class SpanTagger:
    """A trained tagger: its span kinds, the length of the ``longest`` training span of each, and its weights.

    A span is reported only if its log-likelihood exceeds that of untagged text by ``caution`` nats and it is at most
    twice the longest example of its kind. Otherwise, weak evidence would accumulate over long, repetitive text.
    """

    kinds: list[str]
    longest: list[int]
    parameters: Parameters
    caution: float = 6.0

    def tag(self, texts: pa.Array, symbol_table: np.ndarray) -> list[list[Span]]:
        """Return the predicted spans for each text."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        code_points, offsets = to_code_points(texts)
        if not self.kinds or not len(code_points):
            return spans_by_row
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(-(-(lengths + MARGIN) // CORE)) * CORE
        positions = concat_ranges(padded_offsets[:-1], lengths)
        symbols = np.full(padded_offsets[-1] + 2 * MARGIN, PADDING, np.uint8)
        symbols[positions + MARGIN] = symbol_table.take(code_points, mode="clip")

        windows = sliding_window_view(symbols, CORE + 2 * MARGIN)[::CORE]
        emissions = np.empty((len(self.kinds) + 1, len(windows), CORE), np.float32)
        for batch in np.array_split(
            np.arange(len(windows)), len(windows) // WINDOWS_PER_BATCH + 1
        ):
            batch_emissions = LstmForwardPass(
                self.parameters, windows[batch].T
            ).emissions[MARGIN:-MARGIN]
            emissions[:, batch[0] : batch[-1] + 1] = batch_emissions.transpose(1, 2, 0)

        transitions = self.parameters["transitions"].copy()
        transitions[0, 1:] -= self.caution
        tags = viterbi_decode(
            emissions.reshape(len(emissions), -1).take(positions, axis=1).T,
            transitions,
            offsets,
        )
        starts, lengths = find_nonzero_runs(tags, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        for row, tag, start, length in np.stack(
            [rows, tags[starts], starts - offsets[rows], lengths], 1
        ).tolist():
            if length <= 2 * self.longest[tag - 1]:
                spans_by_row[row].append(
                    Span(self.kinds[tag - 1], start, start + length)
                )
        return spans_by_row


def train_span_tagger(
    labelled_docs: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train a tagger on at most ``max_rows`` and ``max_bytes`` of ``text`` labelled with ``spans`` (kind, start, end).

    Rows with null or empty text and spans with null fields are ignored. A tagger trained on no spans predicts none.
    """
    examples = labelled_docs.select("text", "spans").filter(col("text") != "")
    return SpanTagger(
        **fit_on_sample(
            examples, lambda sample: _fit(sample, steps), max_rows, max_bytes
        )
    )


def find_personal_data(
    docs: DataFrame,
    tagger: SpanTagger,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans`` (kind, start, end, by_pattern) with code point offsets, without a shuffle.

    All pattern matches are reported. Tagger spans are added if they neither overlap a match nor split a word; one
    whose kind has a pattern must also match that pattern in isolation. Spans are sorted by kind, pattern kinds
    first, and then by start. Null or empty text has no spans. Each input row produces one output row, including
    duplicates and rows with a null id; other columns are ignored.
    """
    symbol_table = _build_symbol_table()
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), tagger.tag(texts, symbol_table), strict=True)
        return pa.array(
            [_reconcile_spans(text, spans) for text, spans in pairs],
            pa.list_(pa.struct(fields)),
        )

    find_spans_udf = make_batched_text_udf(
        find_batch_spans, SPANS_SCHEMA, batch_bytes=TAGGING_BATCH_BYTES
    )
    return docs.select(id_column, find_spans_udf(text_column).alias("spans"))


def mask_personal_data(text: Column | str, tagger: SpanTagger) -> Column:
    """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``. Null text becomes empty."""
    symbol_table = _build_symbol_table()

    def mask_text(original: str, tagger_spans: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(
            _reconcile_spans(original, tagger_spans), key=lambda span: span[1]
        ):
            if start >= cursor:
                parts += [original[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + original[cursor:]

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), tagger.tag(texts, symbol_table)),
            pa.string(),
        )

    return make_batched_text_udf(mask_batch, "string", batch_bytes=TAGGING_BATCH_BYTES)(
        text
    )


def _reconcile_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    spans = [(*span, True) for span in pattern_spans]
    for kind, start, end in tagger_spans:
        is_eligible = max_ends[bisect_left(starts, end)] <= start and _is_word_aligned(
            text, start, end
        )
        if is_eligible and (
            kind not in PATTERN_KINDS
            or (kind, 0, end - start) in find_pattern_spans(text[start:end])
        ):
            spans.append((kind, start, end, False))
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )


def _is_word_aligned(text: str, start: int, end: int) -> bool:
    adjacent_chars = text[max(start - 1, 0) : start] + text[end : end + 1]
    adjoins_word = any(
        char.islower() or char.isupper() or char.isdigit() for char in adjacent_chars
    )
    return not (adjoins_word or text[start].isspace() or text[end - 1].isspace())


def _build_symbol_table() -> np.ndarray:
    """Map code points to symbols: digits share one symbol, other ASCII maps to itself, and the rest map to classes."""

    def to_symbol(character: str) -> int:
        if character.isdecimal():
            return ord("0")
        if character.isascii():
            return ord(character)
        if character.isalpha():
            return OTHER_UPPER if character.isupper() else OTHER_LETTER
        return ord(" ") if character.isspace() else OTHER_SIGN

    return np.array(
        [
            to_symbol(chr(code_point))
            for code_point in range(MAX_CLASSIFIED_CODE_POINT + 1)
        ],
        np.uint8,
    )


def _fit(sample: pa.Table, steps: int) -> dict[str, Any]:
    """Train on random crops of the examples, concatenated with a little padding between them."""
    code_points, offsets = to_code_points(sample["text"].combine_chunks())
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + 4)
    spans = [
        (
            span["kind"],
            offset + max(span["start"], 0),
            offset + min(max(span["end"], 0), length),
        )
        for offset, length, row_spans in zip(
            padded_offsets[:-1], lengths, sample["spans"].to_pylist(), strict=True
        )
        for span in row_spans or ()
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    if not kinds:
        return {"kinds": [], "longest": [], "parameters": {}}

    symbols = np.full(padded_offsets[-1] + CROP, PADDING, np.uint8)
    tags = np.zeros(padded_offsets[-1] + CROP, np.int16)
    symbols[concat_ranges(padded_offsets[:-1], lengths)] = _build_symbol_table().take(
        code_points, mode="clip"
    )
    for kind, start, end in spans:
        tags[start:end] = kinds.index(kind) + 1

    rng = np.random.default_rng(0)
    parameters = init_parameters(rng, OTHER_SIGN + 1, len(kinds) + 1)
    # Give letters of the same case similar initial embeddings, so that rare letters behave like common ones.
    for first_letter, class_symbol in (
        (ord("A"), OTHER_UPPER),
        (ord("a"), OTHER_LETTER),
    ):
        parameters["symbols"][first_letter : first_letter + 26] *= 0.3
        parameters["symbols"][first_letter : first_letter + 26] += parameters[
            "symbols"
        ][class_symbol]
    optimizer = Adam(parameters, LEARNING_RATE, steps)
    one_hot = np.eye(len(kinds) + 1, dtype=np.float32)
    for _ in range(steps):
        crop_indices = (
            rng.integers(padded_offsets[-1], size=CROPS_PER_STEP)
            + np.arange(CROP)[:, None]
        )
        inputs = symbols[crop_indices]
        targets = tags[crop_indices]
        network = LstmForwardPass(parameters, inputs, learning=True)
        d_emissions, d_transitions = compute_crf_gradients(
            network.emissions, parameters["transitions"], targets
        )
        # An auxiliary per-character loss keeps the network from relying too much on the CRF transitions.
        d_emissions += LOCAL_LOSS * (
            softmax(network.emissions, axis=1) - one_hot[targets].mT
        )
        gradients = network.gradients(d_emissions) | {"transitions": d_transitions}
        optimizer.step(
            {name: gradient / CROPS_PER_STEP for name, gradient in gradients.items()}
        )
    max_lengths = [
        max(int(end - start) for span_kind, start, end in spans if span_kind == kind)
        for kind in kinds
    ]
    return {"kinds": kinds, "longest": max_lengths, "parameters": parameters}
