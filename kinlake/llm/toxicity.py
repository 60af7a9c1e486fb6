"""Scoring whole documents for toxicity with a recurrent network over words and their characters.

A word enters the network as two embeddings, one of the word and one of its character n-grams, so that unseen
forms of an insult still count. Every word lies in two overlapping windows, all windows are scored, and a
document's score is a soft maximum of its worst ones. Length alone neither dilutes nor raises it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from kinlake.llm.attention_gru import GruForwardPass, init_parameters
from kinlake.llm.batches import (
    BATCH_BYTES,
    slice_by_size,
    byte_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    release_memory,
    make_batched_text_udf,
)
from kinlake.llm.documents import sample_by_hash, text_or_empty
from kinlake.llm.learning import (
    Adam,
    Parameters,
    fit_on_sample,
    log_sum_exp,
    sigmoid,
    softmax,
    scatter_add_rows,
)
from kinlake.llm.shingles import SimilarityConfig
from kinlake.llm.telling_words import (
    LogOddsLexicon,
    extract_char_ngrams,
    compute_feature_stats,
    tokenize_words,
)
from kinlake.runtime import materialize

SAMPLE_ROWS_PER_CLASS = 3000
SAMPLE_BYTES = 24 << 20

STRIDE = 32
TOP_K_WINDOWS = 6
POOLING_TEMPERATURE = 4.0
WINDOW_BATCH_SIZE = 512
EMBEDDING, UNITS = 4, 8
PASSES = 3
STEPS_PER_PASS = 120
BATCH_DOCUMENTS = 32
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """The words and character n-grams that have an embedding, and all weights."""

    words: list[str]
    grams: np.ndarray
    parameters: Parameters

    def score(self, text: Column | str) -> Column:
        """The probability that a text is toxic. A null text is scored as the empty one."""

        def compute(texts: pa.Array) -> pa.Array:
            logits, _ = _Windows(self, texts).worst()
            return pa.array(sigmoid(_pool_window_logits(logits).astype(np.float64)))

        return (
            make_batched_text_udf(compute, "double")(text)
            if self.parameters
            else lit(0.0)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    max_bytes: int = SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the model to whole texts: at most ``rows_per_class`` toxic and clean ones, and ``max_bytes`` in all.

    Labels with a null or an unknown id are ignored, and of conflicting ones the toxic one counts. If a class
    has no example, or no word or n-gram tells the classes apart, the model scores every text 0.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    verdicts = labels.groupBy(col(id_column).alias("id")).agg(
        F.max(label_column).cast("boolean").alias("toxic")
    )
    verdicts = materialize(verdicts.dropna().join(texts.select("id").distinct(), "id"))
    toxic, clean = verdicts.agg(count_if("toxic"), count_if(~col("toxic"))).first()

    first, second = (
        sample_by_hash(verdicts.filter(side), "id", rows_per_class)
        for side in ("toxic", "NOT toxic")
    )
    examples = materialize(texts.join(broadcast(first.union(second)), "id").drop("id"))
    prior = log((toxic + 1) / (clean + 1))
    return ToxicityModel(
        **fit_on_sample(
            examples, lambda sample: _fit(sample, prior), 2 * rows_per_class, max_bytes
        )
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id and ``score`` from 0 to 1, which depends on its text alone. Nothing is shuffled.

    A null or empty text scores as one without any telling word. Every input row gives one row, also if it is
    repeated or its id is null; other columns are ignored.
    """
    return docs.select(id_column, model.score(text_column).alias("score"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """The rows that score below ``threshold``, unchanged and with all their columns."""
    return docs.filter(model.score(text_column) < threshold)


@dataclass(frozen=True)
class _Spellings:
    """The embeddings of distinct words: each word's row, 0 if it has none, and the rows of its known n-grams."""

    word_rows: np.ndarray
    gram_owners: np.ndarray
    gram_rows: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, model: ToxicityModel) -> Self:
        """Word 0 is padding, and the vocabulary follows."""
        found = [
            (owner, _lookup_indices(grams, model.grams))
            for owner, grams in extract_char_ngrams(vocabulary)
        ]
        return cls(
            np.append(0, _lookup_indices(vocabulary, model.words) + 1),
            np.concatenate([owner[rows >= 0] + 1 for owner, rows in found]),
            np.concatenate([rows[rows >= 0] for _, rows in found]),
        )

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> tuple[Self, np.ndarray]:
        """The words of all parts, and the number at which each part starts."""
        firsts = lengths_to_offsets([len(part.word_rows) for part in parts])[
            :-1
        ].astype(np.int32)
        return (
            cls(
                np.concatenate([part.word_rows for part in parts]),
                np.concatenate(
                    [
                        part.gram_owners + first
                        for part, first in zip(parts, firsts, strict=True)
                    ]
                ),
                np.concatenate([part.gram_rows for part in parts]),
            ),
            firsts,
        )

    def only(self, words: np.ndarray) -> "_Spellings":
        """The given words, which must be sorted, numbered anew."""
        used = np.isin(self.gram_owners, words, kind="table")
        return _Spellings(
            self.word_rows[words],
            np.searchsorted(words, self.gram_owners[used]),
            self.gram_rows[used],
        )

    def table(self, parameters: Parameters) -> np.ndarray:
        """The network's input for each word."""
        grams = parameters["grams"][self.gram_rows] * self._gram_shares()
        return np.hstack(
            [
                parameters["words"][self.word_rows],
                scatter_add_rows(self.gram_owners, grams, len(self.word_rows)),
            ]
        )

    def gradients(self, d_table: np.ndarray, parameters: Parameters) -> Parameters:
        """Pass a loss's derivative by the table on to the embeddings."""
        d_grams = d_table[self.gram_owners, EMBEDDING:] * self._gram_shares()
        return {
            "words": scatter_add_rows(
                self.word_rows, d_table[:, :EMBEDDING], len(parameters["words"])
            ),
            "grams": scatter_add_rows(
                self.gram_rows, d_grams, len(parameters["grams"])
            ),
        }

    def _gram_shares(self) -> np.ndarray:
        return (np.bincount(self.gram_owners)[self.gram_owners, None] ** -0.5).astype(
            np.float32
        )


class _Windows:
    """A batch of texts as overlapping windows of word numbers, with the ``spellings`` that those stand for."""

    def __init__(self, model: ToxicityModel, texts: pa.Array):
        words = tokenize_words(texts)
        self.spellings = _Spellings.of(words.vocabulary, model)
        self._parameters = model.parameters

        # Texts lie in one stream with padding between them, behind one window that is all padding.
        lengths = np.diff(words.offsets)
        self._counts = -(-lengths // STRIDE) + 1
        self._firsts = lengths_to_offsets(self._counts)
        stream = np.zeros((self._firsts[-1] + 2) * STRIDE, np.int32)
        stream[concat_ranges((self._firsts[:-1] + 2) * STRIDE, lengths)] = words.ids + 1
        self._windows = sliding_window_view(stream, 2 * STRIDE)[::STRIDE]

    def worst(self, by_evidence: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The logits and words of each text's highest-scoring windows, filled up with empty windows.

        ``by_evidence`` adds up the embeddings instead of running a network that is not trained yet.
        """
        table = self.spellings.table(self._parameters)
        parts = np.array_split(
            self._windows, len(self._windows) // WINDOW_BATCH_SIZE + 1
        )
        if by_evidence:
            logits = np.concatenate(
                [table.take(part, axis=0).sum(axis=(1, 2)) for part in parts]
            )
        else:
            logits = np.concatenate(
                [
                    GruForwardPass(self._parameters, _inputs(table, part)).logits
                    for part in parts
                ]
            )
        ranked = 1 + np.lexsort((-logits[1:], lengths_to_segment_ids(self._counts)))
        ranks = np.arange(TOP_K_WINDOWS)
        chosen = ranked.take(self._firsts[:-1, None] + ranks, mode="clip") * (
            ranks < self._counts[:, None]
        )
        return logits[chosen], self._windows[chosen]


def _inputs(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(table.take(windows.T, axis=0).mT)


def _pool_window_logits(window_logits: np.ndarray) -> np.ndarray:
    return POOLING_TEMPERATURE * (
        log_sum_exp(window_logits / POOLING_TEMPERATURE, axis=1)[:, 0]
        - log(TOP_K_WINDOWS)
    )


def _lookup_indices(
    values: pa.Array | np.ndarray, known: list[str] | np.ndarray
) -> np.ndarray:
    return pc.index_in(values, pa.array(known)).fill_null(-1).to_numpy()


def _fit(sample: pa.Table, prior: float) -> dict[str, Any]:
    """Labels belong to documents, so training alternates: find each document's worst windows, then learn on those."""
    originals = _deduplicate_sample(sample)
    toxic = sample["toxic"].to_numpy()[originals]

    def parts() -> Iterator[tuple[pa.Array, np.ndarray]]:
        for part in slice_by_size(byte_lengths(sample["text"])[originals], BATCH_BYTES):
            rows = originals[part]
            yield sample["text"][rows[0] : rows[-1] + 1].combine_chunks().take(
                rows - rows[0]
            ), toxic[part]

    evidence = (
        compute_feature_stats(parts()) if toxic.any() and not toxic.all() else None
    )
    release_memory()
    if not evidence or not (evidence.words or evidence.grams):
        return vars(ToxicityModel([], np.empty(0, np.uint64), {}))

    random = np.random.default_rng(0)
    model = _initialize_model(evidence, random)
    batches = [_Windows(model, texts) for texts, _ in parts()]
    spellings, firsts = _Spellings.joined([batch.spellings for batch in batches])
    optimizer = Adam(model.parameters, LEARNING_RATE, PASSES * STEPS_PER_PASS)
    classes = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    for number in range(PASSES):
        found = [batch.worst(by_evidence=number == 0)[1] for batch in batches]
        worst = np.concatenate(
            [windows + first for windows, first in zip(found, firsts, strict=True)]
        )
        for _ in range(STEPS_PER_PASS):
            chosen = np.concatenate(
                [random.choice(members, BATCH_DOCUMENTS // 2) for members in classes]
            )
            optimizer.step(
                _compute_gradients(
                    model.parameters, spellings, worst[chosen], toxic[chosen], prior
                )
            )
    return vars(model)


def _compute_gradients(
    parameters: Parameters,
    spellings: _Spellings,
    windows: np.ndarray,
    toxic: np.ndarray,
    prior: float,
) -> Parameters:
    """Of the cross-entropy. Both classes are drawn equally often; the ``prior`` log odds restore their true shares."""
    distinct, words = np.unique(windows.reshape(-1, 2 * STRIDE), return_inverse=True)
    spellings = spellings.only(distinct)
    network = GruForwardPass(parameters, _inputs(spellings.table(parameters), words))
    logits = network.logits.reshape(len(toxic), TOP_K_WINDOWS)
    errors = (sigmoid(_pool_window_logits(logits) - prior) - toxic) / len(toxic)
    gradients, d_inputs = network.gradients(
        (errors[:, None] * softmax(logits / POOLING_TEMPERATURE, axis=1)).ravel()
    )
    d_table = scatter_add_rows(
        words.T.ravel(), d_inputs.mT.reshape(-1, 2 * EMBEDDING), len(distinct)
    )
    return gradients | spellings.gradients(d_table, parameters)


def _deduplicate_sample(sample: pa.Table) -> np.ndarray:
    """The rows that resemble no earlier one, or every rare word of a much copied toxic text would seem an insult."""
    seen: dict[bool, set[int]] = {True: set(), False: set()}
    toxic, originals = sample["toxic"].to_pylist(), []
    for part in slice_by_size(byte_lengths(sample["text"]), BATCH_BYTES):
        sketches = SimilarityConfig(shingle_words=2).sketches(
            sample["text"][part].combine_chunks()
        )
        for row, halves in enumerate(sketches.field("halves").to_pylist(), part.start):
            if len(seen[toxic[row]].intersection(halves)) < 2:
                seen[toxic[row]].update(halves)
                originals.append(row)
    return np.array(originals, np.int64)


def _initialize_model(
    evidence: LogOddsLexicon, random: np.random.Generator
) -> ToxicityModel:
    """Only common and telling features get an embedding, which starts from their evidence; rare ones would overfit."""
    words = dict.fromkeys(evidence.common_words, 0.0) | evidence.words
    first_unit = np.eye(1, EMBEDDING)
    parameters = init_parameters(random, 2 * EMBEDDING, UNITS) | {
        "words": np.outer([0.0, *words.values()], first_unit / 2).astype(np.float32),
        "grams": np.outer([*evidence.grams.values()], first_unit / 4).astype(
            np.float32
        ),
    }
    return ToxicityModel(
        list(words), np.array(list(evidence.grams), np.uint64), parameters
    )
