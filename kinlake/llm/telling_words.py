"""Extract word and character n-gram features from texts, and select those that predict toxicity."""

from collections.abc import Iterable, Iterator
from string import punctuation
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinlake.llm.batches import (
    EncodedWords,
    from_utf8_bytes,
    lengths_to_segment_ids,
    concat_ranges,
    release_memory,
    split_words,
    to_utf8_bytes,
)

NGRAM_BYTE_LENGTHS = range(4, 9)
MOST_PER_KIND, COMMON_WORDS = 8192, 64
MIN_EVIDENCE = 1.5
MIN_SURPRISE = 10.0
PRIOR_USES = 6
TALLIES_AT_ONCE = 8
WORDS_AT_ONCE = 20_000
GRAM_BUCKETS = 2_999_999

PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(punctuation.encode(), b" " * len(punctuation)), np.uint8
)


class LogOddsLexicon(NamedTuple):
    """Smoothed log odds of the selected ``words`` and ``grams``, plus the ``common_words`` used as context."""

    words: dict[str, float]
    grams: dict[int, float]
    common_words: list[str]


def tokenize_words(texts: pa.Array) -> EncodedWords:
    """Lowercase the texts and split them into words on whitespace and ASCII punctuation."""
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts))
    return split_words(from_utf8_bytes(PUNCTUATION_TO_SPACE[data], offsets))


def extract_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word indices and packed bytes of the space-padded words' n-grams."""
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise(empty, words, empty, space)
    )
    word_indices = lengths_to_segment_ids(np.diff(offsets))
    byte_positions = concat_ranges(0, np.diff(offsets))
    packed = np.zeros(len(data), np.uint64)
    for size in range(1, NGRAM_BYTE_LENGTHS.stop):
        packed = np.roll(packed, 1) << 8 | data
        if size in NGRAM_BYTE_LENGTHS:
            is_within_word = byte_positions >= size - 1
            yield word_indices[is_within_word], packed[is_within_word]


def compute_feature_stats(
    batches: Iterable[tuple[pa.Array, np.ndarray]],
) -> LogOddsLexicon:
    """Build a log-odds lexicon from batches of texts and labels, counting each word once per text."""
    partial_counts = []
    for texts, labels in batches:
        words = tokenize_words(texts)
        vocab_size = max(len(words.vocabulary), 1)
        doc_word_keys = pc.unique(
            lengths_to_segment_ids(np.diff(words.offsets)) * vocab_size + words.ids
        ).to_numpy()
        is_toxic = labels[doc_word_keys // vocab_size]
        features = words.vocabulary.take(doc_word_keys % vocab_size)
        partial_counts.append(
            _sum_counts(
                pa.table({"feature": features, "toxic": is_toxic, "clean": ~is_toxic})
            )
        )
        if len(partial_counts) == TALLIES_AT_ONCE:
            partial_counts = [_sum_counts(pa.concat_tables(partial_counts))]
    counts = _sum_counts(pa.concat_tables(partial_counts))
    partial_counts.clear()
    release_memory()
    toxic_total, clean_total = (
        int(counts[name].to_numpy().sum()) + 1 for name in ("toxic", "clean")
    )
    toxic_prior = toxic_total / (toxic_total + clean_total)

    common_words = counts.sort_by([("clean", "descending"), ("feature", "ascending")])[
        "feature"
    ][:COMMON_WORDS]
    return LogOddsLexicon(
        _select_toxic_features(counts, toxic_prior),
        _select_toxic_features(
            _count_candidate_ngrams(counts, toxic_prior), toxic_prior
        ),
        common_words.to_pylist(),
    )


def _count_candidate_ngrams(word_counts: pa.Table, toxic_prior: float) -> pa.Table:
    """Count only the n-grams whose hash bucket skews toxic; counting all of them would take far more memory."""

    def iter_ngram_batches() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in word_counts.to_batches(WORDS_AT_ONCE) or [
            pa.RecordBatch.from_pylist([], word_counts.schema)
        ]:
            for word_indices, packed in extract_char_ngrams(batch["feature"]):
                counts = batch.drop_columns("feature").take(word_indices)
                yield counts.append_column("feature", pa.array(packed)), (
                    packed % GRAM_BUCKETS
                ).view(np.int64)

    bucket_counts = {
        name: np.zeros(GRAM_BUCKETS, np.float32) for name in ("toxic", "clean")
    }
    for ngrams, buckets in iter_ngram_batches():
        for name, totals in bucket_counts.items():
            np.add.at(totals, buckets, ngrams[name].to_numpy().astype(np.float32))
    is_candidate = (
        _smoothed_log_ratio(*bucket_counts.values(), toxic_prior) >= MIN_EVIDENCE / 2
    )
    return _sum_counts(
        pa.Table.from_batches(
            ngrams.filter(is_candidate[buckets])
            for ngrams, buckets in iter_ngram_batches()
        )
    )


def _smoothed_log_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_prior: float
) -> np.ndarray:
    return np.log(
        (n_toxic / toxic_prior + PRIOR_USES)
        / (n_clean / (1 - toxic_prior) + PRIOR_USES)
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    summed = counts.group_by("feature", use_threads=False).aggregate(
        [("toxic", "sum"), ("clean", "sum")]
    )
    return summed.rename_columns({"toxic_sum": "toxic", "clean_sum": "clean"})


def _select_toxic_features(counts: pa.Table, toxic_prior: float) -> dict[Any, float]:
    """Return the log odds of features significantly overrepresented in toxic texts relative to ``toxic_prior``."""
    n_toxic, n_clean = (
        counts[name].to_numpy().astype(np.float32) for name in ("toxic", "clean")
    )
    log_odds = _smoothed_log_ratio(n_toxic, n_clean, toxic_prior)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (prior * (n_toxic + n_clean)))
        for observed, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    selected = np.flatnonzero(
        (log_odds >= MIN_EVIDENCE) & (log_likelihood_ratio >= MIN_SURPRISE)
    )
    selected = selected[
        np.argsort(-log_likelihood_ratio[selected], kind="stable")[:MOST_PER_KIND]
    ]
    return dict(
        zip(
            counts["feature"].take(selected).to_pylist(),
            log_odds[selected].tolist(),
            strict=True,
        )
    )
