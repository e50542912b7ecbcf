"""Score word spellings with per-language byte bigram models fitted on out-of-vocabulary words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadmart.llm.arrays import (
    VectorizedHashMap,
    lengths_to_offsets,
    iter_partial_counts,
    expand_runs,
)
from quadmart.llm.texts import Words, iter_chunks
from quadmart.llm.vocabulary import Vocabulary

# Costs are shuffled with their words, so they are quantised coarsely to compress well.
STEPS_PER_BIT = 4


class Spelling:
    """A per-language byte bigram model built from bigram counts.

    Each key in ``bigrams`` is packed as ``language_id << 16 | first_byte << 8 | second_byte``.
    """

    def __init__(self, num_languages: int, bigrams: np.ndarray, counts: np.ndarray):
        counts_by_bigram = VectorizedHashMap(bigrams, counts)
        self._steps = np.empty((num_languages, 256, 256), np.uint8)
        for language_id in range(num_languages):
            count_matrix = counts_by_bigram[
                language_id << 16 | np.arange(1 << 16)
            ].reshape(256, 256)
            probability = (count_matrix + 1 / 256) / (
                count_matrix.sum(axis=1, keepdims=True) + 1
            )
            self._steps[language_id] = np.rint(-np.log2(probability) * STEPS_PER_BIT)

    @classmethod
    def fit(cls, documents_df: DataFrame, vocabulary: Vocabulary) -> "Spelling":
        """Fit the model on out-of-vocabulary words, which are the best proxy for unseen words."""

        def extract_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
            words, language_ids, _, is_oov = vocabulary.identify(chunk)
            oov_indices = np.flatnonzero(is_oov)
            return _byte_pairs(
                words, oov_indices, np.repeat(language_ids, words.counts)[oov_indices]
            )[0]

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bigrams, counts in iter_partial_counts(
                map(extract_bigrams, iter_chunks(batches))
            ):
                yield pa.record_batch({"pair": bigrams, "count": counts})

        partial_counts_df = documents_df.mapInArrow(
            count_bigrams, "pair long, count long"
        )
        totals = partial_counts_df.groupBy("pair").sum("count").toArrow()
        return cls(
            len(vocabulary.languages), *(column.to_numpy() for column in totals.columns)
        )

    def costs(
        self, words: Words, word_indices: np.ndarray, language_ids: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-probability of each selected word, including its trailing space.

        Costs are in units of ``1 / STEPS_PER_BIT`` bits.
        """
        bigrams, offsets = _byte_pairs(words, word_indices, language_ids)
        return np.diff(lengths_to_offsets(self._steps.take(bigrams))[offsets])


def _byte_pairs(
    words: Words, word_indices: np.ndarray, language_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bigram keys of the selected words, padded with spaces, and per-word offsets."""
    lengths = words.ends[word_indices] - words.starts[word_indices]
    run_indices, positions = expand_runs(lengths)
    word_bytes = words.data[words.starts[word_indices][run_indices] + positions]
    word_bytes = np.insert(word_bytes, np.cumsum(lengths), ord(" ")).astype(np.int64)
    bigrams = (
        np.repeat(language_ids, lengths + 1) << 16
        | np.roll(word_bytes, 1) << 8
        | word_bytes
    )
    return bigrams, lengths_to_offsets(lengths + 1)
