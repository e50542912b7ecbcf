"""A closed vocabulary per language: frequent words get their own id, others a word-shape id.

A word shape encodes length, case, trailing punctuation, character classes, and whether the word
repeats the previous one. A language model therefore assigns a low cost to ordinary
out-of-vocabulary words, while all-caps words, symbol runs and repeated words map to tokens that
are rare in clean text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from quadmart.llm.arrays import VectorizedHashMap, iter_partial_counts, expand_runs
from quadmart.llm.frames import (
    MAX_LANGUAGES,
    collect_languages,
    most_frequent,
    workspace,
)
from quadmart.llm.texts import Words, iter_chunks

TOKEN_BITS = 16
BOUNDARY = 0

_NUM_SHAPES = 1 << 10
_FIRST_WORD_ID = BOUNDARY + 1 + _NUM_SHAPES
_MIN_COUNT = 3


def _byte_table(values: dict[str, int]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for characters, value in values.items():
        table[list(characters.encode())] = value
    return table


_CHAR_CLASS = _byte_table(
    {ascii_lowercase: 1, ascii_uppercase: 2, digits: 4, punctuation: 8, ".,": 0}
)
_CAPITAL = _byte_table({ascii_uppercase: 1})
_TRAILING_PUNCTUATION = _byte_table({punctuation: 3, ".": 1, ",": 2})


@dataclass(frozen=True)
class Vocabulary:
    """Token ids for the words of ``languages``. ``sizes`` holds the number of ids per language."""

    languages: list[str]
    sizes: np.ndarray
    word_ids: VectorizedHashMap

    @classmethod
    def fit(cls, documents_df: DataFrame, words_per_language: int) -> "Vocabulary":
        """Select the most frequent words in ``text`` for each ``lang``, which must be non-null."""
        if not 0 <= words_per_language <= (1 << TOKEN_BITS) - _FIRST_WORD_ID:
            raise ValueError(
                f"at most {(1 << TOKEN_BITS) - _FIRST_WORD_ID} words fit a vocabulary"
            )
        languages = collect_languages(documents_df)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key_batches = (
                _word_keys(
                    Words(chunk["text"]), _language_indices(chunk["lang"], languages)
                )
                for chunk in iter_chunks(batches)
            )
            for keys, counts in iter_partial_counts(key_batches):
                yield pa.record_batch({"word": keys, "count": counts})

        counts_df = (
            documents_df.select("lang", "text")
            .mapInArrow(count_words, "word long, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= _MIN_COUNT)
            .withColumn("language", pmod("word", lit(MAX_LANGUAGES)))
        )
        with workspace(documents_df.sparkSession) as scratch:
            top_words = most_frequent(
                scratch.keep(counts_df), words_per_language, by="language"
            )
        language_ids, keys, counts = (
            top_words[name].to_numpy() for name in ("language", "word", "count")
        )
        sizes = np.bincount(language_ids, minlength=len(languages))
        ids = VectorizedHashMap(
            keys[np.lexsort((keys, -counts, language_ids))],
            _FIRST_WORD_ID + expand_runs(sizes)[1],
        )
        return cls(languages, _FIRST_WORD_ID + sizes, ids)

    def encode(
        self, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language id and word count, and the token ids of all words."""
        words = Words(chunk["text"])
        language_ids = _language_indices(chunk["lang"], self.languages)
        keys = _word_keys(words, language_ids)
        is_repeat = np.zeros(len(keys) + 1, dtype=bool)
        is_repeat[1:-1] = keys[1:] == keys[:-1]
        is_repeat[words.first] = False
        ids = self.word_ids[keys]
        is_repeat = is_repeat[:-1]
        shape_ids = BOUNDARY + 1 + _word_shapes(words, is_repeat)
        return (
            language_ids,
            words.counts,
            np.where((ids > 0) & ~is_repeat, ids, shape_ids),
        )

    def identify(
        self, chunk: pa.RecordBatch
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, per-text language ids, per-word codes and an out-of-vocabulary mask.

        A code identifies a word by its token id, which compresses well, falling back to its hash.
        """
        words = Words(chunk["text"])
        language_ids = _language_indices(chunk["lang"], self.languages)
        keys = _word_keys(words, language_ids)
        ids = self.word_ids[keys]
        codes = np.where(
            ids > 0, token_codes(np.repeat(language_ids, words.counts), ids), keys
        )
        return words, language_ids, codes, ids == 0


def token_codes(language_ids: np.ndarray, token_ids: np.ndarray | int) -> np.ndarray:
    """Pack each token id with its language id in the low bits."""
    return token_ids * MAX_LANGUAGES + language_ids


def _language_indices(lang: pa.Array, languages: list[str]) -> np.ndarray:
    return pc.index_in(lang, pa.array(languages, lang.type)).to_numpy().astype(np.int64)


def _word_keys(words: Words, language_ids: np.ndarray) -> np.ndarray:
    """Pack each word's hash with its language id in the low bits."""
    return words.hashes() * MAX_LANGUAGES + np.repeat(language_ids, words.counts)


def _word_shapes(words: Words, is_repeat: np.ndarray) -> np.ndarray:
    is_capitalised = _CAPITAL[words.data[words.starts]]
    char_classes = _CHAR_CLASS[words.data]
    char_classes[words.starts[is_capitalised > 0]] = 0
    features = [
        (np.bitwise_or.reduceat(char_classes, words.starts), 16),
        (is_capitalised, 2),
        (is_repeat, 2),
        (_TRAILING_PUNCTUATION[words.data[words.ends - 1]], 4),
        (np.minimum((words.ends - words.starts) >> 2, 3), 4),
    ]
    return np.ravel_multi_index(*zip(*features))
