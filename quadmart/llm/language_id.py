"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer context. Escapes use method C (Moffat, 1990), excluding
bytes already ruled out by a longer context. The model is static, so a text's code length is the
sum of its per-byte costs. The predicted language is the one with the shortest code length.

Each tree node is a byte string packed into an integer, with one 9-bit digit (the byte value plus
one) per byte. Dropping the last digit gives its context, and dropping the first gives its suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from quadmart.llm.arrays import VectorizedHashMap, iter_partial_counts
from quadmart.llm.frames import (
    collect_languages,
    most_frequent,
    sanitize_text,
    workspace,
)
from quadmart.llm.texts import iter_chunks, text_bytes, make_text_udf

UNDETERMINED = "und"

_DIGIT_BITS = 9
_HIGHEST_ORDER = 5
_LANGUAGE_SHIFT = _DIGIT_BITS * (_HIGHEST_ORDER + 1)
_SUFFIX_MASKS = (1 << _DIGIT_BITS * np.arange(_HIGHEST_ORDER + 2)) - 1


class ContextTree:
    """PPM model for one language, storing each context's byte and escape costs in bits."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        contexts, context_idx = np.unique(nodes >> _DIGIT_BITS, return_inverse=True)
        escape_counts = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts) + escape_counts

        # Any byte that follows a context also follows its suffix, so an escape always excludes the
        # same bytes there, and the renormalization can be included in the escape cost. Escaping
        # from the root falls back to a uniform distribution, where every byte has a count of 1.
        suffix_counts = np.where(
            nodes >> _DIGIT_BITS, VectorizedHashMap(nodes, counts)[_suffix(nodes)], 1
        )
        suffix_totals = np.where(
            contexts, VectorizedHashMap(contexts, totals)[_suffix(contexts)], 256
        )
        remaining_mass = (
            np.maximum(suffix_totals - np.bincount(context_idx, suffix_counts), 1)
            / suffix_totals
        )
        self._hit = VectorizedHashMap(
            nodes, np.log2(totals[context_idx] / counts), default=np.nan
        )
        self._escape = VectorizedHashMap(
            contexts, np.log2(totals / escape_counts * remaining_mass)
        )

    def bits(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each window's last byte, given up to ``order`` preceding bytes."""
        bits = np.full(len(windows), 8.0)
        for length in range(order + 1):
            nodes = windows & _SUFFIX_MASKS[length + 1]
            hit_bits = self._hit[nodes]
            higher_order_bits = np.where(
                np.isnan(hit_bits), bits + self._escape[nodes >> _DIGIT_BITS], hit_bits
            )
            bits = np.where(nodes > _SUFFIX_MASKS[length], higher_order_bits, bits)
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, documents: DataFrame, *, order: int = 3, max_nodes: int = 2_000_000
    ) -> "LanguageIdentifier":
        """Fit on contexts of up to ``order`` bytes from every ``text`` with a non-null ``lang``.

        ``max_nodes`` limits the size of the model sent to tasks and is split evenly across
        languages. Trees that exceed their limit are pruned by dropping the least frequent nodes.
        """
        if not 0 <= order <= _HIGHEST_ORDER:
            raise ValueError(f"order must be from 0 to {_HIGHEST_ORDER}")
        labelled = documents.where(col("lang").isNotNull()).select("lang", "text")
        languages = collect_languages(labelled)

        def build_window_keys(chunk: pa.RecordBatch) -> np.ndarray:
            windows, offsets = _context_windows(chunk["text"], order)
            lang_ids = (
                pc.index_in(chunk["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            return windows | np.repeat(lang_ids << _LANGUAGE_SHIFT, np.diff(offsets))

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, counts in iter_partial_counts(
                map(build_window_keys, iter_chunks(batches))
            ):
                columns = [keys >> _LANGUAGE_SHIFT, keys & _SUFFIX_MASKS[-1], counts]
                yield pa.record_batch(columns, ["language", "window", "count"])

        suffixes = [
            col("window").bitwiseAND(int(mask)) for mask in _SUFFIX_MASKS[1 : order + 2]
        ]
        counts = (
            labelled.mapInArrow(count_windows, "language long, window long, count long")
            .withColumn("node", explode(array_distinct(array(*suffixes))))
            .groupBy("language", "node")
            .agg(F.sum("count").alias("count"))
        )
        with workspace(documents.sparkSession) as scratch:
            nodes_per_language = max_nodes // max(len(languages), 1)
            top_nodes = most_frequent(
                scratch.keep(counts), nodes_per_language, by="language"
            ).to_pandas()
        trees = {
            languages[lang_id]: ContextTree(
                nodes["node"].to_numpy(), nodes["count"].to_numpy()
            )
            for lang_id, nodes in top_nodes.groupby("language")
        }
        return cls(trees, order)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``code_bits``, based only on each row's full text.

        ``code_bits`` is the shortest code length, and ``score`` is that language's posterior
        probability under a uniform prior. Ties resolve to the first language by name. Null texts,
        texts without letters, and all texts when the model is empty get ``und``, a score of 0 and
        null ``code_bits``. Duplicate rows get the same prediction, and empty input returns an empty
        DataFrame. Existing columns with the output names are overwritten, and all others are
        preserved, including nulls.
        """
        fields = {"lang_pred": "string", "score": "double", "code_bits": "double"}
        schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
        prediction = make_text_udf(self._answers, schema)(sanitize_text())
        return documents.withColumns({name: prediction[name] for name in fields})

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        windows, offsets = _context_windows(texts, self.order)
        window_idx, unique_windows = pd.factorize(windows, size_hint=1 << 16)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        for lang_idx, tree in enumerate(self.trees.values()):
            bits = tree.bits(unique_windows, self.order)
            lengths[non_empty_rows, lang_idx] = np.add.reduceat(
                bits[window_idx], offsets[non_empty_rows]
            )
        return lengths

    def _answers(self, texts: pa.Array) -> pa.Array:
        lengths = np.column_stack(
            [self.code_lengths(texts), np.full(len(texts), np.inf)]
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letters & bool(self.trees)
        min_lengths = lengths.min(axis=1)
        score = np.zeros(len(texts))
        score[is_classifiable] = 1 / np.exp2(
            min_lengths[is_classifiable, None] - lengths[is_classifiable]
        ).sum(axis=1)
        best_idx = np.where(is_classifiable, lengths.argmin(axis=1), len(self.trees))
        labels = pc.take([*self.trees, UNDETERMINED], best_idx)
        columns = [labels, score, pa.array(min_lengths, mask=~is_classifiable)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "code_bits"])


def _context_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with up to ``order`` preceding bytes from the same text.

    Return the packed windows and the text offsets.
    """
    data, offsets = text_bytes(texts)
    windows = data.astype(np.int64) + 1
    for _ in range(order):
        windows[1:] |= windows[:-1] << _DIGIT_BITS
    for position in range(order):
        prefix_idx = offsets[:-1][np.diff(offsets) > position] + position
        windows[prefix_idx] &= _SUFFIX_MASKS[position + 1]
    return windows, offsets


def _suffix(nodes: np.ndarray) -> np.ndarray:
    """Drop the first byte of each node."""
    return (
        nodes & _SUFFIX_MASKS[np.maximum(np.searchsorted(_SUFFIX_MASKS, nodes) - 1, 0)]
    )
