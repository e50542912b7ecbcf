"""Sparse document-shingle incidence matrix, pruned of entries that cannot produce a match."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from quadmart.llm.arrays import (
    GOLDEN,
    VectorizedHashMap,
    lengths_to_offsets,
    run_starts,
    expand_runs,
)
from quadmart.llm.frames import most_frequent
from quadmart.llm.shards import BLOCK_SCHEMA, Shards
from quadmart.llm.texts import Words, iter_chunks
from quadmart.runtime.scratch import Scratch

_BYTES_PER_WORD = 6
_SAMPLED_ONE_IN = 64
_HOT_SAMPLE_THRESHOLD = 16
_MAX_HOT_SHINGLES = 1_000_000
_UNSHARED = 0


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each shingle of ``width`` words.

    A non-blank text with fewer words produces a single, shorter shingle.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = np.insert(words.hashes(), np.repeat(words.first[1:], width - 1), 0)
    rolling_hashes = word_hashes.copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN
        rolling_hashes[:-offset] += word_hashes[offset:]
    row, pos = expand_runs(np.maximum(words.counts - width + 1, words.counts > 0))
    return row, rolling_hashes[words.first[row] + row * (width - 1) + pos]


def build_incidence_rows(
    documents: DataFrame, width: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``columns`` for each document that has shingles.

    ``columns`` holds the sorted column IDs of the document's shared shingles; IDs increase with
    shingle frequency. It is empty if the fraction of the document's shingles shared with the rest
    of the corpus is below ``threshold``.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    hot_shingles, frequencies, num_words = _estimate_shingle_stats(
        texts, width, scratch
    )
    shards = Shards.holding(documents.sparkSession, num_words)
    hot_columns = VectorizedHashMap(
        hot_shingles, _assign_column_ids(frequencies, shards.count), default=_UNSHARED
    )

    def shard_by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shard entries by shingle. Hot shingles already have IDs, so are salted by document."""
        for chunk in iter_chunks(batches):
            row, shingle = shingle_hashes(chunk["text"], width)
            doc_id = chunk["doc_id"].to_numpy()[row]
            salt = np.where(hot_columns[shingle] == _UNSHARED, 0, doc_id)
            yield shards.deal(shards.of(shingle + salt), doc_id, shingle)

    def shard_by_document(
        shard: int, doc_id: np.ndarray, shingle: np.ndarray
    ) -> pa.RecordBatch:
        """Reshard shared entries by document. Unshared entries only add to its shingle count."""
        (row, ids), (column, shingles) = pd.factorize(doc_id), pd.factorize(shingle)
        coords = np.sort(row << 32 | column)
        coords = coords[run_starts(coords)]
        row, column = coords >> 32, coords & 0xFFFFFFFF
        doc_freqs = np.bincount(column)
        column_ids = hot_columns[shingles]
        needs_id = (doc_freqs > 1) & (column_ids == _UNSHARED)
        column_ids[needs_id] = _assign_column_ids(
            doc_freqs[needs_id], shard, order_by=shingles[needs_id]
        )

        column_id = column_ids[column]
        is_shared = column_id != _UNSHARED
        entry_doc_id = np.concatenate([ids, ids[row[is_shared]]])
        column_id = np.concatenate([np.full_like(ids, _UNSHARED), column_id[is_shared]])
        counts = np.zeros_like(entry_doc_id)
        counts[: len(ids)] = np.bincount(row)
        return shards.deal(shards.of(entry_doc_id), entry_doc_id, column_id, counts)

    def assemble_rows(
        _: int, doc_id: np.ndarray, column_id: np.ndarray, counts: np.ndarray
    ):
        row, ids = pd.factorize(doc_id)
        n_shingles = np.bincount(row, counts).astype(np.int64)
        is_shared = column_id != _UNSHARED
        n_shared = np.bincount(row[is_shared], minlength=len(ids))
        n_shared[
            n_shared * threshold.denominator < n_shingles * threshold.numerator
        ] = 0
        keep_mask = is_shared & (n_shared[row] > 0)
        row = row[keep_mask]
        column_id = column_id[keep_mask]
        columns = pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared), column_id[np.lexsort((column_id, row))]
        )
        return pa.record_batch(
            {"doc_id": ids, "n_shingles": n_shingles, "columns": columns}
        )

    entries = shards.apply(
        texts.mapInArrow(shard_by_shingle, BLOCK_SCHEMA),
        shard_by_document,
        BLOCK_SCHEMA,
    )
    return shards.apply(
        entries, assemble_rows, "doc_id long, n_shingles long, columns array<long>"
    )


def _assign_column_ids(
    frequencies: np.ndarray, shard: int, order_by: np.ndarray | None = None
) -> np.ndarray:
    """Assign unique column IDs with log frequency in the high bits, stable across task retries."""
    rank = (
        np.arange(len(frequencies))
        if order_by is None
        else np.argsort(np.argsort(order_by))
    )
    return (4 * np.log2(frequencies)).astype(np.int64) << 55 | shard << 28 | rank


def _estimate_shingle_stats(
    texts: DataFrame, width: int, scratch: Scratch
) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimate the hot shingles, their frequencies and the total word count.

    The estimates only affect how work is distributed. Any column order produces the same matches.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle, count = np.unique(
                shingle_hashes(chunk["text"], width)[1], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingle[count > 1], "count": count[count > 1]}
            )

    observation = Observation()
    sample = texts.observe(
        observation, F.sum(octet_length("text")).alias("bytes")
    ).where(pmod(xxhash64("doc_id"), lit(_SAMPLED_ONE_IN)) == 0)
    partial_counts = scratch.keep(
        sample.mapInArrow(count_repeated_shingles, "shingle long, count long")
    )
    counts = partial_counts.groupBy("shingle").agg(
        F.sum("count").alias("count"), lit(0).alias("corpus")
    )
    frequent = counts.where(col("count") >= _HOT_SAMPLE_THRESHOLD)
    hot_shingles = most_frequent(frequent, _MAX_HOT_SHINGLES, by="corpus")
    num_words = (observation.get["bytes"] or 0) / _BYTES_PER_WORD
    return (
        hot_shingles["shingle"].to_numpy(),
        hot_shingles["count"].to_numpy() * _SAMPLED_ONE_IN,
        num_words,
    )
