"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998), one per language.

Trigram and bigram counts grow with the training data, so they stay sharded. To score a corpus, each
trigram is routed to the shard for its context, which has all the counts needed for its probability.
Only the unigram tables and discounts are broadcast, and their size is bounded by the vocabulary.

The trigram ``u v w`` is packed into one integer with 16-bit fields for language, ``v``, ``u`` and
``w``. Lower orders zero the unused fields, so the context is always every field but the last.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from quadmart.llm.arrays import (
    VectorizedHashMap,
    lengths_to_offsets,
    run_starts,
    sum_by_key,
    iter_partial_counts,
    expand_runs,
)
from quadmart.llm.frames import workspace
from quadmart.llm.shards import (
    BLOCK_SCHEMA,
    Shards,
    group_evenly,
    unpack,
    unpack_in_batches,
)
from quadmart.llm.texts import iter_chunks
from quadmart.llm.vocabulary import BOUNDARY, TOKEN_BITS, Vocabulary
from quadmart.operators.frames import union_all
from quadmart.runtime.scratch import materialize

_U = TOKEN_BITS
_V = 2 * TOKEN_BITS
_LANGUAGE = 3 * TOKEN_BITS
_TOKEN_MASK = (1 << TOKEN_BITS) - 1
_BIGRAM_MASK = ~(_TOKEN_MASK << _U)
_UNIGRAM_MASK = _BIGRAM_MASK & ~(_TOKEN_MASK << _V)

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Sum costs as fixed-point integers so that perplexity does not depend on summation order.
UNITS_PER_BIT = 1 << 24
_BYTES_PER_WORD = 6
_TRIGRAMS_PER_TASK = 4_000_000
# Score the corpus in sequential slices so that only one slice's queries are on disk at a time.
_MAX_SLICES_PER_SHUFFLE = 2
_WORDS_PER_SLICE = 16_000_000

Counts = tuple[np.ndarray, np.ndarray]


class _ShardLayout:
    """Skew-aware mapping from n-gram contexts to shards.

    Each token is assigned a shard range proportional to its frequency. The context ``u v`` falls
    within the range of ``v``, at an offset given by the cumulative frequency of ``u``. A hot token
    therefore spans many shards. Its bigrams, at most one per vocabulary token, are replicated to
    all of them.
    """

    def __init__(self, shards: Shards, tokens: np.ndarray, occurrences: np.ndarray):
        boundaries = (
            lengths_to_offsets(occurrences) / (occurrences.sum() + 1) * shards.count
        )
        languages, totals = sum_by_key(tokens >> TOKEN_BITS, occurrences)
        lang_idx = np.searchsorted(languages, tokens >> TOKEN_BITS)
        relative_offsets = (
            lengths_to_offsets(occurrences)[:-1] - lengths_to_offsets(totals)[lang_idx]
        ) / totals[lang_idx]
        self.shards = shards
        self.frequencies = (tokens, occurrences)
        self._start = VectorizedHashMap(tokens, boundaries[:-1])
        self._width = VectorizedHashMap(tokens, np.diff(boundaries))
        self._within = VectorizedHashMap(tokens, relative_offsets)

    def deal_trigrams(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        v = keys >> _V
        u = (v & ~_TOKEN_MASK) | (keys >> _U & _TOKEN_MASK)
        width = self._width[v]
        shard_ids = (self._start[v] + width * self._within[u]).astype(np.int64)
        # Tokens unseen in training have no counts, so they can be routed to any shard.
        shard_ids[width == 0] = self.shards.of(keys[width == 0])
        return self.shards.deal(shard_ids, keys, *columns)

    def deal_bigrams(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        start = self._start[keys >> _V]
        first_shard = start.astype(np.int64)
        last_shard = (start + self._width[keys >> _V]).astype(np.int64)
        bigram_idx, replica_idx = expand_runs(last_shard - first_shard + 1)
        return self.shards.deal(
            first_shard[bigram_idx] + replica_idx, keys[bigram_idx], counts[bigram_idx]
        )


class _NgramTable:
    """Discounted probabilities and backoff weights for one n-gram order.

    The input must include all continuations of every context it contains.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        discount = discounts[keys >> _LANGUAGE, np.minimum(counts, 3) - 1]
        contexts, context_idx = np.unique(keys >> TOKEN_BITS, return_inverse=True)
        totals = np.bincount(context_idx, counts)
        self._own = VectorizedHashMap(keys, (counts - discount) / totals[context_idx])
        self._backoff = VectorizedHashMap(
            contexts, np.bincount(context_idx, discount) / totals, default=1
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        return self._own[keys] + self._backoff[keys >> TOKEN_BITS] * lower_order_probs


@dataclass(frozen=True)
class TrigramModel:
    """Fitted trigram model. ``counts`` stores blocks by ``shard`` and ``order`` until Spark exits."""

    vocabulary: Vocabulary
    layout: _ShardLayout
    counts: DataFrame
    unigrams: Counts
    discounts: dict[int, np.ndarray]

    @classmethod
    def fit(cls, documents: DataFrame, words_per_language: int) -> "TrigramModel":
        """Fit the model by counting all trigrams in ``text`` per ``lang``, which must be non-null."""
        documents = documents.select("lang", "text")
        vocabulary = Vocabulary.fit(documents, words_per_language)
        shards = Shards.holding(
            documents.sparkSession, estimate_corpus_size(documents)[1]
        )

        def partition_by_hash(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return shards.deal(shards.of(keys), keys, counts)

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partial_counts in iter_partial_counts(
                _extract_trigrams(vocabulary, chunk)[1]
                for chunk in iter_chunks(batches)
            ):
                yield partition_by_hash(*partial_counts)

        def count_continuations(keys: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
            return partition_by_hash(
                *np.unique(keys & _BIGRAM_MASK, return_counts=True)
            )

        with workspace(documents.sparkSession) as scratch:
            trigrams = scratch.keep(
                _merge_counts(
                    shards, documents.mapInArrow(count_trigrams, BLOCK_SCHEMA)
                )
            )
            bigrams = scratch.keep(
                _merge_counts(shards, map_blocks(trigrams, count_continuations))
            )
            occurrences, trigram_histogram = _summarise_blocks(
                trigrams, lambda k, c: (k >> _V, c)
            )
            unigrams, bigram_histogram = _summarise_blocks(
                bigrams, lambda k, c: (k & _UNIGRAM_MASK, c > 0)
            )
            layout = _ShardLayout(shards, *occurrences)
            trigram_blocks, bigram_blocks = (
                _merge_counts(shards, map_blocks(blocks, partitioner)).withColumn(
                    "order", lit(order)
                )
                for blocks, partitioner, order in [
                    (trigrams, layout.deal_trigrams, 3),
                    (bigrams, layout.deal_bigrams, 2),
                ]
            )
            counts = materialize(trigram_blocks.union(bigram_blocks))
        histograms = {
            1: _counts_of_counts(*unigrams),
            2: bigram_histogram,
            3: trigram_histogram,
        }
        discounts = {
            n: estimate_discounts(histograms[n], len(vocabulary.languages))
            for n in histograms
        }
        return cls(vocabulary, layout, counts, unigrams, discounts)

    def perplexities(self, documents: DataFrame, key: Column) -> DataFrame:
        """Eagerly compute the ``perplexity`` of all texts grouped by a non-null integer ``key``.

        The end of a text counts as one extra token. Texts without words, or in a language the
        model was not trained on, produce no output row.
        """
        spark = documents.sparkSession
        vocabulary = self.vocabulary
        layout = self.layout

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                row_idx, trigrams, occurrences = _count_per_text(
                    *_extract_trigrams(vocabulary, chunk)
                )
                yield layout.deal_trigrams(
                    trigrams, chunk["key"].to_numpy()[row_idx], occurrences
                )

        slices, n_texts, n_words = split_into_slices(
            documents, key, vocabulary.languages, layout.shards
        )
        # Each text gets one partial cost per shard it queries, so up to one per word.
        result_shards = Shards.holding(
            spark, min(n_words, n_texts * layout.shards.count)
        )
        task_counts = tasks_per_shard(self.counts, layout.shards, n_words)

        def score_slice(corpus_slice: DataFrame) -> DataFrame:
            with workspace(spark):
                queries = layout.shards.route(
                    corpus_slice.mapInArrow(build_queries, BLOCK_SCHEMA)
                )
                costs = answer(
                    queries, self.counts, task_counts, self._scorer(result_shards)
                )
                return materialize(
                    result_shards.apply(
                        costs, add_up_costs, "key long, perplexity double"
                    )
                )

        return union_all(map(score_slice, slices))

    def _scorer(
        self, result_shards: Shards
    ) -> Callable[[pa.Table, pa.Table], pa.Table]:
        vocab_sizes = self.vocabulary.sizes
        unigrams = self.unigrams
        discounts = self.discounts

        def score_queries(queries: pa.Table, counts: pa.Table) -> pa.Table:
            empty = np.empty(0, np.int64)
            counts_by_order = {1: unigrams, 2: (empty, empty), 3: (empty, empty)}
            for order, block in zip(counts["order"].to_pylist(), counts["block"]):
                counts_by_order[order] = unpack([block])
            ngram_tables = [
                _NgramTable(*counts_by_order[order], discounts[order])
                for order in (1, 2, 3)
            ]
            partial_sums = [(empty, empty, empty)]
            for trigrams, key, occurrences in unpack_in_batches(queries["block"]):
                probability = 1 / vocab_sizes[trigrams >> _LANGUAGE]
                for order, mask in zip(ngram_tables, (_UNIGRAM_MASK, _BIGRAM_MASK, -1)):
                    probability = order.interpolate(trigrams & mask, probability)
                cost = (
                    np.rint(-np.log2(probability) * UNITS_PER_BIT).astype(np.int64)
                    * occurrences
                )
                starts = run_starts(key)
                partial_sums.append(
                    (
                        key[starts],
                        *(
                            np.add.reduceat(values, starts)
                            for values in (cost, occurrences)
                        ),
                    )
                )
            key, cost, tokens = map(np.concatenate, zip(*partial_sums))
            return pa.table(
                result_shards.deal(result_shards.of(key), key, cost, tokens)
            )

        return score_queries


def split_into_slices(
    documents: DataFrame, key: Column, languages: list[str], shards: Shards
) -> tuple[list[DataFrame], float, float]:
    """Filter to texts in ``languages`` and hash-partition them into slices by ``key``.

    Return the slices and the estimated numbers of texts and words per slice.
    """
    filtered = documents.filter(col("lang").isin(languages))
    filtered = filtered.select(key.cast("long").alias("key"), "lang", "text")
    n_texts, n_words = estimate_corpus_size(filtered)
    n_slices = min(
        math.ceil((n_words + 1) / _WORDS_PER_SLICE),
        _MAX_SLICES_PER_SHUFFLE * shards.deals,
    )
    slice_id = pmod(xxhash64("key"), lit(n_slices))
    return (
        [filtered.filter(slice_id == i) for i in range(n_slices)],
        n_texts / n_slices,
        n_words / n_slices,
    )


def tasks_per_shard(counts: DataFrame, shards: Shards, n_words: float) -> np.ndarray:
    """Return the number of scoring tasks for each shard, based on its share of the training data."""
    weights = np.zeros(shards.count)
    for shard, total in counts.filter("order = 3").select("shard", "total").collect():
        weights[shard] = total
    return (n_words * weights / max(weights.sum(), 1) // _TRIGRAMS_PER_TASK).astype(
        np.int64
    ) + 1


def answer(
    asked: DataFrame, counts: DataFrame, sharing: np.ndarray, score: Callable
) -> DataFrame:
    """Cogroup the queries in ``asked`` with their shard's ``counts`` and apply ``score``.

    ``sharing`` is the number of tasks per shard. A shard's counts are replicated to each of its tasks.
    """
    task_offsets = lengths_to_offsets(sharing)
    start, end = (
        get(lit(task_offsets), (col("shard") + step).cast("int")) for step in (0, 1)
    )
    grouped_queries = group_evenly(
        asked, start + spark_partition_id() % (end - start), int(task_offsets[-1])
    )
    replicated_counts = counts.withColumn("task", explode(sequence(start, end - 1)))
    grouped_counts = group_evenly(replicated_counts, col("task"), int(task_offsets[-1]))
    return grouped_queries.cogroup(grouped_counts).applyInArrow(score, BLOCK_SCHEMA)


def estimate_corpus_size(documents: DataFrame) -> tuple[int, float]:
    n_texts, n_bytes = documents.agg(F.count("*"), F.sum(octet_length("text"))).first()
    return n_texts, (n_bytes or 0) / _BYTES_PER_WORD


def add_up_costs(
    _: int, key: np.ndarray, cost: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    keys, sums = sum_by_key(key, np.column_stack([cost, tokens]))
    bits_per_token = sums[:, 0] / sums[:, 1] / UNITS_PER_BIT
    return pa.record_batch({"key": keys, "perplexity": np.exp2(bits_per_token)})


def _extract_trigrams(
    vocabulary: Vocabulary, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and packed key of each trigram.

    Each text is padded with two leading boundary tokens and one trailing boundary token.
    """
    lang_ids, counts, tokens = vocabulary.encode(chunk)
    w = np.insert(tokens, np.cumsum(counts)[counts > 0], BOUNDARY)
    v = np.roll(w, 1)
    u = np.where(v == BOUNDARY, BOUNDARY, np.roll(w, 2))
    row_idx = np.repeat(np.arange(len(counts)), counts + (counts > 0))
    return row_idx, lang_ids[row_idx] << _LANGUAGE | v << _V | u << _U | w


def _count_per_text(row_idx: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count each distinct (row, key) pair. The row index replaces the language field for sorting."""
    trigram_mask = (1 << _LANGUAGE) - 1
    sorted_keys = np.sort(row_idx << _LANGUAGE | keys & trigram_mask)
    starts = run_starts(sorted_keys)
    trigrams = keys[starts] & ~trigram_mask | sorted_keys[starts] & trigram_mask
    return row_idx[starts], trigrams, np.diff(starts, append=len(sorted_keys))


def map_blocks(
    blocks: DataFrame, func: Callable, schema: str = BLOCK_SCHEMA
) -> DataFrame:
    def apply_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(*unpack([block])) for batch in batches for block in batch["block"])

    return blocks.select("block").mapInArrow(apply_to_blocks, schema)


def _merge_counts(shards: Shards, blocks: DataFrame) -> DataFrame:
    """Merge partial counts into one block per shard, with the sum of its counts in ``total``."""

    def merge_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys, counts = sum_by_key(keys, counts)
        block = shards.deal(np.full_like(keys, shard), keys, counts)["block"]
        return pa.record_batch(
            {"shard": [shard], "block": block, "total": [counts.sum()]}
        )

    return shards.apply(blocks, merge_shard, f"{BLOCK_SCHEMA}, total long")


def _summarise_blocks(
    blocks: DataFrame, to_token_counts: Callable[..., Counts]
) -> tuple[Counts, Counts]:
    """Aggregate ``to_token_counts(keys, counts)`` and the counts of counts across all blocks."""

    def summarise_block(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        parts = [
            sum_by_key(*to_token_counts(keys, counts)),
            _counts_of_counts(keys, counts),
        ]
        part = np.repeat([0, 1], [len(keys) for keys, _ in parts])
        return pa.record_batch(
            [part, *map(np.concatenate, zip(*parts))], ["part", "key", "value"]
        )

    partial_sums = map_blocks(
        blocks, summarise_block, "part long, key long, value long"
    )
    sums = partial_sums.groupBy("part", "key").sum("value").toArrow().sort_by("key")
    part, key, value = (column.to_numpy() for column in sums.columns)
    return (key[part == 0], value[part == 0]), (key[part == 1], value[part == 1])


def _counts_of_counts(keys: np.ndarray, counts: np.ndarray) -> Counts:
    """Return the number of n-grams with each count from 1 to 4, keyed by 4 * language + count - 1."""
    return np.unique(
        ((keys >> _LANGUAGE) * 4 + counts - 1)[counts <= 4], return_counts=True
    )


def estimate_discounts(counts_of_counts: Counts, n_languages: int) -> np.ndarray:
    """Estimate each language's Kneser-Ney discounts for counts of 1, 2 and 3+."""
    n = VectorizedHashMap(*counts_of_counts)[np.arange(4 * n_languages)].reshape(
        n_languages, 4
    )
    count = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        y = n[:, :1] / (n[:, :1] + 2 * n[:, 1:2])
        estimated = count - (count + 1) * y * n[:, 1:] / n[:, :3]
    is_valid = ((estimated > 0) & (estimated < count)).all(axis=1, keepdims=True)
    return np.where(is_valid, estimated, _FALLBACK_DISCOUNTS)
