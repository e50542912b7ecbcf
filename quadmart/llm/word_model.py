"""Per-language interpolated modified Kneser-Ney trigram model over the full training vocabulary.

Words are encoded as 64-bit codes and all three n-gram orders are sharded, so no machine holds the
whole vocabulary. The probability mass freed by unigram discounting goes to unknown words, which
also incur a spelling cost.

The trigram ``u v w`` is scored on a shard of ``v``. That shard can compute the ratio
``P(w | u v) / P(w)`` even if it has no entry for ``w``. The unigram cost of ``w`` is added by the
next trigram, where ``w`` is the middle word; the end-of-text cost, by the text's first trigram.

Bigram counts can be derived from a shard's trigrams, so they are stored only for a hot ``v``, whose
trigrams span several shards. Unigram counts above one are stored on the shards that need them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quadmart.llm.arrays import (
    VectorizedHashMap,
    run_starts,
    hash_keys,
    sum_by_key,
    expand_runs,
)
from quadmart.llm.frames import MAX_LANGUAGES, workspace
from quadmart.llm.kneser_ney import (
    UNITS_PER_BIT,
    TrigramModel,
    add_up_costs,
    answer,
    split_into_slices,
    estimate_discounts,
    map_blocks,
    tasks_per_shard,
)
from quadmart.llm.shards import BLOCK_SCHEMA, Shards, unpack, unpack_in_batches
from quadmart.llm.spelling import STEPS_PER_BIT, Spelling
from quadmart.llm.texts import CHUNK_BYTES, iter_chunks
from quadmart.llm.vocabulary import BOUNDARY, TOKEN_BITS, Vocabulary, token_codes
from quadmart.operators.frames import union_all
from quadmart.runtime.scratch import materialize

# Build and query the shards in several passes to limit how much data is shuffled at once.
_MAX_PASSES = 4
_MAX_COUNTING_PASSES = 2
_WORDS_PER_PASS = 4_000_000
# Word trigrams repeat less often than shape trigrams and take twice the bytes, so the same text
# needs more shards for each one to fit in a task's memory.
_SHARDS_PER_SHAPE_SHARD = 3
_SPREAD = 4
_COLUMNS_PER_ORDER = {1: 2, 2: 4, 3: 4}
_COUNTS_SCHEMA = f"{BLOCK_SCHEMA}, `order` long, total long"
# Sentinel ``order`` value for blocks that hold counts of counts.
_COUNTS_OF_COUNTS_TAG = 0
# Sentinel for a missing word. It is a shape code, so it cannot collide with a real word.
_NO_WORD = token_codes(0, BOUNDARY + 1)


class _ShardLayout:
    """Hash-partitions words into shards, salting hot words by context across several shards.

    A hot word has few bigrams with in-vocabulary words, so those are replicated to all its shards.
    Its other bigrams are unbounded, so each is queried separately from its trigram at ``of(v, w)``.
    """

    def __init__(self, shards: Shards, tokens: np.ndarray, occurrences: np.ndarray):
        fanouts = np.ceil(
            _SPREAD * shards.count * occurrences / (occurrences.sum() + 1)
        )
        fanouts = fanouts.clip(1, shards.count).astype(np.int64)
        codes = token_codes(*np.divmod(tokens, 1 << TOKEN_BITS))
        self.shards = shards
        self.words = int(occurrences.sum())
        self._width = VectorizedHashMap(
            codes[fanouts > 1], fanouts[fanouts > 1], default=1
        )
        # The most frequent words have the lowest codes, so this bound skips most other lookups.
        self._last_hot = int(codes[fanouts > 1].max(initial=0))

    def of(self, v: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        shard = self.shards.of(v)
        hot_idx = np.flatnonzero(v.view(np.uint64) <= self._last_hot)
        salt = hash_keys(neighbour[hot_idx]) % self._width[v[hot_idx]]
        shard[hot_idx] = (shard[hot_idx] + salt) % self.shards.count
        return shard

    def all_of(self, v: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and shard ids, with one pair per shard of each selected word."""
        selected = np.flatnonzero(mask)
        idx, salt = expand_runs(self._width[v[selected]])
        return (
            selected[idx],
            (self.shards.of(v[selected])[idx] + salt) % self.shards.count,
        )

    def is_hot(self, v: np.ndarray) -> np.ndarray:
        return self._width[v] > 1

    def asked_apart(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the indices of the bigrams that are queried separately from their trigrams."""
        is_rare = w.view(np.uint64) >= MAX_LANGUAGES << TOKEN_BITS
        candidates = np.flatnonzero(is_rare & (v.view(np.uint64) <= self._last_hot))
        return candidates[self.is_hot(v[candidates])]

    def passes(self, most: int, num_queries: float = 0) -> int:
        """Return the number of passes needed for the counts and any queries, capped at ``most``."""
        needed = math.ceil((max(self.words, num_queries) + 1) / _WORDS_PER_PASS)
        return min(needed, most, self.shards.count)


@dataclass(frozen=True)
class _Sums:
    """Global aggregates that cannot be computed from a single shard.

    Per language, ``totals`` sums the unigram counts and ``unknown`` is the discounted fraction.
    Per hot word, ``hot_totals`` sums the bigram counts and ``hot_freed`` sums their discounts.
    """

    discounts: dict[int, np.ndarray]
    totals: np.ndarray
    unknown: np.ndarray
    hot_totals: VectorizedHashMap
    hot_freed: VectorizedHashMap

    @classmethod
    def of(cls, histograms: DataFrame, num_languages: int) -> "_Sums":
        names = ["length", "owner", "count", "n", "total"]
        schema = ", ".join(f"{name} long" for name in names)
        partial = map_blocks(
            histograms, lambda *columns: pa.record_batch([*columns], names), schema
        )
        sums = partial.groupBy(names[:3]).sum("n", "total").toArrow().sort_by("count")
        order, *columns = (column.to_numpy() for column in sums.columns)
        by_order = {
            n: [column[order == n] for column in columns] for n in _COLUMNS_PER_ORDER
        }

        discounts = {}
        for ngram_order, (owner, count, n, _) in by_order.items():
            key = 4 * (owner % MAX_LANGUAGES) + count - 1
            is_low = count <= 4
            discounts[ngram_order] = estimate_discounts(
                sum_by_key(key[is_low], n[is_low]), num_languages
            )
        owner, count, n, total = by_order[1]
        lang = owner % MAX_LANGUAGES
        totals = np.bincount(lang, total, num_languages)
        discount_mass = np.bincount(
            lang, n * _lookup_discount(discounts[1], lang, count), num_languages
        )
        unknown_prob = np.divide(
            discount_mass, totals, out=np.ones(num_languages), where=totals > 0
        )
        owner, count, n, total = by_order[2]
        discount_mass = n * _lookup_discount(discounts[2], owner, count)
        hot_sums = (
            VectorizedHashMap(*sum_by_key(owner, values))
            for values in (total, discount_mass)
        )
        return cls(discounts, totals, unknown_prob, *hot_sums)

    def unigram(self, w: np.ndarray, count: np.ndarray) -> np.ndarray:
        return (count - _lookup_discount(self.discounts[1], w, count)) / self.totals[
            w % MAX_LANGUAGES
        ]


@dataclass(frozen=True)
class WordModel:
    """Word trigram model. ``counts`` holds blocks by ``shard`` and ``order`` until Spark exits."""

    vocabulary: Vocabulary
    spelling: Spelling
    layout: _ShardLayout
    counts: DataFrame
    sums: _Sums

    @classmethod
    def fit(cls, documents: DataFrame, shape_model: TrigramModel) -> "WordModel":
        """Count all words, bigrams and trigrams in the ``documents`` used to fit ``shape_model``.

        Its frequent words are only used to assign short codes and balance shards. No word is pruned.
        """
        documents = documents.select("lang", "text")
        vocabulary, (_, occurrences) = (
            shape_model.vocabulary,
            shape_model.layout.frequencies,
        )
        shards = Shards.holding(
            documents.sparkSession, _SHARDS_PER_SHAPE_SHARD * occurrences.sum()
        )
        layout = _ShardLayout(shards, *shape_model.layout.frequencies)
        num_passes = layout.passes(_MAX_COUNTING_PASSES)
        shard_masks = [
            np.arange(shards.count) * num_passes // shards.count == i
            for i in range(num_passes)
        ]

        with workspace(documents.sparkSession) as scratch:
            spelling = Spelling.fit(documents, vocabulary)
            top_order = union_all(
                materialize(_count_trigrams(documents, vocabulary, layout, mask))
                for mask in shard_masks
            )
            trigrams = top_order.where("order = 3")
            lower_orders = union_all(
                scratch.keep(_count_lower_orders(trigrams, layout, mask))
                for mask in shard_masks
            )
            histograms = top_order.union(lower_orders).where(
                col("order") == _COUNTS_OF_COUNTS_TAG
            )
            sums = _Sums.of(histograms, len(vocabulary.languages))
            routed = union_all(
                shards.route(lower_orders.where(col("order") == n)).withColumn(
                    "order", lit(n)
                )
                for n in (1, 2)
            )
            counts = trigrams.unionByName(materialize(routed), allowMissingColumns=True)
        return cls(vocabulary, spelling, layout, counts, sums)

    def perplexities(self, documents: DataFrame, key: Column) -> DataFrame:
        """Eagerly compute ``word_perplexity`` over all text for each non-null integer ``key``.

        The end of a text counts as an extra word. Texts with no words, or in a language the model
        does not cover, produce no row.
        """
        spark = documents.sparkSession
        shards = self.layout.shards
        slices, num_texts, num_words = split_into_slices(
            documents, key, self.vocabulary.languages, shards
        )
        key_shards = Shards.holding(spark, min(num_words, num_texts * shards.count))
        tasks = tasks_per_shard(self.counts, shards, num_words)
        num_passes = self.layout.passes(_MAX_PASSES, num_words)

        def score_slice(slice_df: DataFrame) -> DataFrame:
            with workspace(spark) as scratch:
                costs = []
                for pass_idx in range(num_passes):
                    shard_mask = np.arange(shards.count) % num_passes == pass_idx
                    queries = shards.route(
                        slice_df.mapInArrow(
                            self._asker(shard_mask, num_passes), BLOCK_SCHEMA
                        )
                    )
                    counts = self.counts.where(col("shard") % num_passes == pass_idx)
                    pass_costs = answer(
                        queries, counts, tasks * shard_mask, self._scorer(key_shards)
                    )
                    costs.append(scratch.keep(pass_costs))
                scores = key_shards.apply(
                    union_all(costs), add_up_costs, "key long, perplexity double"
                )
                return materialize(scores.toDF("key", "word_perplexity"))

        return union_all(map(score_slice, slices))

    def _asker(self, shard_mask: np.ndarray, num_passes: int) -> Callable:
        vocabulary = self.vocabulary
        spelling = self.spelling
        layout = self.layout

        def build_queries(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            words, language, codes, is_rare = vocabulary.identify(chunk)
            row, v, u, w = _extract_trigrams(language, words.counts, codes)
            separate_idx = layout.asked_apart(v, w)
            shard = np.append(
                layout.of(v, u), layout.of(v[separate_idx], w[separate_idx])
            )
            selected = np.flatnonzero(shard_mask[shard])
            idx = np.append(np.arange(len(v)), separate_idx)[selected]
            row = row[idx]
            v = v[idx]
            u = np.where(selected == idx, u[idx], _NO_WORD)
            w = w[idx]
            word_idx = idx - np.cumsum(words.counts > 0)[row]
            rare_idx = np.flatnonzero(
                is_rare[word_idx] & (word_idx >= words.first[row])
            )
            spelling_costs = np.zeros_like(v)
            spelling_costs[rare_idx] = spelling.costs(
                words, word_idx[rare_idx], language[row[rare_idx]]
            )
            return (
                shard[selected],
                v,
                u,
                w,
                spelling_costs,
                chunk["key"].to_numpy()[row],
            )

        def partition_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Pack several chunks into shared blocks, since a pass uses only part of each chunk."""
            for chunk_group in iter_chunks(batches, num_passes * CHUNK_BYTES):
                parts = map(build_queries, iter_chunks([chunk_group]))
                yield layout.shards.deal(*map(np.concatenate, zip(*parts)))

        return partition_queries

    def _scorer(self, key_shards: Shards) -> Callable[[pa.Table, pa.Table], pa.Table]:
        layout, sums = self.layout, self.sums

        def score(queries: pa.Table, counts: pa.Table) -> pa.Table:
            shard_model = _ShardModel(counts, layout, sums)
            keys = [np.empty(0, np.int64)]
            costs = [np.empty((0, 2), np.int64)]
            for v, u, w, spelling_costs, key in unpack_in_batches(queries["block"]):
                cost = shard_model.costs(v, u, w, spelling_costs)
                starts = run_starts(key)
                keys.append(key[starts])
                costs.append(
                    np.add.reduceat(np.column_stack([cost, u != _NO_WORD]), starts)
                )
            key, totals = sum_by_key(np.concatenate(keys), np.concatenate(costs))
            return pa.table(key_shards.deal(key_shards.of(key), key, *totals.T))

        return score


class _ShardModel:
    """N-gram probabilities and backoff weights derived from one shard's ``counts``."""

    def __init__(self, counts: pa.Table, layout: _ShardLayout, sums: _Sums):
        def load_ngrams(order: int) -> list[np.ndarray]:
            blocks = counts["block"].filter(counts["order"].to_numpy() == order)
            return unpack(blocks) or [np.empty(0, np.int64)] * _COLUMNS_PER_ORDER[order]

        v, u, w, count = load_ngrams(3)
        context_hash = _combine_hashes(v, u)
        discount = _lookup_discount(sums.discounts[3], v, count)
        context_ids, contexts = pd.factorize(context_hash)
        totals = np.bincount(context_ids, count)
        self._third = VectorizedHashMap(
            _combine_hashes(context_hash, w), (count - discount) / totals[context_ids]
        )
        self._left = VectorizedHashMap(
            contexts, np.bincount(context_ids, discount) / totals, default=1
        )

        unsalted_idx = np.flatnonzero(~layout.is_hot(v))
        v, w, count = _aggregate_ngrams(
            v[unsalted_idx], w[unsalted_idx], np.ones_like(unsalted_idx)
        )
        unigram_words, unigram_counts = load_ngrams(1)
        unigrams = VectorizedHashMap(unigram_words, unigram_counts, default=1)
        v, w, count, w_count = map(
            np.append, (v, w, count, unigrams[w]), load_ngrams(2)
        )
        discount = _lookup_discount(sums.discounts[2], v, count)
        v_ids, words = pd.factorize(
            np.append(v, unigram_words[layout.is_hot(unigram_words)])
        )
        v_ids = v_ids[: len(v)]
        is_hot = layout.is_hot(words)
        totals = np.where(
            is_hot, sums.hot_totals[words], np.bincount(v_ids, count, len(words))
        )
        discount_mass = np.where(
            is_hot, sums.hot_freed[words], np.bincount(v_ids, discount, len(words))
        )
        self._bigrams = VectorizedHashMap(
            _combine_hashes(v, w), np.arange(len(v)), default=-1
        )
        self._second = np.append((count - discount) / totals[v_ids], 0)
        self._alone = np.append(sums.unigram(w, w_count), 1)

        self._words = VectorizedHashMap(words, np.arange(len(words)), default=-1)
        self._backoff = np.append(discount_mass / totals, 1)
        self._bits = np.append(-np.log2(sums.unigram(words, unigrams[words])), np.nan)
        self._layout = layout
        self._unknown_bits = -np.log2(sums.unknown)

    def costs(
        self, v: np.ndarray, u: np.ndarray, w: np.ndarray, spelling_costs: np.ndarray
    ) -> np.ndarray:
        """Return each query's cost. A separate bigram has no ``u``; its trigram omits that term."""
        word_idx = self._words[v]
        bigram_idx = self._bigrams[_combine_hashes(v, w)]
        context_hash = _combine_hashes(v, u)
        p_bigram = self._second[bigram_idx]
        p_unigram = self._alone[bigram_idx]
        backoff = self._backoff[word_idx]
        trigram_backoff = self._left[context_hash]
        p_seen = trigram_backoff * p_bigram
        candidates = np.flatnonzero((bigram_idx >= 0) & (trigram_backoff < 1))
        p_seen[candidates] += self._third[
            _combine_hashes(context_hash[candidates], w[candidates])
        ]
        bits = self._bits[word_idx]
        oov_idx = np.flatnonzero(word_idx < 0)
        bits[oov_idx] = (
            spelling_costs[oov_idx] / STEPS_PER_BIT
            + self._unknown_bits[v[oov_idx] % MAX_LANGUAGES]
        )
        cost = _bits_to_units(
            bits - np.log2(p_seen / p_unigram + trigram_backoff * backoff)
        )

        separate_idx = self._layout.asked_apart(v, w)
        gain = _bits_to_units(
            np.log2(
                p_bigram[separate_idx] / p_unigram[separate_idx] + backoff[separate_idx]
            )
        )
        cost[separate_idx] = np.where(
            u[separate_idx] == _NO_WORD, -gain, cost[separate_idx] + gain
        )
        return cost


def _count_trigrams(
    documents: DataFrame,
    vocabulary: Vocabulary,
    layout: _ShardLayout,
    shard_mask: np.ndarray,
) -> DataFrame:
    """Compute trigram counts and their counts of counts for the shards in ``shard_mask``."""
    shards = layout.shards

    def partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, language, codes, _ = vocabulary.identify(chunk)
            _, v, u, w = _extract_trigrams(language, words.counts, codes)
            selected = np.flatnonzero(shard_mask[layout.of(v, u)])
            v, u, w, count = _aggregate_ngrams(
                v[selected], u[selected], w[selected], np.ones_like(selected)
            )
            yield shards.deal(layout.of(v, u), v, u, w, count)

    def merge_counts(shard: int, *columns: np.ndarray) -> pa.Table:
        v, u, w, count = _aggregate_ngrams(*columns)
        sort_idx = np.lexsort((u, v))
        trigram_block = _build_block(
            shards, shard, *(column[sort_idx] for column in (v, u, w, count))
        )
        histogram_block = _build_block(shards, shard, *_counts_of_counts(3, v, count))
        return _stored(
            [(3, trigram_block), (_COUNTS_OF_COUNTS_TAG, histogram_block)], count.sum()
        )

    return shards.apply(
        documents.mapInArrow(partition_trigrams, BLOCK_SCHEMA),
        merge_counts,
        _COUNTS_SCHEMA,
    )


def _count_lower_orders(
    trigrams: DataFrame, layout: _ShardLayout, shard_mask: np.ndarray
) -> DataFrame:
    """Compute the unigram and bigram counts that shards cannot derive, plus counts of counts.

    Only n-grams whose last word hashes to a shard in ``shard_mask`` are processed.
    """
    shards = layout.shards

    def partition_bigrams(
        v: np.ndarray, u: np.ndarray, w: np.ndarray, _: np.ndarray
    ) -> pa.RecordBatch:
        source_shard = layout.of(v[:1], u[:1])
        selected = np.flatnonzero(shard_mask[shards.of(w)])
        v, w, count = _aggregate_ngrams(
            v[selected], w[selected], np.ones_like(selected)
        )
        return shards.deal(shards.of(w), v, w, count, source_shard.repeat(len(v)))

    def merge_counts(shard: int, *columns: np.ndarray) -> pa.Table:
        v, w, count, source_shard = columns
        bigram_ids, unique_idx = _factorize(_combine_hashes(v, w))
        v = v[unique_idx]
        w = w[unique_idx]
        count = _sum_by_group(bigram_ids, count)
        word_ids, unique_idx = _factorize(w)
        words = w[unique_idx]
        w_count = np.bincount(word_ids)

        is_hot = layout.is_hot(v)
        is_separate = np.zeros(len(v), dtype=bool)
        separate_idx = layout.asked_apart(v, w)
        is_separate[separate_idx] = True
        is_stored = (w_count > 1) | layout.is_hot(words)
        needs_unigram = (is_stored[word_ids] & ~is_hot)[bigram_ids]
        needs_bigram = is_separate[bigram_ids]
        unigram_routes = [
            layout.all_of(words, is_stored),
            (word_ids[bigram_ids[needs_unigram]], source_shard[needs_unigram]),
        ]
        bigram_routes = [
            layout.all_of(v, is_hot & ~is_separate),
            (separate_idx, layout.of(v[separate_idx], w[separate_idx])),
            (bigram_ids[needs_bigram], source_shard[needs_bigram]),
        ]
        histograms = map(
            np.append,
            _counts_of_counts(1, words, w_count),
            _counts_of_counts(2, v, count, is_hot),
        )
        unigrams = _route_to_shards(shards, unigram_routes, words, w_count)
        bigrams = _route_to_shards(
            shards, bigram_routes, v, w, count, w_count[word_ids]
        )
        return _stored(
            [
                (1, unigrams),
                (2, bigrams),
                (_COUNTS_OF_COUNTS_TAG, _build_block(shards, shard, *histograms)),
            ]
        )

    return shards.apply(
        map_blocks(trigrams, partition_bigrams), merge_counts, _COUNTS_SCHEMA
    )


def _extract_trigrams(
    language: np.ndarray, counts: np.ndarray, codes: np.ndarray
) -> list[np.ndarray]:
    """Return the row index, ``v``, ``u`` and ``w`` of each trigram.

    Each text is padded with two boundary tokens at the start and one at the end.
    """
    ends = np.cumsum(counts)[counts > 0]
    boundary = token_codes(language[counts > 0], BOUNDARY)
    starts = ends - counts[counts > 0]
    v = np.insert(codes, starts, boundary)
    w = np.insert(codes, ends, boundary)
    u = np.roll(v, 1)
    u[starts + np.arange(len(starts))] = boundary
    return [np.repeat(np.arange(len(counts)), counts + (counts > 0)), v, u, w]


def _combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    for other in others:
        first = hash_keys(first) + other
    return first


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's group id and the index of one representative per group."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[group_ids] = np.arange(len(keys))
    return group_ids, unique_idx


def _sum_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, counts).astype(np.int64)


def _aggregate_ngrams(*columns: np.ndarray) -> list[np.ndarray]:
    """Group by n-gram (all but the last column) and sum the counts in the last column."""
    *words, counts = columns
    group_ids, unique_idx = _factorize(_combine_hashes(*words))
    return [*(word[unique_idx] for word in words), _sum_by_group(group_ids, counts)]


def _build_block(shards: Shards, shard: int, *columns: np.ndarray) -> pa.RecordBatch:
    block = shards.deal(np.full_like(columns[0], shard), *columns)["block"]
    return pa.record_batch({"shard": [shard], "block": block})


def _route_to_shards(
    shards: Shards, routes: list[tuple], *columns: np.ndarray
) -> pa.RecordBatch:
    """Partition entries by the deduplicated (entry index, shard) pairs in ``routes``."""
    route_keys = np.sort(
        np.concatenate([idx * shards.count + shard for idx, shard in routes])
    )
    idx, shard = np.divmod(route_keys[run_starts(route_keys)], shards.count)
    return shards.deal(shard, *(column[idx] for column in columns))


def _stored(
    blocks_by_order: list[tuple[int, pa.RecordBatch]], total: int = 0
) -> pa.Table:
    """Build ``_COUNTS_SCHEMA`` rows as one batch; Spark cannot read an empty batch among others."""
    blocks = pa.Table.from_batches(
        [blocks for _, blocks in blocks_by_order]
    ).combine_chunks()
    order = np.concatenate(
        [np.full(len(blocks), order) for order, blocks in blocks_by_order]
    )
    return blocks.append_column("order", [order]).append_column(
        "total", [total * (order == 3)]
    )


def _counts_of_counts(
    order: int, word: np.ndarray, count: np.ndarray, per_word: np.ndarray | bool = False
) -> list[np.ndarray]:
    """Build a histogram with the number of n-grams and their total count per owner and count.

    Counts of 5 or more share a bucket. The owner is the word where ``per_word`` is true, and
    otherwise a placeholder that identifies only its language.
    """
    owner = np.where(per_word, word, _NO_WORD + word % MAX_LANGUAGES)
    bucket = np.minimum(count, 5)
    group_ids, unique_idx = _factorize(_combine_hashes(owner, bucket))
    n = np.bincount(group_ids)
    return [
        np.full_like(n, order),
        owner[unique_idx],
        bucket[unique_idx],
        n,
        _sum_by_group(group_ids, count),
    ]


def _lookup_discount(
    discounts: np.ndarray, word: np.ndarray, count: np.ndarray
) -> np.ndarray:
    return discounts[word % MAX_LANGUAGES, np.minimum(count, 3) - 1]


def _bits_to_units(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits * UNITS_PER_BIT).astype(np.int64)
