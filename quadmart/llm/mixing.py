"""Mix sources to target weights, producing shuffled shards of fixed-length blocks.

Each source's words are concatenated and split into blocks. A shard samples its block count for each
source, and the n-th block sampled from a source is looked up in a pseudorandom permutation of that
source's blocks, which changes every epoch. Any task can therefore compute any shard independently,
and no text is shuffled until the blocks are joined to their slots.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    sort_array,
    struct,
)

from quadmart.llm.arrays import GOLDEN, hash_keys, expand_runs
from quadmart.llm.frames import (
    collect_bounded,
    document_key,
    unique_column_name,
    workspace,
)
from quadmart.llm.texts import Words, iter_chunks, make_text_udf
from quadmart.operators.ordered import with_running_aggregates, total
from quadmart.runtime.scratch import materialize

_MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 6

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for ``corpus``.

    ``sizes`` has one row per distinct document. ``spans`` maps a word range of a document
    (``first_word``, ``words``) to its ``shard``, ``slot``, ``offset`` and ``epoch``.
    """

    corpus: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, and words ``taken``."""
        sampled_words = self.spans.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        return self.sizes.join(sampled_words, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each corpus row once per epoch that samples it, with the sampled ``text``."""
        epoch_ranges = self.spans.groupBy("document", "epoch").agg(
            sort_array(collect_list(array("first_word", "words"))).alias("cut")
        )
        ranges = epoch_ranges.groupBy("document").agg(collect_list("cut"))
        key_col, ranges_col = (
            unique_column_name(self.corpus, name) for name in ("document", "cuts")
        )
        deduped = self.corpus.withColumn(
            key_col, _source_document_key()
        ).dropDuplicates([key_col])
        sampled = deduped.join(ranges.toDF(key_col, ranges_col), key_col).withColumn(
            ranges_col, _extract_excerpts(ranges_col)
        )
        return sampled.withColumn("text", explode_outer(ranges_col)).drop(
            key_col, ranges_col
        )

    def blocks(self) -> DataFrame:
        """Return the ``source``, ``doc_ids`` and ``texts`` for each ``shard`` and ``slot``."""
        word_ranges = array(array("first_word", "words")).alias("cut")
        span = struct("shard", "slot", "offset", word_ranges)
        sorted_parts = sort_array(
            collect_list(struct("spans.offset", "doc_id", "text"))
        )
        spans = self.spans.groupBy("document").agg(collect_list(span).alias("spans"))
        texts = self.corpus.select(
            _source_document_key().alias("document"), "source", "text"
        )
        parts = (
            texts.dropDuplicates(["document"])
            .join(spans, "document")
            .withColumn("text", _extract_excerpts("spans.cut"))
            .select(
                "source", "document.doc_id", inline_outer(arrays_zip("spans", "text"))
            )
            .groupBy("spans.shard", "spans.slot", "source")
            .agg(sorted_parts.alias("all"))
        )
        array_cols = [
            col("all.doc_id").alias("doc_ids"),
            col("all.text").alias("texts"),
        ]
        return parts.select("shard", "slot", "source", *array_cols)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``volume`` times the total word count, allocated to each ``source`` by weight.

    ``weights`` is either a mapping by source, defaulting to 0, or a list that is cycled over the
    sources in code point order. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed among the others. A source's last block is truncated to meet its target to the
    nearest word. The plan is deterministic given the rows and ``seed``.

    Null is treated as a separate source and sorts last. Null text has no words, and documents
    without words are never sampled. Long documents span multiple blocks. Documents are ordered by
    ``doc_id``, nulls first, with a hash as tiebreaker. Rows are deduplicated on id, source and
    text. Extra columns pass through ``Mixture.documents`` regardless of name. Empty input produces
    empty output.
    """
    spark = documents.sparkSession
    count_words = make_text_udf(lambda texts: pa.array(Words(texts).counts), "long")
    doc_sizes = documents.select(
        _source_document_key().alias("document"),
        col("source").cast("string"),
        count_words("text").alias("size"),
    )
    with workspace(spark) as scratch:
        doc_sizes = scratch.keep(doc_sizes.distinct())
        totals = collect_bounded(
            doc_sizes.groupBy("source").sum("size"), _MAX_SOURCES, "sources"
        )
        sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
        targets = source_targets(sizes, weights, volume, max_epochs)
        sources = pa.table(
            {
                "name": pa.array(sizes.keys(), pa.string()),
                "source_no": np.arange(len(sizes)),
                "source_size": pa.array(sizes.values(), pa.int64()),
                "target": pa.array(map(float, targets.values()), pa.float64()),
            }
        )
        doc_offsets = with_running_aggregates(
            doc_sizes,
            ["document.doc_id", "document.content", "size"],
            by=["source"],
            end=total("size"),
        )
        same_source = col("source").eqNullSafe(col("name"))
        doc_offsets = doc_offsets.join(
            broadcast(spark.createDataFrame(sources)), same_source
        )
        doc_offsets = materialize(doc_offsets.drop("name"))

    quotas = np.array([round(target) for target in targets.values()], np.int64)
    schedule = _Schedule(
        sources["source_size"].to_numpy(), quotas, block_words, shard_blocks, seed
    )
    slots = spark.range(schedule.shards).mapInArrow(schedule.slots, _Schedule.SLOTS)
    # Materialize the slots, or Spark estimates their size from the shard count and broadcasts them.
    return Mixture(
        documents, doc_offsets, _spans(doc_offsets, materialize(slots), block_words)
    )


def source_targets(
    sizes: Mapping[str | None, int], weights: Weights, volume: float, max_epochs: int
) -> dict[str | None, Fraction]:
    """Return each source's target word count, redistributing any shortfall among the others."""
    if not isinstance(weights, Mapping):
        weights = dict(zip(sizes, islice(cycle(weights), len(sizes))))
    if min([volume, *weights.values()]) < 0:
        raise ValueError("weights and volume cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(volume) * sum(sizes.values())
    total_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / total_weight, max_epochs * sizes[source]
        )
        budget = budget - targets[source]
        total_weight = total_weight - active_weights[source]
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the permutation of ``range(size)`` determined by ``key``.

    Uses a Feistel network over the next power of four with cycle walking: out-of-range values are
    permuted again until they fall in range (Black and Rogaway, 2002).
    """
    half_bits = (np.frexp(size - 1)[1].astype(np.int64) + 1) // 2
    permuted = index.copy()
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for step in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                hash_keys((key[pending] + step) * GOLDEN + right) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= size[pending]]
    return permuted


class _Schedule:
    """Assigns a source block to each slot, given the source sizes and quotas in words."""

    SLOTS = "shard long, slot long, source_no long, epoch long, block long, length long"

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._sizes = sizes
        self._quotas = quotas
        self._seed = seed
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._per_epoch = -(-sizes // block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self._draws = epochs * self._per_epoch + -(-remainder // block_words)
        self.shards = math.ceil(self._draws.sum() / shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard number in the ``id`` column."""
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = self._counts(shard)
            source, local_index = expand_runs(counts)
            epoch, position = np.divmod(
                offsets[source] + local_index, self._per_epoch[source]
            )
            size = self._sizes[source]
            epoch_quota = np.minimum(self._quotas[source] - epoch * size, size)

            # A source's trailing partial block is not permuted, so all preceding blocks are full.
            block = position.copy()
            num_full_blocks = size // self._block_words
            key = hash_keys(hash_keys(source + (self._seed << 32)) + epoch)
            is_full = position < num_full_blocks
            block[is_full] = permute(
                position[is_full], num_full_blocks[is_full], key[is_full]
            )
            yield pa.record_batch(
                {
                    "shard": np.full_like(source, shard),
                    "slot": np.random.default_rng([self._seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    "block": block,
                    "length": np.minimum(
                        epoch_quota - position * self._block_words, self._block_words
                    ),
                }
            )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards and for this shard.

        Bisects the shard range down to a single shard. At each step, the first half's counts are a
        multinomial sample of the range's blocks. Draws beyond a source's supply are resampled.
        """
        low = 0
        high = self.shards
        offsets = np.zeros_like(self._draws)
        counts = self._draws
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._seed, low, high])
            left_counts = np.zeros_like(counts)
            while shortfall := (middle - low) * self._shard_blocks - left_counts.sum():
                available = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(shortfall, available / available.sum()), available
                )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts


def _source_document_key() -> Column:
    return document_key("source", "text")


def _spans(doc_offsets: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    blocks = expr(
        f"sequence((end - size) div {block_words}, (end - 1) div {block_words})"
    )
    doc_blocks = doc_offsets.filter("size > 0").withColumn("block", explode(blocks))
    document_start = col("end") - col("size")
    block_start = col("block") * block_words
    start = greatest(document_start, block_start)
    spans = doc_blocks.join(slots, ["source_no", "block"]).select(
        "shard",
        "slot",
        "epoch",
        (start - block_start).alias("offset"),
        "document",
        (start - document_start).alias("first_word"),
        (least("end", block_start + col("length")) - start).alias("words"),
    )
    return spans.filter("words > 0")


def _extract_excerpts(ranges_col: str) -> Column:
    """Extract one excerpt of ``text`` for each list of (first word, word count) ranges.

    Each word includes its trailing whitespace, so an excerpt of all words equals the original text.
    """

    def extract_batch(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts, "cuts": word_ranges})])
        return pa.concat_arrays(
            [_slice_words(chunk["text"], chunk["cuts"]) for chunk in chunks]
        )

    return arrow_udf(extract_batch, "array<binary>")("text", ranges_col).cast(
        "array<string>"
    )


def _slice_words(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
    words = Words(texts)

    def byte_offset(row: int, word: int) -> int:
        if 0 < word < words.counts[row]:
            return words.starts[words.first[row] + word]
        return words.offsets[row + (word > 0)]

    def build_excerpt(row: int, ranges: list[list[int]]) -> bytes:
        return b"".join(
            words.data[byte_offset(row, start) : byte_offset(row, start + n)]
            for start, n in ranges
        )

    excerpts = [
        [build_excerpt(row, ranges) for ranges in row_ranges]
        for row, row_ranges in enumerate(word_ranges.to_pylist())
    ]
    return pa.array(excerpts, pa.list_(pa.binary()))
