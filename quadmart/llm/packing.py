"""Pack tokenized documents into fixed-capacity sequences, splitting only oversized documents."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quadmart.llm.arrays import lengths_to_offsets, expand_runs
from quadmart.llm.frames import unique_column_name, sanitize_text, workspace
from quadmart.llm.texts import iter_chunks
from quadmart.llm.tokenizer import Tokenizer
from quadmart.operators.frames import union_all
from quadmart.runtime.scratch import Scratch

_ROUNDING_STEPS = 20
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_full boolean,"
    " partition long, sequences long, lower_bound long"
)


@dataclass(frozen=True)
class Packing:
    """A packing result: ``pieces`` with their placements, and optimality ``certificates``.

    Each certificate records a ``round``, a ``partition``, the number of ``sequences`` used and a
    ``lower_bound`` on that number. The partition's packing is optimal when the two are equal.
    """

    pieces: DataFrame
    certificates: DataFrame


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Each piece has a ``doc_id``, an index ``piece``, the ``start`` and ``length`` of its tokens, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one piece
    containing only ``end_id``. Rows with null or duplicate ids are processed normally, so a
    document repeated by a mixture is packed once per occurrence. Extra columns are ignored. Empty
    input produces empty output.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in iter_chunks(batches):
            encode = encode or tokenizer.encoder()
            encoded = encode(chunk["text"])
            bounds = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype(
                "<u4", copy=False
            )
            sizes = np.diff(bounds) + 1
            row, piece = expand_runs(-(-sizes // capacity))
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(length) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            token_ids = pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "token_ids": token_ids.cast(pa.binary()),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    partition_size: int = 50_000,
    max_rounds: int = 4,
) -> Packing:
    """Assign each piece (``length`` 1 to ``capacity``) a ``sequence_id`` and contiguous ``offset``.

    Pieces are hash-partitioned into groups of about ``partition_size``, each packed with best-fit
    decreasing. A partition that meets its lower bound is final. The others keep their full
    sequences, and the remainder is repartitioned and repacked, for up to ``max_rounds`` rounds in
    total. A new packing is accepted only if it is no worse than the previous one.

    Pieces of equal length are placed in input order, and duplicate rows are placed separately.
    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    item_col = unique_column_name(pieces, "item")
    scratch = Scratch(pieces.sparkSession)
    exceeds_bound = col("sequences") > col("lower_bound")
    needs_repack = exceeds_bound & ~col("is_full")
    partition_above_bound = when(exceeds_bound, col("partition"))

    with workspace(pieces.sparkSession):
        indexed = pieces.drop("sequence_id", "offset")
        indexed, pending_count = scratch.keep_counted(
            indexed.withColumn(item_col, monotonically_increasing_id())
        )
        pending = indexed.select(item_col, "length", item_col).toDF(
            "item", "length", "sequence_id"
        )
        round_dfs = []
        for round_index in range(max_rounds):
            num_partitions = max(1, math.ceil(pending_count / partition_size))
            packed, metrics = scratch.keep_measured(
                _pack_partitions(
                    pending, capacity, num_partitions, round_index, max_rounds
                ),
                loose=count_if(needs_repack),
                can_exchange=F.min(partition_above_bound)
                < F.max(partition_above_bound),
            )
            round_dfs.append(packed.withColumn("round", lit(round_index)))
            pending, pending_count = packed.filter(needs_repack), metrics["loose"]
            if not metrics["can_exchange"]:
                break

    finalized = union_all(
        [*(df.filter(~needs_repack) for df in round_dfs[:-1]), round_dfs[-1]]
    )
    placements = finalized.select(col("item").alias(item_col), "sequence_id", "offset")
    certificates = union_all(round_dfs).select(
        "round", "partition", "sequences", "lower_bound"
    )
    return Packing(
        indexed.join(placements, item_col).drop(item_col), certificates.distinct()
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, listing piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first in the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, num_bins)
        )
        bins[item], num_bins = bin_id, max(num_bins, bin_id + 1)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual feasible function rescales lengths so that any items that fit in a bin still fit, making
    the rescaled total a lower bound. Returns the tightest bound from two families of functions.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)

    # Items below a margin count as 0, and items within that margin of capacity count as a full bin.
    margin = np.arange(1, (capacity + 1) // 2 + 1)
    cum_sizes = lengths_to_offsets(sizes * counts)
    cum_counts = lengths_to_offsets(counts)
    large_cutoff = capacity - margin + 1
    bounds = [
        (
            len(lengths)
            - cum_counts[large_cutoff]
            - (cum_sizes[margin] - cum_sizes[large_cutoff]) // capacity
        ).max()
    ]

    # Items are rounded down to multiples of 1 / (k + 1) of a bin, and each step counts as 1 / k.
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        rescaled = np.where(remainder == 0, k * sizes, steps * capacity)
        bounds.append(-(-(rescaled @ counts) // (k * capacity)))
    return int(max(bounds))


def _pack_partitions(
    items: DataFrame,
    capacity: int,
    num_partitions: int,
    round_index: int,
    max_rounds: int,
) -> DataFrame:
    """Run one packing round, partitioning by sequence to keep the prior packing as a fallback."""

    def repack(key: tuple, group: pa.Table) -> pa.Table:
        partition = key[0].as_py()
        group = group.sort_by("item")
        lengths = group["length"].fill_null(0).to_numpy().astype(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        previous_bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)

        order = np.argsort(bins, kind="stable")
        bins, lengths = bins[order], lengths[order]
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": group["item"].take(order),
                "length": lengths,
                "sequence_id": (bins * num_partitions + partition) * max_rounds
                + round_index,
                "offset": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(bin_loads)[bins],
                "is_full": bin_loads[bins] == capacity,
                "partition": np.full_like(bins, partition),
                "sequences": np.full_like(bins, len(bin_loads)),
                "lower_bound": np.full_like(bins, lower_bound(lengths, capacity)),
            }
        )

    partition = pmod(xxhash64("sequence_id"), lit(num_partitions)).alias("partition")
    partitioned = items.select(partition, "item", "length", "sequence_id")
    return partitioned.groupBy("partition").applyInArrow(repack, _PLACEMENT_SCHEMA)
