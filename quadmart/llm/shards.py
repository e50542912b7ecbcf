"""Shuffle one entry per word of a corpus, packed into compressed blocks instead of rows.

An entry is a few integers. As a Spark row it would be larger than the word it represents, so each
task partitions its entries by shard and emits one block per shard.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from quadmart.llm.arrays import run_starts, hash_keys
from quadmart.runtime.session import get_shuffle_partitions

BLOCK_SCHEMA = "shard long, block binary"

_ENTRIES_PER_SHARD = 1_000_000
_ENTRIES_PER_BATCH = 150_000
_LOW_BYTES = 3
_ENTRY_COUNT = struct.Struct("<I")


@dataclass(frozen=True)
class Shards:
    """A partitioning into ``count`` shards, each small enough to fit in one task's memory.

    Each shuffle round splits entries at most ``fan_out`` ways. With more shards than that, entries
    are partitioned by shard range first and then repartitioned, so blocks stay large regardless
    of corpus size.
    """

    count: int
    fan_out: int = 1024

    @classmethod
    def holding(cls, spark: SparkSession, entries: float) -> "Shards":
        """Create enough shards for the given number of entries, with at least one per core."""
        required_shards = math.ceil(entries / _ENTRIES_PER_SHARD)
        return cls(max(required_shards, spark.sparkContext.defaultParallelism))

    @property
    def deals(self) -> int:
        """The number of shuffle rounds needed to route an entry to its shard."""
        return max(1, math.ceil(math.log(self.count, self.fan_out)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key, using hash partitioning."""
        return hash_keys(keys) % self.count

    def deal(self, shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Partition ``columns`` by ``shard`` into ``BLOCK_SCHEMA`` rows for the first shuffle."""
        return _pack_blocks(self._spans()[0], shard, *columns)

    def route(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition ``blocks_df`` until each block holds the entries of a single shard."""
        spans = self._spans()
        for span, next_span in zip(spans, spans[1:]):
            salted_df = blocks_df.withColumn("relay", spark_partition_id() % span)
            blocks_df = salted_df.groupBy("shard", "relay").applyInArrow(
                _make_repartitioner(next_span), BLOCK_SCHEMA
            )
        return blocks_df

    def apply(
        self, blocks_df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func(shard, *columns)`` to each non-empty shard and return the resulting rows."""

        def process_shard(key: tuple, group: pa.Table) -> pa.Table:
            return pa.table(func(key[0].as_py(), *unpack(group["block"])))

        grouped = group_evenly(self.route(blocks_df), col("shard"), self.count)
        return grouped.applyInArrow(process_shard, schema)

    def _spans(self) -> list[int]:
        """Return the number of shards a block spans after each shuffle round."""
        round_fan_out = math.ceil(self.count ** (1 / self.deals))
        return [
            round_fan_out**rounds_left for rounds_left in reversed(range(self.deals))
        ]


def group_evenly(df: DataFrame, group_id: Column, count: int) -> GroupedData:
    """Group by a ``group_id`` below ``count``, assigning groups round-robin to avoid hash skew."""
    num_partitions = min(count, get_shuffle_partitions(df.sparkSession))
    keyed_df = df.withColumn("number", group_id.cast("int"))
    return keyed_df.repartitionById(num_partitions, "number").groupBy("number")


def unpack(blocks: Iterable[pa.Scalar]) -> list[np.ndarray]:
    """Decode ``blocks`` into one array per column, excluding the shard id."""
    return _unpack(blocks, first_column=1)


def unpack_in_batches(blocks: Iterable[pa.Scalar]) -> Iterator[list[np.ndarray]]:
    """Unpack ``blocks`` in batches large enough to amortise the overhead of array operations."""
    batch, num_entries = [], 0
    for block in blocks:
        batch.append(block)
        num_entries += _ENTRY_COUNT.unpack_from(block.as_buffer())[0]
        if num_entries >= _ENTRIES_PER_BATCH:
            yield unpack(batch)
            batch, num_entries = [], 0
    if batch:
        yield unpack(batch)


def _pack_blocks(span: int, shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one compressed block per range of ``span`` shards.

    Each byte plane of a column is compressed separately, so unused bytes take almost no space.
    """
    partition_ids = shard // span
    order = np.argsort(partition_ids.astype(np.uint16), kind="stable")
    partition_ids = partition_ids[order]
    starts = run_starts(partition_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    bounds = np.append(starts, len(partition_ids))
    planes = [
        plane
        for column in (shard, *columns)
        for plane in _encode_byte_planes(column[order], bounds)
    ]
    for i, num_entries in enumerate(np.diff(bounds)):
        segments = [
            plane[offsets[i] : offsets[i + 1]]
            for plane, offsets in planes
            if offsets[i] < offsets[i + 1]
        ]
        stream = compressor.compressobj(size=sum(map(len, segments)))
        parts = [_ENTRY_COUNT.pack(num_entries)]
        for segment in segments:
            parts.append(stream.compress(segment))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        blocks.append(b"".join([*parts, stream.flush()]))
    return pa.record_batch(
        {"shard": partition_ids[starts], "block": pa.array(blocks, pa.binary())}
    )


def _encode_byte_planes(
    column: np.ndarray, bounds: np.ndarray
) -> list[tuple[np.ndarray, list[int]]]:
    """Split a column into byte planes, each paired with the offsets of the block ``bounds`` in it.

    The planes hold a mask of wide values (those that do not fit in ``_LOW_BYTES`` bytes), the low
    bytes of all values, and the high bytes of the wide values only.
    """
    column = column.astype("<i8", copy=False)
    is_wide = column >> 8 * _LOW_BYTES != 0
    wide_indices = np.flatnonzero(is_wide)
    low_planes = column.view(np.uint8).reshape(-1, 8).T[:_LOW_BYTES].copy()
    high_planes = (
        column[wide_indices].view(np.uint8).reshape(-1, 8).T[_LOW_BYTES:].copy()
    )
    offsets = bounds.tolist()
    wide_offsets = np.searchsorted(wide_indices, bounds).tolist()
    dense_planes = [(plane, offsets) for plane in (is_wide.view(np.uint8), *low_planes)]
    return dense_planes + [(plane, wide_offsets) for plane in high_planes]


def _unpack(blocks: Iterable[pa.Scalar], first_column: int) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for block in (block.as_buffer() for block in blocks):
        planes = np.frombuffer(
            decompressor.decompress(block[_ENTRY_COUNT.size :]), np.uint8
        )
        parts.append(
            _decode_byte_planes(planes, *_ENTRY_COUNT.unpack_from(block))[first_column:]
        )
    return (
        parts[0]
        if len(parts) == 1
        else [np.concatenate(column) for column in zip(*parts)]
    )


def _decode_byte_planes(planes: np.ndarray, entries: int) -> list[np.ndarray]:
    """Rebuild columns from the concatenated planes produced by ``_encode_byte_planes``."""
    columns = []
    while len(planes):
        wide_indices = np.flatnonzero(planes[:entries].view(bool))
        high_start = entries * (1 + _LOW_BYTES)
        end = high_start + len(wide_indices) * (8 - _LOW_BYTES)
        column = _values(planes[entries:high_start].reshape(_LOW_BYTES, -1), 0)
        if len(wide_indices):
            column[wide_indices] |= _values(
                planes[high_start:end].reshape(-1, len(wide_indices)), _LOW_BYTES
            )
        columns.append(column)
        planes = planes[end:]
    return columns


def _values(planes: np.ndarray, first_byte: int) -> np.ndarray:
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes, first_byte):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _make_repartitioner(span: int) -> Callable[[pa.Table], pa.Table]:
    def repartition_blocks(group: pa.Table) -> pa.Table:
        return pa.table(_pack_blocks(span, *_unpack(group["block"], first_column=0)))

    return repartition_blocks
