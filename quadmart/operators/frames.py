"""Small helpers for combining, sizing and sampling DataFrames."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from quadmart.runtime.session import session_settings, get_shuffle_partitions

SAMPLE_SEED = 7

# Most stored rows are smaller than this, so the first sample is usually large enough.
_BYTES_PER_ROW = 256
_SAMPLE_GROWTH = 32
_UNKNOWN_SIZE = 1 << 62

# Keep tasks small: an ID stored in 3 bytes takes about 60 bytes in an aggregation hash table.
_BYTES_PER_TASK = 16 << 20
_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    return union_all(
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as the temporary view ``name`` and return the DataFrame unchanged."""
    rows.createOrReplaceTempView(name)
    return rows


def iter_growing_samples(rows: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield progressively larger uniform samples for partition planning, ending with all ``rows``.

    The first sample usually has at least ``size`` rows. Its fraction is estimated from the input
    size in bytes, which avoids a count unless that size is unknown.
    """
    size_bytes = _input_bytes(rows)
    estimated_min_rows = (
        size_bytes / _BYTES_PER_ROW if size_bytes < _UNKNOWN_SIZE else rows.count()
    )
    fraction = size / max(estimated_min_rows, 1)
    while fraction < 1:
        yield rows.sample(fraction=fraction, seed=SAMPLE_SEED)
        fraction *= _SAMPLE_GROWTH
    yield rows


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the total input size of ``rows`` is within the auto-broadcast threshold."""
    return _input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame that has already passed ``is_broadcastable``.

    Plans containing an explode get no hint, so that Spark can measure their output first.
    """
    generate_pattern = (
        rows.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    )
    has_generator = (
        rows._jdf.queryExecution().analyzed().containsPattern(generate_pattern)
    )
    return rows if has_generator else broadcast(rows)


def estimate_size_bytes(tables: Iterable[DataFrame]) -> int:
    """Estimate the total input size of ``tables``, skipping those of unknown size."""
    return sum(size for size in map(_input_bytes, tables) if size < _UNKNOWN_SIZE)


@contextmanager
def bounded_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap partition sizes so the task count scales with ``size``, the input bytes.

    Applies to both scans and shuffles. Also caps the row group size of Parquet files written in
    this context, since a scan cannot split a row group.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(parse_bytes(spark.conf.get(name)), _BYTES_PER_TASK)
        for name in _TASK_SIZE_CONFIG_KEYS
    }
    settings["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), size // _BYTES_PER_TASK
    )
    settings["parquet.block.size"] = _BYTES_PER_TASK
    with session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    ):
        yield


def _input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
