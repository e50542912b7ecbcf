"""Single-pass partitioned writes, which avoid filtering the input once per output folder."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from quadmart.runtime.folders import Folder
from quadmart.runtime.session import session_settings

_PARTITION_COLUMN = "written_part"


def write_partitioned(
    df: DataFrame,
    partition_expr: Column,
    partition_values: Iterable[str],
    folder: Folder,
) -> dict[str, str]:
    """Write ``df`` partitioned by ``partition_expr`` and return the path of each partition.

    ``partition_expr`` must evaluate to one of ``partition_values`` for every row.
    """
    df.withColumn(_PARTITION_COLUMN, partition_expr).write.mode("append").partitionBy(
        _PARTITION_COLUMN
    ).parquet(folder.uri)
    paths = {}
    for value in partition_values:
        folder.create_folder(f"{_PARTITION_COLUMN}={value}")
        paths[value] = f"{folder.uri}/{_PARTITION_COLUMN}={value}"
    return paths


def concurrent_partition_writers(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager:
    """Temporarily let ``write_partitioned`` keep one writer open per partition to avoid a sort."""
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    return session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    )
