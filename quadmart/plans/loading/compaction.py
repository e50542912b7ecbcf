"""Compaction of target tables fragmented by many small appends."""

from pyspark.sql import DataFrame, SparkSession

from quadmart.sources.rewrites import compact_appended_folders
from quadmart.sources.store import Store


def compact_tables(
    spark: SparkSession, target: str, *, more_than: int = 32
) -> DataFrame:
    """Compact each table that has more than ``more_than`` appended folders.

    Streaming jobs compact automatically. Returns each compacted table and its merged folder count.
    """
    store = Store(spark, target)
    merged_counts = compact_appended_folders(store, store.tables, more_than)
    return spark.createDataFrame(
        merged_counts.items(), "table_name string, merged_folders bigint"
    )
